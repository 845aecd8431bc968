"""Naive Bayes over sets of text features.

Training is one aggregation and scoring one join, so neither the vocabulary nor the model has to fit
on one machine. Weights are fixed-point integers, so scores do not depend on summation order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.operators.skew import skew_join

# Bias feature added to every example. Its weights are the class log priors.
PRIOR_FEATURE = ""
WEIGHT_UNIT = 1e-6


def _explode_features() -> Column:
    return F.explode(
        F.array_union(F.array_compact("features"), F.lit([PRIOR_FEATURE]))
    ).alias("feature")


def train(examples: DataFrame, smoothing: float, min_examples: int = 1) -> DataFrame:
    """Fit a `weight` per `feature` and `label` from rows with `label` and `features`.

    Each feature gets `smoothing` pseudocounts, distributed according to the class priors. Unseen
    (feature, label) pairs therefore have weight 0 and are not stored. Pairs seen in fewer than
    `min_examples` examples are also omitted.
    """
    counts = (
        examples.select("label", _explode_features())
        .groupBy("feature", "label")
        .count()
    )
    is_prior = F.col("feature") == PRIOR_FEATURE
    class_counts = examples.groupBy("label").agg(F.count("*").alias("n_examples"))
    prior = F.col("n_examples") / examples.agg(F.count("*")).scalar()
    weight = F.when(is_prior, F.log(prior)).otherwise(
        F.log1p(F.col("count") / (smoothing * prior))
    )
    pruned_counts = counts.filter(is_prior | (F.col("count") >= min_examples))
    return skew_join(pruned_counts, class_counts, ["label"], "feature").select(
        "feature", "label", (weight / WEIGHT_UNIT).cast("bigint").alias("weight")
    )


def with_probabilities(df: DataFrame, key: str, model: DataFrame) -> DataFrame:
    """Replace `features` with `chances`, an array of (`label`, `chance`) by descending probability.

    `key` must be unique. `chances` is null if the training set was empty.
    """
    scores = (
        skew_join(df.select(key, _explode_features()), model, ["feature"], key)
        .groupBy(key, "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("score", "label")), asc=False).alias(
                "scores"
            )
        )
    )

    def odds(entry: Column) -> Column:
        return F.exp((entry["score"] - F.col("scores")[0]["score"]) * WEIGHT_UNIT)

    total = F.aggregate("scores", F.lit(0.0), lambda acc, entry: acc + odds(entry))
    probabilities = F.transform(
        "scores",
        lambda e: F.struct(
            e["label"].alias("label"), (odds(e) / F.col("total")).alias("chance")
        ),
    )
    scored = scores.withColumn("total", total).select(
        key, probabilities.alias("chances")
    )
    return df.drop("features").join(scored, key, "left")
