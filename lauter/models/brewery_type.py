"""Predict a brewery's type from words in its name, such as "Tap House" or "Small Batch"."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.functions.text import extract_words
from lauter.models import naive_bayes

SMOOTHING = 2.0


def _with_features(breweries: DataFrame) -> DataFrame:
    """Add `features`: the name's words, plus its suffixes, since the type usually comes last."""
    words = F.col("_words")
    suffixes = [
        F.concat(
            F.lit(f"last {n}:"), F.array_join(F.slice(F.reverse(words), 1, n), " ")
        )
        for n in (1, 2)
    ]
    return (
        breweries.withColumn("_words", extract_words("name"))
        .withColumn("features", F.concat(F.array(*suffixes), words))
        .drop("_words")
    )


def train(breweries: DataFrame) -> DataFrame:
    """Train on rows with a `name` and a non-null `known_type`."""
    examples = _with_features(breweries).withColumn("label", F.col("known_type"))
    return naive_bayes.train(examples, SMOOTHING, min_examples=2)


def predict(breweries: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_type` and its `confidence` to rows with a unique `id` and a `name`."""
    scored = naive_bayes.with_probabilities(_with_features(breweries), "id", model)
    top_class = F.col("chances")[0]
    return scored.withColumns(
        {"predicted_type": top_class["label"], "confidence": top_class["chance"]}
    ).drop("chances")
