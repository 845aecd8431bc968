"""Score whether two listings refer to the same business, based on field agreement.

Implements the Fellegi-Sunter record linkage model, with weights trained on past review decisions.
All comparisons are symmetric, so the order of the listings in a pair does not matter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions import geo
from lauter.functions.text import extract_digits, folded
from lauter.models import naive_bayes
from lauter.operators.duplicates import MIN_PHONE_DIGITS
from lauter.operators.latest import current_listings
from lauter.operators.skew import skew_join
from lauter.sources.scratch import materialize

SMOOTHING = 4.0
NEUTRAL_PROBABILITY = 0.5
# Inclusive upper bounds of the distance buckets.
EDIT_DISTANCE_THRESHOLDS = (0, 3, 6)
DISTANCE_THRESHOLDS_M = (50, 500, 20_000)


def with_comparison_features(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `features` to each (`left_id`, `right_id`) pair where both ids have a listing."""
    text_cols = ["name", "street", "city", "postal_code", "website_url", "brewery_type"]
    phone = extract_digits("phone")
    is_valid_phone = (F.length(phone) >= MIN_PHONE_DIGITS) & ~phone.rlike(r"^(.)\1*$")
    profile = F.struct(
        *[folded(name).alias(name) for name in text_cols],
        F.when(is_valid_phone, phone).alias("phone"),
        F.when(geo.has_valid_coordinates(), geo.to_cartesian()).alias("at"),
    ).alias("profile")
    candidate_ids = pairs.select(
        F.explode(F.array("left_id", "right_id")).alias("id")
    ).distinct()
    current = current_listings(listings, *text_cols, "phone", "latitude", "longitude")
    profiles = materialize(
        current.join(candidate_ids, "id").select("id", profile), "profiles"
    )
    for side in ("left", "right"):
        pairs = skew_join(
            pairs, profiles.toDF(f"{side}_id", side), [f"{side}_id"], "review_id"
        )
    features = _build_agreement_features(F.col("left"), F.col("right"))
    return pairs.withColumn("features", features).drop("left", "right")


def _build_agreement_features(left: Column, right: Column) -> Column:
    def bucketize(distance: Column, thresholds: tuple[int, ...]) -> Column:
        return F.coalesce(
            *[F.when(distance.between(0, t), t) for t in thresholds], F.lit(-1)
        )

    agreement = {
        name: left[name] == right[name]
        for name in ("city", "postal_code", "website_url", "brewery_type", "phone")
    }
    for name in ("name", "street"):
        edit_distance = F.levenshtein(
            left[name], right[name], EDIT_DISTANCE_THRESHOLDS[-1]
        )
        agreement[name] = bucketize(edit_distance, EDIT_DISTANCE_THRESHOLDS)
    agreement["at"] = bucketize(
        geo.distance_m(left["at"], right["at"]), DISTANCE_THRESHOLDS_M
    )
    return F.array(
        *[
            F.when(
                left[name].isNotNull() & right[name].isNotNull(),
                F.concat(F.lit(f"{name}="), level.cast("string")),
            )
            for name, level in agreement.items()
        ]
    )


def train(pairs: DataFrame) -> DataFrame:
    """Train on pairs with comparison `features` and a non-null `is_same` label."""
    return naive_bayes.train(pairs.withColumn("label", F.col("is_same")), SMOOTHING)


def score(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Add `score`, the match probability, to pairs with `features` and a unique `review_id`."""
    scored = naive_bayes.with_probabilities(pairs, "review_id", model)
    match_probability = F.zeroifnull(
        F.try_element_at(F.map_from_entries("chances"), F.lit(True))
    )
    match_score = F.when(F.col("chances").isNotNull(), match_probability).otherwise(
        NEUTRAL_PROBABILITY
    )
    return scored.withColumn("score", match_score).drop("chances")
