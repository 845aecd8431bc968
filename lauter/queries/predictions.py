"""Queries that train a model on historical data, save it, and score unseen records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lauter.plans import suggestions
from lauter.queries.common import create_temp_lake
from lauter.sources.inputs import read_input


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on names in the earliest extract and predict the brewery type of all other ids."""
    return suggestions.suggest_types(
        create_temp_lake(spark), read_input(spark, data_dir, "listings")
    )


def infer_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on coordinates in the earliest extract and predict the country of all other ids."""
    listings = read_input(spark, data_dir, "listings")
    aliases = read_input(spark, data_dir, "country_aliases")
    return suggestions.suggest_countries(create_temp_lake(spark), listings, aliases)


def score_duplicate_pairs(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 3, 2)
) -> DataFrame:
    """Train on reviewed pairs queued before `learn_before` and score later or unreviewed pairs."""
    reviews = read_input(spark, data_dir, "duplicate_reviews")
    listings = read_input(spark, data_dir, "listings")
    return suggestions.score_pairs(
        create_temp_lake(spark), reviews, listings, learn_before
    )
