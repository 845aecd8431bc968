"""Cleaning transformations and data quality rules for listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import has_valid_coordinates
from lauter.functions.text import folded, is_blank, concat_matching_names, trim_to_null
from lauter.operators.skew import skew_join
from lauter.sources.scratch import materialize


def with_known_country(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `known_country`: the canonical name for `country`, or null if no alias matches."""
    keyed_df = df.withColumn("spelling", F.lower(F.trim("country")))
    country_lookup = aliases.select("spelling", F.col("country").alias("known_country"))
    return skew_join(keyed_df, country_lookup, ["spelling"], how="left").drop(
        "spelling"
    )


def with_canonical_country(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace known aliases in `country` with canonical names, leaving other values unchanged."""
    resolved_df = with_known_country(df, aliases)
    return resolved_df.withColumn(
        "country", F.coalesce("known_country", "country")
    ).drop("known_country")


def clean_listings(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trim text fields, lowercase types, canonicalize countries and null out invalid coordinates."""
    cleaned_df = listings.withColumns(
        {name: trim_to_null(name) for name in ("id", "name", "city", "country")}
        | {
            name: F.when(has_valid_coordinates(), F.col(name))
            for name in ("longitude", "latitude")
        }
        | {"brewery_type": folded("brewery_type")}
    )
    return with_canonical_country(cleaned_df, aliases)


def find_rule_violations(listings: DataFrame) -> DataFrame:
    """Return one row per invalid record, with its `record_no` and the failed rules as `reasons`."""
    duplicate_ids = (
        listings.filter(~is_blank("id"))
        .groupBy("extracted_at", "id")
        .agg(F.min("record_no").alias("first_no"), F.max("record_no").alias("last_no"))
        .filter(F.col("first_no") < F.col("last_no"))
    )
    has_coordinates = F.col("latitude").isNotNull() | F.col("longitude").isNotNull()
    rules = {
        "no_id": is_blank("id"),
        "no_type": is_blank("brewery_type"),
        "no_country": is_blank("country"),
        "bad_coordinates": has_coordinates & ~has_valid_coordinates(),
        "repeated_id": F.col("record_no") < F.col("last_no"),
    }
    join_keys = ["extracted_at", "id"]
    return (
        skew_join(
            listings,
            materialize(duplicate_ids, "repeated-ids"),
            join_keys,
            "record_no",
            "left",
        )
        .select("record_no", concat_matching_names(rules).alias("reasons"))
        .filter(F.col("reasons") != "")
        .distinct()
    )
