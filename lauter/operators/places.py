"""Brewery counts by location, based on each brewery's current address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.text import folded, trim_to_null
from lauter.operators.cleaning import with_canonical_country
from lauter.operators.latest import current_listings
from lauter.operators.skew import skew_join
from lauter.sources.scratch import materialize

PLACE = ("country", "state_province", "city")
LEVELS = ("all", "country", "state", "city")
TOP_CITIES = 10


def location_rollup(listings_df: DataFrame) -> DataFrame:
    """Count breweries by city, state, country and overall, with each count's share of its parent."""
    depth = len(PLACE) - F.bit_count(F.grouping_id())
    counts_df = materialize(
        current_listings(listings_df, *PLACE)
        .rollup(*PLACE)
        .agg(depth.alias("depth"), F.count("*").alias("n_breweries")),
        "places",
    )
    # Use the location path as an array join key, since array elements compare null-safely.
    path = F.array(*PLACE)
    parents_df = counts_df.filter(F.col("depth") < len(PLACE)).select(
        F.slice(path, 1, "depth").alias("parent"),
        F.col("n_breweries").alias("n_in_parent"),
    )
    locations_df = counts_df.withColumns(
        {
            "parent": F.slice(path, 1, F.greatest(F.col("depth") - 1, F.lit(0))),
            "path": path,
        }
    )
    return skew_join(locations_df, parents_df, ["parent"], "path").select(
        F.lit(list(LEVELS))[F.col("depth")].alias("level"),
        *PLACE,
        "n_breweries",
        (F.col("n_breweries") / F.col("n_in_parent")).alias("share"),
    )


def top_cities(
    listings_df: DataFrame, aliases_df: DataFrame, n: int = TOP_CITIES
) -> DataFrame:
    """Return each country's top `n` cities by brewery count, after normalising spellings.

    Spark pushes the rank limit down before the shuffle, so even the largest country sends only
    `n` cities per task to its window partition.
    """
    breweries_df = current_listings(listings_df, "country", "city").withColumns(
        {"country": trim_to_null("country"), "city": folded("city")}
    )
    rank_window = Window.partitionBy("country").orderBy(F.desc("n_breweries"), "city")
    return (
        with_canonical_country(breweries_df.dropna(), aliases_df)
        .groupBy("country", "city")
        .agg(F.count("*").alias("n_breweries"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .select("country", F.col("place").cast("bigint"), "city", "n_breweries")
    )
