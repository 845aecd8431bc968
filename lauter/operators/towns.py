"""Validate listings against others in the same town, assuming the majority are correct."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions import geo
from lauter.functions.text import folded
from lauter.operators.cleaning import with_known_country
from lauter.operators.latest import current_listings
from lauter.operators.skew import skew_join
from lauter.sources.scratch import materialize

MAX_FROM_TOWN_M = 100_000
# Minimum number of breweries in a one-degree grid cell required to establish a town's centre.
MIN_TOWN_SUPPORT = 3


def _town_key() -> Column:
    """Build the town join key from the normalised state and city, or null if the city is missing."""
    city = folded("city")
    return F.when(city.isNotNull(), F.array(folded("state_province"), city)).alias(
        "town"
    )


def suggest_aliases(listings_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Suggest a country for each `spelling` missing from the aliases, based on its towns.

    Each town is assigned the most common country among its recognised rows. `support` is the share
    of the spelling's rows that agree with the suggestion. A new country gets little or no support.
    """
    counts_df = listings_df.groupBy(
        folded("country").alias("country"), _town_key()
    ).count()
    spellings_df = with_known_country(
        materialize(counts_df.dropna(subset="country"), "towns"), aliases_df
    )
    n_rows = F.sum("count").alias("n_rows")
    sort_key = F.struct((-F.col("n_rows")).alias("rank"), "home")
    top_country = F.min(F.when(F.isnotnull("home"), sort_key))
    town_countries_df = (
        spellings_df.dropna()
        .groupBy("town", F.col("known_country").alias("home"))
        .agg(n_rows)
        .groupBy("town")
        .agg(top_country["home"].alias("home"))
    )
    return (
        skew_join(
            spellings_df.filter(F.isnull("known_country")),
            town_countries_df,
            ["town"],
            "country",
            "left",
        )
        .groupBy(F.col("country").alias("spelling"), "home")
        .agg(n_rows)
        .groupBy("spelling")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            top_country["home"].alias("suggested_country"),
            (-top_country["rank"] / F.sum("n_rows")).alias("support"),
        )
    )


def find_location_outliers(
    listings_df: DataFrame, max_distance_m: int = MAX_FROM_TOWN_M
) -> DataFrame:
    """Return the breweries whose coordinates are invalid or too far from their town's centre.

    `is_swapped` is true if swapping latitude and longitude would put the brewery within range. A
    town's centre is the location of the lowest id in its densest one-degree grid cell.
    """
    current_df = current_listings(
        listings_df, "state_province", "city", "latitude", "longitude"
    )
    points_df = materialize(
        current_df.select("id", _town_key(), "latitude", "longitude").dropna(), "points"
    )
    min_id_point = F.min(F.struct("id", geo.to_cartesian().alias("at")))
    centres_df = (
        points_df.filter(geo.has_valid_coordinates())
        .groupBy("town", F.floor("latitude"), F.floor("longitude"))
        .agg(F.count("*").alias("n"), min_id_point.alias("least"))
        .filter(F.col("n") >= MIN_TOWN_SUPPORT)
        .groupBy("town")
        .agg(F.min_by("least.at", F.struct(-F.col("n"), "least.id")).alias("centre"))
    )

    def distance_to_centre(*coordinate_cols: str) -> Column:
        distance = geo.distance_m(geo.to_cartesian(*coordinate_cols), "centre")
        return F.when(geo.has_valid_coordinates(*coordinate_cols), distance)

    def is_within_range(distance: Column) -> Column:
        return F.coalesce(distance <= max_distance_m, F.lit(False))

    return (
        skew_join(points_df, centres_df, ["town"], "id")
        .withColumn("distance_m", distance_to_centre("latitude", "longitude"))
        .filter(~is_within_range(F.col("distance_m")))
        .withColumn(
            "is_swapped", is_within_range(distance_to_centre("longitude", "latitude"))
        )
        .select("id", "latitude", "longitude", "distance_m", "is_swapped")
    )
