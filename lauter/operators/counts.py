"""Gold-layer counts and their breakdown reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lauter.functions.names import column
from lauter.functions.text import empty_as_null, folded, truncate_text
from lauter.operators.latest import daily_listings

GOLD_KEYS = ("brewery_type", "country")
PREVIEW_LINES = 20
PREVIEW_WIDTH = 20
MAIN_TYPES = ("micro", "brewpub", "regional", "large", "planning", "closed")


def grouped_count(
    df: DataFrame, keys: Sequence[str | Column] = GOLD_KEYS, count_col: str = "id"
) -> DataFrame:
    """Count non-null `count_col` values per group as `count_id`, keeping groups with null keys."""
    return df.groupBy(*map(column, keys)).agg(
        F.count(column(count_col)).alias("count_id")
    )


def nullify_empty_country(listings: DataFrame) -> DataFrame:
    """Replace an empty country with null, matching a read from a table partitioned by country."""
    return listings.withColumn("country", empty_as_null("country"))


def daily_counts(listings: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Compute the gold counts for each extract."""
    return grouped_count(
        nullify_empty_country(listings), [*extra_keys, "extracted_at", *GOLD_KEYS]
    )


def preview(
    df: DataFrame,
    order_by: Sequence[str],
    max_rows: int = PREVIEW_LINES,
    max_width: int = PREVIEW_WIDTH,
) -> DataFrame:
    """Return the first rows in sort order, numbered by `line_no`, with long strings truncated."""
    order = [column(name).asc_nulls_first() for name in order_by]
    display_cols = [
        (
            truncate_text(column(f.name), max_width).alias(f.name)
            if f.dataType == StringType()
            else column(f.name)
        )
        for f in df.schema
    ]
    line_no = (
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("line_no")
    )
    # An unpartitioned window is safe here because it runs after the limit.
    return df.orderBy(*order).limit(max_rows).select(line_no, *display_cols)


def gold_cube(listings: DataFrame) -> DataFrame:
    """Count ids and exact distinct ids per extract: by type and country, by each, and overall."""
    by_type, by_country = (F.grouping(key) == 0 for key in GOLD_KEYS)
    level = (
        F.when(by_type & by_country, "type_country")
        .when(by_type, "type")
        .when(by_country, "country")
        .otherwise("all")
    )
    grouping_sets = [GOLD_KEYS, ["brewery_type"], ["country"], []]
    return (
        nullify_empty_country(listings)
        .select("extracted_at", *GOLD_KEYS, "id")
        .groupingSets(
            [["extracted_at", *keys] for keys in grouping_sets],
            "extracted_at",
            *GOLD_KEYS,
        )
        .agg(
            level.alias("level"),
            F.count("id").alias("count_id"),
            F.count_distinct("id").alias("distinct_ids"),
        )
        .select("extracted_at", "level", *GOLD_KEYS, "count_id", "distinct_ids")
    )


def pivot_type_counts(
    listings: DataFrame, main_types: Sequence[str] = MAIN_TYPES
) -> DataFrame:
    """Count the latest extract's breweries, with a row per country and a column per main type."""
    latest_date = listings.agg(F.max("extracted_at")).scalar()
    latest_extract = nullify_empty_country(listings).filter(
        F.col("extracted_at") == latest_date
    )
    breweries = daily_listings(latest_extract, *GOLD_KEYS)
    brewery_type = F.col("kind")
    return (
        breweries.withColumn("kind", folded("brewery_type"))
        .groupBy("country")
        .agg(
            *[
                F.count_if(brewery_type == name).alias(f"n_{name}")
                for name in main_types
            ],
            F.count_if(brewery_type.isNull()).alias("n_unknown"),
            F.count_if(~brewery_type.isin(*main_types)).alias("n_other"),
            F.count("*").alias("n_breweries"),
        )
    )


def reconcile_gold_counts(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Return groups whose published daily counts are missing or differ from a recount of bronze."""
    return find_count_mismatches(daily_counts(bronze), gold)


def find_count_mismatches(recount: DataFrame, gold: DataFrame) -> DataFrame:
    """Return groups that differ between two `grouped_count` results or are missing from either.

    Uses a union and an aggregation, which matches null keys without a join.
    """
    return (
        recount.withColumnRenamed("count_id", "bronze_count")
        .unionByName(
            gold.withColumnRenamed("count_id", "gold_count"), allowMissingColumns=True
        )
        .groupBy(*map(column, recount.drop("count_id").columns))
        .agg(*[F.sum(name).alias(name) for name in ("bronze_count", "gold_count")])
        .filter(~F.col("bronze_count").eqNullSafe(F.col("gold_count")))
        .withColumn(
            "difference", F.zeroifnull("bronze_count") - F.zeroifnull("gold_count")
        )
    )
