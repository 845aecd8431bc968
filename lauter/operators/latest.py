"""Deduplicate to one row per key.

Each task reduces its own rows before the shuffle, so a skewed key that holds a third of the table
costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LISTING_ORDER = ("extracted_at", "record_no")


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the `columns` of each key's latest row by `order`, plus any extra `aggregates`."""
    latest_row = F.max_by(F.struct(*columns), F.struct(*order)).alias("_winner")
    grouped = df.groupBy(*keys).agg(latest_row, *aggregates)
    return grouped.select(*keys, "_winner.*", *grouped.columns[len(keys) + 1 :])


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`. Rows that share a key must be exact duplicates.

    Spark applies the row number limit within each task before the shuffle. On wide rows this is
    faster than `dropDuplicates`.
    """
    numbered = df.withColumn(
        "_copy", F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered.filter(F.col("_copy") == 1).drop("_copy")


def filter_non_null_ids(listings: DataFrame) -> DataFrame:
    """Keep rows with a non-null brewery id. An empty string is a valid id."""
    return listings.filter(F.col("id").isNotNull())


def current_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the last record for each id from the latest extract that contains it."""
    return latest_rows(filter_non_null_ids(listings), ["id"], LISTING_ORDER, columns)


def daily_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the last record for each id within each extract."""
    return latest_rows(
        filter_non_null_ids(listings), ["extracted_at", "id"], ["record_no"], columns
    )
