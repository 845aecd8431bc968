"""Extraction date helpers. The calendar grows by one entry a day, regardless of extract size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import create_small_df


def distinct_dates(
    df: DataFrame, date_col: Column | str = "extracted_at"
) -> list[date]:
    """Collect the distinct dates in `df` in ascending order."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def date_array(df: DataFrame, date_col: str = "extracted_at") -> Column:
    """Return a scalar subquery holding the sorted array of distinct dates in `df`."""
    return (
        df.select(date_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(date_col)))
        .scalar()
    )


def fill_dates(
    sparse_df: DataFrame,
    keys: Sequence[str],
    dates: Column,
    date_col: str = "extracted_at",
) -> DataFrame:
    """Fill gaps so every key has a row for each of `dates`, with null values in the added rows.

    `sparse_df` must have at most one row per key and date, which bounds the rows collected per key.
    """
    value_fields = [f for f in sparse_df.schema if f.name not in (*keys, date_col)]
    null_cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in value_fields]
    series = sparse_df.groupBy(*keys).agg(
        F.collect_list(F.struct(date_col, *[f.name for f in value_fields])).alias(
            "_present"
        )
    )
    missing_dates = F.array_except("_dates", F.col("_present")[date_col])
    gap_rows = F.transform(
        missing_dates, lambda d: F.struct(d.alias(date_col), *null_cols)
    )
    return series.withColumn("_dates", dates).select(
        *keys, F.inline(F.concat("_present", gap_rows))
    )


def with_next_date(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter to `dates` and add `next_date`, the next date in the sequence or null for the last."""
    calendar = create_small_df(
        df.sparkSession,
        list(zip(dates, [*dates[1:], None])),
        "extracted_at date, next_date date",
    )
    return df.join(F.broadcast(calendar), "extracted_at")
