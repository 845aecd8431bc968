"""Listing history tables: SCD Type 2 validity periods and a change feed."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.lake import Lake
from lauter.operators.changes import build_change_feed, build_validity_periods
from lauter.operators.dates import distinct_dates
from lauter.operators.latest import daily_listings
from lauter.plans.merging import replace_days
from lauter.sources.versioned import VersionedTable

TRACKED_FIELDS = ("name", "brewery_type", "street", "city", "country")
# The name of the partition `is_open=true`.
OPEN_PARTITION = "true"


def extend_history(
    lake: Lake, extracts: DataFrame, tracked_fields: Sequence[str] = TRACKED_FIELDS
) -> VersionedTable:
    """Apply one or more full extracts to `silver/history`, closing and opening its periods.

    Only open periods are read and rewritten. Extracts that have been applied are skipped, and one
    that is older than those is an error.
    """
    history = lake.table("silver", "history", ["is_open"])
    applied = sorted(
        date.fromisoformat(d) for label in history.labels() for d in label.split(",")
    )
    days = sorted(set(distinct_dates(extracts)) - set(applied))
    if not days:
        return history
    if applied and days[0] < applied[-1]:
        raise ValueError(
            f"The extract of {days[0]} is older than the history, at {applied[-1]}"
        )

    new_df = extracts.filter(F.col("extracted_at").isin(days))
    snapshots = daily_listings(new_df, *tracked_fields).withColumn(
        "valid_from", F.col("extracted_at")
    )
    if applied:
        open_periods = history.read_partitions([OPEN_PARTITION]).withColumn(
            "extracted_at", F.lit(applied[-1])
        )
        snapshots = snapshots.unionByName(open_periods.select(snapshots.columns))
    periods = build_validity_periods(snapshots, applied[-1:] + days, tracked_fields)
    history.replace_partitions(
        periods.withColumn("is_open", F.col("valid_to").isNull()),
        partitions=[OPEN_PARTITION],
        operation="merge",
        label=",".join(day.isoformat() for day in days),
        cluster=False,
    )
    return history


def write_change_feed(
    lake: Lake, listings: DataFrame, days: Collection[date] | None = None
) -> VersionedTable:
    """Write the changes of `days`, or of all extracts, to `silver/changes`, by date.

    Only those extracts and their predecessors are read, and writing a date again replaces it.
    """
    all_days = distinct_dates(listings)
    target_days = set(all_days if days is None else days)
    input_days = [
        day
        for i, day in enumerate(all_days)
        if target_days.intersection(all_days[i : i + 2])
    ]
    feed = build_change_feed(
        listings.filter(F.col("extracted_at").isin(input_days)), input_days
    )
    table = lake.table("silver", "changes", ["extracted_at"])
    replace_days(
        table, feed.filter(F.col("extracted_at").isin(sorted(target_days))), target_days
    )
    return table
