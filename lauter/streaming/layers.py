"""Streaming jobs for the bronze, silver and gold layers. Results don't depend on arrival order.

See `start_stream` for the `every` trigger interval.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lauter.lake import Lake
from lauter.operators.counts import GOLD_KEYS, nullify_empty_country, daily_counts
from lauter.operators.dates import distinct_dates
from lauter.plans.bronze import load_new_files
from lauter.plans.merging import filter_new_rows, upsert
from lauter.plans.promote import oversized_table, with_reason
from lauter.session import preferring
from lauter.sources.parquet import has_valid_partition_lengths
from lauter.sources.versioned import VersionedTable
from lauter.streaming.batches import (
    ROCKSDB_STATE_STORE_CONF,
    to_persistent_label,
    append_to_state_table,
    start_aggregate,
    start_stream,
)
from lauter.streaming.moves import compute_group_deltas


def raw_to_bronze(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Append the records of each raw file to bronze as it lands, and quarantine malformed files.

    Each batch lists only the dates with new arrivals and loads their files not yet in bronze.
    A file that Spark's file source misses is loaded with the next file of the same date or, if it
    is a hidden file, at stream startup. A schema mismatch with bronze on any date fails the stream.
    """

    def load_dates(days: list[date]) -> None:
        for error in load_new_files(lake, days).rejected.values():
            raise error

    def write_batch(arrivals: DataFrame, label: str) -> None:
        load_dates(distinct_dates(arrivals))

    if hidden_file_days := lake.raw.days_with_hidden_files():
        load_dates(hidden_file_days)
    return start_stream(
        lake, f"{lake.dataset.name}_raw_files", lake.raw.arrivals(), write_batch, every
    )


def bronze_to_silver(
    lake: Lake, listings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append listings to silver, deduplicating on record_no however late a duplicate arrives.

    The query is stateless, which avoids unbounded state growth. Promoted record numbers are tracked
    in the date-partitioned `audit/promoted` table, and a batch reads only its own dates from it.
    """
    silver = lake.silver()
    promoted = lake.table("audit", "promoted", ["extracted_at"])
    is_valid = has_valid_partition_lengths(lake.dataset.partition_by)
    oversized = oversized_table(lake)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if not batch_df.filter(~is_valid).isEmpty():
            rejected_df = filter_new_rows(
                batch_df.filter(~is_valid), oversized, "record_no"
            )
            oversized.write(with_reason(rejected_df), "append", label)
        silver.write(
            filter_new_rows(batch_df.filter(is_valid), promoted, "record_no"),
            "append",
            to_persistent_label(label),
        )
        committed_df = silver.read_labelled(to_persistent_label(label))
        append_to_state_table(
            promoted, committed_df.select("record_no", "extracted_at"), label
        )

    return start_stream(lake, "bronze_to_silver", listings, write_batch, every)


def extract_counts_table(lake: Lake) -> VersionedTable:
    """Return the gold table of counts per extract, maintained by `count_extracts`."""
    return lake.table("gold", "extract_counts", ["extracted_at"])


def count_extracts(
    lake: Lake, listings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally count rows per extract and upsert the groups that change."""

    def write_batch(updates_df: DataFrame, label: str) -> None:
        upsert(
            extract_counts_table(lake), updates_df, ["extracted_at", *GOLD_KEYS], label
        )

    return start_aggregate(
        lake, "count_extracts", daily_counts(listings), write_batch, every
    )


def current_counts_table(lake: Lake) -> VersionedTable:
    """Return the current brewery counts per type and country, maintained by `count_current`."""
    return lake.table("gold", "current_counts")


def count_current(
    lake: Lake, listings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain counts per group, counting each id once in the group of its latest row.

    The state store tracks each id's group and emits only count deltas, which each batch adds to
    the stored counts. No other output of earlier batches is read.
    """
    counts_table = current_counts_table(lake)

    def write_batch(deltas_df: DataFrame, label: str) -> None:
        combined_df = counts_table.latest(or_empty=deltas_df.schema).unionByName(
            deltas_df
        )
        totals = combined_df.groupBy(*GOLD_KEYS).agg(
            F.sum("n_breweries").alias("n_breweries")
        )
        counts_table.write(totals.filter(F.col("n_breweries") != 0), "overwrite", label)

    group_deltas = compute_group_deltas(nullify_empty_country(listings))
    with preferring(listings.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return start_aggregate(lake, "count_current", group_deltas, write_batch, every)
