"""Partition-level merges and overwrites. Only the affected partitions are read or written."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import create_empty_df
from lauter.operators.latest import latest_rows, deduplicate_by_key
from lauter.sources.load_log import Contents, VersionError, without
from lauter.sources.versioned import LOAD_VERSION, VersionedTable

# Up to this many partitions, each task may write a file to each. Beyond that, a shuffle is cheaper.
CLUSTERING_PARTITION_THRESHOLD = 10


def get_affected_partitions(table: VersionedTable, df: DataFrame) -> list[str]:
    """Return the partitions of `table` that the rows of `df` belong to."""
    return [row[0] for row in df.select(table.partition_name()).distinct().collect()]


def collect_contents(df: DataFrame, partition_name: Column | str) -> Contents:
    """Map each `load_version` in `df` to the partitions that contain its rows."""
    partitions_by_load = df.groupBy(LOAD_VERSION).agg(F.collect_set(partition_name))
    return {
        load: frozenset(partitions) for load, partitions in partitions_by_load.collect()
    }


def replace_days(table: VersionedTable, df: DataFrame, days: Collection[date]) -> None:
    """Overwrite the partitions for `days` with `df`. The first partition column must be the date."""
    _rewrite_partitions(table, df, [day.isoformat() for day in days], "replace", None)


def has_rewritten_rows(table: VersionedTable, labels: Collection[str]) -> bool:
    """Return whether compaction or a correction has rewritten any rows loaded for these dates.

    If so, raises `VersionError` when the table has no `extracted_at` column to identify them by.
    """
    rewritten = without(table.labelled_contents(labels), table.contents())
    if rewritten and "extracted_at" not in table.head.schema.names:
        raise VersionError(
            f"Rows of version {min(rewritten)} have been rewritten in {table.path}"
        )
    return bool(rewritten)


def delete_rewritten_rows(table: VersionedTable, labels: Collection[str]) -> None:
    """Delete rewritten rows for the dates in `labels`, since a reload would not replace them."""
    if not has_rewritten_rows(table, labels):
        return
    loads = {load.version: load.partition_names for load in table.loads()}
    rewritten = table.scan(
        without(table.contents(), loads), table.head.schema, stamped=True
    )
    should_delete = F.coalesce(
        F.col("extracted_at").cast("string").isin(list(labels)), F.lit(False)
    )
    if affected := collect_contents(
        rewritten.filter(should_delete), table.partition_name()
    ):
        table.rewrite(
            affected,
            table.scan(affected, table.head.schema).filter(~should_delete),
            "delete",
        )


def merge(
    table: VersionedTable,
    changes: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    label: str | None = None,
) -> None:
    """Overwrite the partitions affected by `changes` with `combine(existing_df, changes)`.

    Commits one version, unless there are no changes or `label` has already been merged.
    """
    if label in table.labels():
        return
    if partitions := get_affected_partitions(table, changes):
        empty_df = create_empty_df(table.spark, changes.schema)
        existing_df = table.read_partitions(partitions) if table.head else empty_df
        _rewrite_partitions(
            table, combine(existing_df, changes), partitions, "merge", label
        )


def upsert(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    label: str | None = None,
) -> None:
    """Upsert `changes`, one row per key, replacing existing rows with the same keys."""

    def apply_changes(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        df = existing_df.withColumn("_new", F.lit(0)).unionByName(
            changes.withColumn("_new", F.lit(1))
        )
        return latest_rows(df, keys, ["_new"], changes.drop(*keys).columns)

    merge(table, changes, apply_changes, label)


def filter_new_rows(df: DataFrame, table: VersionedTable, key: str) -> DataFrame:
    """Return the deduplicated rows of `df` whose `key` is not yet in the table.

    Rows with the same key must be exact duplicates. They then share a partition, so only the
    partitions of `df` are scanned, regardless of when the first copy arrived. Within those, Parquet
    min/max statistics skip files whose keys are all out of range.
    """
    deduplicated_df = deduplicate_by_key(df, key)
    if table.is_empty():
        return deduplicated_df
    scan_bounds = df.agg(F.collect_set(table.partition_name()), F.min(key), F.max(key))
    partitions, min_key, max_key = scan_bounds.first()
    existing_df = table.read_partitions(partitions).filter(
        F.col(key).between(min_key, max_key)
    )
    return deduplicated_df.join(existing_df, key, "left_anti")


def _rewrite_partitions(
    table: VersionedTable,
    df: DataFrame,
    partitions: Sequence[str],
    operation: str,
    label: str | None,
) -> None:
    should_cluster = (
        len(partitions) > CLUSTERING_PARTITION_THRESHOLD or len(table.partition_by) > 1
    )
    table.replace_partitions(df, partitions, operation, label, cluster=should_cluster)
