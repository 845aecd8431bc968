"""Compaction of the small files produced by daily loads. Large files are left unchanged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.names import column, quoted
from lauter.operators.skew import skew_join
from lauter.plans.merging import collect_contents
from lauter.session import get_num_cores
from lauter.sources.scratch import materialize
from lauter.sources.versioned import LOAD_VERSION, VersionedTable

# Matches the amount Spark reads per task by default.
TARGET_FILE_BYTES = 128 << 20
MIN_ROWS_PER_FILE = 10_000


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Commit a version with the same rows in as few files as the target size allows.

    The file count never increases. Large partitions are written with one task per output file.
    """
    if table.is_empty():
        return
    plan = materialize(_plan_compaction(table, target_bytes), "compaction")
    to_compact = collect_contents(plan, "partition")
    df = table.scan(to_compact, table.head.schema)
    repartitioned = (
        _repartition_by_plan(table, df, plan, target_bytes) if to_compact else df
    )
    table.rewrite(to_compact, repartitioned, "compact", cluster=False)


def _partition_key(table: VersionedTable) -> Column:
    """Return the array of partition values that identifies a row's partition directory."""
    values = F.array(*[column(name).cast("string") for name in table.partition_by])
    return values.cast("array<string>").alias("_folder")


def _plan_compaction(table: VersionedTable, target_bytes: int) -> DataFrame:
    """Select loads and partitions to compact, with `_bytes` and target `_n_files` per `_folder`."""
    partition = table.partition_name().alias("partition")
    file_stats = (
        table.latest(stamped=True)
        .select(LOAD_VERSION, partition, _partition_key(table), "_metadata")
        .groupBy(
            LOAD_VERSION,
            "partition",
            "_folder",
            "_metadata.file_name",
            "_metadata.file_size",
        )
        .count()
        .groupBy(LOAD_VERSION, "partition", "_folder")
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )

    def sum_stats_by(*keys: str) -> list[Column]:
        return [
            F.sum(name).over(Window.partitionBy(*keys))
            for name in ("files", "bytes", "rows")
        ]

    n_files, n_bytes, n_rows = sum_stats_by("partition", LOAD_VERSION)
    has_small_files = (n_bytes < n_files * (target_bytes // 2)) | (
        n_rows < n_files * MIN_ROWS_PER_FILE
    )
    n_files, n_bytes, n_rows = sum_stats_by("partition", "_folder")
    target_files = F.least(
        n_files, F.ceil(n_bytes / target_bytes), F.ceil(n_rows / MIN_ROWS_PER_FILE)
    )
    return (
        file_stats.repartition("partition")
        .withColumn("has_small_files", has_small_files)
        .filter("has_small_files")
        .withColumns(
            {
                "_bytes": n_bytes,
                "_n_files": target_files,
                "shrinks": target_files < n_files,
            }
        )
        .withColumn(
            "is_due", F.bool_or("shrinks").over(Window.partitionBy("partition"))
        )
        .filter("is_due")
        .select(LOAD_VERSION, "partition", "_folder", "_bytes", "_n_files")
    )


def _assign_tasks(plan: DataFrame, target_bytes: int) -> DataFrame:
    """Assign the files of each `_folder` to consecutive tasks, starting at `_first_task`.

    Each large file gets its own task. Small files are packed together, up to `target_bytes` a task.
    """
    partitions = plan.select("_folder", "_bytes", "_n_files").distinct()
    bytes_per_core = F.sum("_bytes").over(Window.partitionBy()) / get_num_cores(
        plan.sparkSession
    )
    task_bytes = F.col("share")
    n_files = F.col("_n_files")
    allocated_bytes = F.when(n_files > 1, n_files * task_bytes).otherwise(
        F.least("_bytes", task_bytes)
    )
    preceding = Window.orderBy(F.desc("room"), "_folder").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_task = F.floor(F.zeroifnull(F.sum("room").over(preceding)) / task_bytes)
    return (
        partitions.withColumn(
            "share", F.ceil(F.least(bytes_per_core, F.lit(target_bytes / 2)))
        )
        .withColumn("room", allocated_bytes)
        .select("_folder", "_n_files", first_task.alias("_first_task"))
    )


def _repartition_by_plan(
    table: VersionedTable, df: DataFrame, plan: DataFrame, target_bytes: int
) -> DataFrame:
    """Distribute the rows of each partition directory across one task per output file.

    Task ids are explicit because hash partitioning could send several large files to the same task.
    """
    tasks = materialize(_assign_tasks(plan, target_bytes), "compaction-tasks")
    [n_tasks] = tasks.agg(F.max(F.col("_first_task") + F.col("_n_files"))).first()
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(
        "_place"
    )
    task_id = F.col("_first_task") + F.pmod("_place", "_n_files")
    return (
        skew_join(
            df.select("*", _partition_key(table), position_hash),
            tasks,
            ["_folder"],
            how="left",
        )
        .repartitionById(n_tasks, task_id.cast("int"))
        .select(*map(quoted, df.columns))
    )
