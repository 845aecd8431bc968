"""Time travel queries for versioned tables: commit history, per-version statistics and diffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import create_small_df
from lauter.functions.names import column, to_comparable
from lauter.lake import day_of
from lauter.operators.documents import source_fields
from lauter.sources.load_log import Commit, combined
from lauter.sources.versioned import LOAD_VERSION, VersionedTable

HISTORY_SCHEMA = "version bigint, operation string, label string, committed_at string, is_readable boolean"


def history(table: VersionedTable) -> DataFrame:
    """Return one row per committed version, including versions that are no longer retained."""
    retained = table.log.retained()
    rows = [
        (c.version, c.operation, c.label, c.committed_at, c.version in retained)
        for c in table.log.commits()
    ]
    return create_small_df(table.spark, rows, HISTORY_SCHEMA)


def load_dates(table: VersionedTable) -> DataFrame:
    """Map each `load_version` in the table to the `extracted_at` date in its label, if any."""
    rows = [(load, day_of(table.log.record(load).name)) for load in table.contents()]
    return create_small_df(
        table.spark, rows, f"{LOAD_VERSION} bigint, extracted_at date"
    )


def totals_as_of(
    table: VersionedTable, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Compute counts or sums per group for every retained version (`as_of`) in a single scan.

    Each load is aggregated once, and its result is added to every version that includes it.
    """
    commits = table.log.commits(table.log.retained().start)
    versions_by_load: dict[tuple[int, frozenset[str]], list[int]] = {}
    for commit in commits:
        for load_partitions in table.log.contents(commit).items():
            versions_by_load.setdefault(load_partitions, []).append(commit.version)
    version_lookup = create_small_df(
        table.spark,
        [
            (load, sorted(partitions), versions)
            for (load, partitions), versions in versions_by_load.items()
        ],
        f"{LOAD_VERSION} bigint, _partitions array<string>, _versions array<bigint>",
    )
    partitions_to_scan = combined(
        {load: partitions} for load, partitions in versions_by_load
    )
    return (
        table.scan(partitions_to_scan, commits[-1].schema, stamped=True)
        .groupBy(LOAD_VERSION, table.partition_name().alias("_partition"), *keys)
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .join(version_lookup, LOAD_VERSION)
        .filter(F.array_contains("_partitions", F.col("_partition")))
        .withColumn("as_of", F.explode("_versions"))
        .groupBy("as_of", *keys)
        .agg(*[F.sum(name).alias(name) for name in aggregations])
    )


def version_summary(table: VersionedTable) -> DataFrame:
    """Return the operation, counts and date range of each readable version of a listings table."""
    per_date = totals_as_of(
        table, ["extracted_at"], n_rows=F.count("*"), n_ids=F.count("id")
    )
    totals = per_date.groupBy(F.col("as_of").alias("version")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_ids").alias("n_ids"),
        F.min("extracted_at").alias("first_date"),
        F.max("extracted_at").alias("last_date"),
    )
    readable_versions = (
        history(table).filter("is_readable").select("version", "operation")
    )
    return readable_versions.join(totals, "version", "left").fillna(0)


def storage_summary(table: VersionedTable) -> DataFrame:
    """Return `history` with readable versions' row counts and whether each load is still stored."""
    storage_flags = [
        (commit.version, table.stores_load(commit)) for commit in table.log.commits()
    ]
    row_counts = totals_as_of(table, [], n_rows=F.count("*")).withColumnRenamed(
        "as_of", "version"
    )
    return (
        history(table)
        .join(row_counts, "version", "left")
        .withColumn("n_rows", F.when(F.col("is_readable"), F.zeroifnull("n_rows")))
        .join(
            create_small_df(
                table.spark, storage_flags, "version bigint, data_kept boolean"
            ),
            "version",
        )
    )


def column_history(table: VersionedTable) -> DataFrame:
    """List each version's JSON fields, the version that added them and their non-null counts."""
    added_in: dict[str, int] = {}
    version_fields = [
        (commit.version, name, added_in.setdefault(name, commit.version))
        for commit in table.log.commits()
        for name in source_fields(commit.schema)
    ]
    fields = source_fields(table.head.schema)
    non_null_counts = {
        f"filled_{i}": F.count(column(name)) for i, name in enumerate(fields.values())
    }
    counts_by_field = F.map_from_arrays(
        F.lit(list(fields)), F.array(*non_null_counts)
    ).cast("map<string,bigint>")
    counts = totals_as_of(table, [], n_rows=F.count("*"), **non_null_counts).select(
        "as_of", "n_rows", F.explode(counts_by_field).alias("column_name", "n_filled")
    )
    fields_df = create_small_df(
        table.spark, version_fields, "as_of bigint, column_name string, added_in bigint"
    )
    return fields_df.join(counts, ["as_of", "column_name"])


def changes_between(
    table: VersionedTable, old_version: int, new_version: int
) -> DataFrame:
    """Return rows whose counts differ between two versions. `n_added` is negative for removals.

    Files shared by both versions are not read.
    """

    def scan_unshared(commit: Commit, other: Commit, sign: int) -> DataFrame:
        contents = table.log.contents(commit)
        other_contents = table.log.contents(other)
        unshared = {
            load: partitions.difference(other_contents.get(load, ()))
            for load, partitions in contents.items()
        }
        return table.scan(unshared, commit.schema).withColumn("n_added", F.lit(sign))

    before, after = table.log.readable(old_version, new_version)
    added = scan_unshared(after, before, 1)
    removed = scan_unshared(before, after, -1)
    changes = added.unionByName(removed, allowMissingColumns=True)
    group_cols = [to_comparable(field) for field in changes.drop("n_added").schema]
    net_changes = changes.groupBy(*group_cols).agg(F.sum("n_added").alias("n_added"))
    return net_changes.filter(F.col("n_added") != 0)
