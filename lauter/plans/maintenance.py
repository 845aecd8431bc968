"""Data corrections for stored tables. Each commits one version and leaves older versions intact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.frames import fits_broadcast, create_small_df
from lauter.functions.names import to_comparable
from lauter.functions.text import folded
from lauter.operators.cleaning import with_known_country, with_canonical_country
from lauter.operators.latest import current_listings
from lauter.operators.skew import skew_join
from lauter.plans.merging import collect_contents, get_affected_partitions
from lauter.sources.load_log import REPAIR
from lauter.sources.scratch import materialize
from lauter.sources.versioned import LOAD_VERSION, VersionedTable


def correct_countries(table: VersionedTable, aliases: DataFrame) -> None:
    """Replace known country aliases with canonical names in a table partitioned by country.

    Only partitions with a non-canonical name are read and rewritten.
    """
    countries = create_small_df(
        table.spark, [(name,) for name in table.partitions()], "country string"
    )
    resolved = with_known_country(countries.filter(F.col("country") != ""), aliases)
    partitions = get_affected_partitions(
        table, resolved.filter(F.col("known_country") != F.col("country"))
    )
    corrected_df = with_canonical_country(table.read_partitions(partitions), aliases)
    table.replace_partitions(corrected_df, partitions, "update")


def closed_ids(listings: DataFrame) -> DataFrame:
    """Return the ids of breweries marked as closed in their latest listing."""
    current = current_listings(listings, "brewery_type")
    return current.filter(folded("brewery_type") == "closed").select("id")


def delete_ids(table: VersionedTable, ids: DataFrame) -> None:
    """Delete all rows with the given ids, rewriting only the affected loads and partitions."""
    ids = materialize(ids, "deleted-ids")
    matched_df = skew_join(table.latest(stamped=True), ids, ["id"], how="left_semi")
    affected = collect_contents(matched_df, table.partition_name())
    remaining_df = skew_join(
        table.scan(affected, table.head.schema), ids, ["id"], how="left_anti"
    )
    # Rows are still clustered by partition unless the join required a shuffle.
    table.rewrite(affected, remaining_df, "delete", cluster=not fits_broadcast(ids))


def repair(table: VersionedTable) -> DataFrame:
    """Remove duplicate loads and report, per load, the load it duplicates and its remaining rows."""

    def count_rows_per_load(alias: str) -> DataFrame:
        return (
            table.latest(stamped=True)
            .groupBy(LOAD_VERSION)
            .agg(F.count("*").alias(alias))
        )

    counts_before = count_rows_per_load("n_rows")
    duplicates = list(remove_duplicate_loads(table).items())
    duplicates_df = create_small_df(
        table.spark, duplicates, "load_version long, same_as long"
    )
    return (
        counts_before.join(duplicates_df, LOAD_VERSION, "left")
        .join(count_rows_per_load("n_kept"), LOAD_VERSION, "left")
        .fillna(0, "n_kept")
    )


def remove_duplicate_loads(table: VersionedTable) -> dict[int, int]:
    """Drop each load that contains the same multiset of rows as an earlier load.

    Returns a mapping from each dropped load to the earliest identical one. Loads are first compared
    by a sum of row hashes, which needs minimal shuffling; only candidates are compared row by row.
    """
    df = table.latest(stamped=True)
    columns = [to_comparable(field) for field in table.head.schema]
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*columns, *[col.isNull() for col in columns])
    checksum_window = Window.partitionBy("n_rows", "checksum")
    candidates = dict(
        df.groupBy(LOAD_VERSION)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
        )
        .select(LOAD_VERSION, F.min(LOAD_VERSION).over(checksum_window).alias("twin"))
        .filter(F.col("twin") < F.col(LOAD_VERSION))
        .collect()
    )
    mismatched = (
        _find_mismatched_loads(df, columns, candidates) if candidates else set()
    )
    duplicates = {
        load: original
        for load, original in candidates.items()
        if load not in mismatched
    }
    if duplicates:
        table.drop_loads(duplicates, REPAIR)
    return duplicates


def _find_mismatched_loads(
    df: DataFrame, columns: list[Column], candidates: dict[int, int]
) -> set[int]:
    """Return the candidate loads whose row frequencies differ from their presumed original's."""
    signs = [(load, load, 1) for load in candidates] + [
        (original, load, -1) for load, original in candidates.items()
    ]
    weights = create_small_df(
        df.sparkSession, signs, "load_version long, _suspect long, _sign long"
    )
    count_diffs = (
        df.filter(F.col(LOAD_VERSION).isin([*candidates, *candidates.values()]))
        .join(F.broadcast(weights), LOAD_VERSION)
        .groupBy("_suspect", *columns)
        .agg(F.sum("_sign").alias("_balance"))
    )
    mismatched = (
        count_diffs.filter(F.col("_balance") != 0).select("_suspect").distinct()
    )
    return {row[0] for row in mismatched.collect()}
