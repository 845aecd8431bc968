"""Incremental jobs that run in arrival order. A delivery is a batch of rows received on one day.

A delivery may include late-arriving rows of older extracts. Each creates one version, labelled with
its date, row count and checksum, so applying it is idempotent. A day's rows may also arrive in
partial or cumulative batches, in any order, with the same result as applying them all at once.
All pending deliveries are staged in a single write and then committed individually.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import create_small_df
from lauter.lake import Lake
from lauter.operators.counts import GOLD_KEYS, nullify_empty_country
from lauter.operators.latest import latest_rows, filter_non_null_ids
from lauter.plans.compaction import compact
from lauter.sources.versioned import LOAD_VERSION, VersionedTable

# Deduplicate `silver/current` once its row count reaches this multiple of its largest load.
DEDUPLICATION_ROW_RATIO = 8
MAX_LOADS_UNCOMPACTED = 100


def restate_gold(lake: Lake, listings: DataFrame) -> VersionedTable:
    """Add each delivery to the per-extract counts in `gold/restated`.

    Only the affected extracts are overwritten. New rows are first recorded in `audit/delivered`,
    and gold is derived from that table, so no row is double-counted even after an interruption.
    """
    gold = lake.table("gold", "restated", ["extracted_at"])
    ledger = _record_new_rows(lake, listings)
    applied = gold.labels()
    pending = {
        load.label: load.version for load in ledger.loads() if load.label not in applied
    }
    if not pending:
        return gold
    new_df = ledger.read_loads(pending.values())
    dates_by_load = dict(
        new_df.groupBy(LOAD_VERSION).agg(F.collect_set("extracted_at")).collect()
    )
    restatements = [(load, day) for load, days in dates_by_load.items() for day in days]

    n_ids = F.sum(F.col("n_copies") * F.col("has_id").cast("int")).alias("count_id")
    counts = new_df.groupBy(LOAD_VERSION, "extracted_at", *GOLD_KEYS).agg(n_ids)
    if gold.head:
        existing_df = gold.read_partitions({str(day) for _, day in restatements})
        counts = counts.unionByName(existing_df.withColumn(LOAD_VERSION, F.lit(-1)))
    restatements_df = create_small_df(
        lake.spark, restatements, "delivery bigint, extracted_at date"
    )
    totals = (
        counts.join(F.broadcast(restatements_df), "extracted_at")
        .filter(F.col(LOAD_VERSION) <= F.col("delivery"))
        .groupBy(F.col("delivery").alias(LOAD_VERSION), "extracted_at", *GOLD_KEYS)
        .agg(F.sum("count_id").alias("count_id"))
    )
    for load in gold.stage_each(totals, LOAD_VERSION, pending):
        outdated = gold.contents(map(str, dates_by_load.get(pending[load.label], [])))
        gold.commit_in_place_of(outdated, load, "merge")
    return gold


def upsert_current(lake: Lake, listings: DataFrame) -> VersionedTable:
    """Upsert each delivery into `silver/current`, the merge-on-read table behind `current_rows`.

    A delivery appends one row per id it contains, so its cost doesn't grow with the table.
    Superseded rows are removed periodically. Rows with a null id go to `quarantine/null_id`.
    """
    table = current_table(lake)
    if not (deliveries := _find_new_deliveries(table, listings)):
        return table
    received_df = listings.withColumn("received_on", _received_on())
    _quarantine_missing_ids(lake, received_df.filter(F.col("id").isNull()), deliveries)

    valid_df = filter_non_null_ids(received_df).withColumnRenamed(
        "extracted_at", "last_seen"
    )
    latest_df = _get_latest_per_id(
        valid_df.withColumn("first_seen", F.col("last_seen")), "received_on"
    )
    updates_df = latest_df.withColumnRenamed("received_on", LOAD_VERSION)
    for load in table.stage_each(updates_df, LOAD_VERSION, deliveries):
        table.commit(load, operation="merge")
    _compact_if_needed(table)
    return table


def current_table(lake: Lake) -> VersionedTable:
    """Return the table written by `upsert_current`, which may contain superseded rows."""
    return lake.table("silver", "current")


def current_rows(table: VersionedTable, version: int | None = None) -> DataFrame:
    """Return the latest row for each id, optionally as of `version`.

    A late-arriving row never replaces a newer one. `is_listed` flags ids in the latest extract.
    """
    snapshot = table.latest() if version is None else table.read(version)
    latest_date = snapshot.agg(F.max("last_seen")).scalar()
    return _get_latest_per_id(snapshot).withColumn(
        "is_listed", F.col("last_seen") == latest_date
    )


def delivery_day(label: Column | str) -> Column:
    """Parse the delivery date from a version label."""
    return F.to_date(F.substring_index(label, " ", 1))


def _received_on() -> Column:
    return F.col("received_at").cast("date").alias("received_on")


def _find_new_deliveries(table: VersionedTable, listings: DataFrame) -> dict[str, date]:
    """Map the label of each delivery not yet in the table to its date, in ascending order."""
    checksum = F.sum(F.xxhash64("record_no").cast("decimal(28,0)"))
    stats = listings.groupBy(_received_on()).agg(F.count("*"), checksum).collect()
    deliveries = {f"{day} {n} {total}": day for day, n, total in sorted(stats)}
    applied = table.labels()
    return {label: day for label, day in deliveries.items() if label not in applied}


def _record_new_rows(lake: Lake, listings: DataFrame) -> VersionedTable:
    """Append new deliveries to the ledger, counting only the copies of each row not yet recorded."""
    ledger = lake.table("audit", "delivered", ["received_on"])
    deliveries = _find_new_deliveries(ledger, listings)
    has_id = F.col("id").isNotNull().alias("has_id")
    keys = [_received_on(), "record_no", "extracted_at", *GOLD_KEYS, has_id]
    counts = (
        nullify_empty_country(listings)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_copies"))
    )
    if ledger.contents(partitions := list(map(str, deliveries.values()))):
        recorded = (
            ledger.read_partitions(partitions)
            .groupBy("record_no")
            .agg(F.sum("n_copies").alias("n"))
        )
        delta = F.col("n_copies") - F.zeroifnull("n")
        counts = (
            counts.join(recorded, "record_no", "left")
            .withColumn("n_copies", delta)
            .drop("n")
        )
    ledger.append_each(counts.filter(F.col("n_copies") > 0), "received_on", deliveries)
    return ledger


def _quarantine_missing_ids(
    lake: Lake, null_id_df: DataFrame, deliveries: dict[str, date]
) -> None:
    table = lake.table("quarantine", "null_id", ["received_on"])
    if table.contents(partitions := list(map(str, deliveries.values()))):
        null_id_df = null_id_df.join(
            table.read_partitions(partitions), "record_no", "left_anti"
        )
    table.append_each(null_id_df, "received_on", deliveries)


def _get_latest_per_id(df: DataFrame, *extra_keys: str) -> DataFrame:
    keys = ["id", *extra_keys]
    first_seen = F.min("first_seen").alias("first_seen")
    value_cols = df.drop(*keys, "first_seen").columns
    return latest_rows(df, keys, ["last_seen", "record_no"], value_cols, first_seen)


def _compact_if_needed(table: VersionedTable) -> None:
    load_counts = table.latest(stamped=True).groupBy(LOAD_VERSION).count()
    n_rows, max_load_rows = load_counts.agg(F.sum("count"), F.max("count")).first()
    if max_load_rows and n_rows >= DEDUPLICATION_ROW_RATIO * max_load_rows:
        deduplicated_load = table.stage(_get_latest_per_id(table.latest()))
        table.commit(deduplicated_load, overwrite=True, operation="compact")
    elif len(table.contents()) > MAX_LOADS_UNCOMPACTED:
        compact(table)
