"""Streaming metrics over the fetch logs. Results don't depend on arrival order.

See `start_stream` for the `every` trigger interval.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lauter.frames import union_all
from lauter.functions.payloads import parse_json_records
from lauter.lake import Lake
from lauter.operators.paging import (
    PAGE_KEY,
    is_successful_response,
    is_planned,
    with_plan,
)
from lauter.operators.skew import skew_join
from lauter.plans.merging import merge, get_affected_partitions, filter_new_rows, upsert
from lauter.sources.versioned import VersionedTable
from lauter.streaming.batches import append_to_state_table, start_stream

# Runs with adjacent ids are active at the same time, so they share a partition.
RUNS_PER_STRIPE = 1_024
RUN_SHARDS = 256

REQUEST_COLUMNS = ("response_id", "requested_at", "elapsed_ms", "status", "from_cache")
WINDOW_SUMS = ("n_requests", "n_failed", "n_cached", "n_timed", "total_ms")


def run_progress_table(lake: Lake) -> VersionedTable:
    """Return the table of progress per planned run, maintained by `track_runs`."""
    return lake.table("audit", "run_progress", ["shard"])


def track_runs(
    lake: Lake, runs: DataFrame, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count each run's valid pages as they arrive, and set `completed_at` once all are received.

    Plans and pages are stored as narrow rows in `audit/arrivals`, so a page that arrives before its
    run is retained indefinitely. Each batch recomputes only the affected runs.
    """
    arrivals_table = lake.table("audit", "arrivals", ["shard"])
    plans = with_plan(runs).select("run_id", "pages_planned").dropna()
    valid_pages = responses.filter(
        is_successful_response() & parse_json_records("body").isNotNull()
    )
    events = plans.unionByName(
        valid_pages.select(*PAGE_KEY, "requested_at"), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_arrivals = append_to_state_table(arrivals_table, batch_df, label)
        shard_arrivals = arrivals_table.read_partitions(
            get_affected_partitions(arrivals_table, new_arrivals)
        )
        upsert(
            run_progress_table(lake),
            _compute_run_progress(shard_arrivals, new_arrivals),
            ["run_id"],
            label,
        )

    return start_stream(
        lake, "track_runs", events.withColumn("shard", _run_shard()), write_batch, every
    )


def _run_shard() -> Column:
    return F.pmod(F.expr(f"run_id div {RUNS_PER_STRIPE}"), F.lit(RUN_SHARDS))


def _compute_run_progress(arrivals: DataFrame, new_arrivals: DataFrame) -> DataFrame:
    plans = (
        arrivals.filter(F.col("pages_planned").isNotNull())
        .select("run_id", "pages_planned")
        .distinct()
        .join(new_arrivals.select("run_id").distinct(), "run_id")
    )
    pages = arrivals.groupBy(*PAGE_KEY).agg(F.min("requested_at").alias("received_at"))
    page_counts = (
        skew_join(pages, plans, ["run_id"], "page")
        .filter(is_planned())
        .groupBy("run_id")
        .agg(F.count("*").alias("n_pages"), F.max("received_at").alias("last_at"))
    )
    return plans.join(page_counts, "run_id", "left").select(
        "run_id",
        "pages_planned",
        F.zeroifnull("n_pages").alias("pages_received"),
        F.when(F.col("n_pages") == F.col("pages_planned"), F.col("last_at")).alias(
            "completed_at"
        ),
        _run_shard().alias("shard"),
    )


def fetch_health_table(lake: Lake) -> VersionedTable:
    """Return the table of request metrics per sliding window, maintained by `watch_health`."""
    return lake.table("audit", "fetch_health", ["day"])


def watch_health(
    lake: Lake,
    responses: DataFrame,
    window: str = "1 hour",
    slide: str = "15 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain request volume, failures, cache hits and mean response time per sliding window.

    Responses are deduplicated against `audit/requests` and then added to the stored sums of their
    windows. Windows never close, but each batch touches only the affected day partitions.
    """
    requests_table = lake.table("audit", "requests", ["day"])

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_requests = append_to_state_table(
            requests_table,
            filter_new_rows(batch_df, requests_table, "response_id"),
            label,
        )
        elapsed_ms = F.when(~F.col("from_cache"), F.col("elapsed_ms"))
        increments = new_requests.select(
            F.window("requested_at", window, slide)["start"].alias("window_start"),
            F.lit(1).alias("n_requests"),
            (~is_successful_response()).cast("int").alias("n_failed"),
            F.col("from_cache").cast("int").alias("n_cached"),
            elapsed_ms.isNotNull().cast("int").alias("n_timed"),
            F.zeroifnull(elapsed_ms).alias("total_ms"),
        )
        merge(
            fetch_health_table(lake),
            _merge_window_sums(increments),
            _merge_window_sums,
            label,
        )

    requests = responses.select(
        *REQUEST_COLUMNS, F.col("requested_at").cast("date").alias("day")
    )
    return start_stream(lake, "watch_health", requests, write_batch, every)


def _merge_window_sums(*parts: DataFrame) -> DataFrame:
    return (
        union_all(part.select("window_start", *WINDOW_SUMS) for part in parts)
        .groupBy("window_start")
        .agg(*[F.sum(name).alias(name) for name in WINDOW_SUMS])
        .withColumn("mean_ms", F.try_divide("total_ms", "n_timed"))
        .withColumn("day", F.col("window_start").cast("date"))
    )
