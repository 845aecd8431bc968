"""Audit fetch logs for extract completeness, freshness and rate-limit compliance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.payloads import parse_json_records, build_string_schema
from lauter.operators.dates import fill_dates
from lauter.operators.paging import (
    PAGE_KEY,
    is_successful_response,
    last_responses,
    run_outcomes,
    with_plan,
    filter_planned_pages,
)
from lauter.operators.skew import skew_join, with_preceding_max, with_range_chunks

MIN_PAUSE_US = 400_000
TOO_MANY_REQUESTS = 429
LATENCY_PERCENTILES = (50, 95, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def deduplicate_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Select `response_id` and `columns`, dropping duplicate log entries."""
    return responses.select("response_id", *columns).distinct()


def _to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a `timestamp_ntz` to epoch microseconds, independent of the session time zone."""
    since_epoch = F.col(timestamp_col) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def _with_previous(
    requests: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence,
) -> DataFrame:
    """Add the latest preceding `value` per key. Range chunks prevent skew from request bursts."""
    chunked = with_range_chunks(requests, [*keys, *order])
    return with_preceding_max(chunked, output_col, value, keys, order, F.col("chunk"))


def compute_run_completeness(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each planned run's valid pages, records, duplicate ids and shortfall from its total."""
    plans = with_plan(runs).filter(F.col("pages_planned").isNotNull())
    ids = F.when(
        is_successful_response(),
        parse_json_records("body", build_string_schema(["id"]))["id"],
    )
    pages = last_responses(responses.withColumn("ids", ids), ["ids"])
    run_counts = (
        filter_planned_pages(pages.filter(F.col("ids").isNotNull()), plans)
        .select("run_id", F.posexplode_outer("ids").alias("pos", "id"))
        .groupBy("run_id")
        .agg(
            F.count_if(F.zeroifnull("pos") == 0).alias("pages_good"),
            F.count("pos").alias("n_records"),
            (F.count("id") - F.count_distinct("id")).alias("n_repeats"),
        )
    )
    return (
        plans.select("run_id", "total", "pages_planned")
        .join(run_counts, "run_id", "left")
        .fillna(0)
        .withColumn(
            "shortfall", F.col("total") - F.col("n_records") + F.col("n_repeats")
        )
    )


def compute_cache_ages(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Match each cached response to its earlier origin response and compute the cache age."""
    is_relevant = F.col("from_cache") | is_successful_response()
    events = skew_join(
        deduplicate_responses(
            responses.filter(is_relevant),
            "run_id",
            "page",
            "requested_at",
            "from_cache",
        ),
        runs.select("run_id", "source_id", "extracted_at"),
        ["run_id"],
        "response_id",
    ).withColumn("at_us", _to_epoch_micros("requested_at"))
    # Sort cached responses first on timestamp ties, so that an origin is strictly earlier.
    with_origin = _with_previous(
        events,
        "origin",
        F.when(~F.col("from_cache"), F.struct("at_us", "response_id", "extracted_at")),
        keys=["source_id", "page"],
        order=["at_us", F.desc("from_cache"), "response_id"],
    )
    return with_origin.filter("from_cache").select(
        "response_id",
        "source_id",
        F.col("page").cast("bigint"),
        F.col("origin.response_id").alias("origin_id"),
        F.expr("(at_us - origin.at_us) div 1000000").alias("age_seconds"),
        (F.col("origin.extracted_at") < F.col("extracted_at")).alias("is_stale"),
    )


def summarize_request_pauses(
    responses: DataFrame, min_pause_us: int = MIN_PAUSE_US
) -> DataFrame:
    """Summarize each run's requests, pauses after uncached requests, and HTTP 429 responses."""
    requests = deduplicate_responses(
        responses, "run_id", "requested_at", "elapsed_ms", "status", "from_cache"
    ).withColumn("at_us", _to_epoch_micros("requested_at"))
    ended_us = F.col("at_us") + F.zeroifnull("elapsed_ms").cast("bigint") * 1000
    with_previous = _with_previous(
        requests,
        "previous",
        F.struct(
            "at_us",
            "response_id",
            F.when(~F.col("from_cache"), ended_us).alias("ended_us"),
        ),
        keys=["run_id"],
        order=["at_us", "response_id"],
    )
    pause_us = F.col("at_us") - F.col("previous.ended_us")
    return with_previous.groupBy("run_id").agg(
        F.count("*").alias("n_requests"),
        F.count(pause_us).alias("n_pauses"),
        F.count_if(pause_us < min_pause_us).alias("n_short"),
        F.min(pause_us).alias("min_pause_us"),
        F.count_if(F.col("status") == TOO_MANY_REQUESTS).alias("n_refused"),
    )


def summarize_retries(responses: DataFrame) -> DataFrame:
    """Summarize retry outcomes for pages whose first attempt failed, grouped by its `fault`.

    `mean_wait_ms` is the mean time from the first request to the last for pages that recovered.
    """
    fault = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(~is_successful_response(), F.format_string("status_%d", "status"))
        .when(parse_json_records("body").isNull(), "bad_body")
    )
    requested_us = _to_epoch_micros("requested_at").alias("us")
    attempt = F.struct("response_id", fault.alias("fault"), requested_us)
    is_recovered = F.col("last.fault").isNull()
    return (
        responses.select(*PAGE_KEY, attempt.alias("attempt"))
        .groupBy(*PAGE_KEY)
        .agg(F.min("attempt").alias("first"), F.max("attempt").alias("last"))
        .filter(F.col("first.fault").isNotNull())
        .groupBy("first.fault")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(F.col("last.response_id") > F.col("first.response_id")).alias(
                "n_retried"
            ),
            F.count_if(is_recovered).alias("n_recovered"),
            F.avg(F.when(is_recovered, F.expr("(last.us - first.us) / 1000"))).alias(
                "mean_wait_ms"
            ),
        )
    )


def compute_source_freshness(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Report whether an extract landed and the age of the latest one, per source and day."""
    daily_outcomes = (
        run_outcomes(runs, responses)
        .groupBy("source_id", F.col("extracted_at").alias("calendar_date"))
        .agg(
            F.count("*").alias("n_runs"),
            F.bool_or(F.col("failure").isNull()).alias("landed"),
        )
    )
    calendar = runs.agg(
        F.sequence(F.min("extracted_at"), F.max("extracted_at"))
    ).scalar()
    landed = F.col("landed")
    running_window = Window.partitionBy("source_id").orderBy("calendar_date")
    return (
        fill_dates(daily_outcomes, ["source_id"], calendar, "calendar_date")
        .select(
            "source_id",
            "calendar_date",
            F.zeroifnull("n_runs").alias("n_runs"),
            F.when(landed, "landed")
            .when(~landed, "failed")
            .otherwise("not_run")
            .alias("outcome"),
            F.max(F.when(landed, F.col("calendar_date")))
            .over(running_window)
            .alias("last_landed"),
        )
        .withColumn(
            "age_days", F.datediff("calendar_date", "last_landed").cast("bigint")
        )
    )


def compute_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Estimate the daily median and tail latency of uncached responses with mergeable sketches."""
    timed_responses = responses.filter(
        ~F.col("from_cache") & F.col("elapsed_ms").isNotNull()
    )
    percentiles = F.percentile_approx(
        F.col("elapsed_ms").cast("bigint"),
        [p / 100 for p in LATENCY_PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    return (
        deduplicate_responses(timed_responses, "requested_at", "elapsed_ms")
        .groupBy(F.col("requested_at").cast("date").alias("requested_on"))
        .agg(
            F.count("*").alias("n_requests"),
            *[
                percentiles[i].alias(f"p{p}_ms")
                for i, p in enumerate(LATENCY_PERCENTILES)
            ],
        )
    )
