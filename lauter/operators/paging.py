"""Plan pagination, classify page and run outcomes, and flatten pages into records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import fits_broadcast
from lauter.functions.payloads import (
    parse_json_object,
    parse_json_records,
    parse_positive_integer,
    record_count,
    build_string_schema,
)
from lauter.operators.latest import latest_rows
from lauter.operators.skew import skew_join, with_preceding_sum
from lauter.sources.scratch import materialize

PAGE_KEY = ["run_id", "page"]
PAGES_PER_BLOCK = 1_000


def is_successful_response() -> Column:
    """Return whether a response was received with a non-error HTTP status."""
    return F.coalesce(F.col("status") < 400, F.lit(False))


def is_planned() -> Column:
    """Return whether a page is within its run's planned range."""
    return F.col("page").between(1, F.col("pages_planned"))


def with_plan(runs_df: DataFrame) -> DataFrame:
    """Add `total`, `per_page` and `pages_planned` from each run's metadata.

    `pages_planned` is null unless both sizes are positive integers, as numbers or digit strings.
    """
    metadata = parse_json_object(
        "meta_body", build_string_schema(["total", "per_page"])
    )
    return (
        runs_df.select("*", F.inline_outer(F.array(metadata)))
        .withColumns(
            {
                name: parse_positive_integer(F.col(name))
                for name in ("total", "per_page")
            }
        )
        .withColumn("pages_planned", F.expr("(total - 1) div per_page + 1"))
        .drop("meta_body")
    )


def planned_pages(plans_df: DataFrame) -> DataFrame:
    """Explode each plan into one row per page. A run without a plan gets one row with a null page.

    Plans are first split into blocks and repartitioned, so no single task enumerates a huge run.
    """
    block_starts = F.sequence(
        F.lit(1).cast("bigint"), "pages_planned", F.lit(PAGES_PER_BLOCK)
    )
    block_end = F.least(F.col("_start") + (PAGES_PER_BLOCK - 1), "pages_planned")
    return (
        plans_df.withColumn("_start", F.explode_outer(block_starts))
        .repartition("run_id", "_start")
        .withColumn("page", F.explode_outer(F.sequence("_start", block_end)))
        .drop("_start")
    )


def last_responses(
    responses_df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest response for each run and page, by highest `response_id`."""
    # Match the bigint type of planned pages, so that joining the two avoids a second shuffle.
    pages_df = responses_df.withColumn("page", F.col("page").cast("bigint"))
    return latest_rows(pages_df, PAGE_KEY, ["response_id"], columns, *aggregates)


def last_bodies(responses_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate like `last_responses`, optimised for wide columns.

    Only pages with multiple log rows are sorted. If their keys can be broadcast, the remaining
    pages also avoid a shuffle.
    """
    pages_df = responses_df.withColumn("page", F.col("page").cast("bigint"))
    counts_df = pages_df.groupBy(*PAGE_KEY).count()
    duplicate_keys_df = materialize(
        counts_df.filter(F.col("count") > 1).drop("count"), "repeated-pages"
    )
    duplicate_keys_df = duplicate_keys_df.hint(
        "broadcast" if fits_broadcast(duplicate_keys_df) else "shuffle_hash"
    )
    unique_df = pages_df.join(duplicate_keys_df, PAGE_KEY, "left_anti").select(
        *PAGE_KEY, *columns
    )
    return unique_df.union(
        last_responses(pages_df.join(duplicate_keys_df, PAGE_KEY, "left_semi"), columns)
    )


def filter_planned_pages(pages_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Keep only the pages within their run's planned range."""
    joined_df = skew_join(
        pages_df, plans_df.select("run_id", "pages_planned"), ["run_id"], "page"
    )
    return joined_df.filter(is_planned()).drop("pages_planned")


def classify_pages(responses_df: DataFrame) -> DataFrame:
    """Return `n_attempts` and the latest `response_id`, `outcome` and `n_records` per run and page.

    Bodies are validated map-side, so only the validation results are shuffled.
    """
    validated_df = responses_df.select(
        *PAGE_KEY,
        "response_id",
        is_successful_response().alias("is_answered"),
        F.when(is_successful_response(), record_count("body")).alias("n_records"),
    )
    n_attempts = F.count_distinct("response_id").alias("n_attempts")
    pages_df = last_responses(
        validated_df, ["response_id", "is_answered", "n_records"], n_attempts
    )
    outcome = (
        F.when(~F.col("is_answered"), "failed")
        .when(F.col("n_records").isNull(), "bad_body")
        .otherwise("ok")
    )
    return pages_df.withColumn("outcome", outcome).drop("is_answered")


def page_outcomes(runs_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the outcome of every planned page: ok, bad_body, failed or missing.

    A run without a plan has a single row with the outcome bad_meta.
    """
    expected_df = planned_pages(with_plan(runs_df).select("run_id", "pages_planned"))
    default_outcome = F.when(F.col("page").isNull(), "bad_meta").otherwise("missing")
    return expected_df.join(classify_pages(responses_df), PAGE_KEY, "left").select(
        *PAGE_KEY,
        F.coalesce("outcome", default_outcome).alias("outcome"),
        F.zeroifnull("n_attempts").alias("n_attempts"),
        "n_records",
    )


def run_outcomes(runs_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return one row per run with its `failure` reason, which is null if every planned page is ok.

    In order of precedence, the reasons are bad_meta, failed or bad_body for the first such page
    (reported in `failed_page`), and missing. Pages are counted rather than enumerated, so an
    inflated total in the metadata adds no cost. `checksum` changes if the run's set of latest
    responses changes.
    """
    plans_df = with_plan(runs_df)
    page_error = F.when(F.col("outcome") != "ok", F.struct("page", "outcome"))
    run_stats_df = (
        filter_planned_pages(classify_pages(responses_df), plans_df)
        .groupBy("run_id")
        .agg(
            F.count("n_records").alias("pages_good"),
            F.sum("n_records").alias("n_records"),
            F.min(page_error).alias("fault"),
            F.bit_xor(F.xxhash64("response_id")).alias("checksum"),
        )
    )
    failure = (
        F.when(F.col("pages_planned").isNull(), "bad_meta")
        .when(F.col("fault").isNotNull(), F.col("fault.outcome"))
        .when(F.zeroifnull("pages_good") < F.col("pages_planned"), "missing")
    )
    return plans_df.join(run_stats_df, "run_id", "left").select(
        "run_id",
        "source_id",
        "extracted_at",
        "started_at",
        "pages_planned",
        F.zeroifnull("pages_good").alias("pages_good"),
        F.zeroifnull("n_records").alias("n_records"),
        failure.alias("failure"),
        F.col("fault.page").alias("failed_page"),
        "checksum",
    )


def flatten(pages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each `body` into one row per record, with its index `pos` and `fields` as strings.

    A body that isn't a JSON array of objects produces no rows. Other columns are preserved.
    """
    passthrough_cols = [name for name in pages_df.columns if name != "body"]
    records = F.posexplode(
        parse_json_records("body", build_string_schema(fields))
    ).alias("pos", "record")
    return pages_df.select(*passthrough_cols, records).select(
        *passthrough_cols, F.col("pos").cast("bigint"), "record.*"
    )


def page_sizes(pages_df: DataFrame) -> DataFrame:
    """Materialize the record count of each page, which is null if the page can't be flattened."""
    sizes_df = pages_df.select(*PAGE_KEY, record_count("body").alias("n_records"))
    return materialize(sizes_df, "page-sizes")


def flatten_in_order(
    pages_df: DataFrame, sizes_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Apply `flatten` and add `seq`, which numbers each run's records from 0 in page order.

    Offsets come from a running sum of `page_sizes`, so the records themselves are never sorted.
    """
    block = F.floor(F.col("page") / PAGES_PER_BLOCK)
    offsets_df = with_preceding_sum(
        sizes_df, "seq", F.col("n_records"), ["run_id"], ["page"], block
    )
    records_df = flatten(pages_df.join(offsets_df.drop("n_records"), PAGE_KEY), fields)
    return records_df.withColumn("seq", F.col("seq") + F.col("pos"))


def fetch_summary(runs_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Summarise each run's fetch outcome: fetched, aborted at `failed_page`, or bad_meta.

    `requests_df` is the output of `fetch_pages`. `n_requests` counts all requests and `n_pauses`
    the paused ones. `pages_fetched` and `n_records` cover only successful requests.
    """
    failed_page = F.when(~is_successful_response(), F.col("page"))
    metrics = {
        "n_requests": F.count("*"),
        "pages_fetched": F.count_if(is_successful_response()),
        "n_records": F.sum(F.when(is_successful_response(), record_count("body"))),
        "n_pauses": F.count_if("paused"),
    }
    run_stats_df = requests_df.groupBy("run_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        F.min(failed_page).alias("failed_page"),
        F.min_by("status", failed_page).cast("bigint").alias("failed_status"),
    )
    outcome = (
        F.when(F.col("pages_planned").isNull(), "bad_meta")
        .when(F.col("pages_fetched") == F.col("pages_planned"), "fetched")
        .otherwise("aborted")
    )
    return (
        with_plan(runs_df)
        .join(run_stats_df, "run_id", "left")
        .select(
            "run_id",
            "source_id",
            "extracted_at",
            outcome.alias("outcome"),
            "pages_planned",
            *[F.zeroifnull(name).alias(name) for name in metrics],
            "failed_page",
            "failed_status",
        )
    )
