"""Ingestion from the web service into the raw layer."""

import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.frames import fits_broadcast, repartition_for_parallelism
from lauter.functions.payloads import record_count
from lauter.lake import Lake
from lauter.operators.latest import latest_rows
from lauter.operators.paging import (
    is_successful_response,
    is_planned,
    last_bodies,
    run_outcomes,
)
from lauter.operators.skew import skew_join
from lauter.sources.landing import EXTRACT_KEY, RUN_ORDER
from lauter.sources.versioned import LOAD_VERSION, VersionedTable
from lauter.sources.web import HttpClient, fetch_metadata, fetch_pages

log = logging.getLogger(__name__)


class RunsFailed(RuntimeError):
    """Raised when a run fails and all runs were required to succeed."""


@dataclass(frozen=True)
class FetchLog:
    """The `runs` and page `responses` of a fetch, in the format expected by `ingest`."""

    runs: DataFrame
    responses: DataFrame


def fetch_archive(lake: Lake) -> dict[str, VersionedTable]:
    """Return the run and response archive tables written by `fetch`, keyed by input table name."""
    return {
        "extract_runs": lake.table("archive", "runs", ["extracted_at"]),
        "page_responses": lake.table("archive", "responses", ["extracted_at"]),
    }


def fetch(
    lake: Lake, sources: DataFrame, day: date, client: HttpClient | None = None
) -> FetchLog:
    """Fetch the listings from `sources` (source_id, url) as the extract for `day`.

    Every response is persisted to the `archive` layer before use, so later steps never resend a
    request. The archive also serves as a cache: another fetch on the same day reuses the valid
    pages of sources whose metadata hasn't changed. Pages from other days are never reused.
    """
    client = client or HttpClient()
    run_log, response_log = fetch_archive(lake).values()
    attempts = sources.select(
        F.xxhash64(F.lit(uuid.uuid4().hex), "source_id").alias("run_id"),
        F.col("source_id").cast("bigint"),
        F.lit(day).alias("extracted_at"),
        "url",
    )
    runs = _append_and_read_back(run_log, fetch_metadata(attempts, client))
    cached = (
        _cached_pages(run_log, response_log, runs, day) if response_log.head else None
    )
    responses = fetch_pages(runs, client, cached).withColumns(
        {"response_id": F.xxhash64("run_id", "page"), "extracted_at": F.lit(day)}
    )
    return FetchLog(runs, _append_and_read_back(response_log, responses))


def _cached_pages(
    run_log: VersionedTable, response_log: VersionedTable, runs: DataFrame, day: date
) -> DataFrame:
    """Return the valid responses archived for `day`, rekeyed to the new runs that can reuse them."""
    partitions = [day.isoformat()]
    run_id_mapping = (
        run_log.read_partitions(partitions)
        .join(
            runs.withColumnRenamed("run_id", "heir"), ["source_id", "url", "meta_body"]
        )
        .select("run_id", "heir")
    )
    is_valid = is_successful_response() & record_count("body").isNotNull()
    valid_responses = response_log.read_partitions(partitions).filter(is_valid)
    reusable_responses = skew_join(valid_responses, run_id_mapping, ["run_id"], "page")
    return reusable_responses.drop("run_id").withColumnRenamed("heir", "run_id")


def ingest(
    lake: Lake,
    runs: DataFrame,
    responses: DataFrame,
    days: Collection[date] | None = None,
    require_all: bool = False,
) -> DataFrame:
    """Land the records of each source's latest successful run, for `days` or for all dates.

    A run lands atomically and replaces only its own source and date. The outcome of every run,
    including the cause of any `failure`, is appended to `audit/runs` and returned. With
    `require_all`, a failed run raises `RunsFailed` after the successful runs have landed.
    """
    if days is not None:
        runs = runs.filter(F.col("extracted_at").isin(list(days)))
        responses = _prefilter_responses(runs, responses)
    responses = repartition_for_parallelism(responses, "run_id")
    outcomes = _append_and_read_back(
        lake.table("audit", "runs"), run_outcomes(runs, responses)
    )
    successful_runs = outcomes.filter(F.col("failure").isNull())
    run_cols = [*RUN_ORDER, "checksum", "pages_planned"]
    extracts = lake.raw.landings.due(
        latest_rows(successful_runs, EXTRACT_KEY, RUN_ORDER, run_cols)
    )
    log.info("Writing JSON to %s/raw", lake.root)
    if lake.raw.landings.index.head and extracts.isEmpty():
        # Nothing new to land, but an interrupted landing may still have files to put in place.
        lake.raw.landings.finish()
    else:
        pages = skew_join(
            last_bodies(responses, ["body"]), extracts, ["run_id"], "page"
        )
        lake.raw.landings.land(pages.filter(is_planned()))
    log.info("Wrote JSON to %s/raw", lake.root)

    if failure_counts := dict(
        outcomes.dropna(subset="failure").groupBy("failure").count().collect()
    ):
        message = f"Runs that landed nothing, by cause: {failure_counts}; see {lake.path('audit', 'runs')}"
        if require_all:
            raise RunsFailed(message)
        log.warning("%s", message)
    return outcomes


def _prefilter_responses(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Filter out as many responses from other runs as possible without shuffling their bodies."""
    run_ids = runs.select("run_id")
    if fits_broadcast(run_ids):
        return responses.join(F.broadcast(run_ids), "run_id", "left_semi")
    min_id, max_id = run_ids.agg(F.min("run_id"), F.max("run_id")).first()
    return responses.filter(F.col("run_id").between(min_id, max_id))


def _append_and_read_back(table: VersionedTable, df: DataFrame) -> DataFrame:
    """Append `df` without repartitioning it, and read the appended rows back."""
    version = table.commit(table.stage(df, cluster=False))
    return table.read_loads([version]).drop(LOAD_VERSION)
