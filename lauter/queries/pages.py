"""Queries that fetch, archive and flatten paginated API responses."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lauter.operators.paging import fetch_summary, flatten, page_outcomes, run_outcomes
from lauter.queries.common import create_temp_lake
from lauter.queries.sql_terms import LAST_RESPONSES_CTE, RUN_PLANS_CTE, text_fields_sql
from lauter.sources.archive import (
    get_successful_pages,
    read_archive,
    replay_archive,
    write_archive,
)
from lauter.sources.inputs import read_input
from lauter.sources.web import OfflineClient, fetch_pages

DISPLAY_FIELDS = ("id", "name", "brewery_type", "country")

log = logging.getLogger(__name__)


def fetch_live_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page fetcher offline against recorded responses and report each run's progress."""
    runs = read_input(spark, data_dir, "extract_runs")
    requests = fetch_pages(
        runs, OfflineClient(), read_input(spark, data_dir, "page_responses")
    )
    return fetch_summary(runs, requests)


PLANNED_PAGES_CTE = f"""{RUN_PLANS_CTE}, {LAST_RESPONSES_CTE},
    planned_pages AS (
        SELECT * FROM (SELECT run_id, unnest(range(1, pages_planned + 1)) AS page FROM plans)
        LEFT JOIN last_responses USING (run_id, page))"""

FETCH_SUMMARY_SQL = f"""
    WITH {PLANNED_PAGES_CTE},
    requests AS (
        SELECT *, min(page) FILTER (status IS NULL OR status >= 400)
                      OVER (PARTITION BY run_id) AS failed_page,
               failed_page IS NULL OR page < failed_page AS is_fetched
        FROM planned_pages)
    SELECT run_id, r.source_id, r.extracted_at,
           CASE WHEN pages_planned IS NULL THEN 'bad_meta'
                WHEN failed_page IS NOT NULL THEN 'aborted' ELSE 'fetched' END AS outcome,
           pages_planned, count(*) FILTER (is_fetched OR page = failed_page) AS n_requests,
           count(*) FILTER (is_fetched) AS pages_fetched,
           CAST(coalesce(sum(len(records)) FILTER (is_fetched), 0) AS BIGINT) AS n_records,
           count(*) FILTER (is_fetched AND NOT from_cache) AS n_pauses, failed_page,
           CAST(max(status) FILTER (page = failed_page) AS BIGINT) AS failed_status
    FROM extract_runs r LEFT JOIN plans USING (run_id) LEFT JOIN requests USING (run_id)
    GROUP BY ALL"""


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's expected pages from its metadata and report each page's outcome."""
    runs = read_input(spark, data_dir, "extract_runs")
    return page_outcomes(runs, read_input(spark, data_dir, "page_responses"))


PAGE_OUTCOMES_SQL = f"""
    WITH {PLANNED_PAGES_CTE},
    attempts AS (
        SELECT run_id, page, count(DISTINCT response_id) AS n FROM page_responses GROUP BY ALL)
    SELECT run_id, page,
           CASE WHEN page IS NULL THEN 'bad_meta'
                WHEN response_id IS NULL THEN 'missing'
                WHEN status IS NULL OR status >= 400 THEN 'failed'
                WHEN records IS NULL THEN 'bad_body' ELSE 'ok' END AS outcome,
           coalesce(n, 0) AS n_attempts, len(records) AS n_records
    FROM extract_runs LEFT JOIN planned_pages USING (run_id)
    LEFT JOIN attempts USING (run_id, page)"""


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed run with its failure reason and first failed page, if any."""
    runs = read_input(spark, data_dir, "extract_runs")
    outcomes = run_outcomes(runs, read_input(spark, data_dir, "page_responses"))
    return outcomes.dropna(subset="failure").select(
        "run_id", "source_id", "extracted_at", "failure", "failed_page"
    )


FAILED_RUNS_SQL = f"""
    SELECT run_id, source_id, extracted_at,
           first(outcome ORDER BY outcome = 'missing', page) AS failure,
           min(page) FILTER (outcome <> 'missing') AS failed_page
    FROM ({PAGE_OUTCOMES_SQL}) JOIN extract_runs USING (run_id)
    WHERE outcome <> 'ok' GROUP BY ALL"""


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful pages into one row per record, with its position within the page."""
    return flatten(
        get_successful_pages(read_input(spark, data_dir, "page_responses")),
        DISPLAY_FIELDS,
    )


PAGE_RECORDS_SQL = f"""
    WITH {LAST_RESPONSES_CTE}
    SELECT run_id, CAST(page AS BIGINT) AS page, pos, {text_fields_sql(*DISPLAY_FIELDS)}
    FROM (SELECT run_id, page, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS pos
          FROM last_responses)"""


def page_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive successful pages as JSON and read the response bodies back unchanged."""
    path = create_temp_lake(spark).path("archive", "pages")
    write_archive(read_input(spark, data_dir, "page_responses"), path)
    return read_archive(spark, path)


ARCHIVED_PAGES_SQL = f"""
    WITH {LAST_RESPONSES_CTE}
    SELECT run_id, CAST(page AS BIGINT) AS page, body FROM last_responses WHERE status < 400"""


def page_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive successful pages, then replay the archive and give each record a sequence number."""
    lake = create_temp_lake(spark)
    path = lake.path("archive", "pages")
    write_archive(read_input(spark, data_dir, "page_responses"), path)
    replay = replay_archive(spark, path, DISPLAY_FIELDS)
    quarantine_table = lake.table("quarantine", "pages")
    quarantine_table.write(replay.unreadable)
    if not quarantine_table.is_empty():
        log.warning(
            "Some archived pages can't be flattened; see %s", quarantine_table.path
        )
    return replay.records.select("run_id", "page", "pos", "seq", *DISPLAY_FIELDS)


NUMBERED_RECORDS_SQL = f"""
    SELECT run_id, page, pos, row_number() OVER (PARTITION BY run_id ORDER BY page, pos) - 1 AS seq,
           id, name, brewery_type, country
    FROM ({PAGE_RECORDS_SQL})"""
