"""Test every query that has a SQL equivalent against DuckDB on sample, edge-case and empty data."""

import pytest

from lauter.queries import (
    audits,
    curation,
    files,
    layers,
    operations,
    pages,
    reports,
    streams,
    tables,
)
from tests.support import assert_matches_sql, setting

SQL_BY_QUERY = {
    layers.ingest_extracts: layers.LANDED_EXTRACTS_SQL,
    layers.load_bronze: layers.INFERRED_BRONZE_SQL,
    layers.load_bronze_declared_schema: layers.DECLARED_BRONZE_SQL,
    layers.load_bronze_evolving_schema: layers.EVOLVING_COLUMNS_SQL,
    layers.load_silver: layers.PROMOTED_SILVER_SQL,
    layers.load_gold: layers.GOLD_LOADS_SQL,
    layers.api_to_gold: layers.FETCHED_GOLD_SQL,
    layers.backfill_missed_dates: layers.BACKFILLED_GOLD_SQL,
    layers.other_dataset_to_gold: layers.CUSTOMER_COUNTS_SQL,
    operations.publish_raw_layer: operations.PUBLISHED_RECORDS_SQL,
    operations.rerun_loaded_dates: operations.GOLD_AFTER_EACH_PASS_SQL,
    operations.typed_raw_to_silver: operations.STORED_TYPES_SQL,
    operations.stage_log: operations.STAGE_ENTRIES_SQL,
    pages.fetch_live_listing: pages.FETCH_SUMMARY_SQL,
    pages.paged_scan: pages.PAGE_OUTCOMES_SQL,
    pages.failed_runs: pages.FAILED_RUNS_SQL,
    pages.flatten_pages: pages.PAGE_RECORDS_SQL,
    pages.page_archive_write: pages.ARCHIVED_PAGES_SQL,
    pages.page_archive_replay: pages.NUMBERED_RECORDS_SQL,
    files.json_scan: files.JSON_TREE_RECORDS_SQL,
    files.landing_write: files.DATED_RECORDS_SQL,
    files.parquet_scan: files.ALL_LISTINGS_SQL,
    files.parquet_save_modes: files.SURVIVING_EXTRACTS_SQL,
    files.parquet_partitioned_write: files.LISTINGS_BY_PLACE_SQL,
    tables.versioned_append: tables.VERSIONED_LISTINGS_SQL,
    tables.versioned_partitioned_write: tables.VERSIONED_BY_COUNTRY_SQL,
    tables.first_version_scan: tables.FIRST_EXTRACT_SQL,
    tables.as_of_scan: tables.COUNTS_AS_OF_SQL,
    tables.versioned_overwrite: tables.COUNTS_SINCE_OVERWRITE_SQL,
    tables.silver_country_scan: tables.SELECTED_COUNTRIES_SQL,
    tables.catalog_write: tables.PUBLISHED_LISTINGS_SQL,
    tables.catalog_partitioned_write: tables.COUNTS_BY_NAME_SQL,
    tables.update_country_spellings: tables.CORRECTED_COUNTRIES_SQL,
    tables.version_changes: tables.CHANGED_ROWS_SQL,
    tables.delete_closed_listings: tables.WITHOUT_CLOSED_SQL,
    tables.expire_old_versions: tables.VERSIONS_AFTER_EXPIRY_SQL,
    curation.load_curated_silver: curation.CURATED_LISTINGS_SQL,
    curation.validate_listings: curation.INVALID_LISTINGS_SQL,
    curation.restate_gold_for_late_rows: curation.RESTATED_COUNTS_SQL,
    curation.upsert_current_listings: curation.CURRENT_BREWERIES_SQL,
    curation.listing_history: curation.LISTING_PERIODS_SQL,
    curation.extract_change_feed: curation.CHANGE_FEED_SQL,
    audits.raw_file_audit: audits.FILE_VERDICTS_SQL,
    audits.schema_drift: audits.FIELD_DRIFT_SQL,
    audits.column_profile: audits.COLUMN_PROFILE_SQL,
    audits.frequent_values: audits.FREQUENT_VALUES_SQL,
    audits.volume_anomalies: audits.VOLUME_ANOMALIES_SQL,
    audits.arrival_delays: audits.ARRIVAL_DELAYS_SQL,
    audits.suggest_country_aliases: audits.SUGGESTED_ALIASES_SQL,
    audits.misplaced_listings: audits.MISPLACED_LISTINGS_SQL,
    audits.extract_completeness: audits.RUN_COMPLETENESS_SQL,
    audits.stale_cached_pages: audits.CACHE_AGES_SQL,
    audits.throttle_audit: audits.RUN_PAUSES_SQL,
    audits.retry_outcomes: audits.RETRY_SUMMARY_SQL,
    audits.source_freshness: audits.SOURCE_FRESHNESS_SQL,
    reports.grouped_count: reports.GROUPED_COUNT_SQL,
    reports.preview_gold: reports.GROUP_PREVIEW_SQL,
    reports.gold_cube: reports.GOLD_CUBE_SQL,
    reports.type_mix_by_country: reports.TYPE_MIX_SQL,
    reports.location_rollup: reports.LOCATION_ROLLUP_SQL,
    reports.top_cities: reports.TOP_CITIES_SQL,
    reports.gold_trend: reports.COUNT_CHANGES_SQL,
    reports.forecast_gold_counts: reports.COUNT_FORECAST_SQL,
    reports.type_transitions: reports.TYPE_TRANSITIONS_SQL,
    reports.listing_retention: reports.COHORT_RETENTION_SQL,
    streams.stream_raw_to_bronze: streams.FILE_RECORDS_SQL,
    streams.stream_bronze_to_silver: streams.DEDUPLICATED_LISTINGS_SQL,
    streams.stream_gold_counts: streams.DAILY_COUNTS_SQL,
    streams.stream_current_counts: streams.CURRENT_COUNTS_SQL,
    streams.stream_run_completion: streams.RUN_PROGRESS_SQL,
    streams.stream_fetch_health: streams.SLIDING_HEALTH_SQL,
}


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"], indirect=True)
def test_landing_scan_matches_sql(spark, data_dir):
    assert_matches_sql(
        files.landing_scan(spark, data_dir), data_dir, files.ONE_DAY_RECORDS_SQL
    )


def test_landing_scan_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(FileNotFoundError):
        files.landing_scan(spark, empty_dir)


@pytest.mark.parametrize(
    "query",
    [
        layers.ingest_extracts,
        pages.page_archive_replay,
        tables.delete_closed_listings,
        curation.load_curated_silver,
        curation.validate_listings,
        audits.raw_file_audit,
        audits.stale_cached_pages,
        reports.location_rollup,
    ],
    ids=name_of,
)
def test_query_matches_sql_with_salted_joins(spark, awkward_dir, as_if_large, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query",
    [audits.throttle_audit, audits.stale_cached_pages, streams.stream_fetch_health],
    ids=name_of,
)
def test_query_is_independent_of_session_time_zone(spark, awkward_dir, query):
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])
