"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.queries.common import (
    create_lake_with_raw_files,
    create_temp_lake,
    read_table_as,
)
from lauter.queries.sql_terms import (
    CURRENT_LISTINGS_CTE,
    RAW_RECORDS_CTE,
    RUN_PLANS_CTE,
    parse_records_sql,
    text_fields_sql,
)
from lauter.sources.inputs import stream_input
from lauter.sources.packed import unescape_path
from lauter.streaming import layers, monitoring


def stream_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw files into bronze and return the loaded rows."""
    lake = create_lake_with_raw_files(spark, data_dir)
    layers.raw_to_bronze(lake).awaitTermination()
    bronze_df = read_table_as(
        lake.bronze,
        "path string, pos bigint, extracted_at date, id string, name string, brewery_type string, "
        "country string",
    )
    return bronze_df.withColumn("path", unescape_path(F.col("path")))


FILE_RECORDS_SQL = f"""
    WITH {RAW_RECORDS_CTE}
    SELECT path, pos, extracted_at, {text_fields_sql("id", "name", "brewery_type", "country")}
    FROM raw_records"""


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated listings into silver and return the loaded rows."""
    lake = create_temp_lake(spark)
    layers.bronze_to_silver(
        lake, stream_input(spark, data_dir, "listings")
    ).awaitTermination()
    return read_table_as(
        lake.silver(),
        "record_no bigint, extracted_at date, id string, name string, brewery_type string, "
        "country string",
    )


DEDUPLICATED_LISTINGS_SQL = """
    SELECT DISTINCT record_no, extracted_at, id, name, brewery_type, nullif(country, '') AS country
    FROM listings"""


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the listings stream into counts per extract, brewery type and country."""
    lake = create_temp_lake(spark)
    layers.count_extracts(
        lake, stream_input(spark, data_dir, "listings")
    ).awaitTermination()
    return read_table_as(
        layers.extract_counts_table(lake),
        "extracted_at date, brewery_type string, country string, count_id bigint",
    )


DAILY_COUNTS_SQL = """
    SELECT extracted_at, brewery_type, nullif(country, '') AS country, count(id) AS count_id
    FROM listings GROUP BY ALL"""


def stream_current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the listings stream into current brewery counts per type and country."""
    lake = create_temp_lake(spark)
    layers.count_current(
        lake, stream_input(spark, data_dir, "listings")
    ).awaitTermination()
    return read_table_as(
        layers.current_counts_table(lake),
        "brewery_type string, country string, n_breweries bigint",
    )


CURRENT_COUNTS_SQL = f"""
    WITH {CURRENT_LISTINGS_CTE}
    SELECT brewery_type, nullif(country, '') AS country, count(*) AS n_breweries
    FROM current_listings GROUP BY ALL"""


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the run and page response streams and return each run's progress."""
    lake = create_temp_lake(spark)
    runs = stream_input(spark, data_dir, "extract_runs")
    responses = stream_input(spark, data_dir, "page_responses")
    monitoring.track_runs(lake, runs, responses).awaitTermination()
    return read_table_as(
        monitoring.run_progress_table(lake),
        "run_id bigint, pages_planned bigint, pages_received bigint, completed_at timestamp_ntz",
    )


RUN_PROGRESS_SQL = f"""
    WITH {RUN_PLANS_CTE},
    received AS (
        SELECT run_id, page, min(requested_at) AS received_at FROM page_responses
        WHERE status < 400 AND {parse_records_sql("body")} IS NOT NULL GROUP BY ALL)
    SELECT p.run_id, pages_planned, count(page) AS pages_received,
           if(count(page) = pages_planned, max(received_at), NULL) AS completed_at
    FROM plans p LEFT JOIN received r ON r.run_id = p.run_id AND page BETWEEN 1 AND pages_planned
    GROUP BY p.run_id, pages_planned"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the response stream into request metrics over a one-hour sliding window."""
    lake = create_temp_lake(spark)
    responses = stream_input(spark, data_dir, "page_responses")
    monitoring.watch_health(lake, responses).awaitTermination()
    return read_table_as(
        monitoring.fetch_health_table(lake),
        "window_start timestamp_ntz, n_requests bigint, n_failed bigint, n_cached bigint, "
        "mean_ms double",
    )


SLIDING_HEALTH_SQL = """
    WITH windowed AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, requested_at)
                  - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM (SELECT DISTINCT * EXCLUDE (body) FROM page_responses))
    SELECT window_start, count(*) AS n_requests,
           count(*) FILTER (status IS NULL OR status >= 400) AS n_failed,
           count(*) FILTER (from_cache) AS n_cached,
           avg(elapsed_ms) FILTER (NOT from_cache) AS mean_ms
    FROM windowed GROUP BY window_start"""
