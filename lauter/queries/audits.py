"""Data quality checks for raw files, extracts and the fetch runs that produced them."""

from pyspark.sql import DataFrame, SparkSession

from lauter.operators import fetch_audit, profiling, towns, trends
from lauter.queries.sql_terms import (
    CURRENT_LISTINGS_CTE,
    HAS_VALID_COORDINATES,
    RAW_RECORDS_CTE,
    SUCCESSFUL_RUNS_CTE,
    parse_records_sql,
)
from lauter.schemas import RECORD_FIELDS, RECORD_TYPES
from lauter.sources.inputs import read_input
from lauter.sources.raw import with_extraction_date, parse_extraction_date

KEY_COLUMNS = ("id", "street", "city", "country", "phone", "website_url")


def _read_fetch_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name) for name in ("extract_runs", "page_responses")
    ]


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw files and flag those that are undated, malformed, empty, late or duplicates."""
    files = read_input(spark, data_dir, "raw_files")
    return profiling.audit_files(
        files.withColumn("extracted_at", parse_extraction_date("path"))
    )


FILE_VERDICTS_SQL = f"""
    WITH {RAW_RECORDS_CTE}
    SELECT path, extracted_at,
           CASE WHEN extracted_at IS NULL THEN 'stray' WHEN records IS NULL THEN 'broken'
                WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
           strlen(content) AS n_bytes,
           CASE WHEN extracted_at IS NOT NULL THEN len(records) END AS n_records,
           CAST(modified_at AS DATE) > extracted_at AS is_late,
           CASE WHEN verdict = 'ok'
                THEN nullif(min(path) OVER (PARTITION BY extracted_at, content), path)
           END AS copy_of
    FROM files"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added fields, removed fields and type changes between consecutive raw extracts."""
    return profiling.schema_drift(
        with_extraction_date(read_input(spark, data_dir, "raw_files"))
    )


FIELD_DRIFT_SQL = f"""
    WITH {RAW_RECORDS_CTE},
    cells AS (
        SELECT extracted_at, field.key AS field_name,
               CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS kind
        FROM raw_records, json_each(record) AS field),
    grid AS (
        SELECT *, unnest((SELECT list(DISTINCT extracted_at) FROM raw_records)) AS extracted_at
        FROM (SELECT DISTINCT field_name FROM cells)),
    daily AS (
        SELECT extracted_at, field_name, count(kind) AS n_present,
               count(*) FILTER (kind = 'null') AS n_null,
               coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind <> 'null'), '')
                   AS json_types
        FROM grid LEFT JOIN cells USING (extracted_at, field_name) GROUP BY ALL)
    SELECT *, CASE WHEN lag(n_present) OVER w IS NULL THEN NULL
                   WHEN lag(n_present) OVER w = 0 AND n_present > 0 THEN 'added'
                   WHEN lag(n_present) OVER w > 0 AND n_present = 0 THEN 'removed'
                   WHEN nullif(lag(json_types) OVER w, '') <> nullif(json_types, '') THEN 'retyped'
                   ELSE 'same' END AS change
    FROM daily WINDOW w AS (PARTITION BY field_name ORDER BY extracted_at)"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every record field of every extract."""
    listings = read_input(spark, data_dir, "listings")
    return profiling.profile_columns(listings, ["extracted_at"], RECORD_FIELDS)


def _field_profile_sql(name: str) -> str:
    string_expr = name if RECORD_TYPES[name] == "string" else "CAST(NULL AS VARCHAR)"
    return f"""
        SELECT extracted_at, '{name}' AS column_name, count(*) AS n_rows,
               count(*) - count({name}) AS n_null,
               count(*) FILTER (trim({string_expr}, ' ') = '') AS n_blank,
               count(DISTINCT {name}) AS n_distinct, max(length({string_expr})) AS max_length
        FROM listings GROUP BY extracted_at"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_field_profile_sql, RECORD_FIELDS))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder values and hot keys that make up at least 0.5% of a key column."""
    frequent_df = profiling.find_frequent_values(
        read_input(spark, data_dir, "listings"), KEY_COLUMNS
    )
    return frequent_df.withColumnRenamed("n_rows", "approx_rows")


FREQUENT_VALUES_SQL = f"""
    SELECT column_name, value, count(*) AS approx_rows
    FROM listings UNPIVOT (value FOR column_name IN ({", ".join(KEY_COLUMNS)}))
    GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM listings)"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag extracts in which a country's row count is unusually low or high."""
    return trends.detect_volume_anomalies(read_input(spark, data_dir, "listings"))


VOLUME_ANOMALIES_SQL = """
    WITH grid AS (
        SELECT country, unnest((SELECT list(DISTINCT extracted_at) FROM listings)) AS extracted_at
        FROM (SELECT DISTINCT coalesce(country, '') AS country FROM listings)),
    volumes AS (
        SELECT nullif(g.country, '') AS country, g.extracted_at, count(record_no) AS n_rows
        FROM grid g LEFT JOIN listings l
            ON g.extracted_at = l.extracted_at AND g.country = coalesce(l.country, '')
        GROUP BY ALL),
    usual AS (SELECT *, median(n_rows) OVER (PARTITION BY country) AS usual_rows FROM volumes)
    SELECT *, median(abs(n_rows - usual_rows)) OVER (PARTITION BY country) AS spread,
           abs(n_rows - usual_rows) > greatest(3 * spread, usual_rows / 4) AS is_anomaly
    FROM usual"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each extract's cumulative share received by day, to show when counts are final."""
    return trends.arrival_delays(read_input(spark, data_dir, "listings"))


ARRIVAL_DELAYS_SQL = """
    WITH arrivals AS (
        SELECT extracted_at, CAST(received_at AS DATE) - extracted_at AS days_late,
               count(*) AS n_rows
        FROM listings GROUP BY ALL)
    SELECT *, sum(n_rows) OVER (PARTITION BY extracted_at ORDER BY days_late)
              / sum(n_rows) OVER (PARTITION BY extracted_at) AS share_arrived
    FROM arrivals"""


def suggest_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely country for each spelling missing from the alias table."""
    listings = read_input(spark, data_dir, "listings")
    return towns.suggest_aliases(
        listings, read_input(spark, data_dir, "country_aliases")
    )


TOWN_COLUMNS_SQL = """coalesce(lower(trim(state_province, ' ')), '') AS state,
          nullif(lower(trim(city, ' ')), '') AS town"""

SUGGESTED_ALIASES_SQL = f"""
    WITH spelt AS (
        SELECT * FROM (SELECT lower(trim(country, ' ')) AS spelling, {TOWN_COLUMNS_SQL} FROM listings)
        LEFT JOIN country_aliases USING (spelling) WHERE spelling <> ''),
    homes AS (
        SELECT state, town, first(country ORDER BY n DESC, country) AS home
        FROM (SELECT state, town, country, count(*) AS n FROM spelt GROUP BY ALL)
        WHERE country IS NOT NULL GROUP BY ALL),
    votes AS (
        SELECT spelling, home, count(*) AS n FROM spelt LEFT JOIN homes USING (state, town)
        WHERE country IS NULL GROUP BY ALL)
    SELECT spelling, CAST(sum(n) AS BIGINT) AS n_rows,
           any_value(home ORDER BY n DESC, home) AS suggested_country,
           max(n) FILTER (home IS NOT NULL) / sum(n) AS support
    FROM votes GROUP BY spelling"""


def misplaced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breweries with coordinates outside their town and flag swapped latitude/longitude."""
    return towns.find_location_outliers(read_input(spark, data_dir, "listings"))


def _distance_from_centre_sql(lat_col: str, lon_col: str) -> str:
    return f"""
        CASE WHEN abs({lat_col}) <= 90 AND abs({lon_col}) <= 180 AND ({lat_col} <> 0 OR {lon_col} <> 0) THEN
            CAST(2 * 6371000 * asin(sqrt(least(1, sin(radians({lat_col} - centre[1]) / 2) ^ 2
                + cos(radians({lat_col})) * cos(radians(centre[1]))
                  * sin(radians({lon_col} - centre[2]) / 2) ^ 2))) AS BIGINT) END"""


MISPLACED_LISTINGS_SQL = f"""
    WITH {CURRENT_LISTINGS_CTE},
    points AS (
        SELECT id, latitude, longitude, {TOWN_COLUMNS_SQL} FROM current_listings
        WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
    squares AS (
        SELECT state, town, count(*) AS n, min(id) AS id, min_by([latitude, longitude], id) AS spot
        FROM points WHERE {HAS_VALID_COORDINATES}
        GROUP BY state, town, floor(latitude), floor(longitude) HAVING n >= 3),
    centres AS (
        SELECT state, town, first(spot ORDER BY n DESC, id) AS centre FROM squares GROUP BY ALL)
    SELECT id, latitude, longitude, {_distance_from_centre_sql("latitude", "longitude")} AS distance_m,
           coalesce({_distance_from_centre_sql("longitude", "latitude")} <= 100000, false) AS is_swapped
    FROM points JOIN centres USING (state, town) WHERE coalesce(distance_m > 100000, true)"""


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's fetched record count with the total reported by its source."""
    return fetch_audit.compute_run_completeness(*_read_fetch_logs(spark, data_dir))


RUN_COMPLETENESS_SQL = f"""
    WITH {SUCCESSFUL_RUNS_CTE},
    page_counts AS (SELECT run_id, count(*) AS n_pages FROM good_pages GROUP BY run_id),
    record_counts AS (
        SELECT run_id, count(*) AS n,
               count(record ->> 'id') - count(DISTINCT record ->> 'id') AS repeats
        FROM (SELECT run_id, unnest(records) AS record FROM good_pages) GROUP BY run_id)
    SELECT run_id, total, pages_planned, coalesce(n_pages, 0) AS pages_good,
           coalesce(n, 0) AS n_records, coalesce(repeats, 0) AS n_repeats,
           total - n_records + n_repeats AS shortfall
    FROM plans LEFT JOIN page_counts USING (run_id) LEFT JOIN record_counts USING (run_id)"""


def stale_cached_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages served from cache with the age of their content."""
    return fetch_audit.compute_cache_ages(*_read_fetch_logs(spark, data_dir))


CACHE_AGES_SQL = """
    WITH responses AS (
        SELECT DISTINCT response_id, source_id, extracted_at, page, requested_at, status, from_cache
        FROM page_responses JOIN extract_runs USING (run_id))
    SELECT r.response_id, r.source_id, CAST(r.page AS BIGINT) AS page, o.response_id AS origin_id,
           (epoch_us(r.requested_at) - epoch_us(o.requested_at)) // 1000000 AS age_seconds,
           o.extracted_at < r.extracted_at AS is_stale
    FROM responses r LEFT JOIN responses o
        ON o.source_id = r.source_id AND o.page = r.page AND o.requested_at < r.requested_at
       AND NOT o.from_cache AND o.status < 400
    WHERE r.from_cache
    QUALIFY row_number() OVER (
        PARTITION BY r.response_id ORDER BY o.requested_at DESC, o.response_id DESC) = 1"""


def throttle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run paused for at least 0.40 seconds after every uncached page."""
    return fetch_audit.summarize_request_pauses(
        read_input(spark, data_dir, "page_responses")
    )


RUN_PAUSES_SQL = """
    WITH requests AS (
        SELECT run_id, status, CASE WHEN NOT from_cache THEN
                   epoch_us(lead(requested_at) OVER (
                       PARTITION BY run_id ORDER BY requested_at, response_id))
                   - epoch_us(requested_at) - 1000 * CAST(coalesce(elapsed_ms, 0) AS BIGINT)
               END AS pause_us
        FROM (SELECT DISTINCT * EXCLUDE (body) FROM page_responses))
    SELECT run_id, count(*) AS n_requests, count(pause_us) AS n_pauses,
           count(*) FILTER (pause_us < 400000) AS n_short, min(pause_us) AS min_pause_us,
           count(*) FILTER (status = 429) AS n_refused
    FROM requests GROUP BY run_id"""


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often retries succeeded for each type of request failure."""
    return fetch_audit.summarize_retries(read_input(spark, data_dir, "page_responses"))


RETRY_SUMMARY_SQL = f"""
    WITH attempts AS (
        SELECT *, CASE WHEN status IS NULL THEN 'no_answer'
                       WHEN status >= 400 THEN 'status_' || status
                       WHEN {parse_records_sql("body")} IS NULL THEN 'bad_body' END AS kind
        FROM page_responses),
    pages AS (
        SELECT first(kind ORDER BY response_id) AS fault, count(DISTINCT response_id) AS n,
               last(kind ORDER BY response_id) IS NULL AS recovered,
               epoch_us(max_by(requested_at, response_id))
               - epoch_us(min_by(requested_at, response_id)) AS wait_us
        FROM attempts GROUP BY run_id, page)
    SELECT fault, count(*) AS n_pages, count(*) FILTER (n > 1) AS n_retried,
           count(*) FILTER (recovered) AS n_recovered,
           avg(wait_us / 1000) FILTER (recovered) AS mean_wait_ms
    FROM pages WHERE fault IS NOT NULL GROUP BY fault"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source and day, whether an extract landed and the age of the latest one."""
    return fetch_audit.compute_source_freshness(*_read_fetch_logs(spark, data_dir))


SOURCE_FRESHNESS_SQL = f"""
    WITH {SUCCESSFUL_RUNS_CTE},
    calendar AS (
        SELECT generate_series(min(extracted_at), max(extracted_at), INTERVAL 1 DAY)
        FROM extract_runs),
    grid AS (
        SELECT source_id, CAST(unnest((SELECT * FROM calendar)) AS DATE) AS extracted_at
        FROM (SELECT DISTINCT source_id FROM extract_runs)),
    daily AS (
        SELECT source_id, extracted_at AS calendar_date, count(run_id) AS n_runs,
               CASE WHEN bool_or(run_id IN (SELECT run_id FROM successful_runs)) THEN 'landed'
                    WHEN count(run_id) > 0 THEN 'failed' ELSE 'not_run' END AS outcome
        FROM grid LEFT JOIN extract_runs USING (source_id, extracted_at)
        GROUP BY source_id, extracted_at)
    SELECT *, max(calendar_date) FILTER (outcome = 'landed')
                  OVER (PARTITION BY source_id ORDER BY calendar_date) AS last_landed,
           calendar_date - last_landed AS age_days
    FROM daily"""


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the source's median and tail latency per day."""
    return fetch_audit.compute_latency_percentiles(
        read_input(spark, data_dir, "page_responses")
    )
