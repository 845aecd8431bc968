"""Common table expressions (CTEs) and SQL fragments shared across the queries."""

# Listings with `day_no` (zero-based extract date rank) and `stored_country` (null if empty).
NUMBERED_LISTINGS_CTE = """
    days AS (
        SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) - 1 AS day_no
        FROM (SELECT DISTINCT extracted_at FROM listings)),
    numbered AS (
        SELECT *, nullif(country, '') AS stored_country
        FROM listings JOIN days USING (extracted_at))"""

CURRENT_LISTINGS_CTE = """
    current_listings AS (
        SELECT * FROM listings WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY extracted_at DESC, record_no DESC) = 1)"""

DAILY_LISTINGS_CTE = """
    daily_listings AS (
        SELECT * FROM listings WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY extracted_at, id ORDER BY record_no DESC) = 1)"""

HAS_VALID_COORDINATES = """coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                         AND (latitude <> 0 OR longitude <> 0), false)"""


def parse_records_sql(json_expr: str) -> str:
    """SQL for the list of records in a JSON array of objects, null for any other text."""
    return f"""
        CASE WHEN json_valid({json_expr}) THEN
            CASE WHEN json_type({json_expr}) = 'ARRAY'
                  AND list_has_all(['OBJECT'], json_type({json_expr}, '$[*]'))
                 THEN json_extract({json_expr}, '$[*]') END END"""


def text_fields_sql(*field_names: str) -> str:
    """Build SQL that selects the given fields of the JSON column `record` as text."""
    return ", ".join(f"record ->> '{name}' AS {name}" for name in field_names)


RAW_RECORDS_CTE = f"""
    files AS (
        SELECT *, {parse_records_sql("content")} AS records,
               try_cast(regexp_extract(path,
                   '^raw/extracted_at=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/[^/]*[.]json$', 1)
                   AS DATE) AS extracted_at
        FROM raw_files),
    raw_records AS (
        SELECT path, extracted_at, unnest(records) AS record,
               generate_subscripts(records, 1) - 1 AS pos
        FROM files WHERE extracted_at IS NOT NULL)"""

RUN_PLANS_CTE = """
    announced AS (
        SELECT *, CASE WHEN json_valid(meta_body) THEN meta_body ->> 'total' END AS total_text,
               CASE WHEN json_valid(meta_body) THEN meta_body ->> 'per_page' END AS size_text
        FROM extract_runs),
    plans AS (
        SELECT *, try_cast(total_text AS BIGINT) AS total,
               (total - 1) // try_cast(size_text AS BIGINT) + 1 AS pages_planned
        FROM announced
        WHERE regexp_full_match(total_text, '0*[1-9][0-9]*')
          AND regexp_full_match(size_text, '0*[1-9][0-9]*'))"""

LAST_RESPONSES_CTE = f"""
    last_responses AS (
        SELECT *, CASE WHEN status < 400 THEN {parse_records_sql("body")} END AS records
        FROM page_responses
        QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY response_id DESC) = 1)"""

SUCCESSFUL_RUNS_CTE = f"""{RUN_PLANS_CTE}, {LAST_RESPONSES_CTE},
    good_pages AS (
        SELECT run_id, page, records FROM last_responses JOIN plans USING (run_id)
        WHERE page BETWEEN 1 AND pages_planned AND records IS NOT NULL),
    successful_runs AS (
        SELECT * FROM plans p
        WHERE pages_planned = (SELECT count(*) FROM good_pages g WHERE g.run_id = p.run_id))"""

LANDED_RECORDS_CTE = f"""{SUCCESSFUL_RUNS_CTE},
    landed_runs AS (
        SELECT * FROM successful_runs
        QUALIFY row_number() OVER (
            PARTITION BY source_id, extracted_at ORDER BY started_at DESC, run_id DESC) = 1),
    landed AS (
        SELECT source_id, extracted_at, unnest(records) AS record
        FROM landed_runs JOIN good_pages USING (run_id))"""
