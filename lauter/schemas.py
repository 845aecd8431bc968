"""Declared schemas for brewery records and the input tables."""

# Brewery record fields and their types, in column order.
RECORD_TYPES = {
    "id": "string",
    "name": "string",
    "brewery_type": "string",
    "street": "string",
    "city": "string",
    "state_province": "string",
    "postal_code": "string",
    "country": "string",
    "longitude": "double",
    "latitude": "double",
    "phone": "string",
    "website_url": "string",
    "note": "string",
}
RECORD_FIELDS = tuple(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{name} {type_name}" for name, type_name in RECORD_TYPES.items()
)

TABLE_SCHEMAS = {
    "listings": f"record_no bigint, extracted_at date, received_at timestamp_ntz, {RECORD_SCHEMA}",
    "extract_runs": (
        "run_id bigint, source_id bigint, extracted_at date, started_at timestamp_ntz, "
        "meta_status int, meta_body string"
    ),
    "page_responses": (
        "response_id bigint, run_id bigint, page int, requested_at timestamp_ntz, "
        "elapsed_ms int, status int, from_cache boolean, body string"
    ),
    "raw_files": "path string, modified_at timestamp_ntz, content string",
    "country_aliases": "spelling string, country string",
    "duplicate_reviews": (
        "review_id bigint, left_id string, right_id string, queued_at timestamp_ntz, "
        "is_same boolean"
    ),
}
