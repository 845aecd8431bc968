"""Queries that read and write JSON and plain Parquet."""

import logging
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lauter.functions.names import column
from lauter.functions.payloads import cast_strict, has_kind, build_string_schema
from lauter.operators.dates import distinct_dates
from lauter.operators.documents import source_fields
from lauter.plans.bronze import quarantine_files
from lauter.queries.common import create_lake_with_raw_files, create_temp_lake
from lauter.queries.sql_terms import (
    NUMBERED_LISTINGS_CTE,
    RAW_RECORDS_CTE,
    text_fields_sql,
)
from lauter.schemas import RECORD_FIELDS, RECORD_TYPES
from lauter.sources.inputs import read_input
from lauter.sources.json_files import SOURCE_FILE, scan_json
from lauter.sources.packed import unescape_path
from lauter.sources.parquet import read_parquet

log = logging.getLogger(__name__)


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all JSON files in the raw layer with schema inference and extract nested values."""
    lake = create_lake_with_raw_files(spark, data_dir)
    scan = scan_json(spark, lake.root)
    quarantine_files(lake, scan.broken)

    def get_variant(field: str) -> Column:
        return _as_variant(scan.records, field)

    tags = get_variant("tags")
    opens = F.try_variant_get(get_variant("hours"), "$.opens", "variant")
    return scan.records.select(
        unescape_path(F.col(SOURCE_FILE)).alias("path"),
        *[
            get_variant(name).cast("string").alias(name)
            for name in ("id", "name", "postal_code")
        ],
        F.array_size(tags.try_cast("array<variant>")).cast("bigint").alias("n_tags"),
        F.when(has_kind(opens, "string"), opens.cast("string")).alias("opens"),
        cast_strict(get_variant("taps"), "bigint").alias("taps"),
        cast_strict(get_variant("verified"), "boolean").alias("verified"),
    )


def _as_variant(df: DataFrame, field: str) -> Column:
    """Convert a field of any inferred type to VARIANT, or return null if no file contains it."""
    col_name = source_fields(df.schema).get(field)
    if col_name is None:
        return F.lit(None).cast("variant")
    if isinstance(df.schema[col_name].dataType, AtomicType):
        return column(col_name).cast("variant")
    return F.to_variant_object(column(col_name))


def _typed_sql(path: str, json_types: str, type_name: str) -> str:
    return f"""CASE WHEN json_type(record, '$.{path}') IN ({json_types})
                    THEN CAST(record ->> '$.{path}' AS {type_name}) END"""


JSON_TREE_RECORDS_SQL = f"""
    WITH {RAW_RECORDS_CTE}
    SELECT path, {text_fields_sql("id", "name", "postal_code")},
           len({_typed_sql("tags", "'ARRAY'", "JSON")} -> '$[*]') AS n_tags,
           {_typed_sql("hours.opens", "'VARCHAR'", "VARCHAR")} AS opens,
           {_typed_sql("taps", "'BIGINT', 'UBIGINT'", "BIGINT")} AS taps,
           {_typed_sql("verified", "'BOOLEAN'", "BOOLEAN")} AS verified
    FROM (SELECT path, unnest(records) AS record FROM files WHERE ends_with(path, '.json'))"""


def landing_scan(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 1)
) -> DataFrame:
    """Read one date partition of the raw layer using the declared record schema."""
    lake = create_lake_with_raw_files(spark, data_dir)
    scan = lake.raw.scan(day, RECORD_TYPES)
    quarantine_files(lake, scan.broken)
    return scan.records


ONE_DAY_RECORDS_SQL = f"""
    WITH {RAW_RECORDS_CTE}
    SELECT extracted_at, {text_fields_sql(*RECORD_FIELDS[:8])},
           {_typed_sql("longitude", "'DOUBLE', 'BIGINT', 'UBIGINT'", "DOUBLE")} AS longitude,
           {_typed_sql("latitude", "'DOUBLE', 'BIGINT', 'UBIGINT'", "DOUBLE")} AS latitude,
           {text_fields_sql("phone", "website_url", "note")}
    FROM raw_records WHERE extracted_at = DATE '2024-03-01'"""


def landing_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings as raw JSON partitioned by extraction date, and read them back."""
    raw = create_temp_lake(spark).raw
    listings = read_input(spark, data_dir, "listings")
    raw.landings.land_rows(listings.select("extracted_at", *RECORD_FIELDS))
    typed_cols = [
        F.col("record")[name].cast(data_type).alias(name)
        for name, data_type in RECORD_TYPES.items()
    ]
    return raw.landed(build_string_schema(RECORD_FIELDS)).select(
        "extracted_at", *typed_cols
    )


DATED_RECORDS_SQL = "SELECT * EXCLUDE (record_no, received_at) FROM listings"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings with an inferred schema. Supports predicate pushdown and column pruning."""
    return read_parquet(spark, f"{data_dir}/listings.parquet")


ALL_LISTINGS_SQL = "SELECT * FROM listings"


def parquet_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts to one dataset using each save mode in turn, and read the result.

    The first extract creates the dataset, the second overwrites it, the third is ignored, the
    fourth fails because the path exists and no mode is set, and the rest are appended.
    """
    lake = create_temp_lake(spark)
    listings = read_input(spark, data_dir, "listings")
    days = distinct_dates(listings)

    def write_extracts(extract_dates: list[date], mode: str | None) -> None:
        extracts = listings.filter(F.col("extracted_at").isin(extract_dates))
        lake.write(extracts, "parquet", "bronze", "listings", mode)

    write_extracts(days[:1], None)
    if len(days) > 1:
        write_extracts(days[1:2], "overwrite")
    write_extracts(days[2:3], "ignore")
    try:
        write_extracts(days[3:4], None)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        log.info("A write with no mode was refused, as the dataset exists")
    write_extracts(days[4:], "append")
    return lake.read("parquet", "bronze", "listings")


SURVIVING_EXTRACTS_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE}
    SELECT * EXCLUDE (day_no, stored_country) FROM numbered WHERE day_no = 1 OR day_no >= 4"""


def parquet_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings partitioned by country and state, and read them back."""
    lake = create_temp_lake(spark)
    partition_cols = ["country", "state_province"]
    listings = read_input(spark, data_dir, "listings")
    lake.write(listings, "parquet", "silver", "by_place", partition_by=partition_cols)
    stored = read_parquet(spark, lake.path("silver", "by_place"), listings.schema)
    return stored.select(
        "record_no", "extracted_at", "id", "name", "brewery_type", *partition_cols
    )


LISTINGS_BY_PLACE_SQL = """
    SELECT record_no, extracted_at, id, name, brewery_type, nullif(country, '') AS country,
           nullif(state_province, '') AS state_province
    FROM listings"""
