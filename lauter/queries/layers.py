"""Batch jobs that load the raw, bronze, silver and gold layers."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.frames import create_empty_df, union_all
from lauter.functions.payloads import build_string_schema
from lauter.lake import Dataset, Policy
from lauter.operators.dates import distinct_dates
from lauter.plans import bronze, daily, promote, versions
from lauter.plans.bronze import SchemaRule
from lauter.plans.ingest import ingest
from lauter.queries.common import (
    GOLD_LOADS_SCHEMA,
    read_dated_gold,
    create_lake_with_raw_files,
    create_temp_lake,
    read_table_as,
)
from lauter.queries.sql_terms import (
    LANDED_RECORDS_CTE,
    NUMBERED_LISTINGS_CTE,
    RAW_RECORDS_CTE,
    text_fields_sql,
)
from lauter.schemas import RECORD_FIELDS
from lauter.sources.inputs import read_input
from lauter.sources.versioned import VersionedTable

CUSTOMERS = Dataset(
    name="customers",
    partition_by=("c_nationkey",),
    group_by=("c_mktsegment", "c_nationkey"),
    counted="c_name",
)


def _union_across_policies(
    get_table: Callable[[Policy], VersionedTable], columns: str
) -> DataFrame:
    return union_all(
        read_table_as(get_table(policy), columns).select(
            F.lit(policy.value).alias("policy"), "*"
        )
        for policy in Policy
    )


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest successful run per source and date, and return the raw records."""
    lake = create_temp_lake(spark)
    runs = read_input(spark, data_dir, "extract_runs")
    ingest(lake, runs, read_input(spark, data_dir, "page_responses"))
    record_schema = build_string_schema(
        ["id", "name", "brewery_type", "city", "country", "note"]
    )
    return lake.raw.landed(record_schema).select(
        "source_id", "extracted_at", "record.*"
    )


LANDED_EXTRACTS_SQL = f"""
    WITH {LANDED_RECORDS_CTE}
    SELECT source_id, extracted_at,
           {text_fields_sql("id", "name", "brewery_type", "city", "country", "note")}
    FROM landed"""


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return bronze, rejecting dates whose inferred schema conflicts with the first."""
    lake = create_lake_with_raw_files(spark, data_dir)
    bronze.load_bronze(lake, lake.raw.days(), SchemaRule.INFERRED)
    return read_table_as(
        lake.bronze,
        "load_version bigint, id string, name string, brewery_type string, city string, "
        "postal_code string, country string, note string",
    )


INFERRED_BRONZE_SQL = f"""
    WITH {RAW_RECORDS_CTE},
    kinds AS (
        SELECT extracted_at, field.key AS field_name,
               list_distinct(list(CASE WHEN field.type = 'UBIGINT' THEN 'BIGINT'
                                       ELSE nullif(field.type, 'NULL') END)) AS seen
        FROM raw_records, json_each(record) AS field GROUP BY ALL),
    inferred AS (
        SELECT extracted_at, field_name,
               CASE WHEN len(seen) = 1 THEN seen[1]
                    WHEN list_sort(seen) = ['BIGINT', 'DOUBLE'] THEN 'DOUBLE'
                    ELSE 'VARCHAR' END AS type_name
        FROM kinds),
    first_schema AS (
        SELECT * FROM inferred WHERE extracted_at = (SELECT min(extracted_at) FROM raw_records)),
    rejected AS (
        SELECT extracted_at FROM inferred ANTI JOIN first_schema USING (field_name, type_name))
    SELECT dense_rank() OVER (ORDER BY extracted_at) - 1 AS load_version,
           {text_fields_sql("id", "name", "brewery_type", "city", "postal_code", "country", "note")}
    FROM raw_records ANTI JOIN rejected USING (extracted_at)"""


def load_bronze_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw date into bronze with the declared schema, flagging schema violations."""
    lake = create_lake_with_raw_files(spark, data_dir)
    bronze.load_bronze(lake, lake.raw.days(), SchemaRule.DECLARED)
    bronze_df = read_table_as(
        lake.bronze,
        "extracted_at date, id string, brewery_type string, postal_code string, country string, "
        "longitude double, latitude double, bad_fields string, extra_fields string",
    )
    flagged_df = bronze_df.withColumn("bad_fields", F.col("bad_fields") != "")
    return flagged_df.withColumnRenamed("bad_fields", "bad_coordinate")


def _coordinate_sql(name: str) -> str:
    return f"""
        CASE WHEN json_type(record, '{name}') = 'DOUBLE'
               OR regexp_full_match(record ->> '{name}', '-?[0-9]+([.][0-9]+)?')
             THEN CAST(record ->> '{name}' AS DOUBLE) END AS {name}"""


DECLARED_BRONZE_SQL = f"""
    WITH {RAW_RECORDS_CTE}
    SELECT extracted_at, {text_fields_sql("id", "brewery_type", "postal_code", "country")},
           {_coordinate_sql("longitude")}, {_coordinate_sql("latitude")},
           (longitude IS NULL AND (record ->> 'longitude') IS NOT NULL)
               OR (latitude IS NULL AND (record ->> 'latitude') IS NOT NULL) AS bad_coordinate,
           coalesce(array_to_string(list_sort(list_filter(
               json_keys(record), lambda k: k NOT IN {RECORD_FIELDS})), ','), '') AS extra_fields
    FROM raw_records"""


def load_bronze_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze with schema evolution and report non-null counts per column and version."""
    lake = create_lake_with_raw_files(spark, data_dir)
    bronze.load_bronze(lake, lake.raw.days(), SchemaRule.EVOLVING)
    if lake.bronze.head is None:
        return create_empty_df(
            spark,
            "as_of bigint, column_name string, added_in bigint, n_rows bigint, n_filled bigint",
        )
    return versions.column_history(lake.bronze)


EVOLVING_COLUMNS_SQL = f"""
    WITH {RAW_RECORDS_CTE},
    loaded AS (
        SELECT record, dense_rank() OVER (ORDER BY extracted_at) - 1 AS version FROM raw_records),
    sizes AS (
        SELECT version AS as_of, CAST(sum(count(*)) OVER (ORDER BY version) AS BIGINT) AS n_rows
        FROM loaded GROUP BY version),
    cells AS (
        SELECT version, field.key AS column_name, field.type <> 'NULL' AS is_filled
        FROM loaded, json_each(record) AS field)
    SELECT as_of, column_name, min(version) AS added_in, n_rows,
           count(*) FILTER (is_filled) AS n_filled
    FROM sizes JOIN cells ON version <= as_of GROUP BY as_of, column_name, n_rows"""


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each extract to bronze, promote it under both policies, and return the silver rows."""
    lake = create_temp_lake(spark)
    daily.append_extracts(lake.bronze, read_input(spark, data_dir, "listings"))
    for policy in Policy:
        promote.load_silver(lake, policy)
    return _union_across_policies(
        lake.silver,
        "load_version bigint, record_no bigint, id string, name string, brewery_type string, "
        "country string",
    )


# Maps each policy and load version to the index of the extract date it promotes.
PROMOTIONS_CTE = """
    promotions AS (
        SELECT 'current' AS policy, day_no AS load_version, day_no FROM days
        UNION ALL SELECT 'first', day_no, 0 FROM days)"""

PROMOTED_SILVER_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE}, {PROMOTIONS_CTE}
    SELECT policy, load_version, record_no, id, name, brewery_type, stored_country AS country
    FROM promotions JOIN numbered USING (day_no)"""


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each extract to silver, aggregate under both policies, and return the gold rows."""
    lake = create_temp_lake(spark)
    daily.append_extracts(lake.silver(), read_input(spark, data_dir, "listings"))
    for policy in Policy:
        promote.load_gold(lake, policy, silver=lake.silver())
    return _union_across_policies(lake.gold, GOLD_LOADS_SCHEMA)


GOLD_LOADS_SQL = f"""
    WITH {NUMBERED_LISTINGS_CTE}, {PROMOTIONS_CTE}
    SELECT policy, load_version, brewery_type, stored_country AS country, count(id) AS count_id
    FROM promotions JOIN numbered USING (day_no) GROUP BY ALL"""


def api_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from API responses to gold for every date, under both policies."""
    lake = create_temp_lake(spark)
    runs = read_input(spark, data_dir, "extract_runs")
    responses = read_input(spark, data_dir, "page_responses")
    daily.run_daily(
        lake, runs, responses, distinct_dates(runs), list(Policy), SchemaRule.EVOLVING
    )
    return _union_across_policies(lake.gold, GOLD_LOADS_SCHEMA)


FETCHED_GOLD_SQL = f"""
    WITH {LANDED_RECORDS_CTE},
    numbered AS (
        SELECT dense_rank() OVER (ORDER BY extracted_at) - 1 AS day_no,
               {text_fields_sql("id", "brewery_type", "country")}
        FROM landed),
    days AS (SELECT DISTINCT day_no FROM numbered), {PROMOTIONS_CTE}
    SELECT policy, load_version, brewery_type, nullif(country, '') AS country, count(id) AS count_id
    FROM promotions JOIN numbered USING (day_no) GROUP BY ALL"""


def backfill_missed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest and latest extracts, backfill the rest, and return the gold rows."""
    lake = create_lake_with_raw_files(spark, data_dir)
    raw_days = lake.raw.days()
    for candidate_days in (raw_days, reversed(raw_days)):
        for day in candidate_days:
            if bronze.load_bronze(lake, [day], SchemaRule.EVOLVING).loaded:
                break
    daily.backfill(lake)
    daily.backfill(lake)
    return read_dated_gold(lake)


BACKFILLED_GOLD_SQL = f"""
    WITH {RAW_RECORDS_CTE},
    days AS (SELECT DISTINCT extracted_at FROM raw_records),
    loads AS (
        SELECT extracted_at, row_number() OVER (ORDER BY
                   extracted_at <> (SELECT min(extracted_at) FROM days),
                   extracted_at <> (SELECT max(extracted_at) FROM days),
                   extracted_at) - 1 AS load_version
        FROM days)
    SELECT load_version, extracted_at, record ->> 'brewery_type' AS brewery_type,
           nullif(record ->> 'country', '') AS country, count(record ->> 'id') AS count_id
    FROM raw_records JOIN loads USING (extracted_at) GROUP BY ALL"""


def other_dataset_to_gold(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 4)
) -> DataFrame:
    """Load the customer table through the same four layers, configured only by column names."""
    lake = create_temp_lake(spark, CUSTOMERS)
    lake.raw.landings.land_rows(read_input(spark, data_dir, "customer"), day)
    daily.backfill(lake)
    return read_table_as(
        lake.gold(), "c_mktsegment string, c_nationkey bigint, count_id bigint"
    )


CUSTOMER_COUNTS_SQL = """
    SELECT c_mktsegment, CAST(c_nationkey AS BIGINT) AS c_nationkey, count(c_name) AS count_id
    FROM customer GROUP BY ALL"""
