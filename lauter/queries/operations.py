"""Daily pipeline operations: publishing, reruns, type inference and stage logging."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lauter.frames import create_empty_df, union_all
from lauter.functions.names import column
from lauter.functions.payloads import VARIANT_MAP_TYPE, cast_strict
from lauter.lake import BREWERIES, Lake
from lauter.operators import documents
from lauter.operators.dates import distinct_dates
from lauter.operators.paging import run_outcomes
from lauter.plans import bronze, daily, promote
from lauter.plans.bronze import SchemaRule
from lauter.plans.ingest import ingest
from lauter.plans.stage_log import read_entries
from lauter.queries.common import (
    read_dated_gold,
    create_lake_with_raw_files,
    create_temp_lake,
)
from lauter.queries.sql_terms import (
    LANDED_RECORDS_CTE,
    RAW_RECORDS_CTE,
    SUCCESSFUL_RUNS_CTE,
    text_fields_sql,
)
from lauter.schemas import RECORD_TYPES
from lauter.sources.inputs import read_input
from lauter.sources.landing import EXTRACT_KEY, RUN_ORDER
from lauter.sources.scratch import materialize
from lauter.sources.versioned import LOAD_VERSION

COLUMN_SUMMARY_SCHEMA = (
    "extracted_at date, column_name string, stored_type string, n_filled bigint, "
    "min_value double, max_value double, n_elements bigint"
)
# Maps inferred Spark types to JSON type names. Unlisted types default to "string".
JSON_TYPE_NAMES = {
    "long": "integer",
    "decimal": "integer",
    "double": "number",
    "boolean": "boolean",
    "array": "array",
    "map": "object",
}


def publish_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each extract's first successful run, overwrite with its latest, and read by path."""
    lake = create_temp_lake(spark)
    runs = read_input(spark, data_dir, "extract_runs")
    responses = read_input(spark, data_dir, "page_responses")
    successful_runs = run_outcomes(runs, responses).filter(F.col("failure").isNull())
    first_runs = successful_runs.groupBy(*EXTRACT_KEY).agg(
        F.min(F.struct(*RUN_ORDER)).run_id.alias("run_id")
    )
    ingest(
        lake,
        materialize(runs.join(first_runs, "run_id", "left_semi"), "first-runs"),
        responses,
    )
    ingest(lake, runs, responses)

    record = F.col("record")
    output_fields = ("id", "name", "country", "longitude", "latitude")
    entries = (
        lake.raw.extracts(lake.raw.days())
        .entries(VARIANT_MAP_TYPE)
        .filter(record.isNotNull())
    )
    published_df = entries.select(
        "extracted_at",
        F.array_join(F.sort_array(F.map_keys(record)), ",").alias("field_names"),
        *[
            cast_strict(record[name], RECORD_TYPES[name]).alias(name)
            for name in output_fields
        ],
    )
    with documents.variant_parsing_context(spark):
        return materialize(published_df, "published")


def _number_sql(name: str) -> str:
    return f"""CASE WHEN json_type(record, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN CAST(record ->> '{name}' AS DOUBLE) END AS {name}"""


PUBLISHED_RECORDS_SQL = f"""
    WITH {LANDED_RECORDS_CTE}
    SELECT extracted_at,
           coalesce(array_to_string(list_sort(list_distinct(json_keys(record))), ','), '')
               AS field_names,
           {text_fields_sql("id", "name", "country")},
           {_number_sql("longitude")}, {_number_sql("latitude")}
    FROM landed"""


def rerun_loaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on early, late and then all runs, returning gold as of each pass."""
    lake = create_temp_lake(spark)
    runs = read_input(spark, data_dir, "extract_runs")
    responses = read_input(spark, data_dir, "page_responses")
    results = []
    is_early = F.expr(
        "started_at < CAST(extracted_at AS TIMESTAMP_NTZ) + INTERVAL 2 HOURS"
    )
    for pass_no, selected_runs in enumerate(
        [runs.filter(is_early), runs.filter(~is_early), runs], start=1
    ):
        daily.run_daily(
            lake,
            selected_runs,
            responses,
            distinct_dates(selected_runs),
            rule=SchemaRule.EVOLVING,
        )
        gold_df = read_dated_gold(lake).drop(LOAD_VERSION)
        results.append(
            gold_df.select(F.lit(pass_no).cast("bigint").alias("pass_no"), "*")
        )
    return union_all(results)


GOLD_AFTER_EACH_PASS_SQL = f"""
    WITH {SUCCESSFUL_RUNS_CTE},
    standing AS (
        SELECT pass_no, extracted_at, run_id FROM successful_runs, range(1, 4) AS passes(pass_no)
        WHERE pass_no > 1 OR started_at < extracted_at + INTERVAL 2 HOUR
        QUALIFY row_number() OVER (PARTITION BY pass_no, source_id, extracted_at
                                   ORDER BY started_at DESC, run_id DESC) = 1)
    SELECT pass_no, extracted_at, record ->> 'brewery_type' AS brewery_type,
           nullif(record ->> 'country', '') AS country, count(record ->> 'id') AS count_id
    FROM (SELECT pass_no, extracted_at, unnest(records) AS record
          FROM standing JOIN good_pages USING (run_id))
    GROUP BY ALL"""


def typed_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each date into a separate silver table and report each field's type and statistics."""
    source_lake = create_lake_with_raw_files(spark, data_dir)
    reports = [create_empty_df(spark, COLUMN_SUMMARY_SCHEMA)]
    for day in source_lake.raw.days():
        lake = Lake(
            spark, source_lake.root, replace(BREWERIES, name=f"{BREWERIES.name}_{day}")
        )
        if bronze.load_bronze(lake, [day]).loaded:
            promote.load_silver(lake)
            silver_df, schema = lake.silver().latest(), lake.silver().head.schema
            if fields := [f for f in schema if documents.SOURCE_FIELD in f.metadata]:
                summary_df = silver_df.agg(
                    F.array(*map(_column_summary, fields)).alias("columns")
                )
                report_df = summary_df.select(
                    F.lit(day).alias("extracted_at"), F.inline("columns")
                )
                reports.append(report_df)
    return union_all(reports)


def _column_summary(field: StructField) -> Column:
    value = column(field.name)
    json_type = JSON_TYPE_NAMES.get(field.dataType.typeName(), "string")
    numeric_value = (value if json_type in ("integer", "number") else F.lit(None)).cast(
        "double"
    )
    array_length = (F.array_size(value) if json_type == "array" else F.lit(None)).cast(
        "bigint"
    )
    return F.struct(
        F.lit(field.metadata[documents.SOURCE_FIELD]).alias("column_name"),
        F.lit(json_type).alias("stored_type"),
        F.count(value).alias("n_filled"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.sum(array_length).alias("n_elements"),
    )


STORED_TYPES_SQL = f"""
    WITH {RAW_RECORDS_CTE},
    cells AS (
        SELECT extracted_at, field.key AS column_name, field.value,
               CASE field.type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                    WHEN 'DOUBLE' THEN 'number' WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN NULL
                    ELSE lower(field.type) END AS kind
        FROM raw_records, json_each(record) AS field),
    fields AS (
        SELECT extracted_at, column_name, list_sort(list_distinct(list(kind))) AS kinds,
               count(kind) FILTER (column_name <> 'country' OR value <> '""') AS n_filled,
               min(try_cast(value AS DOUBLE)) AS low, max(try_cast(value AS DOUBLE)) AS high,
               CAST(sum(json_array_length(value)) AS BIGINT) AS n_elements
        FROM cells GROUP BY ALL)
    SELECT extracted_at, column_name,
           CASE WHEN len(kinds) = 1 THEN kinds[1] WHEN kinds = ['integer', 'number'] THEN 'number'
                ELSE 'string' END AS stored_type,
           n_filled, if(stored_type IN ('integer', 'number'), low, NULL) AS min_value,
           if(stored_type IN ('integer', 'number'), high, NULL) AS max_value,
           if(stored_type = 'array', n_elements, NULL) AS n_elements
    FROM fields"""


def stage_log(
    spark: SparkSession, data_dir: str, idle_day: date = date(2024, 3, 2)
) -> DataFrame:
    """Run the stages twice for `idle_day` and every date with raw files, and return the log."""
    lake = create_lake_with_raw_files(spark, data_dir)
    days = {idle_day, *distinct_dates(lake.raw.extracts(lake.raw.days()).listing)}
    for _ in range(2):
        daily.raw_to_gold(lake, days, rule=SchemaRule.EVOLVING)
    return read_entries(lake).select(
        "attempt",
        "extracted_at",
        "stage",
        "outcome",
        "load_version",
        "rows_read",
        "rows_written",
        F.when(F.col("attempt") == 1, F.col("n_broken")).alias("n_broken"),
    )


STAGE_ENTRIES_SQL = f"""
    WITH {RAW_RECORDS_CTE},
    days AS (
        SELECT extracted_at FROM files WHERE extracted_at IS NOT NULL
        UNION SELECT DATE '2024-03-02'),
    faults AS (SELECT extracted_at, count(*) AS n FROM files WHERE records IS NULL GROUP BY ALL),
    loads AS (
        SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) - 1 AS version,
               count(*) AS n_records,
               count(DISTINCT [record ->> 'brewery_type', nullif(record ->> 'country', '')])
                   AS n_groups
        FROM raw_records GROUP BY extracted_at)
    SELECT attempt, extracted_at, stage,
           CASE WHEN version IS NULL THEN 'no_input' WHEN attempt = 1 THEN 'loaded'
                ELSE 'skipped' END AS outcome,
           if(attempt = 1, version, NULL) AS load_version,
           if(attempt = 1, n_records, NULL) AS rows_read,
           if(attempt = 1, if(stage = 'gold', n_groups, n_records), NULL) AS rows_written,
           if(attempt = 1 AND stage = 'bronze', coalesce(faults.n, 0), NULL) AS n_broken
    FROM days LEFT JOIN loads USING (extracted_at) LEFT JOIN faults USING (extracted_at),
         range(1, 3) AS attempts(attempt), unnest(['bronze', 'silver', 'gold']) AS stages(stage)"""
