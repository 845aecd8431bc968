"""Shared query helpers for creating temporary lakes and reading results from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lauter.frames import create_empty_df
from lauter.functions.names import quoted
from lauter.lake import BREWERIES, Dataset, Lake
from lauter.operators.documents import source_fields
from lauter.plans.versions import load_dates
from lauter.sources.inputs import read_input
from lauter.sources.packed import unpack_files
from lauter.sources.scratch import new_scratch_path
from lauter.sources.versioned import LOAD_VERSION, VersionedTable

GOLD_LOADS_SCHEMA = (
    "load_version bigint, brewery_type string, country string, count_id bigint"
)


def create_temp_lake(spark: SparkSession, dataset: Dataset = BREWERIES) -> Lake:
    """Create an empty lake in the shared scratch directory, kept for the application's lifetime."""
    return Lake(spark, new_scratch_path(spark, "lake"), dataset)


def create_lake_with_raw_files(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake and populate its raw layer from the `raw_files` table."""
    lake = create_temp_lake(spark)
    unpack_files(read_input(spark, data_dir, "raw_files"), lake.root)
    return lake


def read_table_as(table: VersionedTable, schema_ddl: str) -> DataFrame:
    """Read the latest version of a table, cast to the given schema.

    Missing fields are filled with nulls. A table with no commits yields an empty DataFrame.
    """
    if table.head is None:
        return create_empty_df(table.spark, schema_ddl)
    df = table.latest(stamped=True)
    fields = source_fields(df.schema)
    field_to_col = {
        name: name for name in df.columns if name not in fields.values()
    } | fields

    def build_cast_expr(field: StructField) -> str:
        source_expr = (
            quoted(field_to_col[field.name]) if field.name in field_to_col else "NULL"
        )
        return f"CAST({source_expr} AS {field.dataType.simpleString()}) AS {field.name}"

    return df.selectExpr(*map(build_cast_expr, StructType.fromDDL(schema_ddl)))


def read_dated_gold(lake: Lake) -> DataFrame:
    """Read the latest gold counts with the extraction date of each load."""
    return load_dates(lake.gold()).join(
        read_table_as(lake.gold(), GOLD_LOADS_SCHEMA), LOAD_VERSION
    )
