"""Helpers for building small metadata DataFrames and working with Spark's size estimates."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.session import get_num_cores

MIN_REPARTITION_BYTES = 2 << 20
MAX_REPARTITION_BYTES = 1 << 30


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *[
            F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in struct_type
        ]
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata, such as dates or version numbers."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    columns = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size shown by `explain("cost")`, which Spark estimates from the input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a medium-sized DataFrame with fewer files than cores, by `keys` if given."""
    num_cores = get_num_cores(df.sparkSession)
    is_medium_sized = (
        MIN_REPARTITION_BYTES < estimate_size_bytes(df) < MAX_REPARTITION_BYTES
    )
    should_repartition = is_medium_sized and len(df.inputFiles()) < num_cores
    return df.repartition(num_cores, *keys) if should_repartition else df
