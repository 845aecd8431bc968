"""Readers for the input tables, each stored as a Parquet file or folder named `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lauter.schemas import TABLE_SCHEMAS
from lauter.session import get_num_cores
from lauter.sources.storage import escape_glob

BYTES_PER_CORE_AND_BATCH = 512 << 20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from `data_dir`."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the input table `name` from `path`, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(escape_glob(path))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    # Spark can only stream from a single file if the path is a glob pattern.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**get_batch_limit_options(spark))
        .parquet(pattern)
    )


def get_batch_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return file stream options that split a backlog into micro-batches sized to the cluster."""
    return {"maxBytesPerTrigger": BYTES_PER_CORE_AND_BATCH * get_num_cores(spark)}
