"""Read and write plain Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.frames import estimate_size_bytes
from lauter.functions.names import column
from lauter.session import get_num_cores, preferring
from lauter.sources.storage import Folder

# Parquet has its own checksums, so skip the .crc sidecar files on the local file system.
NO_SIDECAR_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION = 4
MIN_BYTES_PER_WRITER = 8 << 20
MAX_BYTES_PER_WRITER = 128 << 20

MAX_FOLDER_NAME_BYTES = 255
# Characters that are percent-encoded (three bytes each) in partition folder names.
ESCAPED_IN_FOLDER_NAMES = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str | None = None,
    partition_by: Sequence[str] = (),
    cluster: bool = True,
) -> None:
    """Write `df` as Parquet with a Spark save mode. By default, fail if the dataset exists.

    With `cluster`, rows are first shuffled by the partition columns to produce fewer, larger files.
    This uses a rebalance hint, so Spark can still split a skewed partition across tasks.
    """
    conf = {}
    if partition_by and cluster:
        conf = _balanced_write_conf(df)
        df = df.hint("rebalance", *map(column, partition_by))
    with preferring(df.sparkSession, conf):
        df.write.options(**NO_SIDECAR_FILE_OPTIONS).parquet(
            path, mode, list(partition_by) or None
        )


def has_valid_partition_lengths(partition_by: Sequence[str]) -> Column:
    """Return whether a row's partition folder names fit within file system length limits."""
    is_valid = F.lit(True)
    for name in partition_by:
        text = F.concat_ws("", F.lit(name), column(name).cast("string"))
        size = F.octet_length(text)
        n_escaped = F.regexp_count(text, F.lit(ESCAPED_IN_FOLDER_NAMES))
        is_valid &= (3 * size < MAX_FOLDER_NAME_BYTES) | (
            size + 2 * n_escaped < MAX_FOLDER_NAME_BYTES
        )
    return is_valid


def _balanced_write_conf(df: DataFrame) -> dict[str, str]:
    """Return AQE settings that spread even a small write across all cores.

    By default, Spark coalesces anything under 64 MB into one task, however many files it writes.
    """
    bytes_per_core = (
        SHUFFLE_EXPANSION * estimate_size_bytes(df) // get_num_cores(df.sparkSession)
    )
    bytes_per_writer = min(
        max(bytes_per_core, MIN_BYTES_PER_WRITER), MAX_BYTES_PER_WRITER
    )
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(bytes_per_writer),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet dataset, including its partition columns.

    Partition columns are strings unless `schema` specifies otherwise, so `country=007` is not
    inferred as the integer 7. Empty partition values are read back as null.
    """
    reader = spark.read.format("parquet")
    with preferring(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        return Folder(spark, path).load(reader.schema(schema) if schema else reader)
