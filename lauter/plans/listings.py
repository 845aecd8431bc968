"""Bronze data conformed to the `listings` schema used by the curation jobs and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.names import column
from lauter.lake import Lake
from lauter.operators.documents import source_fields
from lauter.operators.skew import skew_join, with_preceding_sum, with_range_chunks
from lauter.plans.versions import history
from lauter.schemas import RECORD_TYPES
from lauter.sources.scratch import materialize
from lauter.sources.versioned import LOAD_VERSION, VersionedTable

RECORD_NUMBERS_PER_LOAD = 10**13


def bronze_listings(lake: Lake) -> DataFrame:
    """Return all bronze records with typed fields, regardless of the schema rule used to load them.

    Records from raw files are numbered per load and use the load's commit time as `received_at`.
    Both values are stable across later loads, but change when bronze is compacted.
    """
    df = lake.bronze.latest(stamped=True)
    json_cols = source_fields(df.schema)
    native_cols = [name for name in df.columns if name not in json_cols.values()]
    column_by_field = dict(zip(native_cols, native_cols)) | json_cols

    def cast_field(field: str) -> Column:
        value = (
            column(column_by_field[field]) if field in column_by_field else F.lit(None)
        )
        return value.cast("string").try_cast(RECORD_TYPES[field]).alias(field)

    fields = [cast_field(field) for field in RECORD_TYPES]
    if {"record_no", "received_at"}.issubset(native_cols):
        return df.select("record_no", "extracted_at", "received_at", *fields)

    position_cols = [LOAD_VERSION, "_metadata.file_name", "_metadata.row_index"]
    indexed_df = df.select(*position_cols, "extracted_at", *fields)
    joined_df = skew_join(
        indexed_df, _files(lake.bronze, indexed_df), [LOAD_VERSION, "file_name"]
    )
    record_no = (F.col("first_no") + F.col("row_index")).alias("record_no")
    return joined_df.select(record_no, "extracted_at", "received_at", *RECORD_TYPES)


def _files(bronze: VersionedTable, indexed_df: DataFrame) -> DataFrame:
    """Return the first record number and commit time of each data file."""
    row_counts = materialize(
        indexed_df.groupBy(LOAD_VERSION, "file_name").count(), "file-sizes"
    )
    chunked = with_range_chunks(row_counts, [LOAD_VERSION, "file_name"])
    offsets = with_preceding_sum(
        chunked, "offset", F.col("count"), [LOAD_VERSION], ["file_name"], F.col("chunk")
    )
    files = offsets.join(
        history(bronze), F.col(LOAD_VERSION) == F.col("version")
    ).select(
        LOAD_VERSION,
        "file_name",
        (F.col(LOAD_VERSION) * RECORD_NUMBERS_PER_LOAD + F.col("offset")).alias(
            "first_no"
        ),
        F.col("committed_at").cast("timestamp_ntz").alias("received_at"),
    )
    return materialize(files, "files")
