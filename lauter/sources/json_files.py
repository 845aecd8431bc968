"""Files that each hold one JSON array of objects, of any size and layout."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.payloads import (
    STRING_MAP_TYPE,
    VARIANT_MAP_TYPE,
    build_declared_schema,
)
from lauter.operators import documents
from lauter.operators.documents import InspectionResult
from lauter.session import get_num_cores
from lauter.sources import large_arrays
from lauter.sources.scratch import Materializer, materialize
from lauter.sources.storage import Folder
from lauter.sources.task_files import list_files_recursive

SOURCE_FILE = "source_file"
BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 64 << 10


@dataclass(frozen=True)
class JsonScanResult:
    """The `records` of valid files, and the `path` and `reason` of malformed ones (`broken`)."""

    records: DataFrame
    broken: DataFrame


class JsonFiles:
    """Reader for a materialized file `listing` under `root`.

    Files are listed only once, so a file that arrives between two passes is excluded from both.
    Intermediate results are persisted with `materializer`.
    """

    def __init__(
        self, root: Folder, listing: DataFrame, materializer: Materializer = materialize
    ):
        self.root = root
        self.listing = listing
        self._store = materializer

    def entries(self, record_type: str) -> DataFrame:
        """Parse the files into records of `record_type`. See `documents.entries`."""
        entries_df = documents.entries(self._documents, record_type)
        return entries_df.withColumn("pos", F.col("first_pos") + F.col("pos")).drop(
            "first_pos"
        )

    @cached_property
    def _documents(self) -> DataFrame:
        """One JSON document per file, or one per split for large files."""
        size = F.col("size")
        total_cost, max_size = self.listing.agg(
            F.sum(size + FILE_OPEN_COST_BYTES), F.max(size)
        ).first()
        n_tasks = max(
            get_num_cores(self.root.spark),
            math.ceil((total_cost or 0) / BYTES_PER_TASK),
        )
        is_large = size > large_arrays.LARGE_FILE_BYTES
        splits = self.listing.filter(~is_large).selectExpr(
            "path", "0L AS start", "CAST(NULL AS BIGINT) AS end", "0L AS first_pos"
        )
        if (max_size or 0) > large_arrays.LARGE_FILE_BYTES:
            large_files = self.listing.filter(is_large)
            splits = splits.union(
                large_arrays.compute_splits(self.root, large_files, n_tasks)
            )
        content_df = large_arrays.read_splits(
            self.root, self._described(splits), n_tasks
        )
        return content_df.drop("start", "end")

    def _described(self, files: DataFrame) -> DataFrame:
        """Hook for subclasses to add columns derived from `path` to each file's records."""
        return files

    def list_fields(self, by: Sequence[str] = ()) -> InspectionResult:
        """Scan all files once to collect field names and detect malformed files."""
        return documents.list_fields(self.entries(STRING_MAP_TYPE), by, self._store)

    def inspect(self, by: Sequence[str] = (), nested: bool = False) -> InspectionResult:
        """Like `list_fields`, but also report value types. See `documents.inspect`."""
        return documents.inspect(
            self.entries(VARIANT_MAP_TYPE), by, nested, self._store
        )

    def scan(self) -> JsonScanResult:
        """Read the records using a single schema inferred from all valid files.

        Nested fields become structs and arrays. A field whose JSON type varies becomes a variant,
        so that 5 and "5" remain distinct. `source_file` is the relative path of a record's file.
        """
        inspection = self.inspect(nested=True)
        field_types = {
            row.field_name: documents.infer_lossless_type(row.kinds, row.nested_type)
            for row in inspection.fields.filter(
                F.col("field_name").isNotNull()
            ).collect()
        }
        schema = documents.record_schema(field_types, named={}, reserved=[SOURCE_FILE])
        record_type = documents.record_type(schema)
        source_file = F.col("path").alias(SOURCE_FILE)
        records = documents.project_records(
            self.entries(record_type), schema, source_file
        )
        return JsonScanResult(self._settled(records, record_type), inspection.broken)

    def scan_declared(
        self, field_types: Mapping[str, str], *extra_cols: str
    ) -> JsonScanResult:
        """Read `extra_cols` followed by the declared fields of each record."""
        record_type = build_declared_schema(field_types)
        entries_df = self._settled(self.entries(record_type), record_type)
        records = documents.project_declared_records(
            entries_df, field_types, *extra_cols
        )
        return JsonScanResult(records, documents.find_malformed_documents(entries_df))

    def _settled(self, parsed_df: DataFrame, record_type: str) -> DataFrame:
        """Materialize variants eagerly so that validity doesn't depend on the caller's settings."""
        if "variant" not in record_type:
            return parsed_df
        with documents.variant_parsing_context(parsed_df.sparkSession):
            return self._store(parsed_df, "records")


def scan_json(spark: SparkSession, path: str) -> JsonScanResult:
    """Read the file at `path`, or all `*.json` files under it. See `JsonFiles.scan`."""
    root = Folder(spark, path)
    if not root.exists():
        raise FileNotFoundError(root.path)
    files = list_files_recursive(root).filter(
        F.col("path").endswith(".json") | (F.col("path") == "")
    )
    return JsonFiles(root, materialize(files, "listing")).scan()
