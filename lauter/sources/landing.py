"""Land extracts in the raw layer as plain JSON arrays that any reader can access by path.

    raw/extracted_at=DATE/source-7-page-NUMBER.json

Each task concatenates its consecutive pages into one file without parsing or shuffling, so file
names sort in page order and records are preserved byte for byte. Files are first staged in the
`landings` subfolder. Once their index is committed, they are moved to their final paths, and other
files for the same source and date are emptied. A landing that fails before that commit is never
visible, and one that fails after it is completed by the next job.
"""

import sys
import uuid
from collections.abc import Iterator
from datetime import UTC, date, datetime
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import create_small_df
from lauter.functions.names import column
from lauter.operators.dates import distinct_dates
from lauter.operators.latest import latest_rows
from lauter.sources.scratch import materialize
from lauter.sources.storage import Folder
from lauter.sources.task_files import TaskFolder, for_each_file
from lauter.sources.versioned import LOAD_VERSION, VersionedTable

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXTRACT_KEY = ["source_id", "extracted_at"]
RUN_ORDER = ["started_at", "run_id"]
# `checksum` distinguishes two extracts of the same run when a page was refetched between them.
EXTRACT_COLUMNS = [*EXTRACT_KEY, *RUN_ORDER, "checksum"]
LANDED_FILES_SCHEMA = (
    "source_id bigint, extracted_at date, started_at timestamp_ntz, run_id bigint, "
    "checksum bigint, path string, draft string"
)
BYTES_PER_FILE = 16 << 20


def parse_source_id(path: Column | str) -> Column:
    """Parse `source_id` from the path of a landed file, returning null for any other file."""
    id_str = F.regexp_extract(path, r"/source-(-?[0-9]+)-page-[0-9]+\.json\z", 1)
    return id_str.try_cast("bigint").alias("source_id")


class LandingZone:
    """Writes and tracks the landed extracts of the lake at `root`."""

    def __init__(self, root: Folder):
        self.root = root
        self.index = VersionedTable(
            root.spark, f"{root.path}/audit/landed_files", ["extracted_at"]
        )

    def due(self, extracts: DataFrame) -> DataFrame:
        """Return the `extracts` that are neither already landed nor superseded by a later run."""
        if self.index.head is None:
            return extracts
        files = self.index.read_partitions(
            list(map(str, distinct_dates(extracts))), stamped=True
        )
        latest_df = latest_rows(
            files, EXTRACT_KEY, [LOAD_VERSION], [*RUN_ORDER, "checksum"]
        )
        run = F.struct(*RUN_ORDER)
        checksum = F.col("checksum")
        landed_df = latest_df.select(
            *EXTRACT_KEY, run.alias("_run"), checksum.alias("_checksum")
        )
        is_modified = (run == F.col("_run")) & (checksum != F.col("_checksum"))
        is_pending = F.col("_run").isNull() | (run > F.col("_run")) | is_modified
        pending_df = extracts.join(landed_df, EXTRACT_KEY, "left").filter(is_pending)
        return materialize(pending_df.select(*extracts.columns), "due-extracts")

    def land(self, pages: DataFrame) -> None:
        """Land complete extracts, replacing any earlier extract for the same source and date.

        `pages` has the `EXTRACT_COLUMNS`, a `page` number, and a JSON array of objects as `body`.
        """
        self.finish()
        staged_files = pages.select(*EXTRACT_COLUMNS, "page", "body").mapInArrow(
            partial(_write_staged_files, self.root.path), LANDED_FILES_SCHEMA
        )
        load = self.index.stage(staged_files, cluster=False)
        if load.write_id:
            self.index.commit(load)
            self.finish()

    def land_rows(
        self, df: DataFrame, day: date | None = None, source_id: int = 0
    ) -> None:
        """Land a DataFrame as one source's extract for `day`, or for each row's `extracted_at`."""
        fields = [column(name) for name in df.columns if day or name != "extracted_at"]
        pages = (df if day else df.sortWithinPartitions("extracted_at")).select(
            (F.lit(day) if day else F.col("extracted_at")).alias("extracted_at"),
            (F.monotonically_increasing_id() + 1).alias("page"),
            F.to_json(F.array(F.struct(*fields)), {"ignoreNullFields": "false"}).alias(
                "body"
            ),
        )
        if day:
            # Add an empty page so that an extract with no rows still replaces the previous one.
            empty_page = create_small_df(
                self.root.spark, [(day, 0, "[]")], pages.schema.toDDL()
            )
            pages = pages.union(empty_page)
        metadata = {"source_id": source_id, "run_id": 0, "checksum": 0}
        metadata_cols = {
            name: F.lit(value).cast("bigint") for name, value in metadata.items()
        }
        now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        self.land(pages.withColumns(metadata_cols | {"started_at": now}))

    def finish(self) -> None:
        """Move the latest landing's staged files to their final paths, if not already done."""
        head = self.index.head
        days = sorted(head.partitions) if head else []
        marker_paths = [
            f"raw/extracted_at={day}/landings/{head.version}.done" for day in days
        ]
        if not marker_paths or self.root.exists(marker_paths[-1]):
            return
        new_files = self.index.read_loads([head.version])
        moves = new_files.select("path", "draft")
        if len(self.index.contents(days)) > 1:
            extracts = new_files.select(*EXTRACT_KEY).distinct()
            indexed_files = self.index.read_partitions(days).join(
                extracts, EXTRACT_KEY, "left_semi"
            )
            stale_files = indexed_files.select("path").subtract(
                new_files.select("path")
            )
            moves = moves.unionByName(stale_files, allowMissingColumns=True)
        moved_files = moves.mapInArrow(
            partial(_commit_staged_files, self.root.path), moves.schema
        )
        moved_files.write.format("noop").mode("append").save()
        # A file stream on the raw layer detects these marker files, but not overwritten files.
        for marker_path in marker_paths:
            if not self.root.exists(marker_path):
                self.root.create(marker_path, head.committed_at)


def _write_staged_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(root)

    def write_file(staging_path: str, bodies: pa.Array, row_indices: pa.Array) -> None:
        records = (
            body.strip()[1:-1].rstrip() for body in bodies.take(row_indices).to_pylist()
        )
        folder.write(staging_path, b"[%b]\n" % b",".join(filter(None, records)))

    for batch in filter(len, batches):
        bodies = batch["body"].cast(pa.binary())
        order = pc.sort_indices(
            batch, [(name, "ascending") for name in (*EXTRACT_KEY, "page")]
        )
        pages = batch.drop_columns("body").take(order)
        starts = _find_file_boundaries(
            pages, pc.binary_length(bodies).take(order).to_numpy()
        )
        files = pages.take(starts)
        paths = []
        staging_paths = []
        for file in files.select([*EXTRACT_KEY, "page"]).to_pylist():
            day_folder = f"raw/extracted_at={file['extracted_at']}"
            paths.append(
                f"{day_folder}/source-{file['source_id']}-page-{file['page']:016d}.json"
            )
            staging_paths.append(_new_staging_path(day_folder))
        indices_per_file = (
            order[start:end] for start, end in pairwise([*starts, len(pages)])
        )
        for_each_file(write_file, staging_paths, repeat(bodies), indices_per_file)
        files = files.select(EXTRACT_COLUMNS).append_column("path", pa.array(paths))
        yield files.append_column("draft", pa.array(staging_paths))


def _new_staging_path(day_folder: str) -> str:
    return f"{day_folder}/landings/{uuid.uuid4().hex}.draft"


def _find_file_boundaries(pages: pa.RecordBatch, sizes: np.ndarray) -> np.ndarray:
    """Return indices of sorted pages that start an extract, follow a gap or overflow a file."""
    source, day, page = (pages[name].to_numpy(False) for name in (*EXTRACT_KEY, "page"))
    is_consecutive = (
        (source[1:] == source[:-1]) & (day[1:] == day[:-1]) & (np.diff(page) == 1)
    )
    return np.flatnonzero(
        [True, *~(is_consecutive & (np.diff(np.cumsum(sizes) // BYTES_PER_FILE) == 0))]
    )


def _commit_staged_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move remaining staged files into place. A path with no staging path gets an empty array."""
    folder = TaskFolder(root)

    def commit_file(path: str, staging_path: str | None) -> None:
        if staging_path is None:
            staging_path = _new_staging_path(path.rpartition("/")[0])
            folder.write(staging_path, b"[]\n")
        if folder.info(staging_path).is_file:
            folder.move(staging_path, path)

    for batch in batches:
        for_each_file(
            commit_file, batch["path"].to_pylist(), batch["draft"].to_pylist()
        )
        yield batch
