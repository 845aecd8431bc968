"""List, read and write individual files from within Spark tasks.

Spark's built-in sources ignore names starting with a dot or an underscore, skip empty files and
generate their own output file names. The raw layer cannot accept these limits, so tasks access it
through Arrow file systems instead: local or mounted disks, HDFS, S3, GCS and Azure.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.frames import create_small_df
from lauter.session import BYTES_PER_BATCH, get_num_cores
from lauter.sources.storage import Folder

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A null size marks a folder that has not been listed yet.
FILE_LISTING_SCHEMA = "path string, size bigint, modified_ns bigint"
LEVELS_BEFORE_REPARTITION = 2
MAX_CONCURRENT_FILES = 8
NAMES_PER_BATCH = 1_000


class TaskFolder:
    """Executor-side access to the folder at the Hadoop URI `path`. Names are relative to it."""

    def __init__(self, path: str):
        uri = path.removeprefix("file:").replace("s3a://", "s3://")
        self._files, self._base = FileSystem.from_uri(uri)
        self._parents = set()

    def children(self, name: str, recursive: bool = False) -> dict[str, FileInfo]:
        """List a subfolder's entries, keyed by relative path. A missing folder counts as empty."""
        file_infos = self._files.get_file_info(
            FileSelector(self._at(name), True, recursive)
        )
        return {info.path[len(self._base) + 1 :]: info for info in file_infos}

    def info(self, name: str) -> FileInfo:
        return self._files.get_file_info(self._at(name))

    def read(self, name: str, offset: int = 0, size: int | None = None) -> bytes:
        """Read `size` bytes starting at `offset`, or the whole file by default."""
        with self._files.open_input_file(self._at(name)) as file:
            file.seek(offset)
            return file.read(size)

    def write(self, name: str, content: bytes | pa.Buffer) -> None:
        if (parent := self._at(name).rpartition("/")[0]) not in self._parents:
            self._files.create_dir(parent)
            self._parents.add(parent)
        with self._files.open_output_stream(self._at(name), compression=None) as file:
            file.write(content)

    def move(self, name: str, target: str) -> None:
        """Rename a file. It appears at `target` atomically."""
        self._files.move(self._at(name), self._at(target))

    def _at(self, name: str) -> str:
        return f"{self._base}/{name}" if name else self._base


def for_each_file(func: Callable, *iterables: Iterable) -> None:
    """Apply `func` to each file in a thread pool, since the work is I/O-bound."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        list(pool.map(func, *iterables))


def list_folders(root: Folder, names: Sequence[str]) -> DataFrame:
    """List the files directly inside the named subfolders as `FILE_LISTING_SCHEMA` rows."""
    return _expand_entries(root, _create_pending_entries(root, names), levels=1).dropna(
        subset="size"
    )


def list_files_recursive(root: Folder) -> DataFrame:
    """List files at any depth as `FILE_LISTING_SCHEMA` rows.

    If `root` is itself a file, its `path` is empty.
    """
    top_levels_df = _expand_entries(
        root, _create_pending_entries(root, [""]), LEVELS_BEFORE_REPARTITION
    )
    return _expand_entries(
        root, top_levels_df.repartition(get_num_cores(root.spark)), levels=None
    ).dropna(subset="size")


def with_content(root: Folder, ranges_df: DataFrame) -> DataFrame:
    """Add `content` with the bytes of `path` from `start` up to `end`, or EOF if `end` is null."""
    schema = ranges_df.withColumn("content", F.lit(None).cast("binary")).schema
    return ranges_df.mapInArrow(partial(_read_byte_ranges, root.path), schema)


def _create_pending_entries(root: Folder, names: Sequence[str]) -> DataFrame:
    return create_small_df(
        root.spark, [(name, None, None) for name in names], FILE_LISTING_SCHEMA
    )


def _expand_entries(
    root: Folder, entries_df: DataFrame, levels: int | None
) -> DataFrame:
    return entries_df.mapInArrow(
        partial(_list_batches, root.path, levels), FILE_LISTING_SCHEMA
    )


def _list_batches(
    root: str, levels: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(root)

    def walk(name: str, info: FileInfo, levels: int | None) -> Iterator[dict]:
        if info.type != FileType.Directory or levels == 0:
            size = info.size if info.is_file else None
            yield {"path": name, "size": size, "modified_ns": info.mtime_ns}
            return
        for child in folder.children(name, recursive=levels is None).items():
            yield from walk(*child, (levels or 1) - 1)

    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for name in batch["path"].filter(batch["size"].is_null()).to_pylist():
            for entries in batched(
                walk(name, folder.info(name), levels), NAMES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(list(entries), batch.schema)


def _read_byte_ranges(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(root)
    for batch in batches:
        contents, n_bytes = [], 0
        for rows_read, row in enumerate(
            batch.select(["path", "start", "end"]).to_pylist(), start=1
        ):
            size = None if row["end"] is None else row["end"] - row["start"]
            contents.append(folder.read(row["path"], row["start"], size))
            n_bytes += len(contents[-1])
            if n_bytes >= BYTES_PER_BATCH or rows_read == len(batch):
                batch_slice = batch[rows_read - len(contents) : rows_read]
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0
