"""Split a large JSON array into byte ranges for parallel reads, regardless of its formatting.

A comma separates two records if it is outside any string and at nesting depth 1. Quotes and
brackets are counted per chunk, and prefix sums of those counts give the parser state at the start
of each chunk, from which its first record separator can be found. A file is a valid array of
objects if and only if every split between those separators is too, once missing brackets are added.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.payloads import record_count
from lauter.sources.scratch import materialize
from lauter.sources.storage import Folder
from lauter.sources.task_files import TaskFolder, with_content

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LARGE_FILE_BYTES = 32 << 20
CHUNK_BYTES = 8 << 20
# A larger split wouldn't fit in a single row, so its file is treated as malformed.
MAX_SPLIT_BYTES = 1 << 30
LOOK_BACK_BYTES = 4_096


def compute_splits(root: Folder, files: DataFrame, n_tasks: int) -> DataFrame:
    """Split files, given by `path` and `size`, into byte ranges from `start` up to `end`.

    The last split has a null `end`, and `first_pos` is the number of records before a split. A file
    that isn't a single array of objects gets one empty split.
    """
    chunk_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(CHUNK_BYTES))
    chunks = files.select("path", "size", F.explode(chunk_starts).alias("start"))
    window = Window.partitionBy("path").orderBy("start")

    def sum_preceding(value: Column | str) -> Column:
        return F.zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def add_metrics(chunks: DataFrame, measure: Callable, *names: str) -> DataFrame:
        schema = chunks.withColumns(
            {name: F.lit(None).cast("bigint") for name in names}
        ).schema
        map_fn = partial(_measure_chunks, root.path, CHUNK_BYTES, measure, names)
        return chunks.repartition(n_tasks, "path", "start").mapInArrow(map_fn, schema)

    counts_df = add_metrics(
        chunks, _count_delimiters, "n_quotes", "from_outside", "from_inside"
    )
    depth_delta = F.when(F.col("in_string"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    state_df = counts_df.withColumn("in_string", sum_preceding("n_quotes") % 2 == 1)
    boundaries = add_metrics(
        state_df.withColumn("depth", sum_preceding(depth_delta)),
        _find_split_start,
        "cut",
    ).dropna()
    splits = boundaries.select("path", "size", F.col("cut").alias("start")).withColumn(
        "end", F.lead("start").over(window) - 1
    )

    is_readable = F.coalesce("end", "size") - F.col("start") <= MAX_SPLIT_BYTES
    bounded_df = splits.withColumn(
        "end", F.when(is_readable, F.col("end")).otherwise(F.col("start"))
    )
    record_counts_df = read_splits(root, bounded_df, n_tasks).withColumn(
        "n_records", record_count("content")
    )
    is_whole_file = (F.col("start") == 0) & F.col("end").isNull()
    is_valid = F.col("n_records").isNotNull() & (
        (F.col("n_records") > 0) | is_whole_file
    )
    validated_df = record_counts_df.withColumns(
        {
            "is_sound": F.bool_and(is_valid).over(Window.partitionBy("path")),
            "first_pos": sum_preceding("n_records"),
        }
    )
    end = F.when(F.col("is_sound"), F.col("end")).otherwise(0).alias("end")
    result_df = validated_df.filter("is_sound OR start = 0").select(
        "path", "start", end, "first_pos"
    )
    return materialize(result_df, "pieces")


def read_splits(root: Folder, splits: DataFrame, n_tasks: int) -> DataFrame:
    """Read the text of each split into `content`, adding any missing array brackets."""
    prefix = F.when(F.col("start") > 0, "[")
    suffix = F.when(F.col("end").isNotNull(), "]")
    json_text = F.concat_ws("", prefix, F.col("content").cast("string"), suffix)
    content_df = with_content(root, splits.repartition(n_tasks, "path", "start"))
    return content_df.withColumn("content", json_text)


def _measure_chunks(
    root: str,
    chunk_bytes: int,
    measure: Callable,
    names: tuple[str, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(root)
    for batch in batches:
        results = [
            measure(
                chunk,
                *_find_delimiters(folder, chunk["path"], chunk["start"], chunk_bytes),
            )
            for chunk in batch.to_pylist()
        ]
        for i, name in enumerate(names):
            batch = batch.append_column(
                name, pa.array([row[i] for row in results], pa.int64())
            )
        yield batch


def _find_delimiters(
    folder: TaskFolder, path: str, start: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's brackets, commas and unescaped quotes, and their offsets in the chunk."""
    n_backslashes, end = 0, start
    while end > 0 and n_backslashes == start - end:
        lookback = folder.read(
            path, max(0, end - LOOK_BACK_BYTES), min(end, LOOK_BACK_BYTES)
        )
        n_backslashes += len(lookback) - len(lookback.rstrip(b"\\"))
        end -= LOOK_BACK_BYTES
    escape_prefix = b"\\" * (n_backslashes % 2)
    text = (escape_prefix + folder.read(path, start, size)).replace(b"\\\\", b"__")
    data = np.frombuffer(text.replace(b'\\"', b"__"), np.uint8)[len(escape_prefix) :]
    offsets = np.flatnonzero(np.isin(data, list(b'"[]{},')))
    return data[offsets], offsets


def _compute_depth_deltas(
    marks: np.ndarray, starts_in_string: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of delimiters outside strings, and each delimiter's nesting depth delta."""
    is_outside = (np.cumsum(marks == ord('"')) + starts_in_string) % 2 == 0
    deltas = np.isin(marks, list(b"[{")).astype(int) - np.isin(marks, list(b"]}"))
    return is_outside, deltas * is_outside


def _count_delimiters(
    chunk: dict, marks: np.ndarray, places: np.ndarray
) -> tuple[int, int, int]:
    return (
        (marks == ord('"')).sum(),
        _compute_depth_deltas(marks, False)[1].sum(),
        _compute_depth_deltas(marks, True)[1].sum(),
    )


def _find_split_start(
    chunk: dict, marks: np.ndarray, places: np.ndarray
) -> tuple[int | None]:
    """Return the file offset of the chunk's split, just after its first record separator."""
    if chunk["start"] == 0:
        return (0,)
    is_outside, deltas = _compute_depth_deltas(marks, chunk["in_string"])
    commas = places[
        is_outside & (marks == ord(",")) & (chunk["depth"] + np.cumsum(deltas) == 1)
    ]
    return (chunk["start"] + commas[0] + 1 if len(commas) else None,)
