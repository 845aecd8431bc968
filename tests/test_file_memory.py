"""Test that tasks process files in bounded batches, regardless of the total file count."""

from pyspark.sql import functions as F

from lauter.sources import packed, task_files
from tests.support import create_arrow_table

FILE_BYTES = 500_000


def test_files_are_unpacked_in_small_batches(spark, tmp_path, monkeypatch):
    def check_and_write_batch(write, names, contents):
        assert len(names) < 8
        list(map(write, names, contents))

    monkeypatch.setattr(packed, "for_each_file", check_and_write_batch)
    content = F.repeat(F.lit("x"), FILE_BYTES).alias("content")
    files = spark.range(40, numPartitions=1).select(
        F.expr("string(id)").alias("path"), content
    )
    packed.unpack_files(files, str(tmp_path))
    sizes = {file.name: file.stat().st_size for file in tmp_path.iterdir()}
    assert sizes == {str(n): FILE_BYTES for n in range(40)}


def test_files_are_read_in_small_batches(spark, tmp_path):
    contents = {str(n): bytes([n]) * FILE_BYTES for n in range(43)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    byte_ranges = create_arrow_table(
        [(name, 0) for name in contents], "path string, start long, end long"
    )
    batches = list(
        task_files._read_byte_ranges(str(tmp_path), byte_ranges.to_batches())
    )
    actual = {
        row["path"]: row["content"] for batch in batches for row in batch.to_pylist()
    }
    assert actual == contents
    assert max(map(len, batches)) < 8


def test_large_directory_is_listed_in_multiple_batches(spark, tmp_path):
    names = sorted(f"{n}.json" for n in range(2_500))
    for name in names:
        (tmp_path / name).touch()
    root = create_arrow_table([("",)], task_files.FILE_LISTING_SCHEMA)
    batches = list(task_files._list_batches(str(tmp_path), None, root.to_batches()))
    assert (
        sorted(name for batch in batches for name in batch["path"].to_pylist()) == names
    )
    assert max(map(len, batches)) <= 1_000
