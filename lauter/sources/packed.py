"""Unpack a table of `path` and `content` columns into a directory tree."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.session import SMALL_ARROW_BATCH_CONF, requiring
from lauter.sources.storage import Folder
from lauter.sources.task_files import TaskFolder, for_each_file

# Hadoop rejects colons in paths, and `..` would resolve outside the root, so both are escaped.
ESCAPES = {"%": "%25", ":": "%3A"}
ESCAPE_PREFIX = "%-"


def escape_path(path: Column) -> Column:
    """Escape a packed file's path into a safe relative path. Ordinary paths are unchanged."""
    for char, escaped in ESCAPES.items():
        path = F.replace(path, F.lit(char), F.lit(escaped))
    return F.regexp_replace(path, r"(^|/)(?=\.{0,2}(/|\z))", f"$1{ESCAPE_PREFIX}")


def unescape_path(path: Column) -> Column:
    """Recover the original path from the output of `escape_path`."""
    path = F.replace(path, F.lit(ESCAPE_PREFIX), F.lit(""))
    for char, escaped in reversed(ESCAPES.items()):
        path = F.replace(path, F.lit(escaped), F.lit(char))
    return path


def unpack_files(files: DataFrame, root: str) -> None:
    """Write each row as a file under `root`. Task retries are idempotent."""
    folder = Folder(files.sparkSession, root)
    folder.make()
    target_path = folder.path

    def write_batches(batches):
        task_folder = TaskFolder(target_path)
        for batch in batches:
            contents = (content.as_buffer() for content in batch["content"])
            for_each_file(task_folder.write, batch["path"].to_pylist(), contents)
            yield batch.select(["path"])

    escaped_df = files.select(escape_path(F.col("path")).alias("path"), "content")
    with requiring(files.sparkSession, SMALL_ARROW_BATCH_CONF):
        escaped_df.mapInArrow(write_batches, "path string").write.format("noop").mode(
            "append"
        ).save()
