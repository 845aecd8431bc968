"""List folders and manage small metadata files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lauter.session import get_num_cores, preferring

# On a local disk, the driver lists up to this many folders faster than a Spark job does.
LOCAL_PARALLEL_LISTING_THRESHOLD = 4_096

_own_paths: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape the characters that Spark and Hadoop interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def parallel_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that make partition discovery use one task per core, not one per folder."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    conf = {f"{prefix}.parallelism": str(get_num_cores(spark))}
    if spark.sparkContext.master.startswith("local"):
        conf[f"{prefix}.threshold"] = str(LOCAL_PARALLEL_LISTING_THRESHOLD)
    return conf


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or `name` within it, exists."""
        return self._files.exists(self._at(name))

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._at(""))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(
            self._new_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        paths = self._texts(
            self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        )
        return sorted(path[len(self.path) + 1 :] for path in paths)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        target_path = self._at(name)
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def load(
        self, reader: DataFrameReader, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Load the folder, or the named subfolders, with a configured reader."""
        paths = (
            [self.path] if names is None else [f"{self.path}/{name}" for name in names]
        )
        with preferring(self.spark, parallel_listing_conf(self.spark)):
            return reader.load([escape_glob(path) for path in paths])

    def remove_if_own(self, name: str) -> bool:
        """Delete `name` if it is in a child `ManagedFolder` created by this process.

        Return whether it was deleted.
        """
        is_managed = f"{self.path}/{name.partition('/')[0]}" in _own_paths
        return is_managed and self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)

    def _texts(self, array) -> list[str]:
        """Convert a Java array to a list of strings, avoiding a Py4J call per element."""
        joined = self._java("scala.Predef").genericWrapArray(array).mkString("\0")
        return joined.split("\0") if joined else []


class ManagedFolder(Folder):
    """A uniquely named folder owned by this process. Data is only deleted from such folders."""

    def __init__(self, parent: Folder, prefix: str):
        self.token = uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{prefix}{self.token}")
        _own_paths.add(self.path)

    def remove(self) -> None:
        """Delete this folder recursively."""
        self._files.delete(self._at(""), True)
        _own_paths.discard(self.path)

    def make_temporary(self) -> None:
        """Create this folder and mark it for deletion when the application exits."""
        self.make()
        self._files.deleteOnExit(self._at(""))
