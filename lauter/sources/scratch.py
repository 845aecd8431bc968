"""Intermediate tables, materialized to shared storage so that they survive executor loss."""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lauter.session import preferring
from lauter.sources.parquet import write_parquet
from lauter.sources.storage import Folder, ManagedFolder, escape_glob

# Takes a DataFrame and a descriptive name, writes it to a scratch table, and returns that table.
Materializer = Callable[[DataFrame, str], DataFrame]

# Upstream shuffle files are no longer needed once a table is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_active_workspace: ContextVar[ManagedFolder | None] = ContextVar(
    "enclosing", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the session names in `spark.checkpoint.dir`.

    Only a single-machine session may leave that setting out. It gets a temporary folder, which
    lasts as long as the process.
    """
    sc = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared = _get_local_temp_folder()
    return shared.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the active workspace, which by default is application-scoped."""
    workspace = _active_workspace.get() or _get_workspace(
        spark, get_shared_folder(spark)
    )
    return f"{workspace.path}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` to a scratch table, application-scoped by default, and read it back.

    This truncates the lineage and gives the optimizer an accurate size for join planning.
    """
    return _materialize(
        frame, new_scratch_path(frame.sparkSession, purpose), partition_by
    )


@contextmanager
def materialized(
    spark: SparkSession, frame: DataFrame, purpose: str
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on block exit. Required for long-running streams."""
    with scratch_tables(spark) as materializer:
        yield materializer(frame, purpose)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `Materializer` whose tables are deleted when the block exits."""
    folder = ManagedFolder(_get_workspace(spark, get_shared_folder(spark)), "steps-")
    try:
        yield lambda frame, purpose: _materialize(
            frame, f"{folder.path}/{purpose}-{uuid.uuid4().hex}"
        )
    finally:
        folder.remove()


def keeping_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        spark = frame.sparkSession
        result_path = new_scratch_path(spark, "result")
        folder = ManagedFolder(
            _get_workspace(spark, get_shared_folder(spark)), "steps-"
        )
        token = _active_workspace.set(folder)
        try:
            return _materialize(operator(frame, *args, **kwargs), result_path)
        finally:
            _active_workspace.reset(token)
            folder.remove()

    return wrapper


def _materialize(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = frame.sparkSession
    with preferring(spark, SHUFFLE_CLEANUP_CONF):
        write_parquet(frame, path, partition_by=partition_by, cluster=False)
    return spark.read.schema(frame.schema).parquet(escape_glob(path))


@functools.cache
def _get_workspace(spark: SparkSession, shared: str) -> ManagedFolder:
    folder = ManagedFolder(Folder(spark, shared), "lauter-scratch-")
    folder.make_temporary()
    return folder


@functools.cache
def _get_local_temp_folder() -> str:
    folder = tempfile.TemporaryDirectory(prefix="lauter-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name
