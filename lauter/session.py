"""Spark session creation and configuration."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These must be set before the session starts. A run chains many short jobs, and the last two
# settings reduce the overhead between them.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster defaults and spark-submit options take precedence over these.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ui.explainMode": "simple",
}

# On a cluster, start with many shuffle partitions and let AQE coalesce the small ones.
MIN_CLUSTER_PARTITIONS = 2_048
CLUSTER_PARTITIONS_PER_CORE = 4

# Python workers hold several copies of a batch, so use small batches for whole pages and files.
BYTES_PER_BATCH = 2 << 20
SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BYTES_PER_BATCH)
}

log = logging.getLogger(__name__)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit.

    The jobs don't depend on these defaults, and work in any other session too.
    """
    builder = SparkSession.builder.appName("lauter")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONF, **(settings or {})}).getOrCreate()
    _set_conf_if_unset(spark, SQL_DEFAULTS | get_shuffle_defaults(spark))
    if (
        spark.sparkContext._jvm.java.lang.System.getProperty("sun.jnu.encoding")
        != "UTF-8"
    ):
        log.warning(
            "Java can only write ASCII partition names to local disks; set LC_ALL=C.UTF-8"
        )
    return spark


def get_shuffle_defaults(spark: SparkSession) -> dict[str, str]:
    """Return shuffle partition settings for the machine or cluster, unless already configured."""
    if spark.conf.get("spark.sql.shuffle.partitions", None):
        return {}
    if spark.sparkContext.master.startswith("local"):
        return {"spark.sql.shuffle.partitions": str(get_num_cores(spark))}
    n_partitions = max(
        MIN_CLUSTER_PARTITIONS, CLUSTER_PARTITIONS_PER_CORE * get_num_cores(spark)
    )
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions)
    }


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that are already set on the session."""
    applied_keys = _set_conf_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def requiring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_session_with_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with `settings` as defaults, for streams that outlive a `with` block."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**settings, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def get_num_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def _set_conf_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
