"""Exactly-once delivery of micro-batches to versioned tables.

On restart, Spark replays the unfinished batch with the same batch ID and rows. Each commit label
includes that ID, and a table skips labels it has already committed, so writes are idempotent. The
label also identifies the checkpoint, because a new checkpoint restarts batch IDs at 0 and its
batches must not be skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lauter.lake import Lake
from lauter.plans.compaction import compact
from lauter.sources.load_log import BATCH_MARK
from lauter.sources.scratch import materialized
from lauter.sources.versioned import VersionedTable

VERSIONS_PER_COMPACTION = 100

# For streams whose state grows with the data and should be kept off the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Takes a micro-batch and its commit label.
BatchWriter = Callable[[DataFrame, str], None]


def start_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` per micro-batch and checkpoints to `checkpoints/NAME`.

    If `every` is a trigger interval such as "1 minute", the query runs until it is stopped.
    Otherwise, it processes all available input and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, f"{name}-{query_id}{BATCH_MARK}{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", lake.path("checkpoints", name))
        .trigger(**trigger)
        .start()
    )


def start_aggregate(
    lake: Lake,
    name: str,
    aggregate_df: DataFrame,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Start an aggregation with `start_stream`. `write_batch` gets each batch's updated groups."""

    def write_updates(updates_df: DataFrame, label: str) -> None:
        # Evaluating a batch updates the state store, so it must be evaluated exactly once.
        with materialized(lake.spark, updates_df, name) as materialized_df:
            write_batch(materialized_df, label)

    return start_stream(lake, name, aggregate_df, write_updates, every)


def to_persistent_label(label: str) -> str:
    """Convert a batch label to one that the load log retains, for loads that are promoted later."""
    return label.replace(BATCH_MARK, "-")


def append_to_state_table(
    table: VersionedTable, batch_df: DataFrame, label: str
) -> DataFrame:
    """Append a batch to a table that later batches read, and return the batch's committed rows.

    The table is compacted periodically so that a batch doesn't open the files of every earlier one.
    Tables allow only one writer at a time, so no other job can compact it while the stream runs.
    """
    version = table.write(batch_df, "append", label)
    if version and version % VERSIONS_PER_COMPACTION == 0:
        compact(table)
    return table.read_labelled(label)
