"""Stateful tracking of changes to each brewery's gold aggregation group."""

import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lauter.operators.counts import GOLD_KEYS
from lauter.operators.latest import filter_non_null_ids

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Python call overhead far exceeds the per-row cost, so ids are hashed into buckets with one state
# entry each. Changing this value breaks existing checkpoints.
STATE_BUCKETS = 16_384
LATEST_ROWS_STATE_SCHEMA = (
    "id array<string>, day array<int>, record_no array<bigint>, group array<string>"
)
# Sentinels that make a null date or record number sort as older than any non-null one.
MIN_ORDER_VALUES = {"day": -(2**31), "record_no": -(2**63)}


def compute_group_deltas(listings: DataFrame) -> DataFrame:
    """Return `n_breweries` deltas that sum to the ids entering a group minus those leaving it."""
    id_groups = filter_non_null_ids(listings).select(
        "id",
        F.unix_date("extracted_at").alias("day"),
        "record_no",
        F.to_json(F.array(*GOLD_KEYS)).alias("group"),
    )
    deltas = (
        id_groups.fillna(MIN_ORDER_VALUES)
        .mapInArrow(_keep_latest_per_batch, id_groups.schema)
        .withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(STATE_BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_bucket_state,
            "group string, n bigint",
            LATEST_ROWS_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    group_values = F.from_json("group", "array<string>")
    key_columns = [group_values[i].alias(key) for i, key in enumerate(GOLD_KEYS)]
    return deltas.select(*key_columns, F.col("n").alias("n_breweries"))


def _keep_latest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest row per id in each Arrow batch to limit shuffle skew from hot keys."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("day", "descending"), ("record_no", "descending")]
        )
        yield sorted_batch.filter(
            pa.array(~sorted_batch["id"].to_pandas().duplicated())
        )


def _update_bucket_state(
    key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state with the latest row per id, and emit non-zero group count deltas."""
    ids, *fields = state.getOption or [[]]
    latest_by_id = dict(zip(ids, zip(*fields)))
    deltas = Counter()
    for pdf in parts:
        ids, *fields = (
            pdf[name].tolist() for name in ("id", "day", "record_no", "group")
        )
        for brewery_id, row in zip(ids, zip(*fields)):
            previous_row = latest_by_id.get(brewery_id)
            if previous_row is None or row > previous_row:
                latest_by_id[brewery_id] = row
                deltas[row[-1]] += 1
                if previous_row:
                    deltas[previous_row[-1]] -= 1
    if deltas:
        state.update((list(latest_by_id), *map(list, zip(*latest_by_id.values()))))
    if nonzero_deltas := {group: delta for group, delta in deltas.items() if delta}:
        yield pd.DataFrame(
            {"group": list(nonzero_deltas), "n": list(nonzero_deltas.values())}
        )
