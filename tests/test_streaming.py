"""Check that streaming output matches the batch result regardless of arrival order, restarts and crashes."""

import random
import shutil
from collections.abc import Callable
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from lauter import Lake
from lauter.queries import streams
from lauter.sources.inputs import stream_input
from lauter.streaming import batches, layers, monitoring, moves
from tests.support import (
    MON,
    TUE,
    create_arrow_table,
    assert_matches_sql,
    list_data_files,
    listing,
    write_raw_file,
    rows,
    values,
)

N_INPUT_BATCHES = 3


def write_input_batch(input_dir, table, records):
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(records, table),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


class StreamCase(NamedTuple):
    job: Callable
    inputs: list[str]
    table_of: Callable
    sql: str
    commits_per_batch: int


CASES = {
    "silver": StreamCase(
        layers.bronze_to_silver,
        ["listings"],
        Lake.silver,
        streams.DEDUPLICATED_LISTINGS_SQL,
        2,
    ),
    "extract_counts": StreamCase(
        layers.count_extracts,
        ["listings"],
        layers.extract_counts_table,
        streams.DAILY_COUNTS_SQL,
        1,
    ),
    "current_counts": StreamCase(
        layers.count_current,
        ["listings"],
        layers.current_counts_table,
        streams.CURRENT_COUNTS_SQL,
        1,
    ),
    "run_progress": StreamCase(
        monitoring.track_runs,
        ["extract_runs", "page_responses"],
        monitoring.run_progress_table,
        streams.RUN_PROGRESS_SQL,
        2,
    ),
    "fetch_health": StreamCase(
        monitoring.watch_health,
        ["page_responses"],
        monitoring.fetch_health_table,
        streams.SLIDING_HEALTH_SQL,
        2,
    ),
}


def test_checkpoint_loss_does_not_drop_rows(spark, lake, tmp_path):
    for record_no in (1, 2):
        write_input_batch(tmp_path, "listings", [listing(record_no)])
        layers.bronze_to_silver(
            lake, stream_input(spark, tmp_path, "listings")
        ).awaitTermination()
        shutil.rmtree(lake.path("checkpoints", "bronze_to_silver"))
    assert values(lake.silver().latest(), "record_no") == [1, 2]


def test_stream_compacts_promoted_audit_table(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "VERSIONS_PER_COMPACTION", 1)
    for max_record_no in (1, 2, 3):
        write_input_batch(
            tmp_path, "listings", [listing(n) for n in range(max_record_no + 1)]
        )
        layers.bronze_to_silver(
            lake, stream_input(spark, tmp_path, "listings")
        ).awaitTermination()
    assert values(lake.silver().latest(), "record_no") == [0, 1, 2, 3]
    assert len(lake.table("audit", "promoted").latest().inputFiles()) == 1


def test_running_stream_regroups_updated_brewery_and_removes_empty_group(
    spark, lake, tmp_path
):
    write_input_batch(
        tmp_path, "listings", [listing(1, id="a", brewery_type="planning")]
    )
    query = layers.count_current(
        lake, stream_input(spark, tmp_path, "listings"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert rows(layers.current_counts_table(lake).latest()) == [
            ("planning", None, 1)
        ]
        write_input_batch(
            tmp_path, "listings", [listing(2, TUE, id="a", brewery_type="micro")]
        )
        query.processAllAvailable()
        assert rows(layers.current_counts_table(lake).latest()) == [("micro", None, 1)]
    finally:
        query.stop()


def test_ids_in_same_state_bucket_update_independently(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(moves, "STATE_BUCKETS", 3, raising=False)
    rng = random.Random(7)
    records = [
        listing(
            record_no,
            rng.choice([MON, TUE]),
            id=rng.choice([None, "", *map(str, range(100))]),
            brewery_type=rng.choice([None, "micro", "closed"]),
            country=rng.choice([None, "", "X", "x"]),
        )
        for record_no in range(600)
    ]
    records += [*records[:50], listing(600, id="1") | {"extracted_at": None}]
    rng.shuffle(records)
    for batch_index in range(N_INPUT_BATCHES):
        write_input_batch(tmp_path, "listings", records[batch_index::N_INPUT_BATCHES])
        query = layers.count_current(lake, stream_input(spark, tmp_path, "listings"))
        query.awaitTermination()
        counts_df = layers.current_counts_table(lake).latest()
        assert_matches_sql(counts_df, tmp_path, streams.CURRENT_COUNTS_SQL)
        assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 3


def test_raw_to_bronze_coalesces_small_files_and_preserves_session_conf(spark, lake):
    original_conf = spark.conf.getAll
    num_cores = spark.sparkContext.defaultParallelism
    for n in range(100 * num_cores):
        write_raw_file(lake, MON, f"{n}.json", [{"id": n}])
    layers.raw_to_bronze(lake).awaitTermination()
    assert lake.bronze.latest().count() == 100 * num_cores
    assert len(list_data_files(lake.bronze.path)) <= num_cores + 1
    assert spark.conf.getAll == original_conf
