"""Test that rerunning any combination of jobs on a lake does not drop or duplicate records."""

import logging
import os
from itertools import permutations
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from lauter import Lake, Policy
from lauter.plans.bronze import SchemaRule, load_bronze
from lauter.plans.compaction import compact
from lauter.plans.daily import backfill, raw_to_gold, rebuild, reload, run_daily
from lauter.plans.ingest import ingest
from lauter.plans.promote import oversized_table
from lauter.plans.stage_log import read_entries
from lauter.plans.status import reconcile_bronze, reconcile_gold
from lauter.sources import raw
from lauter.sources.landing import LandingZone
from lauter.streaming.layers import raw_to_bronze
from tests.support import (
    MON,
    TUE,
    WED,
    SimulatedCrash,
    create_df,
    write_raw_file,
    make_response,
    rows,
    make_run,
    values,
)


def watch(lake):
    raw_to_bronze(Lake(lake.spark, lake.root)).awaitTermination()


def make_fetch_log(lake, run_id, source_id, ids):
    page = make_response(run_id, run_id, 1, [{"id": key} for key in ids])
    runs = create_df(lake.spark, [make_run(run_id, 1, 9, source_id)], "extract_runs")
    return runs, create_df(lake.spark, [page], "page_responses")


def counted(lake):
    return sum(values(lake.gold().latest(), "count_id"))


@pytest.mark.parametrize(
    ("first", "second"), list(permutations([*SchemaRule, "watch"], 2))
)
def test_switching_load_mode_preserves_values_or_is_rejected(lake, first, second):
    expected = []
    for day, load_mode in ((MON, first), (TUE, second)):
        write_raw_file(lake, day, "a.json", [{"id": str(day), "country": "X"}])
        if load_mode == "watch":
            watch(lake)
        elif load_bronze(lake, lake.raw.days(), load_mode).rejected:
            assert (day, load_mode) == (TUE, SchemaRule.DECLARED)
            continue
        expected.append((day, str(day), "X"))
    assert rows(lake.bronze.latest(), "extracted_at", "id", "country") == expected


def test_stream_fails_on_schema_mismatch_and_leaves_bronze_unchanged(lake):
    write_raw_file(lake, MON, "a.json", [{"id": "a", "path": "a field"}])
    load_bronze(lake, [MON])
    write_raw_file(lake, TUE, "a.json", [{"id": "b"}])
    with pytest.raises(StreamingQueryException, match="path"):
        watch(lake)
    assert lake.bronze.head.version == 0


def test_raw_to_gold_preserves_types_by_default_and_logs_each_stage(lake, caplog):
    caplog.set_level(logging.INFO, "lauter")
    write_raw_file(lake, MON, "a.json", [{"id": "a", "latitude": 1.5}, {"id": "b"}])
    for _ in range(2):
        raw_to_gold(lake, [MON, TUE])
    assert ("latitude", "double") in lake.silver().latest().dtypes
    assert f"gold, {MON}: read 2 rows, wrote 1 as version 0" in caplog.text
    assert f"bronze, {TUE}: nothing loaded, as no records have landed" in caplog.text
    assert f"Reading JSON from {lake.root}/raw" in caplog.text
    silver_entries = read_entries(lake).filter("stage = 'silver'")
    assert rows(silver_entries, "attempt", "outcome") == [
        *[(1, "loaded"), (1, "no_input"), (2, "no_input"), (2, "skipped")]
    ]


def test_new_sources_and_extracts_for_loaded_date_propagate_to_gold(lake):
    steps = [(1, "ab", 2), (2, "c", 3), (1, "", 1), (2, "", 0)]
    for run_id, (source_id, ids, expected) in enumerate(steps):
        run_daily(
            lake, *make_fetch_log(lake, run_id, source_id, ids), [MON], list(Policy)
        )
        assert counted(lake) == lake.silver().latest().count() == expected
    assert values(lake.gold().read(0), "count_id") == [2]
    assert values(lake.gold(Policy.FIRST).latest(), "count_id") == [2]


def test_stream_loads_ingested_files_and_backfill_does_not_reload_them(lake):
    steps = [(1, "a", "a"), (2, "b", "ab"), (1, "c", "bc")]
    for run_id, (source_id, ids, expected) in enumerate(steps):
        ingest(lake, *make_fetch_log(lake, run_id, source_id, ids))
        watch(lake)
        assert backfill(lake).loaded == {}
        assert values(lake.bronze.latest(), "id") == list(expected)
        assert counted(lake) == len(expected)
    assert values(lake.bronze.read_loads([1]), "id") == ["b"]
    assert reconcile_gold(lake).isEmpty()


def test_micro_batch_lists_only_affected_dates_and_loads_backdated_files(
    lake, monkeypatch
):
    for day in (MON, TUE, WED):
        write_raw_file(lake, day, "a.json", [{"id": "a"}])
    watch(lake)
    listed_dirs, list_folders = [], raw.list_folders
    monkeypatch.setattr(
        raw, "list_folders", lambda *a: listed_dirs.extend(a[1]) or list_folders(*a)
    )
    os.utime(write_raw_file(lake, TUE, "backdated.json", [{"id": "b"}]), (1e9, 1e9))
    watch(lake)
    assert listed_dirs == [f"raw/extracted_at={TUE}"]
    assert values(lake.bronze.latest(), "id") == ["a", "a", "a", "b"]


@pytest.mark.parametrize("load", [backfill, watch])
def test_loads_files_that_spark_treats_as_hidden(lake, load):
    write_raw_file(lake, MON, "_b.json", [{"id": "b"}])
    write_raw_file(lake, MON, ".c.json", [{"id": "c"}])
    load(lake)
    assert values(lake.bronze.latest(), "id") == ["b", "c"]


def test_late_arriving_file_is_reported_and_reloaded_into_compacted_tables(lake):
    for day in (MON, TUE):
        write_raw_file(lake, day, "a.json", [{"id": "a", "tags": [1.5]}])
    backfill(lake)
    compact(lake.bronze)
    compact(lake.silver())
    write_raw_file(lake, MON, "late.json", [{"id": "b"}])
    assert rows(reconcile_bronze(lake, ["id", "tags"]).differences) == [
        (MON, "b", None, 1, 0)
    ]
    reload(lake, [MON])
    for table in (lake.bronze, lake.silver()):
        assert rows(table.latest(), "extracted_at", "id") == [
            (MON, "a"),
            (MON, "b"),
            (TUE, "a"),
        ]
    assert values(lake.gold().latest(), "count_id") == [1, 2]


def test_ingest_with_no_pending_runs_completes_interrupted_landing_without_reading_pages(
    lake,
):
    fetch_log = make_fetch_log(lake, 1, 1, ["a", "a", None])
    with patch.object(
        LandingZone, "finish", side_effect=[None, SimulatedCrash]
    ), pytest.raises(SimulatedCrash):
        ingest(lake, *fetch_log)
    assert lake.raw.landed().isEmpty()
    with patch(
        "lauter.plans.ingest.last_bodies", side_effect=AssertionError("sought pages")
    ):
        assert values(ingest(lake, *fetch_log), "n_records") == [3]
    assert values(lake.raw.landed("struct<id:string>"), "record.id") == [None, "a", "a"]


def test_oversized_partition_value_is_quarantined_without_blocking_loads(lake):
    longest_valid = "x" * 247
    oversized = ["x" * 248, "é" * 150, "/" * 90]
    write_raw_file(
        lake,
        MON,
        "a.json",
        [{"id": "a", "country": name} for name in (longest_valid, *oversized)],
    )
    write_raw_file(lake, TUE, "a.json", [{"id": "b"}])
    backfill(lake)
    assert values(lake.silver().latest(), "country") == [None, longest_valid]
    assert values(oversized_table(lake).latest(), "country") == sorted(oversized)
    assert counted(lake) == 2 and reconcile_gold(lake).isEmpty()
