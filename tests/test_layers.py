import json

import pytest
from pyspark.sql import functions as F

from lauter import Lake, Policy
from lauter.plans.bronze import SchemaRule, load_bronze
from lauter.plans.compaction import compact
from lauter.plans.daily import backfill, extracts_to_gold, reload, run_daily
from lauter.plans.listings import bronze_listings
from lauter.plans.maintenance import repair
from lauter.plans.promote import load_gold, load_silver, preview_gold
from lauter.plans.status import layer_status
from lauter.sources.schema_check import SchemaMismatchError
from tests.support import (
    MON,
    THU,
    TUE,
    WED,
    create_df,
    listing,
    write_raw_file,
    make_response,
    rows,
    make_run,
    values,
)

FIRST_EXTRACT = [
    {"id": key, "brewery_type": brewery_type, "country": country, "note": None}
    for key, brewery_type, country in [
        ("a1", "micro", "Velmora"),
        ("a2", "micro", "Velmora"),
        ("a2", "micro", "Velmora"),
        ("a3", "large", "Kaldune"),
        (None, "large", "Öndraland"),
        ("a4", None, "Kaldune"),
        ("a5", "micro", None),
    ]
]
SECOND_EXTRACT = [
    *FIRST_EXTRACT,
    {"id": "a6", "brewery_type": "micro", "country": "Kaldune"},
]


def run_day(lake, day, records, policy=Policy.CURRENT, rule=SchemaRule.INFERRED):
    runs = create_df(
        lake.spark, [make_run(day.day, str(len(records)), "3", day=day)], "extract_runs"
    )
    offsets = range(0, len(records), 3)
    pages = [make_response(n, day.day, n // 3 + 1, records[n : n + 3]) for n in offsets]
    return run_daily(
        lake,
        runs,
        create_df(lake.spark, pages, "page_responses"),
        [day],
        [policy],
        rule,
    )


@pytest.mark.parametrize(
    ("policy", "silver_rows", "gold_rows", "counted"),
    [(Policy.CURRENT, 15, 11, 13), (Policy.FIRST, 14, 10, 12)],
)
def test_two_daily_runs(lake, policy, silver_rows, gold_rows, counted):
    run_day(lake, MON, FIRST_EXTRACT, policy)
    assert rows(preview_gold(lake, policy)) == [
        (1, None, "Kaldune", 1),
        (2, "large", "Kaldune", 1),
        (3, "large", "Öndraland", 0),
        (4, "micro", None, 1),
        (5, "micro", "Velmora", 3),
    ]
    run_day(lake, TUE, SECOND_EXTRACT, policy)
    assert lake.bronze.latest().count() == 15
    assert values(lake.silver(policy).latest(), "note") == [None] * silver_rows
    counts = values(lake.gold(policy).latest(), "count_id")
    assert (len(counts), sum(counts)) == (gold_rows, counted)


def test_failed_stage_skips_downstream_stages(lake):
    assert run_day(lake, MON, []).loaded == {}
    assert lake.bronze.head is None
    run_day(lake, TUE, [{"id": "a"}])
    assert list(run_day(lake, WED, [{"id": 1}]).rejected) == [WED]
    assert lake.silver().labels() == lake.gold().labels() == {str(TUE)}


def test_bronze_infers_types_and_rejects_dates_with_schema_mismatch(lake):
    record = {
        "id": "a",
        "n": 1,
        "x": 1,
        "ok": True,
        "tags": [1],
        "hours": {"to": 5},
        "none": None,
    }
    write_raw_file(lake, MON, "a.json", [record, {"x": 2.0, "id": 7, "huge": 10**20}])
    write_raw_file(lake, TUE, "a.json", [record | {"n": 1.0, "x": 0.5, "new": None}])
    write_raw_file(lake, WED, "a.json", [])
    write_raw_file(lake, THU, "a.json", [{"hours": {"from": "9"}}])
    report = load_bronze(lake, lake.raw.days())
    assert report.loaded == {MON: 0, THU: 1}
    assert set(report.rejected[TUE].faults) == {"n", "new"}
    assert dict(lake.bronze.latest().dtypes) == {
        "extracted_at": "date",
        "hours": "map<string,variant>",
        "huge": "decimal(38,0)",
        "id": "string",
        "n": "bigint",
        "none": "string",
        "ok": "boolean",
        "tags": "array<variant>",
        "x": "double",
    }
    assert values(lake.bronze.latest(), F.to_json("hours")) == [
        None,
        '{"from":"9"}',
        '{"to":5}',
    ]


def test_malformed_files_are_quarantined_once_and_left_in_place(lake):
    # Both files are intentionally malformed.
    contents = {"cut.json": '[{"id": "a"}, {', "zero.json": ""}
    files = [
        write_raw_file(lake, MON, name, content) for name, content in contents.items()
    ]
    for _ in range(2):
        assert load_bronze(lake, [MON]).loaded == {}
    assert rows(lake.table("quarantine", "files").latest()) == [
        (f"raw/extracted_at={MON}/cut.json", "not one JSON array of objects"),
        (f"raw/extracted_at={MON}/zero.json", "no bytes"),
    ]
    assert all(file.exists() for file in files)


def test_schema_evolution_preserves_values_and_propagates_new_columns_to_silver(lake):
    write_raw_file(lake, MON, "a.json", [{"id": "a", "taps": 3}])
    backfill(lake, SchemaRule.EVOLVING)
    write_raw_file(
        lake, TUE, "a.json", [{"ID": "b", "taps": {"n": [4]}, "country": "X"}]
    )
    backfill(Lake(lake.spark, lake.root))
    assert lake.bronze.read(0).columns == ["extracted_at", "id", "taps"]
    assert rows(lake.silver().latest(), "id", "ID_", "taps") == [
        (None, "b", '{"n":[4]}'),
        ("a", None, "3"),
    ]
    assert rows(lake.gold().latest()) == [(None, None, 1), (None, "X", 0)]


def test_declared_schema_keeps_original_json_of_invalid_records(lake):
    invalid_records = [{"id": "b", "latitude": "12,5"}, {"id": "c", "taps": None}]
    write_raw_file(
        lake, MON, "a.json", [{"id": "a", "latitude": "-12.5"}, *invalid_records]
    )
    load_bronze(lake, [MON], SchemaRule.DECLARED)
    loaded = rows(
        lake.bronze.latest(), "id", "latitude", "bad_fields", "extra_fields", "original"
    )
    flags = [row[1:4] for row in loaded]
    assert flags == [(-12.5, "", ""), (None, "latitude", ""), (None, "", "taps")]
    assert [row[4] and json.loads(row[4]) for row in loaded] == [None, *invalid_records]


@pytest.mark.parametrize("rule", SchemaRule)
def test_file_with_duplicate_json_keys_is_loaded(lake, rule):
    write_raw_file(
        lake, MON, "a.json", '[{"id": "a", "hours": {"opens": 8, "opens": 9}}]'
    )
    load_bronze(lake, [MON], rule)
    assert values(lake.bronze.latest(), "id") == ["a"]
    assert lake.table("quarantine", "files").is_empty()


@pytest.mark.parametrize("rule", SchemaRule)
def test_bronze_listings_keep_stable_record_numbers_across_loads(spark, lake, rule):
    for name in "abc":
        write_raw_file(lake, MON, f"{name}.json", [{"id": name, "latitude": "1.5"}] * 3)
    load_bronze(lake, [MON], rule)
    rows_before = rows(bronze_listings(lake))
    write_raw_file(lake, TUE, "a.json", [{"id": "a", "latitude": "n/a"}])
    load_bronze(lake, [TUE], rule)
    listings = bronze_listings(lake)
    assert listings.dtypes == create_df(spark, [], "listings").dtypes
    assert rows(listings)[:9] == rows_before
    assert len(set(values(listings, "record_no"))) == 10
    assert values(listings, "latitude") == [None] + [1.5] * 9


def test_silver_rejects_load_with_schema_mismatch(spark, lake):
    extracts_to_gold(lake, create_df(spark, [listing(1)], "listings"))
    lake.bronze.write(create_df(spark, [(1,)], "taps int"), "append", evolve=True)
    with pytest.raises(SchemaMismatchError, match="taps"):
        load_silver(lake)
    assert lake.silver().head.version == 0


def test_compacted_rows_are_not_promoted_again(spark, lake):
    extracts_to_gold(lake, create_df(spark, [listing(1), listing(2, TUE)], "listings"))
    compact(lake.bronze)
    compact(lake.silver())
    assert load_silver(lake) == load_gold(lake) == []


def test_duplicate_load_removed_by_repair_is_not_promoted(spark, lake):
    for _ in range(2):
        lake.bronze.write(create_df(spark, [listing(1)], "listings"), "append")
    repair(lake.bronze)
    assert load_silver(lake) == [0]
