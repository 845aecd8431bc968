"""Test that table loads are idempotent and that incremental loads match a full load."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lauter.operators.counts import reconcile_gold_counts
from lauter.plans.curate import load_curated, validate
from lauter.plans.deliveries import (
    DEDUPLICATION_ROW_RATIO,
    current_rows,
    restate_gold,
    upsert_current,
)
from lauter.plans.history import extend_history, write_change_feed
from tests.support import (
    MON,
    THU,
    TUE,
    WED,
    list_data_files,
    create_df,
    listing,
    rows,
    values,
)

EVENING = datetime(2024, 1, 1, 20, 0, 0, 500)
LATE_ARRIVAL_TIME = datetime(2024, 1, 3, 12)


@pytest.fixture
def listings(spark):
    return lambda *records: create_df(spark, records, "listings")


def test_reloading_curated_date_overwrites_all_its_country_partitions(
    spark, lake, listings
):
    aliases = create_df(spark, [("xa", "Xland")], "country_aliases")
    initial_df = listings(
        listing(1, id="a", country="Y"), listing(2, id=" "), listing(3, TUE, id="a")
    )
    load_curated(lake, initial_df, aliases)
    assert values(lake.table("quarantine", "no_id").latest(), "id") == [" "]
    curated = load_curated(lake, listings(listing(4, id=" b ", country=" XA")), aliases)
    actual = rows(curated.latest(), "extracted_at", "id", "country")
    assert actual == [(MON, "b", "Xland"), (TUE, "a", None)]
    assert any("/country=Xland/" in name for name in list_data_files(curated.path))
    assert lake.table("quarantine", "no_id").is_empty()


def test_validate_keeps_valid_records_and_quarantines_invalid_records_intact(
    lake, listings
):
    valid_fields = {"id": "a", "brewery_type": "micro", "country": "X", "note": "kept"}
    records = listings(
        *[listing(n, **valid_fields) for n in (1, 2, 2)], listing(3, latitude=1.0)
    )
    validate(lake, records)
    validated, quarantine = validate(lake, records)
    assert values(validated.latest(), "record_no") == [2]
    assert rows(quarantine.latest(), "record_no", "note", "reasons") == [
        (1, "kept", "repeated_id"),
        (3, None, "no_id,no_type,no_country,bad_coordinates"),
    ]


def test_late_data_restates_only_affected_extract(lake, listings):
    on_time_records = [listing(1, id="a"), listing(2, TUE, id="a")]
    files_before = list_data_files(restate_gold(lake, listings(*on_time_records)).path)
    for _ in range(2):
        gold = restate_gold(
            lake,
            listings(
                *on_time_records, listing(3, id="b", received_at=LATE_ARRIVAL_TIME)
            ),
        )
    assert gold.head.version == 2
    assert rows(gold.read(1), "extracted_at", "count_id") == [(MON, 1), (TUE, 1)]
    assert rows(gold.read(2), "extracted_at", "count_id") == [(MON, 2), (TUE, 1)]
    assert [str(MON) in name for name in list_data_files(gold.path) - files_before] == [
        True
    ]


def test_late_row_does_not_overwrite_newer_row(lake, listings):
    upsert_current(lake, listings(listing(1, TUE, id="a", note="new")))
    late_records = [
        listing(n, id=key, note="old", received_at=LATE_ARRIVAL_TIME)
        for n, key in enumerate(["a", "b", None], start=2)
    ]
    for _ in range(2):
        current = upsert_current(lake, listings(*late_records))
    assert current.head.version == 1
    assert rows(current_rows(current), "id", "note", "first_seen", "is_listed") == [
        ("a", "new", MON, True),
        ("b", "old", MON, False),
    ]
    assert values(lake.table("quarantine", "null_id").latest(), "record_no") == [4]


@pytest.mark.parametrize(
    "parts", [[[3], [1, 2], [0]], [[2], [1, 2], [3, 2, 1, 0], [0]]]
)
def test_incremental_loads_match_full_load(lake, listings, parts):
    record_groups = [[listing(1, id="a")] * 2, [listing(2)], [listing(3, id="b")]]
    record_groups.append([listing(4, id="c", received_at=EVENING)])
    for part in parts:
        batch_df = listings(*[row for idx in part for row in record_groups[idx]])
        gold = restate_gold(lake, batch_df)
        current = upsert_current(lake, batch_df)
    assert values(gold.latest(), "count_id") == [4]
    assert values(current_rows(current), "id") == ["a", "b", "c"]
    assert values(lake.table("quarantine", "null_id").latest(), "record_no") == [2]


def test_upsert_appends_small_batches_and_compacts_stale_rows(lake, listings):
    def make_extract(day_offset, n_ids):
        return [
            listing(100 * day_offset + n, MON + timedelta(day_offset), id=str(n))
            for n in range(n_ids)
        ]

    current = upsert_current(lake, listings(*make_extract(0, 50), *make_extract(1, 4)))
    assert current.read_loads([1]).count() == 4
    upsert_current(
        lake,
        listings(
            *[
                row
                for n in range(DEDUPLICATION_ROW_RATIO)
                for row in make_extract(2 + n, 50)
            ]
        ),
    )
    assert current.latest().count() == 50
    date_ranges = set(rows(current_rows(current), "first_seen", "last_seen"))
    assert date_ranges == {(MON, MON + timedelta(DEDUPLICATION_ROW_RATIO + 1))}


@pytest.fixture
def four_days(listings):
    names_by_id = {"same": "aaaa", "renamed": "aabb", "away": "a-a-"}
    days = [MON, TUE, WED, THU]
    return listings(
        *[
            listing(10 * idx + n, days[n], id=key, name=name)
            for idx, (key, daily_names) in enumerate(names_by_id.items())
            for n, name in enumerate(daily_names)
            if name != "-"
        ]
    )


def test_history_is_built_incrementally(lake, four_days):
    for day in (MON, TUE, TUE, WED, THU, MON):
        history = extend_history(lake, four_days.filter(F.col("extracted_at") == day))
    assert history.head.version == 3
    assert rows(history.latest(), "id", "valid_from", "valid_to", "name") == [
        ("away", MON, TUE, "a"),
        ("away", WED, THU, "a"),
        ("renamed", MON, WED, "a"),
        ("renamed", WED, None, "b"),
        ("same", MON, None, "a"),
    ]


def test_history_rejects_out_of_order_extract(lake, listings):
    extend_history(lake, listings(listing(1, TUE, id="a")))
    with pytest.raises(ValueError, match="older"):
        extend_history(lake, listings(listing(2, MON, id="a")))


def test_change_feed_contains_before_and_after_values(lake, four_days):
    write_change_feed(lake, four_days, [WED])
    feed = write_change_feed(lake, four_days, [WED]).latest()
    assert rows(feed, "extracted_at", "id", "change", "before.name", "after.name") == [
        (WED, "away", "insert", None, "a"),
        (WED, "renamed", "update", "a", "b"),
    ]


def test_reconciliation_includes_gold_only_groups(spark, listings):
    schema = "extracted_at date, brewery_type string, country string, count_id long"
    gold = create_df(spark, [(MON, None, None, 1), (TUE, "micro", "X", 2)], schema)
    bronze = listings(listing(1, id="a", country=""), listing(2, country="Y"))
    assert rows(reconcile_gold_counts(bronze, gold)) == [
        (MON, None, "Y", 0, None, 0),
        (TUE, "micro", "X", None, 2, -2),
    ]
