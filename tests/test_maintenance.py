from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lauter.plans import maintenance
from lauter.plans.compaction import compact
from lauter.plans.versions import version_summary
from lauter.queries.tables import compact_silver
from lauter.sources.versioned import HIVE_DEFAULT_PARTITION
from tests import brute_force
from tests.support import MON, TUE, list_data_files, create_df, listing, rows, values


def parse_country_partitions(paths):
    return sorted(path.split("/")[-2].removeprefix("country=") for path in paths)


def test_country_correction_rewrites_only_affected_partitions(spark, lake):
    silver = lake.silver()
    spellings = ["Xland", " XA", "xland", "Other ", None]
    silver.write(
        create_df(
            spark, [listing(n, country=c) for n, c in enumerate(spellings)], "listings"
        )
    )
    files_before = list_data_files(silver.path)
    aliases = create_df(spark, [("xa", "Xland"), ("xland", "Xland")], "country_aliases")
    maintenance.correct_countries(silver, aliases)
    assert values(silver.read(1), "country") == [
        None,
        "Other ",
        "Xland",
        "Xland",
        "Xland",
    ]
    assert values(silver.read_loads([1]), "record_no") == [1, 2]
    assert parse_country_partitions(list_data_files(silver.path) - files_before) == [
        "Xland"
    ]
    assert [
        country for _, country in rows(silver.read(0), "record_no", "country")
    ] == spellings


@pytest.mark.parametrize("partition_by", [["country"], []])
def test_closed_breweries_are_deleted_across_loads_and_countries(
    spark, lake, partition_by
):
    table = lake.table("silver", "things", partition_by)
    monday = [
        listing(1, id="shut", country="X"),
        listing(2, id="back", brewery_type="closed"),
        listing(3),
    ]
    tuesday = [
        listing(4, TUE, id="shut", brewery_type=" Closed"),
        listing(5, TUE, id="back", country="Y"),
    ]
    for extract in (monday, tuesday):
        table.write(create_df(spark, extract, "listings"), "append")
    maintenance.delete_ids(table, maintenance.closed_ids(table.latest()))
    assert values(table.read(2), "record_no") == [2, 3, 5]
    assert rows(version_summary(table))[1:] == [
        (1, "append", 5, 4, MON, TUE),
        (2, "delete", 3, 2, MON, TUE),
    ]


def test_delete_rewrites_only_affected_loads_and_partitions(spark, lake):
    silver = lake.silver()
    for load in ([("a", "X")], [("b", "X"), ("gone", "X"), ("c", "Y")]):
        silver.write(create_df(spark, load, "id string, country string"), "append")
    maintenance.delete_ids(silver, create_df(spark, [("gone",)], "id string"))
    assert rows(silver.latest(stamped=True), "id", "load_version") == [
        ("a", 0),
        ("b", 2),
        ("c", 1),
    ]


LOADS = [
    [("a", None), ("a", None), ("b", "")],
    [("a", None), ("b", ""), ("b", "")],
    [(None, "a"), (None, "a"), ("b", "")],
    [("b", ""), ("a", None), ("a", None)],
    [("a", None), ("b", ""), ("a", None)],
]


def load_all(lake):
    for load in LOADS:
        lake.bronze.write(
            create_df(lake.spark, load, "id string, name string"), "append"
        )


def test_loads_are_duplicates_only_if_row_multisets_match(lake):
    load_all(lake)
    assert rows(maintenance.repair(lake.bronze)) == [
        (0, 3, None, 3),
        (1, 3, None, 3),
        (2, 3, None, 3),
        (3, 3, 0, 0),
        (4, 3, 0, 0),
    ]
    assert maintenance.remove_duplicate_loads(lake.bronze) == {}
    assert lake.bronze.head.version == 5
    assert [lake.bronze.read(version).count() for version in (4, 5)] == [15, 9]


def test_checksum_collision_does_not_drop_distinct_loads(lake, monkeypatch):
    load_all(lake)
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0))
    assert maintenance.remove_duplicate_loads(lake.bronze) == {3: 0, 4: 0}


def test_compaction_leaves_one_file_per_small_partition(spark, data_dir):
    listings = brute_force.read(data_dir, "listings")
    n_rows = Counter(row["country"] or None for row in listings)
    n_ids = Counter(row["country"] or None for row in listings if row["id"] is not None)
    result = compact_silver(spark, data_dir).collect()
    counts = {row.country: (row.n_rows, row.count_id) for row in result}
    assert counts == {country: (n, n_ids[country]) for country, n in n_rows.items()}
    assert all(row.files_before >= row.files_after == 1 for row in result)


def test_compaction_splits_large_partition_into_multiple_files(spark, lake):
    silver = lake.silver()
    country = (
        F.when(F.col("id") % 100 == 0, "small").otherwise("large").alias("country")
    )
    for load in range(4):
        silver.write(
            spark.range(load * 7_000, (load + 1) * 7_000).select(country, "id"),
            "append",
        )
    files_before = list_data_files(silver.path)
    compact(silver, target_bytes=1_000)
    file_counts = Counter(
        parse_country_partitions(list_data_files(silver.path) - files_before)
    )
    assert file_counts["small"] == 1 and 1 < file_counts["large"] < 4
    assert rows(silver.read(4)) == rows(silver.read(3))


def test_compaction_skips_already_compact_partitions(spark, lake):
    silver = lake.silver()
    for countries in (["X", "Y", None], ["X", None]):
        silver.write(
            create_df(spark, [listing(1, country=c) for c in countries], "listings"),
            "append",
        )
    files_before = list_data_files(silver.path)
    for _ in range(2):
        compact(silver)
    assert parse_country_partitions(list_data_files(silver.path) - files_before) == [
        "X",
        HIVE_DEFAULT_PARTITION,
    ]
    assert rows(silver.read(3)) == rows(silver.read(1))


def test_compaction_merges_small_files_without_rewriting_large_file(spark, lake):
    silver = lake.silver()
    for n_rows in (20_000, 2, 3):
        silver.write(spark.range(n_rows).withColumn("country", F.lit("X")), "append")
    compact(silver, target_bytes=100_000)
    assert Counter(values(silver.latest(stamped=True), "load_version")) == {
        0: 20_000,
        3: 5,
    }


def test_compaction_task_input_does_not_exceed_target_bytes(spark, lake):
    silver = lake.silver()
    n_countries = 4 * spark.sparkContext.defaultParallelism
    country = F.nullif(F.col("id") % n_countries, F.lit(0)).cast("string")
    for _ in range(2):
        silver.write(
            spark.range(10 * n_countries).withColumn("country", country), "append"
        )
    files_before = list_data_files(silver.path)
    partition_bytes = Counter()
    task_bytes = Counter()
    for file in (Path(silver.path, name) for name in files_before):
        partition_bytes[file.parent.name] += file.stat().st_size
    target_bytes = 3 * max(partition_bytes.values())
    compact(silver, target_bytes)
    new_files = [Path(name) for name in list_data_files(silver.path) - files_before]
    for file in new_files:
        task_bytes[file.name.split("-")[1]] += partition_bytes[file.parent.name]
    assert len(task_bytes) < len(new_files) == n_countries
    assert max(task_bytes.values()) <= target_bytes
    assert rows(silver.read(2)) == rows(silver.read(1))
