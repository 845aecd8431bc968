from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lauter import Lake
from lauter.plans.versions import changes_between, totals_as_of
from lauter.sources import storage
from lauter.sources.catalog import PublishedTable
from lauter.sources.schema_check import SchemaMismatchError
from tests.support import list_data_files, create_df, rows, values

EDGE_CASE_COUNTRIES = [
    "X",
    "x",
    " X",
    "a/b",
    "Österreich",
    "007",
    "7",
    "%41",
    "a=b",
    "it's ${x} \\[*]\n",
]


@pytest.fixture
def table(lake):
    return lake.table("silver", "things", ["country"])


@pytest.fixture
def things(spark):
    def build_df(*ids, country="X"):
        return create_df(
            spark, [(country, key) for key in ids], "country string, id string"
        )

    return build_df


def reopen_table(lake):
    return Lake(lake.spark, lake.root).table("silver", "things")


def test_versions_are_immutable(lake, table, things):
    table.write(things("a"))
    table.write(things("a", "b"), "append")
    table.write(things("c", country="Y"), "overwrite")
    table.write(things("d"), "append")
    table.restore(1)
    reopened_table = reopen_table(lake)
    ids_by_version = [
        "".join(values(reopened_table.read(version), "id")) for version in range(5)
    ]
    assert ids_by_version == ["a", "aab", "c", "cd", "aab"]
    assert rows(reopened_table.read()) == [("X", "a")]
    assert rows(reopened_table.read_loads([3])) == [("X", "d", 3)]
    operations = [commit.operation for commit in reopened_table.log.commits()]
    assert operations == ["append", "append", "overwrite", "append", "restore"]


def test_save_modes(table, things):
    assert table.write(things("a"), "ignore") == 0
    assert table.write(things("b"), "ignore") is None
    with pytest.raises(FileExistsError):
        table.write(things("c"))
    with pytest.raises(ValueError, match="mode"):
        table.write(things("d"), "upsert")
    assert values(table.latest(), "id") == ["a"]


def test_labelled_writes_are_idempotent(lake, table, things):
    table.write(things("a"), "append", label="monday")
    assert reopen_table(lake).write(things("a"), "append", label="monday") is None
    assert table.append_each(
        things("a", "b"), "id", {"monday": "a", "tuesday": "b"}
    ) == [1]
    assert values(table.latest(), "id") == ["a", "b"]


def test_restore_allows_reusing_labels_of_rolled_back_loads(table, things):
    table.append_each(things("a", "b"), "id", {"monday": "a", "tuesday": "b"})
    table.restore(0)
    assert table.write(things("c"), "append", label="tuesday") == 3
    assert values(table.latest(), "id") == ["a", "c"]
    assert values(table.read_labelled("tuesday"), "id") == ["c"]


def test_empty_load_creates_version(table, things):
    table.write(things())
    assert table.is_empty() and table.latest().columns == ["country", "id"]
    assert table.append_each(things("a"), "id", {"none": "z", "some": "a"}) == [1, 2]
    assert rows(table.latest(stamped=True)) == [("X", "a", 2)]


def test_write_enforces_schema(table, things):
    table.write(things("a"))
    with pytest.raises(SchemaMismatchError) as exc_info:
        table.write(
            things("b").withColumns({"id": F.lit(1), "extra": F.lit("x")}), "append"
        )
    assert set(exc_info.value.faults) == {"id", "extra"}
    with pytest.raises(SchemaMismatchError, match="reserved"):
        table.write(
            things("b").withColumn("load_version", F.lit(9)), "append", evolve=True
        )
    assert table.write(things("b").drop("id"), "append") == 1
    assert values(table.latest(), "id") == [None, "a"]


def test_schema_evolution_preserves_schema_of_earlier_versions(table, things):
    table.write(things("a"))
    table.write(things("b").withColumn("taps.n", F.lit(3)), "append", evolve=True)
    assert rows(table.read(0)) == [("X", "a")]
    assert rows(table.read(1)) == [("X", "a", None), ("X", "b", 3)]


def test_write_rejects_changed_partition_columns(lake, table, things):
    table.write(things("a"))
    with pytest.raises(ValueError, match="partitioned"):
        lake.table("silver", "things", ["id"]).write(things("b"), "append")


def test_failed_write_leaves_table_unchanged(table, things):
    table.write(things("a"))
    with pytest.raises(PySparkException):
        table.write(
            things("b").withColumn("id", F.raise_error("id").cast("string")),
            "overwrite",
        )
    table.stage(things("never committed"))
    assert table.write(things("c"), "append") == 1
    assert values(table.latest(), "id") == ["a", "c"]


def test_partition_values_round_trip_and_can_be_replaced(spark, table, things):
    countries = [*EDGE_CASE_COUNTRIES, "", None]
    table.write(
        create_df(spark, [(c, "old") for c in countries], "country string, id string")
    )
    assert values(table.latest(), "country") == [
        None,
        None,
        *sorted(EDGE_CASE_COUNTRIES),
    ]
    files_before = list_data_files(table.path)
    table.replace_partitions(things("new"), [*EDGE_CASE_COUNTRIES[1:], ""], "update")
    assert rows(table.latest()) == [("X", "new"), ("X", "old")]
    assert table.partitions() == ["X"]
    assert files_before < list_data_files(table.path) and table.read(0).count() == len(
        countries
    )


def test_read_prunes_other_partitions_and_later_versions(table, things):
    table.write(things("a", country="007").union(things("b", country="7")))
    table.write(things("c", country="007"), "append")
    for file_path in list_data_files(table.path):
        if "load_version=0/country=007/" not in file_path:
            Path(table.path, file_path).write_text("spoilt on purpose for this test")
    assert values(table.read(0).filter("country = '007'"), "id") == ["a"]


def test_totals_as_of_matches_per_version_aggregation(table, things):
    table.write(things("a").union(things("b", country="Y")))
    table.write(things("a", None, country=None), "append")
    table.replace_partitions(things("c"), ["Y", ""], "update")
    table.write(things("d"), "overwrite")
    table.restore(2)
    table.drop_loads([0], "repair")
    expected = [
        (version, *count_row)
        for version in table.log.retained()
        for count_row in rows(table.read(version).groupBy("id").count())
    ]
    assert rows(totals_as_of(table, ["id"], n_rows=F.count("*"))) == expected


def test_version_diff_skips_shared_files(table, things):
    table.write(things("shared").union(things("same", "gone", "gone", country="Y")))
    table.replace_partitions(things("same", None, country="Y"), ["Y"], "update")
    changes_df = changes_between(table, 0, 1)
    assert rows(changes_df) == [("Y", None, 1), ("Y", "gone", -2)]
    assert not any("country=X" in uri for uri in changes_df.inputFiles())
    assert rows(changes_between(table, 1, 1)) == []


def test_expire_reports_files_from_earlier_runs_without_deleting_them(
    lake, table, things, monkeypatch
):
    table.write(things("a"))
    table.write(things("b"), "overwrite")
    files_before = list_data_files(table.path)
    monkeypatch.setattr(storage, "_own_paths", set())
    result = reopen_table(lake).expire(keep=1)
    assert result.removed == []
    assert [Path(path).name for path in result.reclaimable] == ["load_version=0"]
    assert list_data_files(table.path) == files_before


def test_expire_deletes_abandoned_load_but_keeps_pending_load(table, things):
    table.stage(things("abandoned"))
    table.write(things("a"))
    pending_load = table.stage(things("b"))
    assert len(table.expire(keep=1).removed) == 1
    table.commit(pending_load)
    assert (
        values(table.latest(), "id") == ["a", "b"]
        and len(list_data_files(table.path)) == 2
    )


def test_catalog_table_reflects_every_commit(spark, lake, things):
    table = PublishedTable(spark, lake.path("silver", "named"), "named", ["country"])
    countries = [*EDGE_CASE_COUNTRIES, None]
    table.write(
        create_df(spark, [(c, "a") for c in countries], "country string, id string")
    )
    assert values(spark.table("named"), "country") == [
        None,
        *sorted(EDGE_CASE_COUNTRIES),
    ]
    table.stage(things("never committed"))
    table.replace_partitions(
        things("b", country="New"), [*EDGE_CASE_COUNTRIES[1:], ""], "update"
    )
    assert rows(spark.sql("SELECT * FROM named")) == [("New", "b"), ("X", "a")]
    table.write(things("c").withColumn("taps", F.lit(2)), "overwrite", evolve=True)
    assert rows(spark.table("named")) == [("X", "c", 2)]
    table.restore(1)
    assert rows(spark.table("named")) == [("New", "b"), ("X", "a")]
