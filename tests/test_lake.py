import pytest
from pyspark.errors import AnalysisException

from lauter.schemas import RECORD_TYPES
from lauter.sources.json_files import scan_json
from lauter.sources.packed import unpack_files
from tests.support import (
    MON,
    TUE,
    list_data_files,
    create_df,
    write_raw_file,
    rows,
    values,
)


@pytest.fixture
def things(spark):
    return create_df(spark, [("a", "007"), ("b", "010")], "id string, country string")


@pytest.mark.parametrize("format", ["parquet", "versioned"])
def test_partition_values_are_read_as_strings(lake, things, format):
    lake.write(things, format, "silver", "things", partition_by="country")
    assert rows(lake.read(format, "silver", "things")) == rows(things)


def test_parquet_write_without_mode_fails_and_preserves_existing_files(lake, things):
    lake.write(things, "parquet", "bronze", "things")
    files_before = list_data_files(lake.root)
    with pytest.raises(AnalysisException):
        lake.write(things, "parquet", "bronze", "things")
    assert list_data_files(lake.root) == files_before


def test_unsupported_format_or_missing_name_raises(lake, things):
    with pytest.raises(ValueError, match="format"):
        lake.read("csv", "bronze", "things")
    with pytest.raises(ValueError, match="format"):
        lake.write(things, "json", "bronze", "things")
    with pytest.raises(ValueError, match="name"):
        lake.read("parquet", "bronze")
    with pytest.raises(ValueError, match="name"):
        lake.write(things, "parquet", "bronze", None)


def test_dropping_catalog_table_keeps_data_files(spark, lake, things):
    lake.write(things, "catalog", "gold", "plain_things")
    assert rows(spark.table("plain_things")) == rows(things)
    spark.sql("DROP TABLE plain_things")
    assert rows(lake.read("parquet", "gold", "plain_things")) == rows(things)


def test_partitioned_catalog_table_keeps_version_history(spark, lake, things):
    lake.write(things, "catalog", "gold", "kept_things", partition_by="country")
    lake.write(
        things.filter("id = 'b'"),
        "catalog",
        "gold",
        "kept_things",
        "overwrite",
        "country",
    )
    assert rows(spark.table("kept_things")) == [("b", "010")]
    assert rows(lake.read("versioned", "gold", "kept_things")) == rows(things)


def test_json_scan_merges_nested_schemas_across_files(spark, lake):
    write_raw_file(
        lake,
        MON,
        "a.json",
        [{"z": 1, "a": None, "m": 1, "o": {"k": [1], "VOID": None}}],
    )
    write_raw_file(
        lake, TUE, "deep/b.json", [{"m": "1", "o": {"OBJECT<": {}}, "f": 0.5}]
    )
    # Both files are intentionally malformed.
    write_raw_file(lake, TUE, "cut.json", '[{"lost": 1}, {')
    write_raw_file(lake, TUE, "no bytes.json", "")
    scan = scan_json(spark, lake.root)
    assert dict(scan.records.dtypes) == {
        "source_file": "string",
        "a": "string",
        "f": "double",
        "m": "variant",
        "o": "struct<OBJECT<:map<string,variant>,VOID:string,k:array<bigint>>",
        "z": "bigint",
    }
    assert rows(scan.records.selectExpr("to_json(m)", "o.k[0]")) == [
        ('"1"', None),
        ("1", 1),
    ]
    malformed_files = [path.split("/")[-1] for path in values(scan.broken, "path")]
    assert malformed_files == ["cut.json", "no bytes.json"]


def test_reads_single_json_file_by_name(lake):
    write_raw_file(lake, MON, "a.json", [{"id": "a"}])
    records = lake.read("json", "raw", f"extracted_at={MON}/a.json")
    assert values(records, "id") == ["a"]


def test_reads_only_requested_date_partition(lake):
    write_raw_file(
        lake, MON, "a.json", [{"id": "a", "latitude": "1.5", "longitude": 2}]
    )
    write_raw_file(lake, TUE, "b.json", [{"id": "b"}])
    records = lake.raw.scan(MON, RECORD_TYPES).records
    assert rows(records, "extracted_at", "id", "latitude", "longitude") == [
        (MON, "a", None, 2.0)
    ]
    assert values(lake.raw.extracts([MON]).listing, "path") == [
        f"raw/extracted_at={MON}/a.json"
    ]
    assert values(lake.read("json", "raw", day=TUE), "id") == ["b"]


def test_reading_missing_date_partition_raises(lake):
    write_raw_file(lake, MON, "a.json", [])
    with pytest.raises(FileNotFoundError, match=str(TUE)):
        lake.read("json", "raw", day=TUE)


def test_unpack_files_prevents_path_traversal(spark, tmp_path):
    files = create_df(
        spark, [("../out.json", "é"), ("/a/b.json", "")], "path string, content string"
    )
    unpack_files(files, str(tmp_path / "root"))
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    assert sorted(path.read_text("utf-8") for path in tmp_path.rglob("*.json")) == [
        "",
        "é",
    ]
