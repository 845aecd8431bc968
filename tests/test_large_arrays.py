"""Test that chunked reads of large files match whole-file reads. All data is synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from lauter.plans.bronze import load_bronze
from lauter.queries import files, layers
from lauter.sources import large_arrays
from lauter.streaming.layers import raw_to_bronze
from tests.support import MON, assert_matches_sql, write_raw_file, rows, values

RECORDS = [
    {"id": n, "note": 'é\n  {"id": 0},\n]' * (n % 7), "taps": [{"n": n}, {}]}
    for n in range(500)
]
RECORDS[7]["note"] = "\\" * 5_000 + '",{'
INDENTED = json.dumps(RECORDS, indent=2, ensure_ascii=False)


@pytest.fixture(autouse=True)
def every_file_is_large(monkeypatch):
    monkeypatch.setattr(large_arrays, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(large_arrays, "CHUNK_BYTES", 211)


def test_array_is_split_across_tasks_regardless_of_indentation(lake):
    for indent in (None, 0, 2, 4):
        write_raw_file(
            lake, MON, f"{indent} 100%.json", json.dumps(RECORDS, indent=indent)
        )
    entries = lake.raw.extracts([MON]).entries("struct<id:int,note:string>")
    actual = rows(
        entries, "path", "pos", "record.id", "record.note", F.spark_partition_id()
    )
    assert [row[1:4] for row in actual] == [
        (r["id"], r["id"], r["note"]) for r in RECORDS
    ] * 4
    assert len({(path, partition_id) for path, *_, partition_id in actual}) > 4


@pytest.mark.parametrize("streamed", [False, True])
def test_malformed_file_is_quarantined_without_loading_valid_chunks(lake, streamed):
    malformed = [
        INDENTED[:-2],
        INDENTED[:-2] + ",",
        INDENTED[:-2] + ",\n]",
        INDENTED[1:],
        INDENTED + INDENTED,
        INDENTED + INDENTED[1:],
        INDENTED + "\n  {",
        INDENTED.replace("\n  {", "\n  null,\n  {", 2),
        "\ufeff" + INDENTED,
        "[{}," + " " * 500 + ",{}]",
        "[{}" + " " * 500 + ",]",
    ]
    for n, content in enumerate(malformed):
        write_raw_file(lake, MON, f"{n}.json", content)
    write_raw_file(lake, MON, "sound.json", [{"id": 1}, {}])
    if streamed:
        raw_to_bronze(lake).awaitTermination()
    else:
        load_bronze(lake, [MON])
    assert values(lake.bronze.latest(), F.col("id").cast("int")) == [None, 1]
    paths = sorted(f"raw/extracted_at={MON}/{n}.json" for n in range(len(malformed)))
    assert values(lake.table("quarantine", "files").latest(), "path") == paths


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"], indirect=True)
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (files.json_scan, files.JSON_TREE_RECORDS_SQL),
        (files.landing_scan, files.ONE_DAY_RECORDS_SQL),
        (layers.load_bronze, layers.INFERRED_BRONZE_SQL),
    ],
    ids=["tree", "one date", "bronze"],
)
def test_query_matches_sql_with_chunked_reads(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
