"""Check that all readers agree on what is valid JSON, using synthetic valid and malformed files."""

from datetime import datetime

import pytest

from lauter.operators import documents
from lauter.queries import audits, files, layers, streams
from tests import awkward_tables
from tests.support import create_df, rows, setting, values

CONTENTS = [
    '[{"id": "nested", "latitude": {"a": 1, "a": 2}, "hours": {"opens": "8", "opens": "9"}}]',
    '[{"id": "first", "id": "last"}]',
    '[{"id": "junk"}],null] <html>',
    '[{"id": "junk"}],"":null} <html>',
    '[{"id": "junk"}],"more":[]',
]


@pytest.fixture
def folder(spark, tmp_path):
    raw_files = [
        (f"raw/extracted_at=2024-03-01/{n}.json", datetime(2024, 3, 1), content)
        for n, content in enumerate(CONTENTS)
    ]
    with setting(spark, "spark.sql.variant.allowDuplicateKeys", "false"):
        yield awkward_tables.write(tmp_path, {"raw_files": raw_files})


@pytest.mark.parametrize(
    "query",
    [
        files.landing_scan,
        layers.load_bronze,
        layers.load_bronze_declared_schema,
        streams.stream_raw_to_bronze,
    ],
)
def test_keeps_last_duplicate_key_and_rejects_files_with_trailing_content(
    spark, folder, query
):
    assert values(query(spark, folder), "id") == ["last", "nested"]


def test_json_scan_is_consistent_with_audits(spark, folder):
    assert rows(files.json_scan(spark, folder), "id", "opens") == [
        ("last", None),
        ("nested", "9"),
    ]
    verdicts = rows(audits.raw_file_audit(spark, folder), "path", "verdict")
    assert [verdict for _, verdict in verdicts] == [
        "ok",
        "ok",
        "broken",
        "broken",
        "broken",
    ]
    drift = rows(audits.schema_drift(spark, folder), "field_name", "n_present")
    assert drift == [("hours", 1), ("id", 2), ("latitude", 1)]


@pytest.mark.parametrize("name", ["note", "_corrupt_record", "ID", "a.b", "né"])
def test_parsing_is_independent_of_field_name(spark, name):
    contents = [
        f'[{{"id": "a", "{name}": "x", "{name}": null}}, {{"{name}": [1, 2], "id": "b"}}, {{}}]',
        '[{"id": "junk"}, ""]',
        '[{"id": "junk"}, []]',
    ]
    raw_df = create_df(
        spark,
        [("file", content) for content in contents],
        "path string, content string",
    )
    schema = documents.record_schema(
        {"id": "string", name: "string"}, named={}, reserved=[]
    )
    records_df = documents.project_records(
        documents.entries(raw_df, documents.record_type(schema)), schema
    )
    field_to_column = documents.source_fields(schema)
    pairs = [
        (row[field_to_column["id"]], row[field_to_column[name]])
        for row in records_df.collect()
    ]
    assert pairs == [("a", None), ("b", "[1,2]"), (None, None)]
