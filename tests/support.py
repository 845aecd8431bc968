"""Helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, time
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.schemas import TABLE_SCHEMAS

MON, TUE, WED, THU = (date(2024, 1, day) for day in (1, 2, 3, 4))


def create_arrow_table(records, schema):
    """Create an Arrow table from dicts or tuples, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, records, schema):
    """Create a DataFrame. `schema` is either an input table name or a DDL string."""
    return spark.createDataFrame(
        create_arrow_table(records, schema), TABLE_SCHEMAS.get(schema, schema)
    )


def listing(record_no, day=MON, **fields):
    received_at = datetime.combine(day, time(1))
    return {
        "record_no": record_no,
        "extracted_at": day,
        "received_at": received_at,
        **fields,
    }


def make_run(run_id, total, per_page, source_id=1, day=MON):
    return {
        "run_id": run_id,
        "source_id": source_id,
        "extracted_at": day,
        "started_at": datetime.combine(day, time(1, run_id % 60)),
        "meta_body": json.dumps({"total": total, "per_page": per_page}),
    }


def make_response(response_id, run_id, page, body, status=200, **fields):
    return {
        "response_id": response_id,
        "run_id": run_id,
        "page": page,
        "requested_at": datetime(2024, 1, 1, 1, 0, response_id % 60),
        "status": status,
        "from_cache": False,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **fields,
    }


def write_raw_file(lake, day, name, content):
    """Write a file directly to the raw layer, as an external tool would."""
    path = Path(lake.root, "raw", f"extracted_at={day}", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=2), "utf-8"
    )
    return path


def rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def values(df, column):
    return [value for (value,) in rows(df, column)]


def list_data_files(path):
    return {str(file.relative_to(path)) for file in Path(path).rglob("part-*")}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, key, value):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if previous is None else spark.conf.set(key, previous)


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if not isinstance(value, float):
        return value
    return (
        "NaN"
        if math.isnan(value)
        else 0.0 if abs(value) < 1e-9 else float(f"{value:.9g}")
    )


def _to_multiset(table):
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame matches the SQL result in column names, types and rows.

    Row order is ignored, but duplicate counts must match.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    extra = _to_multiset(actual) - _to_multiset(expected)
    missing = _to_multiset(expected) - _to_multiset(actual)
    assert (
        not extra and not missing
    ), f"Surplus {list(extra)[:5]}, missing {list(missing)[:5]}"
