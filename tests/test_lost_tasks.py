"""Test that results stay correct when tasks fail mid-write and Spark retries them."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from lauter.queries import curation, layers, pages
from tests.support import assert_matches_sql


@pytest.fixture
def deaths(spark, monkeypatch, tmp_path):
    """Fail each write task's first attempt after its last row, leaving a marker file."""

    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            (tmp_path / f"died-{task.taskAttemptId()}").touch()
            raise OSError("This loss of an executor is made up for the test")

    def make_failing_writer(df):
        renamed = df.toDF(*[f"column_{n}" for n in range(len(df.columns))])
        return DataFrameWriter(
            renamed.mapInArrow(fail_first_attempt, renamed.schema).toDF(*df.columns)
        )

    monkeypatch.setattr(type(spark.range(0)), "write", property(make_failing_writer))
    return lambda: len(list(tmp_path.glob("died-*")))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (layers.api_to_gold, layers.FETCHED_GOLD_SQL),
        (pages.fetch_live_listing, pages.FETCH_SUMMARY_SQL),
        (curation.validate_listings, curation.INVALID_LISTINGS_SQL),
    ],
    ids=["all stages", "fetcher", "salted join"],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, as_if_large, deaths, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
    assert deaths() > 0
