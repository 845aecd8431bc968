"""Archive of raw page response bodies, used to replay an extract offline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.frames import repartition_for_parallelism
from lauter.operators.paging import (
    PAGE_KEY,
    flatten_in_order,
    is_successful_response,
    last_bodies,
    page_sizes,
)
from lauter.sources.storage import escape_glob

ARCHIVED_PAGE_SCHEMA = "run_id bigint, page bigint, body string"


@dataclass(frozen=True)
class ReplayResult:
    """The ordered `records` of an archive, and the run and page of its `unreadable` bodies."""

    records: DataFrame
    unreadable: DataFrame


def get_successful_pages(responses: DataFrame) -> DataFrame:
    """Return the body of each page whose latest response has no error status."""
    pages = last_bodies(
        repartition_for_parallelism(responses, *PAGE_KEY), ["status", "body"]
    )
    return pages.filter(is_successful_response()).drop("status")


def write_archive(responses: DataFrame, path: str, mode: str | None = None) -> None:
    """Write the result of `get_successful_pages` as JSON Lines, one unflattened page per line."""
    get_successful_pages(responses).write.json(path, mode, ignoreNullFields=False)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived pages."""
    return spark.read.json(escape_glob(path), ARCHIVED_PAGE_SCHEMA, mode="FAILFAST")


def replay_archive(
    spark: SparkSession, path: str, fields: Sequence[str]
) -> ReplayResult:
    """Flatten an archive into records numbered within their page and run."""
    pages = read_archive(spark, path)
    sizes_df = page_sizes(pages)
    unreadable_df = sizes_df.filter(F.col("n_records").isNull()).select(*PAGE_KEY)
    return ReplayResult(flatten_in_order(pages, sizes_df, fields), unreadable_df)
