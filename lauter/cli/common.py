"""Shared CLI helpers for declaring options, reading inputs and displaying results."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from lauter.lake import Lake
from lauter.plans.listings import bronze_listings
from lauter.sources.inputs import read_table
from lauter.sources.parquet import write_parquet
from lauter.sources.scratch import materialized

SHOWN_LINES = 10_000

Option = Callable[[ArgumentParser], object]
# Maps each command name to its job and options. The job's docstring is used as the help text.
Commands = dict[str, tuple[Callable[[Lake, Namespace], None], list[Option]]]

log = logging.getLogger(__name__)


class JobFailed(Exception):
    """An expected job failure, reported without a stack trace."""


def option(flag: str, **kwargs) -> Option:
    """Define a reusable argument that can be added to multiple commands."""
    return lambda parser: parser.add_argument(flag, **kwargs)


LISTINGS_OPTION = option(
    "--listings", metavar="PATH", help="a table of listings to use instead of bronze"
)
ALIASES_OPTION = option(
    "--aliases", metavar="PATH", required=True, help="the table of country spellings"
)
OUTPUT_OPTION = option(
    "--output", metavar="DIR", help="write all rows to this new folder as Parquet"
)


def listings(lake: Lake, options: Namespace) -> DataFrame:
    """Read listings from the `--listings` path, falling back to the lake's bronze table."""
    if options.listings:
        return read_table(lake.spark, options.listings, "listings")
    return bronze_listings(lake)


def aliases(lake: Lake, options: Namespace) -> DataFrame:
    """Read the country alias table from the `--aliases` path."""
    return read_table(lake.spark, options.aliases, "country_aliases")


def show(df: DataFrame, output: str | None = None) -> None:
    """Write the full report to `output` if given; otherwise print it and warn if truncated."""
    if output:
        write_parquet(df, output)
        return
    with materialized(
        df.sparkSession, df.limit(SHOWN_LINES + 1), "report"
    ) as preview_df:
        preview_df.show(SHOWN_LINES, truncate=False)
        if preview_df.count() > SHOWN_LINES:
            log.warning(
                "Only the first %d lines are shown; --output writes all", SHOWN_LINES
            )
