"""CLI for pipeline stages, derived tables, table maintenance and built-in queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException

from lauter.cli import derived, stages, upkeep
from lauter.cli.common import JobFailed
from lauter.lake import BREWERIES, Dataset, Lake
from lauter.plans.ingest import RunsFailed
from lauter.queries.index import all_queries
from lauter.session import build_session
from lauter.sources.parquet import write_parquet
from lauter.sources.schema_check import SchemaMismatchError

# Errors with self-explanatory messages, logged without a stack trace.
EXPECTED_ERRORS = (
    JobFailed,
    RunsFailed,
    FileNotFoundError,
    SchemaMismatchError,
    StreamingQueryException,
)

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 0 only if it fully succeeded."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lauter").setLevel(logging.INFO)
    try:
        options.command(options)
    except EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _list_queries(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _run_query(options: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    query = all_queries().get(options.name)
    if query is None:
        raise JobFailed(
            f"There is no query {options.name}; `lauter queries` lists them"
        )
    result_df = query(build_session(), options.data_dir)
    if options.output:
        write_parquet(result_df, options.output)
    else:
        result_df.show()


def _run_lake_job(options: Namespace) -> None:
    default_field_types = BREWERIES.declared if options.name == BREWERIES.name else {}
    dataset = Dataset(
        options.name,
        options.partition_by,
        options.group_by,
        options.counted,
        options.declared or default_field_types,
    )
    options.job(Lake(build_session(), options.root, dataset), options)


def _parse_column_list(text: str) -> tuple[str, ...]:
    return tuple(filter(None, text.split(",")))


def _parse_field_types(text: str) -> dict[str, str]:
    return dict(field.rsplit(":", 1) for field in _parse_column_list(text))


def _build_parser() -> ArgumentParser:
    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument("root", help="the path or URI of the lake")
    group = lake_parser.add_argument_group("dataset, if it isn't the brewery listing")
    group.add_argument("--name", default=BREWERIES.name)
    group.add_argument(
        "--partition-by", type=_parse_column_list, default=BREWERIES.partition_by
    )
    group.add_argument(
        "--group-by", type=_parse_column_list, default=BREWERIES.group_by
    )
    group.add_argument("--counted", default=BREWERIES.counted)
    group.add_argument("--declared", type=_parse_field_types, metavar="FIELD:TYPE,...")

    parser = ArgumentParser(prog="lauter", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in (
        stages.COMMANDS | derived.COMMANDS | upkeep.COMMANDS
    ).items():
        command_parser = commands.add_parser(
            name, parents=[lake_parser], help=job.__doc__, description=job.__doc__
        )
        command_parser.set_defaults(command=_run_lake_job, job=job)
        for add_option in options:
            add_option(command_parser)

    commands.add_parser("queries", help=_list_queries.__doc__).set_defaults(
        command=_list_queries
    )
    query_parser = commands.add_parser("query", help=_run_query.__doc__)
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument("name")
    query_parser.add_argument(
        "data_dir", help="the folder that holds each input table as NAME.parquet"
    )
    query_parser.add_argument(
        "--output", help="write all rows to this new folder instead of showing 20"
    )
    return parser
