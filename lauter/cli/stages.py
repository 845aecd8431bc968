"""CLI commands to run and monitor the pipeline stages, from web service ingestion to gold."""

import logging
from argparse import Namespace
from datetime import UTC, date, datetime

from lauter.cli.common import OUTPUT_OPTION, Commands, JobFailed, option, show
from lauter.frames import create_small_df
from lauter.lake import Lake, Policy
from lauter.operators.profiling import field_drift
from lauter.plans import daily, promote, stage_log, status
from lauter.plans.bronze import LoadReport, SchemaRule, load_bronze
from lauter.plans.ingest import FetchLog, fetch, ingest
from lauter.sources.inputs import read_input, stream_input
from lauter.sources.scratch import materialize
from lauter.streaming import layers, monitoring

# Maps each stream name to its start function and input tables.
STREAMS = {
    "silver": (layers.bronze_to_silver, ["listings"]),
    "extract-counts": (layers.count_extracts, ["listings"]),
    "current-counts": (layers.count_current, ["listings"]),
    "run-progress": (monitoring.track_runs, ["extract_runs", "page_responses"]),
    "fetch-health": (monitoring.watch_health, ["page_responses"]),
}

log = logging.getLogger(__name__)


def _run(lake: Lake, options: Namespace) -> None:
    """Run the pipeline from ingestion to gold for one date and preview the gold table."""
    extract_date = options.date or datetime.now(UTC).date()
    fetch_log = _fetch_sources(lake, options, extract_date)
    report = daily.run_daily(
        lake,
        fetch_log.runs,
        fetch_log.responses,
        [extract_date],
        [options.policy],
        options.schema,
        require_all=bool(options.source),
    )
    _require_landed(lake, extract_date)
    _require_accepted(report)
    show(promote.preview_gold(lake, options.policy))


def _ingest(lake: Lake, options: Namespace) -> None:
    """Fetch one date's listings and land them in the raw layer."""
    fetch_log = _fetch_sources(lake, options, options.date)
    ingest(
        lake,
        fetch_log.runs,
        fetch_log.responses,
        [options.date],
        require_all=bool(options.source),
    )
    _require_landed(lake, options.date)


def _load_bronze(lake: Lake, options: Namespace) -> None:
    """Append one date's raw extract to bronze."""
    _require_accepted(load_bronze(lake, [options.date], options.schema))
    _require_landed(lake, options.date)


def _load_silver(lake: Lake, options: Namespace) -> None:
    """Promote new bronze loads to silver."""
    promote.load_silver(lake, options.policy, evolve=True)


def _load_gold(lake: Lake, options: Namespace) -> None:
    """Aggregate new silver loads into gold counts and preview the gold table."""
    promote.load_gold(lake, options.policy)
    show(promote.preview_gold(lake, options.policy))


def _backfill(lake: Lake, options: Namespace) -> None:
    """Backfill through gold all landed dates that are missing from a table or have changed files."""
    _require_accepted(daily.backfill(lake, options.schema))


def _reload(lake: Lake, options: Namespace) -> None:
    """Reprocess one date through gold, even if its files are unchanged."""
    _require_accepted(daily.reload(lake, [options.date], options.schema))


def _rebuild(lake: Lake, options: Namespace) -> None:
    """Rebuild silver and gold from all bronze loads."""
    daily.rebuild(lake)


def _watch(lake: Lake, options: Namespace) -> None:
    """Stream each raw file into bronze as it lands, instead of batching by date."""
    layers.raw_to_bronze(lake, every=options.every).awaitTermination()


def _stream(lake: Lake, options: Namespace) -> None:
    """Run a streaming query that updates a table as listing or fetch log files arrive."""
    start, table_names = STREAMS[options.stream]
    inputs = [stream_input(lake.spark, options.inputs, name) for name in table_names]
    start(lake, *inputs, every=options.every).awaitTermination()


def _show_status(lake: Lake, options: Namespace) -> None:
    """Show row and ID counts for each load in bronze, silver and gold."""
    show(
        status.layer_status(lake, options.policy).orderBy("load_version", "layer"),
        options.output,
    )


def _show_log(lake: Lake, options: Namespace) -> None:
    """Show what each stage read, wrote or skipped, most recent first."""
    entries_df = stage_log.read_entries(lake)
    show(
        entries_df.orderBy(entries_df.logged_at.desc(), "extracted_at"), options.output
    )


def _reconcile(lake: Lake, options: Namespace) -> None:
    """Reconcile bronze against the raw files and gold against bronze, failing on any mismatch."""
    if extract_dates := lake.raw.days():
        reconciliation = status.reconcile_bronze(
            lake, lake.dataset.columns, extract_dates
        )
        if corrupt_file_count := reconciliation.broken.count():
            log.warning(
                "Broken raw files, which hold no records: %d", corrupt_file_count
            )
        if bronze_mismatch_count := reconciliation.differences.count():
            show(reconciliation.differences.orderBy("extracted_at"), options.output)
            raise JobFailed(
                f"Bronze disagrees with the raw files on {bronze_mismatch_count} sets of values"
            )
    gold_mismatches_df = materialize(status.reconcile_gold(lake), "gold-errors")
    if gold_mismatch_count := gold_mismatches_df.count():
        show(gold_mismatches_df.orderBy("difference"), options.output)
        raise JobFailed(f"Gold disagrees with bronze in {gold_mismatch_count} groups")


def _show_schema_drift(lake: Lake, options: Namespace) -> None:
    """Show added, removed and retyped fields between a date's extract and the previous one."""
    previous_dates = [day for day in lake.raw.days() if day < options.date][-1:]
    fields_df = (
        lake.raw.extracts([*previous_dates, options.date])
        .inspect(["extracted_at"])
        .fields
    )
    show(
        field_drift(fields_df).filter("change <> 'same'").orderBy("field_name"),
        options.output,
    )


def _fetch_sources(lake: Lake, options: Namespace, extract_date: date) -> FetchLog:
    if bool(options.source) == bool(options.recorded):
        raise JobFailed("Give either --source or --recorded")
    if options.recorded:
        table_names = ("extract_runs", "page_responses")
        return FetchLog(
            *[read_input(lake.spark, options.recorded, name) for name in table_names]
        )
    if len(dict(options.source)) < len(options.source):
        raise JobFailed("Each --source needs an id of its own")
    return fetch(
        lake,
        create_small_df(lake.spark, options.source, "source_id bigint, url string"),
        extract_date,
    )


def _require_landed(lake: Lake, extract_date: date) -> None:
    if not lake.raw.has(extract_date):
        raise JobFailed(
            f"Nothing landed for {extract_date}; see {lake.path('audit', 'runs')}"
        )


def _require_accepted(report: LoadReport) -> None:
    if report.rejected:
        raise JobFailed(f"Bronze rejected {', '.join(map(str, report.rejected))}")


def _parse_source(text: str) -> tuple[int, str]:
    source_id, _, url = text.partition("=")
    return int(source_id), url


DATE_OPTION = option(
    "--date", type=date.fromisoformat, required=True, help="the extraction date"
)
DATE_OR_TODAY_OPTION = option(
    "--date", type=date.fromisoformat, help="today in UTC, unless given"
)
SOURCE_OPTION = option(
    "--source",
    type=_parse_source,
    action="append",
    metavar="ID=URL",
    help="a listing to fetch; can be repeated, and all of them must succeed",
)
RECORDED_OPTION = option(
    "--recorded", metavar="DIR", help="take the runs and pages from stored logs"
)
SCHEMA_OPTION = option(
    "--schema",
    type=SchemaRule,
    choices=list(SchemaRule),
    help="by default the rule of the last load, and inferred for the first",
)
POLICY_OPTION = option(
    "--policy", type=Policy, choices=list(Policy), default=Policy.CURRENT
)
INTERVAL_OPTION = option(
    "--every", metavar="INTERVAL", help="keep running, with a batch every '1 minute'"
)
STREAM_OPTION = option("stream", choices=list(STREAMS))
INPUTS_OPTION = option(
    "--inputs", metavar="DIR", required=True, help="holds each input as NAME.parquet"
)

COMMANDS: Commands = {
    "run": (
        _run,
        [
            DATE_OR_TODAY_OPTION,
            SOURCE_OPTION,
            RECORDED_OPTION,
            SCHEMA_OPTION,
            POLICY_OPTION,
        ],
    ),
    "ingest": (_ingest, [DATE_OPTION, SOURCE_OPTION, RECORDED_OPTION]),
    "bronze": (_load_bronze, [DATE_OPTION, SCHEMA_OPTION]),
    "silver": (_load_silver, [POLICY_OPTION]),
    "gold": (_load_gold, [POLICY_OPTION]),
    "backfill": (_backfill, [SCHEMA_OPTION]),
    "reload": (_reload, [DATE_OPTION, SCHEMA_OPTION]),
    "rebuild": (_rebuild, []),
    "watch": (_watch, [INTERVAL_OPTION]),
    "stream": (_stream, [STREAM_OPTION, INPUTS_OPTION, INTERVAL_OPTION]),
    "status": (_show_status, [POLICY_OPTION, OUTPUT_OPTION]),
    "log": (_show_log, [OUTPUT_OPTION]),
    "reconcile": (_reconcile, [OUTPUT_OPTION]),
    "drift": (_show_schema_drift, [DATE_OPTION, OUTPUT_OPTION]),
}
