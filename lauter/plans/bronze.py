"""Ingest the raw layer into bronze, committing one table version per extraction date.

Every load records a fingerprint of its date's raw files. Batch and streaming jobs both compare it
with the current files, so each can skip what the other has loaded and detect dates that have
changed since.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructField, StructType

from lauter.functions.payloads import VARIANT_MAP_TYPE
from lauter.lake import Lake, day_of
from lauter.operators import documents
from lauter.plans import stage_log
from lauter.plans.merging import delete_rewritten_rows
from lauter.plans.stage_log import StageLogEntry
from lauter.sources.load_log import PART_MARK
from lauter.sources.raw import RawExtracts
from lauter.sources.schema_check import SchemaMismatchError, resolve_schema
from lauter.sources.scratch import scratch_tables
from lauter.sources.versioned import RESERVED_COLUMNS

EXTRACTED_AT = StructField("extracted_at", DateType())
LINEAGE_COLUMNS = ("path", "pos")
# Metadata columns added by some loads. They are never shared with a source field of the same name.
OWN_COLUMNS = (*LINEAGE_COLUMNS, *documents.RESCUE_COLUMNS)

# Maps each date to the column type required by each of its source fields.
FieldTypesByDate = dict[date, dict[str, str]]

log = logging.getLogger(__name__)


class SchemaRule(StrEnum):
    """How bronze handles schema drift in the source."""

    INFERRED = "inferred"
    """Infer each date's types. The first load sets the schema; mismatching dates are rejected."""
    EVOLVING = "evolving"
    """Store every field as a string, nested values as JSON, and add a column for each new field."""
    DECLARED = "declared"
    """Store the declared fields, and rescue the JSON of records that contain anything else."""


@dataclass
class LoadReport:
    """The committed version for each loaded date, and the schema error for each rejected date.

    The counts cover the dates whose files were read.
    """

    loaded: dict[date, int] = field(default_factory=dict)
    rejected: dict[date, SchemaMismatchError] = field(default_factory=dict)
    n_records: dict[date, int] = field(default_factory=dict)
    n_broken: dict[date, int] = field(default_factory=dict)


@dataclass(frozen=True)
class _PendingLoad:
    label: str
    source: dict[str, str | int]
    is_first: bool


def load_bronze(
    lake: Lake,
    days: Collection[date],
    rule: SchemaRule | None = None,
    anew: bool = False,
) -> LoadReport:
    """Incrementally load the raw files for `days` into bronze, in ascending date order.

    Dates that are up to date are skipped unless `anew` forces a reload. A date whose files have
    changed is reloaded, overwriting its existing rows. Malformed files are quarantined, and no
    version is committed for a new date without records. Regardless of the number of dates, the raw
    files are read twice: once to validate them and once to load them.

    `rule` defaults to that of the last load, or to schema inference for a new table.
    """
    previous_rules = [
        load.source["rule"] for load in lake.bronze.loads() if "rule" in load.source
    ]
    return _load(
        lake,
        days,
        SchemaRule(rule or [SchemaRule.INFERRED, *previous_rules][-1]),
        anew=anew,
    )


def load_new_files(lake: Lake, days: Collection[date]) -> LoadReport:
    """Load like `load_bronze` with the declared schema, adding each record's `path` and `pos`.

    If a date's only change is added files newer than all its existing ones, just those are appended.
    """
    return _load(lake, days, SchemaRule.DECLARED, by_file=True)


def quarantine_files(lake: Lake, malformed_df: DataFrame) -> None:
    """Record each malformed file once in the `quarantine/files` table. The files are not moved."""
    table = lake.table("quarantine", "files")
    if table.head:
        malformed_df = malformed_df.join(table.latest(), "path", "left_anti")
    staged_load = table.stage(malformed_df, evolve=True)
    if staged_load.write_id:
        version = table.commit(staged_load)
        log.warning("Quarantined broken files in %s, version %d", table.path, version)


def _load(
    lake: Lake,
    days: Collection[date],
    rule: SchemaRule,
    anew: bool = False,
    by_file: bool = False,
) -> LoadReport:
    days, report = set(days), LoadReport()
    loaded_sources = {
        day: load.source
        for load in lake.bronze.loads()
        if (day := day_of(load.name)) in days
    }
    watermarks = {
        day: source["newest"]
        for day, source in loaded_sources.items()
        if by_file and source
    }
    lake.raw.landings.finish()
    with scratch_tables(lake.spark) as store:
        extracts = lake.raw.extracts(list(filter(lake.raw.has, days)), store)
        pending, append_watermarks = {}, {}
        for day, (
            fingerprint,
            latest_mtime,
            older_fingerprint,
        ) in extracts.fingerprints(watermarks).items():
            if (
                anew
                or day not in loaded_sources
                or loaded_sources[day].get("files", fingerprint) != fingerprint
            ):
                if (
                    day in watermarks
                    and loaded_sources[day]["files"] == older_fingerprint
                ):
                    append_watermarks[day] = watermarks[day]
                label = (
                    f"{day}{PART_MARK}{fingerprint}"
                    if day in append_watermarks
                    else str(day)
                )
                source = {
                    "files": fingerprint,
                    "newest": latest_mtime,
                    "rule": rule.value,
                }
                pending[day] = _PendingLoad(
                    label, source, is_first=day not in loaded_sources
                )
        if pending:
            with stage_log.announced("JSON", f"{lake.root}/raw", lake.bronze):
                report = _load_files(
                    lake,
                    extracts.only(pending, append_watermarks),
                    pending,
                    rule,
                    by_file,
                )
    log_entries = [
        _build_log_entry(day, report, day in loaded_sources) for day in sorted(days)
    ]
    stage_log.add_entries(lake, "bronze", lake.bronze, log_entries)
    return report


def _load_files(
    lake: Lake,
    extracts: RawExtracts,
    pending: dict[date, _PendingLoad],
    rule: SchemaRule,
    by_file: bool,
) -> LoadReport:
    bronze = lake.bronze
    evolve = by_file or rule is SchemaRule.EVOLVING
    report, detected_types = _check_files(
        lake, extracts, infer_types=rule is SchemaRule.INFERRED
    )
    types_by_date = {
        day: detected_types.get(day, {})
        for day in pending
        if day in detected_types or not pending[day].is_first
    }
    if rule is SchemaRule.DECLARED:
        passthrough_cols = (
            [*LINEAGE_COLUMNS, EXTRACTED_AT.name] if by_file else [EXTRACTED_AT.name]
        )
        entries_df = extracts.entries(VARIANT_MAP_TYPE)
        records_df = documents.project_records_with_rescue(
            entries_df, lake.dataset.field_types, *passthrough_cols
        )
        schemas = _plan_daily_schemas(
            lake, types_by_date, lambda *_: records_df.schema, evolve, report
        )
    else:
        schemas = _plan_daily_schemas(
            lake, types_by_date, _resolve_columns, evolve, report
        )
        latest_schema = schemas[max(schemas)] if schemas else []
        source_schema = StructType(
            [f for f in latest_schema if documents.SOURCE_FIELD in f.metadata]
        )
        entries_df = extracts.entries(documents.record_type(source_schema))
        records_df = documents.project_records(
            entries_df, source_schema, EXTRACTED_AT.name
        )

    dates_by_label = {pending[day].label: day for day in schemas}
    delete_rewritten_rows(bronze, dates_by_label)
    with documents.variant_parsing_context(lake.spark):
        staged_loads = bronze.stage_each(
            records_df, EXTRACTED_AT.name, dates_by_label, evolve
        )
    for load, (day, schema) in zip(staged_loads, schemas.items()):
        annotated_load = replace(
            load, schema_json=schema.json(), source=pending[day].source
        )
        report.loaded[day] = bronze.commit(annotated_load)
    return report


def _check_files(
    lake: Lake, extracts: RawExtracts, infer_types: bool
) -> tuple[LoadReport, FieldTypesByDate]:
    group_cols = [EXTRACTED_AT.name]
    report = LoadReport()
    types_by_date = {}
    inspection = (
        extracts.inspect(group_cols)
        if infer_types
        else extracts.list_fields(group_cols)
    )
    for day, n_records, n_broken in inspection.sizes.collect():
        report.n_records[day], report.n_broken[day] = n_records, n_broken
    if any(report.n_broken.values()):
        quarantine_files(lake, inspection.broken)
    for row in inspection.fields.collect():
        types = types_by_date.setdefault(row.extracted_at, {})
        if row.field_name is not None:
            types[row.field_name] = (
                documents.infer_column_type(row.kinds) if infer_types else "string"
            )
    return report, types_by_date


def _resolve_columns(
    lake: Lake, types: dict[str, str], table: StructType
) -> StructType:
    """Map a date's source fields to table columns.

    A field reuses any non-reserved column of the same name, regardless of how it was created.
    """
    json_columns = documents.source_fields(table)
    other_columns = set(table.names).difference(json_columns.values())
    reserved = {
        EXTRACTED_AT.name,
        *RESERVED_COLUMNS,
        *other_columns.intersection(OWN_COLUMNS),
    }
    column_mapping = {
        name: name for name in (*lake.dataset.columns, *other_columns - reserved)
    } | json_columns
    return StructType(
        [EXTRACTED_AT, *documents.record_schema(types, column_mapping, reserved)]
    )


def _plan_daily_schemas(
    lake: Lake,
    types_by_date: FieldTypesByDate,
    build_schema: Callable[[Lake, dict[str, str], StructType], StructType],
    evolve: bool,
    report: LoadReport,
) -> dict[date, StructType]:
    """Return the bronze schema after each compatible date, and record rejected dates in `report`."""
    accepted, head = {}, lake.bronze.head
    schema = head.schema if head else StructType()
    for day, types in types_by_date.items():
        load_schema = build_schema(lake, types, schema).toNullable()
        try:
            schema = accepted[day] = _fit_schema_with_source_fields(
                schema, load_schema, evolve or not schema
            )
        except SchemaMismatchError as error:
            report.rejected[day] = error
    return accepted


def _fit_schema_with_source_fields(
    table: StructType, load_schema: StructType, evolve: bool
) -> StructType:
    """Apply `resolve_schema`, preserving the source field metadata of each column in the load."""
    metadata_cols = set(load_schema.names).difference(
        documents.source_fields(load_schema).values()
    )
    if conflicts := metadata_cols.intersection(documents.source_fields(table).values()):
        raise SchemaMismatchError(
            dict.fromkeys(sorted(conflicts), "is a field of the table's records")
        )
    resolved_schema = resolve_schema(table, load_schema, evolve)
    return StructType(
        [
            load_schema[f.name] if f.name in load_schema.names else f
            for f in resolved_schema
        ]
    )


def _build_log_entry(day: date, report: LoadReport, was_loaded: bool) -> StageLogEntry:
    n_records = report.n_records.get(day, 0)
    n_broken = report.n_broken.get(day, 0)
    if day in report.loaded:
        version = report.loaded[day]
        return StageLogEntry(
            day, stage_log.LOADED, None, version, n_records, n_records, n_broken
        )
    if day in report.rejected:
        reason = str(report.rejected[day])
        return StageLogEntry(
            day, stage_log.REJECTED, reason, rows_read=n_records, n_broken=n_broken
        )
    if was_loaded:
        return StageLogEntry(
            day, stage_log.SKIPPED, "bronze has all of the date's files"
        )
    return StageLogEntry(
        day, stage_log.NO_INPUT, "no records have landed", n_broken=n_broken
    )
