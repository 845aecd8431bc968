"""Track what each stage read, wrote or skipped, in runtime logs and an audit log in the lake."""

import json
import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauter.frames import create_empty_df
from lauter.lake import Lake
from lauter.sources.storage import Folder
from lauter.sources.versioned import VersionedTable

LOADED = "loaded"
SKIPPED = "skipped"
NO_INPUT = "no_input"
REJECTED = "rejected"
STAGE_LOG_SCHEMA = (
    "logged_at timestamp_ntz, stage string, table_name string, extracted_at date, outcome string, "
    "reason string, load_version bigint, rows_read bigint, rows_written bigint, n_broken bigint"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageLogEntry:
    """The outcome of a stage for one extraction date or one undated load."""

    extracted_at: date | None
    outcome: str
    reason: str | None = None
    load_version: int | None = None
    rows_read: int | None = None
    rows_written: int | None = None
    n_broken: int | None = None

    def __str__(self) -> str:
        if self.outcome != LOADED:
            return f"nothing loaded, as {self.reason}"
        row_counts = f"read {self.rows_read} rows, wrote {self.rows_written}"
        return f"{row_counts} as version {self.load_version}"


@contextmanager
def announced(format: str, source: str, target: VersionedTable) -> Iterator[None]:
    """Log the source and target before the wrapped block runs and after it succeeds."""
    log.info(
        "Reading %s from %s, and writing Parquet to %s", format, source, target.path
    )
    yield
    log.info("Read %s from %s, and wrote Parquet to %s", format, source, target.path)


def add_entries(
    lake: Lake, stage: str, table: VersionedTable, entries: Collection[StageLogEntry]
) -> None:
    """Log the entries of one stage run and append them to the audit log as a single small file."""
    now = datetime.now(UTC).replace(tzinfo=None)
    run_info = {
        "logged_at": now.isoformat(),
        "stage": stage,
        "table_name": table.path.split("/")[-1],
    }
    for entry in entries:
        level = logging.WARNING if entry.outcome == REJECTED else logging.INFO
        log.log(level, "%s, %s: %s", stage, entry.extracted_at or "no date", entry)
    if lines := [
        json.dumps(run_info | asdict(entry), default=str) for entry in entries
    ]:
        _log_folder(lake).create(
            f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.jsonl", "\n".join(lines)
        )


def read_entries(lake: Lake) -> DataFrame:
    """Read the full audit log. `attempt` is the 1-based run number per stage, table and date."""
    folder = _log_folder(lake)
    reader = lake.spark.read.format("json").schema(STAGE_LOG_SCHEMA)
    entries = (
        folder.load(reader)
        if folder.exists()
        else create_empty_df(lake.spark, STAGE_LOG_SCHEMA)
    )
    window = Window.partitionBy("stage", "table_name", "extracted_at").orderBy(
        "logged_at"
    )
    return entries.select(
        F.dense_rank().over(window).cast("bigint").alias("attempt"), "*"
    )


def _log_folder(lake: Lake) -> Folder:
    return Folder(lake.spark, lake.path("audit", f"{lake.dataset.name}_stages"))
