"""Promotion of loads from bronze to silver and from silver to gold.

Each stage finds pending loads by comparing the source and target logs, so it is idempotent and can
run independently at any time. Every load is promoted once, loads replaced upstream are replaced
downstream too, and a backlog is processed in a single write.
"""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.names import column, make_unique_name
from lauter.lake import Lake, Policy, day_of
from lauter.operators.counts import PREVIEW_LINES, preview
from lauter.plans import stage_log
from lauter.plans.merging import delete_rewritten_rows
from lauter.plans.stage_log import StageLogEntry
from lauter.sources.load_log import VersionError
from lauter.sources.parquet import has_valid_partition_lengths
from lauter.sources.scratch import materialized
from lauter.sources.versioned import LOAD_VERSION, VersionedTable

# Maps the label of each pending load to the source version it is built from.
SourceVersions = dict[str, int]

log = logging.getLogger(__name__)


def load_silver(
    lake: Lake,
    policy: Policy = Policy.CURRENT,
    evolve: bool = False,
    days: Collection[date] = (),
    anew: bool = False,
) -> list[int]:
    """Append one partitioned silver version for each bronze load not yet promoted.

    A load that doesn't match silver's schema is rejected; with `evolve` it may add columns. Rows
    with a partition value too long for a directory name are quarantined in `oversized_table`. The
    stage log records why any of `days` was not loaded. With `anew`, silver is fully refreshed.
    """
    promotion = _Promotion(
        lake, "silver", lake.bronze, lake.silver(policy), policy, anew
    )
    if promotion.origins:
        with stage_log.announced("Parquet", promotion.source.path, promotion.target):
            df = lake.dataset.with_its_columns(promotion.rows())
            is_valid = has_valid_partition_lengths(lake.dataset.partition_by)
            promotion.count(df, F.count("*"), F.count_if(is_valid))
            if affected := promotion.origins_that_lose_rows():
                quarantine = oversized_table(lake, policy)
                invalid_df = with_reason(df.filter(~is_valid))
                for load in quarantine.stage_each(
                    invalid_df, LOAD_VERSION, affected, evolve=True
                ):
                    quarantine.commit(load)
                log.warning(
                    "Set rows with overlong partition values aside in %s",
                    quarantine.path,
                )
                df = df.filter(is_valid)
            promotion.commit(df, evolve)
    return promotion.report(days)


def load_gold(
    lake: Lake,
    policy: Policy = Policy.CURRENT,
    silver: VersionedTable | None = None,
    days: Collection[date] = (),
    anew: bool = False,
) -> list[int]:
    """Append one gold version of per-group counts for each silver load not yet promoted.

    Reads from `silver` if given, otherwise from the policy's silver table. See `load_silver` for
    `days` and `anew`.
    """
    promotion = _Promotion(
        lake, "gold", silver or lake.silver(policy), lake.gold(policy), policy, anew
    )
    if promotion.origins:
        groups = promotion.rows().groupBy(
            LOAD_VERSION, *map(column, lake.dataset.group_by)
        )
        count_id = F.count(column(lake.dataset.counted)).alias("count_id")
        counts = groups.agg(count_id, F.count("*").alias("_n_rows"))
        with (
            stage_log.announced("Parquet", promotion.source.path, promotion.target),
            materialized(lake.spark, counts, "counts") as counts,
        ):
            promotion.count(counts, F.sum("_n_rows"), F.count("*"))
            promotion.commit(counts.drop("_n_rows"))
    return promotion.report(days)


def oversized_table(lake: Lake, policy: Policy = Policy.CURRENT) -> VersionedTable:
    """Return the quarantine table for rows with a partition value too long for a directory name."""
    return lake.table("quarantine", f"{lake.name_under(policy)}_oversized")


def with_reason(oversized: DataFrame) -> DataFrame:
    """Add the quarantine reason column used by `oversized_table`."""
    reason = F.lit("a partition value is too long for a folder name")
    return oversized.withColumn(make_unique_name("reason", oversized.columns), reason)


def preview_gold(
    lake: Lake, policy: Policy = Policy.CURRENT, limit: int = PREVIEW_LINES
) -> DataFrame:
    """Return the first groups of the latest gold load without recomputing the counts."""
    gold = lake.gold(policy)
    if not (loads := gold.loads()):
        raise VersionError(f"No counts have been loaded into {gold.path}")
    latest_df = gold.read_loads([loads[-1].version]).drop(LOAD_VERSION)
    return preview(latest_df, lake.dataset.group_by, limit)


class _Promotion:
    """A single run of a stage, tracking its pending loads and their results."""

    def __init__(
        self,
        lake: Lake,
        stage: str,
        source: VersionedTable,
        target: VersionedTable,
        policy: Policy,
        anew: bool,
    ):
        self.source, self.target = source, target
        self._lake = lake
        self._stage = stage
        self._anew = anew
        promoted = (
            {} if anew else {load.label: load.source for load in target.log.in_effect()}
        )
        is_pinned = policy == Policy.FIRST
        source_versions = {
            load.name: 0 if is_pinned else load.version for load in source.loads()
        }
        self._source_days = set(map(day_of, source_versions))
        self.origins: SourceVersions = {
            label: version
            for label, version in source_versions.items()
            if label not in promoted
            or promoted[label].get("version", version) != version
        }
        self._sizes = dict.fromkeys(self.origins.values(), (0, 0))
        self._versions: list[int] = []

    def rows(self) -> DataFrame:
        """Read the source rows for the pending loads, including their `load_version`."""
        return self.source.read_loads(set(self.origins.values()))

    def count(self, df: DataFrame, n_read: Column, n_written: Column) -> None:
        row_counts = df.groupBy(LOAD_VERSION).agg(n_read, n_written).collect()
        self._sizes |= {
            version: (read, written) for version, read, written in row_counts
        }

    def origins_that_lose_rows(self) -> SourceVersions:
        affected = {
            version
            for version, (read, written) in self._sizes.items()
            if written < read
        }
        return {
            label: version
            for label, version in self.origins.items()
            if version in affected
        }

    def commit(self, df: DataFrame, evolve: bool = False) -> None:
        if not self._anew:
            delete_rewritten_rows(self.target, self.origins)
        staged = self.target.stage_each(df, LOAD_VERSION, self.origins, evolve)
        loads = [
            replace(load, source={"version": self.origins[load.label]})
            for load in staged
        ]
        if self._anew:
            self.target.commit_in_place_of_all(loads)
        else:
            for load in loads:
                self.target.commit(load)
        self._versions = [load.version for load in loads]

    def report(self, days: Collection[date]) -> list[int]:
        """Record the results in the stage log and return the committed versions."""
        entries = [
            StageLogEntry(
                day_of(label),
                stage_log.LOADED,
                None,
                version,
                *self._sizes[source_version],
            )
            for version, (label, source_version) in zip(
                self._versions, self.origins.items()
            )
        ]
        for day in sorted(set(days).difference(map(day_of, self.origins))):
            if day in self._source_days:
                entries.append(
                    StageLogEntry(
                        day, stage_log.SKIPPED, f"{self._stage} has the date's loads"
                    )
                )
            else:
                entries.append(
                    StageLogEntry(
                        day, stage_log.NO_INPUT, "the layer before lacks the date"
                    )
                )
        if not entries:
            entries.append(
                StageLogEntry(
                    None, stage_log.SKIPPED, "the layer before has no new load"
                )
            )
        stage_log.add_entries(self._lake, self._stage, self.target, entries)
        return self._versions
