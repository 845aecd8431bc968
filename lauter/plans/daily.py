"""Jobs that orchestrate the pipeline stages. Each stage reads the previous stage's stored output.

Any job can be resumed by calling it again, because progress is tracked in the lake's own logs.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from lauter.lake import Lake, Policy, label_loads_by_date
from lauter.operators.dates import distinct_dates
from lauter.plans.bronze import LoadReport, SchemaRule, load_bronze
from lauter.plans.ingest import ingest
from lauter.plans.merging import has_rewritten_rows
from lauter.plans.promote import load_gold, load_silver
from lauter.sources.versioned import VersionedTable


def run_daily(
    lake: Lake,
    runs: DataFrame,
    responses: DataFrame,
    days: Collection[date],
    policies: Sequence[Policy] = (Policy.CURRENT,),
    rule: SchemaRule | None = None,
    require_all: bool = False,
) -> LoadReport:
    """Process the fetched pages for `days` through raw, bronze, silver and gold.

    A date with no successful run stops at the ingest report. With `require_all`, any failed run
    aborts the job at that point. Rerunning a date propagates additional sources and newer
    extracts to gold.
    """
    ingest(lake, runs, responses, days, require_all)
    return raw_to_gold(lake, days, policies, rule)


def raw_to_gold(
    lake: Lake,
    days: Collection[date],
    policies: Sequence[Policy] = (Policy.CURRENT,),
    rule: SchemaRule | None = None,
) -> LoadReport:
    """Load raw extracts through to gold. Dates rejected by bronze reach neither silver nor gold."""
    report = load_bronze(lake, days, rule)
    for policy in policies:
        _promote_bronze_to_gold(lake, days, policy)
    return report


def backfill(lake: Lake, rule: SchemaRule | None = None) -> LoadReport:
    """Load through to gold every landed date that is missing from a table or has changed files."""
    return raw_to_gold(lake, lake.raw.days(), rule=rule)


def reload(
    lake: Lake, days: Collection[date], rule: SchemaRule | None = None
) -> LoadReport:
    """Reprocess `days` through to gold, whether or not their raw files have changed.

    Their existing rows are replaced, even if compacted, but remain available in older versions.
    """
    if missing_days := [day for day in sorted(days) if not lake.raw.has(day)]:
        raise FileNotFoundError(
            f"Nothing has landed for {', '.join(label_loads_by_date(missing_days))}"
        )
    # Fail before modifying any other table if the counts in gold can't be replaced.
    has_rewritten_rows(lake.gold(), label_loads_by_date(days))
    report = load_bronze(lake, days, rule, anew=True)
    _promote_bronze_to_gold(lake, days, Policy.CURRENT)
    return report


def rebuild(lake: Lake) -> None:
    """Rebuild silver and gold from all bronze loads. Each table is replaced atomically."""
    load_silver(lake, evolve=True, anew=True)
    load_gold(lake, anew=True)


def _promote_bronze_to_gold(lake: Lake, days: Collection[date], policy: Policy) -> None:
    # Bronze has already validated the schema, so allow schema evolution in silver.
    load_silver(lake, policy, evolve=True, days=days)
    load_gold(lake, policy, days=days)


def extracts_to_gold(
    lake: Lake, extracts: DataFrame, policy: Policy = Policy.CURRENT
) -> None:
    """Load already typed records with an `extracted_at` column through to gold."""
    append_extracts(lake.bronze, extracts)
    load_silver(lake, policy)
    load_gold(lake, policy)


def append_extracts(table: VersionedTable, extracts: DataFrame) -> list[int]:
    """Append one version for each `extracted_at` not yet in the table, in ascending order."""
    return table.append_each(
        extracts, "extracted_at", label_loads_by_date(distinct_dates(extracts))
    )
