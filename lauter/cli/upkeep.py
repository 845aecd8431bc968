"""Commands that inspect, repair and maintain a single versioned table."""

import logging
from argparse import Namespace

from lauter.cli.common import (
    ALIASES_OPTION,
    LISTINGS_OPTION,
    OUTPUT_OPTION,
    Commands,
    JobFailed,
    aliases,
    listings,
    option,
    show,
)
from lauter.lake import Lake
from lauter.plans import compaction, maintenance, versions
from lauter.sources.catalog import PublishedTable
from lauter.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def _show_history(lake: Lake, options: Namespace) -> None:
    """List a table's versions."""
    show(versions.history(_resolve_table(lake, options)), options.output)


def _show_diff(lake: Lake, options: Namespace) -> None:
    """Show the rows added to or removed from a table since a given version."""
    table = _resolve_table(lake, options)
    show(
        versions.changes_between(table, options.version, table.head.version),
        options.output,
    )


def _restore(lake: Lake, options: Namespace) -> None:
    """Restore a table to an earlier version."""
    _resolve_table(lake, options).restore(options.version)


def _publish(lake: Lake, options: Namespace) -> None:
    """Publish a table's current snapshot under a name in the catalog."""
    PublishedTable(
        lake.spark, _resolve_table(lake, options).path, options.view
    ).publish()


def _standardize_countries(lake: Lake, options: Namespace) -> None:
    """Replace known country aliases in a table with their canonical names."""
    table = _resolve_table(lake, options)
    if table.partition_by[:1] != ["country"]:
        raise JobFailed(f"{table.path} isn't partitioned by country")
    maintenance.correct_countries(table, aliases(lake, options))


def _drop_closed(lake: Lake, options: Namespace) -> None:
    """Delete all rows for breweries whose latest listing marks them as closed."""
    maintenance.delete_ids(
        _resolve_table(lake, options), maintenance.closed_ids(listings(lake, options))
    )


def _repair(lake: Lake, options: Namespace) -> None:
    """Remove duplicate loads that were appended to a table."""
    show(
        maintenance.repair(_resolve_table(lake, options)).orderBy("load_version"),
        options.output,
    )


def _compact(lake: Lake, options: Namespace) -> None:
    """Compact a table's small files into fewer, larger ones."""
    compaction.compact(_resolve_table(lake, options))


def _expire(lake: Lake, options: Namespace) -> None:
    """Expire a table's older versions and print the directories it no longer references."""
    result = _resolve_table(lake, options).expire(options.keep)
    log.info("Folders removed: %d", len(result.removed))
    if result.reclaimable:
        log.warning(
            "Freed nothing that earlier runs wrote; these folders can be deleted now"
        )
        print("\n".join(result.reclaimable))


def _resolve_table(lake: Lake, options: Namespace) -> VersionedTable:
    layer, _, name = options.table.partition("/")
    table = lake.table(layer, name or lake.dataset.name)
    if table.head is None:
        raise JobFailed(f"There is no table at {table.path}")
    return table


TABLE_OPTION = option(
    "table", help="LAYER, or LAYER/NAME for another table than the dataset's own"
)
VERSION_OPTION = option("--version", type=int, required=True)
VIEW_OPTION = option(
    "--as", dest="view", metavar="NAME", required=True, help="the name to query it by"
)
KEEP_OPTION = option(
    "--keep", type=int, required=True, help="how many of the newest versions to keep"
)

COMMANDS: Commands = {
    "history": (_show_history, [TABLE_OPTION, OUTPUT_OPTION]),
    "diff": (_show_diff, [TABLE_OPTION, VERSION_OPTION, OUTPUT_OPTION]),
    "restore": (_restore, [TABLE_OPTION, VERSION_OPTION]),
    "publish": (_publish, [TABLE_OPTION, VIEW_OPTION]),
    "respell": (_standardize_countries, [TABLE_OPTION, ALIASES_OPTION]),
    "drop-closed": (_drop_closed, [TABLE_OPTION, LISTINGS_OPTION]),
    "repair": (_repair, [TABLE_OPTION, OUTPUT_OPTION]),
    "compact": (_compact, [TABLE_OPTION]),
    "expire": (_expire, [TABLE_OPTION, KEEP_OPTION]),
}
