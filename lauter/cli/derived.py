"""Commands that build derived tables from the brewery listings. All are safe to rerun."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.cli.common import (
    ALIASES_OPTION,
    LISTINGS_OPTION,
    OUTPUT_OPTION,
    Commands,
    aliases,
    listings,
    option,
    show,
)
from lauter.lake import Lake
from lauter.plans import curate, deliveries, history, sketches, suggestions
from lauter.plans.ingest import fetch_archive
from lauter.plans.listings import bronze_listings
from lauter.schemas import TABLE_SCHEMAS
from lauter.sources.inputs import read_table
from lauter.sources.parquet import write_parquet


def _validate(lake: Lake, options: Namespace) -> None:
    """Pass sound records to silver/validated, and the others to quarantine/invalid."""
    curate.validate(lake, _read_extracts(lake, options))


def _curate(lake: Lake, options: Namespace) -> None:
    """Store one cleaned row per brewery and extract in silver/curated."""
    curate.load_curated(lake, _read_extracts(lake, options), aliases(lake, options))


def _upsert(lake: Lake, options: Namespace) -> None:
    """Upsert new deliveries into silver/current, which holds the latest row per brewery."""
    deliveries.upsert_current(lake, listings(lake, options))


def _show_current(lake: Lake, options: Namespace) -> None:
    """Show the latest row per brewery in silver/current."""
    show(deliveries.current_rows(deliveries.current_table(lake)), options.output)


def _update_scd2_history(lake: Lake, options: Namespace) -> None:
    """Extend silver/history, which has a row for each period in which a brewery didn't change."""
    history.extend_history(lake, listings(lake, options))


def _capture_changes(lake: Lake, options: Namespace) -> None:
    """Write the inserts, updates and deletes between extracts to silver/changes."""
    history.write_change_feed(lake, listings(lake, options), options.date)


def _restate(lake: Lake, options: Namespace) -> None:
    """Apply new deliveries to gold/restated, restating extracts that have late-arriving rows."""
    deliveries.restate_gold(lake, listings(lake, options))


def _build_sketches(lake: Lake, options: Namespace) -> None:
    """Write cardinality sketches of each extract's ids to gold/id_sketches."""
    sketches.store_sketches(lake, _read_extracts(lake, options))


def _estimate_distinct(lake: Lake, options: Namespace) -> None:
    """Estimate distinct breweries per country over a date range, using the stored sketches."""
    sketches_df = sketches.sketch_table(lake).latest()
    estimates_df = sketches.distinct_ids_between(
        sketches_df, options.since, options.until
    )
    show(estimates_df.orderBy("country"), options.output)


def _suggest_types(lake: Lake, options: Namespace) -> None:
    """Write the predicted type of each new or untyped brewery to gold/suggested_types."""
    suggestions_df = suggestions.suggest_types(
        lake, listings(lake, options), options.retrain
    )
    lake.table("gold", "suggested_types").write(suggestions_df, "overwrite")


def _suggest_countries(lake: Lake, options: Namespace) -> None:
    """Write a country for each brewery that is new or lacks one to gold/suggested_countries."""
    suggestions_df = suggestions.suggest_countries(
        lake, listings(lake, options), aliases(lake, options), options.retrain
    )
    lake.table("gold", "suggested_countries").write(suggestions_df, "overwrite")


def _score_pairs(lake: Lake, options: Namespace) -> None:
    """Write the duplicate probability of each queued pair of listings to gold/pair_scores."""
    pairs_df = read_table(lake.spark, options.pairs, "duplicate_reviews")
    scores_df = suggestions.score_pairs(
        lake, pairs_df, listings(lake, options), options.learn_before, options.retrain
    )
    lake.table("gold", "pair_scores").write(scores_df, "overwrite")


def _export(lake: Lake, options: Namespace) -> None:
    """Export the listings and any fetch logs to a directory, as input for the built-in queries."""
    logs = {
        name: table.latest()
        for name, table in fetch_archive(lake).items()
        if table.head
    }
    for name, df in {"listings": bronze_listings(lake), **logs}.items():
        typed_df = _filter_by_dates(df, options).to(
            StructType.fromDDL(TABLE_SCHEMAS[name])
        )
        write_parquet(typed_df, f"{options.to}/{name}.parquet")


def _read_extracts(lake: Lake, options: Namespace) -> DataFrame:
    return _filter_by_dates(listings(lake, options), options)


def _filter_by_dates(df: DataFrame, options: Namespace) -> DataFrame:
    return df.filter(F.col("extracted_at").isin(options.date)) if options.date else df


DATES_OPTION = option(
    "--date",
    type=date.fromisoformat,
    action="append",
    help="an extraction date to work on, instead of all; can be repeated",
)
REQUIRED_LISTINGS_OPTION = option(
    "--listings", metavar="PATH", required=True, help="the delivered listings"
)
SINCE_OPTION = option(
    "--since", type=date.fromisoformat, required=True, help="the first date"
)
UNTIL_OPTION = option(
    "--until", type=date.fromisoformat, required=True, help="the last date"
)
RETRAIN_OPTION = option(
    "--retrain", action="store_true", help="replace the stored model"
)
PAIRS_OPTION = option(
    "--pairs", metavar="PATH", required=True, help="the queued pairs and their verdicts"
)
LEARN_BEFORE_OPTION = option(
    "--learn-before",
    type=date.fromisoformat,
    required=True,
    help="pairs that were queued before this date are the examples",
)
EXPORT_DIR_OPTION = option("--to", metavar="DIR", required=True)

COMMANDS: Commands = {
    "validate": (_validate, [LISTINGS_OPTION, DATES_OPTION]),
    "curate": (_curate, [LISTINGS_OPTION, DATES_OPTION, ALIASES_OPTION]),
    "upsert": (_upsert, [LISTINGS_OPTION]),
    "current": (_show_current, [OUTPUT_OPTION]),
    "periods": (_update_scd2_history, [LISTINGS_OPTION]),
    "changes": (_capture_changes, [LISTINGS_OPTION, DATES_OPTION]),
    "restate": (_restate, [REQUIRED_LISTINGS_OPTION]),
    "sketch": (_build_sketches, [LISTINGS_OPTION, DATES_OPTION]),
    "distinct": (_estimate_distinct, [SINCE_OPTION, UNTIL_OPTION, OUTPUT_OPTION]),
    "suggest-types": (_suggest_types, [LISTINGS_OPTION, RETRAIN_OPTION]),
    "suggest-countries": (
        _suggest_countries,
        [LISTINGS_OPTION, ALIASES_OPTION, RETRAIN_OPTION],
    ),
    "score-pairs": (
        _score_pairs,
        [LISTINGS_OPTION, PAIRS_OPTION, LEARN_BEFORE_OPTION, RETRAIN_OPTION],
    ),
    "export": (_export, [DATES_OPTION, EXPORT_DIR_OPTION]),
}
