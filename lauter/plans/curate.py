"""Jobs that clean and validate listings and quarantine invalid records."""

from pyspark.sql import DataFrame

from lauter.functions.text import is_blank
from lauter.lake import Lake
from lauter.operators.cleaning import find_rule_violations, clean_listings
from lauter.operators.dates import distinct_dates
from lauter.operators.latest import daily_listings, deduplicate_by_key
from lauter.operators.skew import skew_join
from lauter.plans.merging import replace_days
from lauter.sources.scratch import materialize
from lauter.sources.versioned import VersionedTable


def load_curated(lake: Lake, listings: DataFrame, aliases: DataFrame) -> VersionedTable:
    """Store one cleaned row per brewery and extract in `silver/curated`, by date and country.

    Rows without an id go to `quarantine/no_id` as they came. In both tables, the dates of
    `listings` are replaced and all others stay.
    """
    days = distinct_dates(listings)
    curated = lake.table("silver", "curated", ["extracted_at", "country"])
    quarantine = lake.table("quarantine", "no_id", ["extracted_at"])
    replace_days(quarantine, listings.filter(is_blank("id")), days)
    value_cols = listings.drop("extracted_at", "id").columns
    replace_days(
        curated, daily_listings(clean_listings(listings, aliases), *value_cols), days
    )
    return curated


def validate(lake: Lake, listings: DataFrame) -> tuple[VersionedTable, VersionedTable]:
    """Send each record to `silver/validated` or, with its reasons, to `quarantine/invalid`.

    The dates of `listings` are replaced in both tables, which are returned in that order.
    """
    days = distinct_dates(listings)
    violations = materialize(find_rule_violations(listings), "faults")
    invalid_df = deduplicate_by_key(
        skew_join(listings, violations, ["record_no"]), "record_no"
    )
    valid_df = deduplicate_by_key(listings, "record_no").join(
        violations, "record_no", "left_anti"
    )

    validated = lake.table("silver", "validated", ["extracted_at"])
    quarantine = lake.table("quarantine", "invalid", ["extracted_at"])
    replace_days(quarantine, invalid_df, days)
    replace_days(validated, valid_df, days)
    return validated, quarantine
