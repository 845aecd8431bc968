"""Change detection for breweries across consecutive full extracts.

Listings are first deduplicated to one row per extract and id. A window partitioned by id therefore
holds at most one row per extraction date, regardless of duplicates in the source.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.text import folded, concat_matching_names
from lauter.operators.dates import date_array, fill_dates, with_next_date
from lauter.operators.latest import daily_listings, filter_non_null_ids
from lauter.schemas import RECORD_FIELDS

COMPARED_FIELDS = tuple(name for name in RECORD_FIELDS if name != "id")


def _over_id_window(expr: Column) -> Column:
    return expr.over(Window.partitionBy("id").orderBy("extracted_at"))


def build_change_feed(listings: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the inserts, updates and deletes on each of `dates` relative to the previous date.

    `before` and `after` hold the old and new records. `changed_fields` lists fields that differ.
    """
    records = with_next_date(
        daily_listings(listings, "record_no", *COMPARED_FIELDS), dates
    ).select(
        "id",
        "extracted_at",
        "next_date",
        F.struct("record_no", *COMPARED_FIELDS).alias("record"),
    )
    in_previous_extract = _over_id_window(F.lag("next_date")) == F.col("extracted_at")
    in_next_extract = _over_id_window(F.lead("extracted_at")).eqNullSafe(
        F.col("next_date")
    )
    windowed = records.withColumns(
        {
            "previous": F.when(in_previous_extract, _over_id_window(F.lag("record"))),
            "stays": in_next_extract,
        }
    )

    def build_event(date_col: str, before: Column, after: Column) -> Column:
        row_images = before.alias("before"), after.alias("after")
        return F.struct(F.col(date_col).alias("extracted_at"), *row_images)

    record = F.col("record")
    previous = F.col("previous")
    upsert_event = build_event("extracted_at", previous, record)
    delete_event = F.when(
        ~F.col("stays"), build_event("next_date", record, F.lit(None))
    )
    events = windowed.select("id", F.inline(F.array(upsert_event, delete_event)))

    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_fields = concat_matching_names(
        {f: ~before[f].eqNullSafe(after[f]) for f in COMPARED_FIELDS}
    )
    return (
        events.filter(F.col("extracted_at").isNotNull())
        .withColumn("change", change_type)
        .withColumn(
            "changed_fields", F.when(F.col("change") == "update", changed_fields)
        )
        .filter(~F.col("changed_fields").eqNullSafe(""))
        .select("extracted_at", "id", "change", "changed_fields", "before", "after")
    )


def build_validity_periods(
    snapshots: DataFrame, dates: Sequence[date], tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge rows with equal `tracked_cols` on consecutive `dates` into SCD Type 2 periods.

    Each input row is an id observed on `extracted_at` and known to be unchanged since `valid_from`.
    A period's `valid_to` is exclusive, and null while the period is open.
    """
    values = F.struct(*tracked_cols)
    continues_period = _over_id_window(
        F.lag(F.struct("next_date", values))
    ) == F.struct(F.col("extracted_at").alias("next_date"), values)
    return (
        with_next_date(snapshots, dates)
        .withColumn("starts", ~F.coalesce(continues_period, F.lit(False)))
        .withColumns(
            {
                "valid_from": _over_id_window(
                    F.max(F.when(F.col("starts"), F.col("valid_from")))
                ),
                "ends": _over_id_window(F.lead("starts", default=True)),
            }
        )
        .filter("ends")
        .select("id", "valid_from", F.col("next_date").alias("valid_to"), *tracked_cols)
    )


def type_transitions(listings: DataFrame) -> DataFrame:
    """Count breweries whose type differs from their last non-null type, per date and transition."""
    brewery_types = daily_listings(listings, "brewery_type").withColumn(
        "to_type", folded("brewery_type")
    )
    return (
        brewery_types.filter(F.col("to_type").isNotNull())
        .withColumn("from_type", _over_id_window(F.lag("to_type")))
        .filter(F.col("from_type") != F.col("to_type"))
        .groupBy("extracted_at", "from_type", "to_type")
        .agg(F.count("*").alias("n_breweries"))
    )


def compute_cohort_retention(listings: DataFrame) -> DataFrame:
    """Group ids into cohorts by first-seen date and compute retention from that date onward."""
    cohort_counts = (
        filter_non_null_ids(listings)
        .groupBy("id")
        .agg(F.collect_set("extracted_at").alias("days"))
        .select(
            F.array_min("days").alias("first_seen"),
            F.explode("days").alias("extracted_at"),
        )
        .groupBy("first_seen", "extracted_at")
        .agg(F.count("*").alias("n_listed"))
    )
    cohort_size = F.max("n_listed").over(Window.partitionBy("first_seen"))
    return (
        fill_dates(cohort_counts, ["first_seen"], date_array(listings))
        .filter(F.col("extracted_at") >= F.col("first_seen"))
        .select(
            "first_seen",
            "extracted_at",
            cohort_size.alias("cohort_size"),
            F.zeroifnull("n_listed").alias("n_listed"),
        )
        .withColumn("retention", F.col("n_listed") / F.col("cohort_size"))
    )
