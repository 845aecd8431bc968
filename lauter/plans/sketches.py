"""Approximate distinct brewery counts over any date range, using daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauter.lake import Lake
from lauter.operators.counts import nullify_empty_country
from lauter.operators.dates import distinct_dates
from lauter.plans.merging import replace_days
from lauter.sources.versioned import VersionedTable

# 2**14 registers take 16 KB at most and have a standard error of 0.8%.
SKETCH_BITS = 14


def sketch_table(lake: Lake) -> VersionedTable:
    """Return the table of sketches per extract and country, maintained by `store_sketches`."""
    return lake.table("gold", "id_sketches", ["extracted_at"])


def store_sketches(lake: Lake, listings: DataFrame) -> VersionedTable:
    """Write an id sketch per extract and country to `gold/id_sketches`, overwriting those dates."""
    # Sketches ignore empty strings, so add a prefix to ensure that an empty id is counted.
    sketch = F.hll_sketch_agg(F.concat(F.lit("id:"), "id"), SKETCH_BITS)
    summaries = (
        nullify_empty_country(listings)
        .groupBy("extracted_at", "country")
        .agg(F.count("id").alias("count_id"), sketch.alias("sketch"))
    )
    table = sketch_table(lake)
    replace_days(table, summaries, distinct_dates(listings))
    return table


def distinct_ids_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct id count per country from `start_date` to `end_date`, inclusive."""
    return (
        sketches.filter(F.col("extracted_at").between(start_date, end_date))
        .groupBy("country")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_ids"))
    )


def running_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct id counts per country."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("country").orderBy("extracted_at")
    )
    return sketches.select(
        "extracted_at",
        "country",
        "count_id",
        F.hll_sketch_estimate("sketch").alias("ids_on_date"),
        F.hll_sketch_estimate(cumulative_sketch).alias("ids_to_date"),
    )
