"""Per-load counts and reconciliation checks for the lake's layers, computed from the data files."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from lauter.frames import create_empty_df, union_all
from lauter.functions.names import column
from lauter.functions.payloads import STRING_MAP_TYPE
from lauter.functions.text import empty_as_null
from lauter.lake import Lake, Policy
from lauter.operators.counts import find_count_mismatches, grouped_count
from lauter.operators.documents import find_malformed_documents, source_fields
from lauter.plans.versions import load_dates
from lauter.sources.parquet import has_valid_partition_lengths
from lauter.sources.scratch import materialize
from lauter.sources.versioned import LOAD_VERSION, VersionedTable

LAYER_STATUS_SCHEMA = (
    "layer string, load_version bigint, extracted_at date, n_rows bigint, n_ids bigint"
)


@dataclass(frozen=True)
class RawComparison:
    """Raw-to-bronze reconciliation: count mismatches (`differences`) and bad files (`broken`)."""

    differences: DataFrame
    broken: DataFrame


def layer_status(lake: Lake, policy: Policy = Policy.CURRENT) -> DataFrame:
    """Count rows and ids per load in bronze, silver and gold. A date's id counts should match."""
    n_ids = F.count(column(lake.dataset.counted))
    layers = [
        ("bronze", lake.bronze, n_ids),
        ("silver", lake.silver(policy), n_ids),
        ("gold", lake.gold(policy), F.sum("count_id")),
    ]
    summaries = [
        _summarize_loads(layer, table, n_ids)
        for layer, table, n_ids in layers
        if table.head
    ]
    return union_all([create_empty_df(lake.spark, LAYER_STATUS_SCHEMA), *summaries])


def reconcile_gold(lake: Lake) -> DataFrame:
    """Return the groups whose gold count differs from a recount of bronze, with both counts.

    Counts are compared per date unless gold has undated loads, such as those written by streaming.
    """
    dataset = lake.dataset
    gold = lake.gold().latest(stamped=True).join(load_dates(lake.gold()), LOAD_VERSION)
    date_keys = (
        ["extracted_at"] if gold.filter(F.isnull("extracted_at")).isEmpty() else []
    )
    bronze = dataset.with_its_columns(lake.bronze.latest())
    bronze = bronze.filter(has_valid_partition_lengths(dataset.partition_by))
    # Gold is aggregated from silver, where empty partition values are stored as null.
    string_cols = [
        name for name in dataset.partition_by if (name, "string") in bronze.dtypes
    ]
    normalized = bronze.withColumns({name: empty_as_null(name) for name in string_cols})
    expected_counts = grouped_count(
        normalized, [*date_keys, *dataset.group_by], dataset.counted
    )
    return find_count_mismatches(expected_counts, gold)


def reconcile_bronze(
    lake: Lake, fields: Sequence[str], days: Collection[date] | None = None
) -> RawComparison:
    """Reconcile bronze against the raw files, for all dates or only `days`.

    Records are grouped by date and by the string values of `fields`. Each group whose counts differ
    is reported with `raw_count` and `bronze_count`. Raw values are first cast to the bronze column
    type. The check does not rely on load metadata and does not modify either layer.
    """
    stored = lake.bronze.latest(or_empty=StructType.fromDDL("extracted_at date"))
    if days is not None:
        stored = stored.filter(F.col("extracted_at").isin(list(days)))
    field_to_col = dict(zip(stored.columns, stored.columns)) | source_fields(
        stored.schema
    )

    def build_comparison_exprs(field: str) -> tuple[Column, Column]:
        """Return string expressions for the field's raw and bronze values."""
        raw = F.col("record")[field]
        if field not in field_to_col:
            return raw, F.lit(None).cast("string")
        value = column(field_to_col[field])
        data_type = stored.schema[field_to_col[field]].dataType
        if isinstance(data_type, ArrayType | MapType | StructType):
            return F.to_json(F.from_json(raw, data_type)), F.to_json(value)
        return raw.try_cast(data_type).cast("string"), value.cast("string")

    raw_values, bronze_values = (
        F.array(*exprs).alias("values")
        for exprs in zip(*map(build_comparison_exprs, fields))
    )
    entries = lake.raw.extracts(lake.raw.days() if days is None else days).entries(
        STRING_MAP_TYPE
    )
    malformed_path = F.when(F.col("broken").isNotNull(), F.col("path")).alias("path")
    raw = entries.select(
        "extracted_at", raw_values, malformed_path, "broken", F.col("pos").alias("raw")
    )
    bronze = stored.select("extracted_at", bronze_values, F.lit(0).alias("bronze"))
    is_mismatch = F.col("raw_count") != F.col("bronze_count")
    findings = materialize(
        raw.unionByName(bronze, allowMissingColumns=True)
        .groupBy("extracted_at", "values", "path", "broken")
        .agg(F.count("raw").alias("raw_count"), F.count("bronze").alias("bronze_count"))
        .filter(is_mismatch | F.col("broken").isNotNull()),
        "bronze-errors",
    )
    value_cols = [F.col("values")[i].alias(field) for i, field in enumerate(fields)]
    counts = findings.select("extracted_at", *value_cols, "raw_count", "bronze_count")
    return RawComparison(counts.filter(is_mismatch), find_malformed_documents(findings))


def _summarize_loads(layer: str, table: VersionedTable, n_ids: Column) -> DataFrame:
    return (
        table.latest(stamped=True)
        .groupBy(LOAD_VERSION)
        .agg(F.count("*").alias("n_rows"), n_ids.alias("n_ids"))
        .join(load_dates(table), LOAD_VERSION)
        .withColumn("layer", F.lit(layer))
    )
