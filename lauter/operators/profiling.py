"""Column and raw file profiling, to catch data quality issues before they propagate downstream."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField

from lauter.functions.names import column
from lauter.functions.payloads import NUMBER_KINDS, VARIANT_MAP_TYPE, record_count
from lauter.functions.text import concat_matching_names
from lauter.operators.dates import date_array, fill_dates
from lauter.operators.documents import entries, inspect
from lauter.operators.skew import skew_join
from lauter.sources.scratch import materialize

FREQUENT_SHARE = Fraction(5, 1000)
HASH_BUCKETS = 4_096

# Native JSON types, in alphabetical order, mapped to the value kinds that each covers.
JSON_TYPES = {
    "array": ["array"],
    "boolean": ["boolean"],
    "number": list(NUMBER_KINDS),
    "object": ["object"],
    "string": ["string"],
}


def _unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into rows of `column_name` and `value`, casting values to strings."""

    def cast_to_string(field: StructField) -> Column:
        value = column(field.name)
        # Adding 0 normalises -0.0 to 0.0, so equal numbers produce the same string.
        normalised = value + 0 if isinstance(field.dataType, FractionalType) else value
        return normalised.cast("string").alias(field.name)

    value_cols = [cast_to_string(df.schema[name]) for name in columns]
    return df.unpivot(list(keys), value_cols, "column_name", "value")


def profile_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and max string length per key and column."""
    string_cols = [name for name in columns if df.schema[name].dataType == StringType()]
    string_value = F.when(F.col("column_name").isin(string_cols), F.col("value"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        _unpivot_columns(df, keys, columns)
        .groupBy(*keys, "column_name", "value")
        .count()
        .groupBy(*keys, "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(F.col("value").isNull()).alias("n_null"),
            count_rows_where(F.trim(string_value) == "").alias("n_blank"),
            F.count("value").alias("n_distinct"),
            F.max(F.length(string_value)).cast("bigint").alias("max_length"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: Fraction = FREQUENT_SHARE
) -> DataFrame:
    """Return the non-null values that make up at least `min_share` of a column, with exact `n_rows`.

    The first pass counts values in a fixed number of hash buckets. A frequent value must fall in a
    frequent bucket, of which there are at most 1 / `min_share` per column. The second pass counts
    only values in those buckets, so most unique values, the bulk of the data, are never shuffled.
    """
    bucket = F.pmod(
        F.xxhash64("column_name", "value"), F.lit(HASH_BUCKETS * len(columns))
    )
    values_df = _unpivot_columns(df, [], columns).filter(F.col("value").isNotNull())
    is_frequent = F.col("count") >= math.ceil(min_share * df.count())
    frequent_buckets = (
        values_df.groupBy(bucket.alias("bucket")).count().filter(is_frequent).collect()
    )
    return (
        values_df.filter(bucket.isin([row.bucket for row in frequent_buckets]))
        .groupBy("column_name", "value")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "n_rows")
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Classify each file as stray, broken, empty or ok.

    `files_df` has the columns `path`, `extracted_at`, `modified_at` and `content`. Duplicates
    within a date are detected by SHA-256 hash, so the content itself is never shuffled.
    """
    file_stats_df = materialize(
        files_df.select(
            "path",
            "extracted_at",
            F.octet_length("content").cast("bigint").alias("n_bytes"),
            F.when(F.col("extracted_at").isNotNull(), record_count("content")).alias(
                "n_records"
            ),
            (F.col("modified_at").cast("date") > F.col("extracted_at")).alias(
                "is_late"
            ),
            F.sha2("content", 256).alias("digest"),
        ),
        "files",
    )
    originals_df = (
        file_stats_df.filter(F.col("n_records") > 0)
        .groupBy("extracted_at", "digest")
        .agg(F.min("path").alias("original"), F.count("*").alias("n_files"))
        .filter(F.col("n_files") > 1)
    )
    status = (
        F.when(F.col("extracted_at").isNull(), "stray")
        .when(F.col("n_records").isNull(), "broken")
        .when(F.col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    return skew_join(
        file_stats_df, originals_df, ["extracted_at", "digest"], "path", "left"
    ).select(
        "path",
        "extracted_at",
        status.alias("verdict"),
        "n_bytes",
        "n_records",
        "is_late",
        F.nullif("original", "path").alias("copy_of"),
    )


def schema_drift(documents_df: DataFrame) -> DataFrame:
    """Inspect documents by extraction date and return their `field_drift`."""
    return field_drift(
        inspect(entries(documents_df, VARIANT_MAP_TYPE), by=["extracted_at"]).fields
    )


def field_drift(fields_df: DataFrame) -> DataFrame:
    """Report each field's presence, JSON types and schema change on every date with records.

    `fields_df` holds the field statistics from `inspect`, grouped by `extracted_at`.
    """
    json_types = concat_matching_names(
        {
            name: F.arrays_overlap("kinds", F.lit(kinds))
            for name, kinds in JSON_TYPES.items()
        }
    )
    named_fields_df = fields_df.dropna(subset="field_name")
    daily_df = fill_dates(
        named_fields_df, ["field_name"], date_array(fields_df)
    ).select(
        "extracted_at",
        "field_name",
        F.zeroifnull("n_present").alias("n_present"),
        F.zeroifnull("n_null").alias("n_null"),
        json_types.alias("json_types"),
    )
    field_window = Window.partitionBy("field_name").orderBy("extracted_at")
    is_present = F.col("n_present") > 0
    types = F.col("json_types")
    was_present = F.lag(is_present).over(field_window)
    prev_types = F.lag(types).over(field_window)
    change = (
        F.when(is_present & ~was_present, "added")
        .when(was_present & ~is_present, "removed")
        .when((types != "") & (prev_types != "") & (types != prev_types), "retyped")
        .when(was_present.isNotNull(), "same")
    )
    return daily_df.withColumn("change", change)
