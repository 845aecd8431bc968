"""Joins and running aggregates that stay parallel under key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.frames import fits_broadcast
from lauter.sources.scratch import materialize

ROWS_PER_SALT = 50_000
MAX_SALTS = 65_536
# A key that isn't among the 10,000 largest holds less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df`, which may have hot keys, with a `lookup_df` that has few rows per key.

    The lookup is broadcast if it fits within the session's broadcast threshold. Otherwise each hot
    key is salted in proportion to its row count, and only its lookup rows are replicated. The salt
    is a hash of the `salt_by` column and the partition id, so it distributes even exact duplicates
    and is stable across task retries. `how` is inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup_df):
        return skewed_df.join(F.broadcast(lookup_df), list(keys), how)

    hot_keys_df = (
        skewed_df.groupBy(F.xxhash64(*keys).alias("_key"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .select("_key", F.ceil(F.col("count") / ROWS_PER_SALT).alias("_salts"))
    )
    n_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_SALTS))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        keyed_df = df.withColumn("_key", F.xxhash64(*keys))
        joined_df = keyed_df.join(F.broadcast(hot_keys_df), "_key", "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    salted_df = with_salt(
        skewed_df,
        F.pmod(F.xxhash64(salt_by or "_key", F.spark_partition_id()), n_salts),
    )
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_range_chunks(df: DataFrame, order: Sequence) -> DataFrame:
    """Add `chunk` by range-partitioning the rows into similarly sized chunks on a unique `order`.

    Spark samples to find the boundaries, so the result is materialized to keep them stable across
    reads.
    """
    partitioned_df = df.repartitionByRange(*order)
    return materialize(
        partitioned_df.withColumn("chunk", F.spark_partition_id()), "chunks"
    )


def with_preceding_sum(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence,
    chunk: Column,
) -> DataFrame:
    """Add the running sum of `value` over the preceding rows of each key, 0 for its first row.

    `chunk` splits a key's rows into ranges that are processed independently, so no window partition
    has to hold an entire key. It must be non-null and non-decreasing along `order`.
    """
    partials_df = _with_preceding_partials(df, F.sum, value, keys, order, chunk)
    total = F.zeroifnull("_in_chunk") + F.zeroifnull("_before_chunk")
    return partials_df.select(*df.columns, total.alias(name))


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence,
    chunk: Column,
) -> DataFrame:
    """Add the running max of `value` over the preceding rows of each key. See `with_preceding_sum`.

    For a struct that starts with the ordering columns, this returns the previous row. If the struct
    is null on some rows, it acts as an as-of join against the non-null rows.
    """
    partials_df = _with_preceding_partials(df, F.max, value, keys, order, chunk)
    return partials_df.select(
        *df.columns, F.greatest("_in_chunk", "_before_chunk").alias(name)
    )


def _with_preceding_partials(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    value: Column,
    keys: Sequence[str],
    order: Sequence,
    chunk: Column,
) -> DataFrame:
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    row_window = preceding_window.partitionBy(*keys, "_chunk").orderBy(*order)
    chunk_window = preceding_window.partitionBy(*keys).orderBy("_chunk")
    chunked_df = df.withColumn("_chunk", chunk)
    preceding_chunks_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(agg_func(value).alias("_total"))
        .withColumn("_before_chunk", agg_func(F.col("_total")).over(chunk_window))
        .filter(F.col("_before_chunk").isNotNull())
    )
    in_chunk_df = chunked_df.withColumn("_in_chunk", agg_func(value).over(row_window))
    return in_chunk_df.join(preceding_chunks_df, [*keys, "_chunk"], "left")
