"""Shared helpers for the embedding searches.

Both searches partition vectors into shards and queries into blocks. Each task handles one (shard,
block) tile and returns only the top matches per query, so neither side is ever broadcast or fully
loaded into memory.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` as a `vector` of doubles, dropping null or non-finite rows."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest vector for each `vec_id`."""
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dimension` (default: the max length)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = max(sizes.max(initial=0), dimension or 0)
    if len(values) == len(sizes) * width:
        return values.reshape(len(sizes), width)[:, :dimension]
    matrix = np.zeros((len(sizes), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix[:, :dimension]


def hash_partition_id(n_partitions: int) -> Column:
    """Return a zero-based partition id derived from the hash of `vec_id`."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def explode_range(first: Column | int, last: Column | int) -> Column:
    """Generate one row per integer from `first` to `last`, inclusive."""
    return F.explode(F.sequence(F.lit(first), F.lit(last)).cast("array<int>"))


def search_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    n_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Run `search_fn` on each vector `shard` with each block of queries routed to that shard."""

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search_fn(shard, block) if len(shard) and len(block) else pa.table({})

    shards = vectors.withColumn("block", explode_range(0, n_blocks - 1)).groupBy(
        "shard", "block"
    )
    # Prefix the query columns to avoid ambiguous references when `queries` derives from `vectors`.
    query_blocks = queries.withColumn("block", hash_partition_id(n_blocks))
    query_blocks = query_blocks.toDF(
        *[f"query_{name}" for name in query_blocks.columns]
    )
    tiles = shards.cogroup(query_blocks.groupBy("query_shard", "query_block"))
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` matches by score with their `rank`. Lower `vec_id` wins ties."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
