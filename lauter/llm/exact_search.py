"""Exact top-k maximum inner product search over vectors sorted by norm.

By the Cauchy-Schwarz inequality, a score is at most the product of the vector and query norms.
Vectors are scanned in descending norm order, and a query terminates once that bound falls below its
k-th best score. Vectors are first rotated into their SVD basis, which concentrates most of each
inner product in the leading components. That partial sum, plus the product of the residual norms,
prunes most vectors without computing the full inner product (Li et al., "FEXIPRO", 2017).

The shard with the largest norms is searched first. Its scores set per-query thresholds that
determine which of the remaining shards each query must search.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm.arrays import to_list_array, concat_ranges
from lauter.llm.vectors import (
    as_matrix,
    top_k_per_query,
    explode_range,
    filter_finite_vectors,
    deduplicate_by_id,
    search_tiles,
)
from lauter.sources.scratch import materialize, materialized

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 4_096
VECTORS_PER_STEP = 256
MAX_CEILINGS = 1_024
# The leading components account for this fraction of the sum of the singular values.
LEADING_ENERGY_RATIO = 0.8
# Relative tolerance added to the bounds so that rounding errors can't prune a true result.
TOLERANCE = 1e-9
# The inner product of two vectors with at most this norm fits in 64 bits.
MAX_NORM = 3e9


def exact_top_k(
    embeddings_df: DataFrame, queries_df: DataFrame, k: int = 5, scale: float = 256
) -> DataFrame:
    """Return up to `k` top-scoring matches per query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantized to floor(`scale` * x),
    so scores are exact integers. Ties go to the smaller id, and a query never matches its own id.

    Rows are dropped if the id is null, if the vector is null or has a null or non-finite component,
    or if its norm is large enough that a score could overflow 64 bits. Rows are deduplicated by
    id. Vectors with fewer dimensions are zero-padded, and a zero vector scores 0. Other columns
    are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = embeddings_df.sparkSession
    with materialized(spark, _quantize(embeddings_df, scale), "vectors") as vectors_df:
        n_vectors, dimension = vectors_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        axes = spark.sparkContext.broadcast(
            _compute_singular_vectors(vectors_df, dimension or 1)
        )
        n_shards = max(1, math.ceil(n_vectors / VECTORS_PER_SHARD))
        partitioned_df = vectors_df.repartitionByRange(
            n_shards, F.desc("length"), "vec_id"
        )
        shards_df = materialize(
            partitioned_df.withColumn("shard", F.spark_partition_id()), "shards"
        )
    query_vectors_df = materialize(_quantize(queries_df, scale), "queries")
    n_blocks = max(1, math.ceil(query_vectors_df.count() / QUERIES_PER_BLOCK))
    search_fn = partial(_search_shard, axes, k)

    initial_queries_df = query_vectors_df.withColumns(
        {"shard": F.lit(0), "floor": F.lit(-math.inf)}
    )
    matches_df = search_tiles(
        shards_df.filter("shard = 0"), initial_queries_df, n_blocks, search_fn, "long"
    )
    matches_df = materialize(matches_df, "longest")
    active_queries_df = materialize(
        _get_active_queries(query_vectors_df, matches_df, shards_df, k), "floors"
    )
    last_shard = active_queries_df.agg(F.max("last_shard")).first()[0]
    if last_shard:
        routed_queries_df = active_queries_df.withColumn(
            "shard", explode_range(1, F.col("last_shard"))
        )
        candidate_shards_df = shards_df.filter(F.col("shard").between(1, last_shard))
        matches_df = matches_df.union(
            search_tiles(
                candidate_shards_df, routed_queries_df, n_blocks, search_fn, "long"
            )
        )
    return top_k_per_query(matches_df, k)


def _quantize(df: DataFrame, scale: float) -> DataFrame:
    def l2_norm(vector: Column | str) -> Column:
        return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))

    scaled = F.transform("vector", lambda x: x * scale)
    valid_df = filter_finite_vectors(df).filter(l2_norm(scaled) <= MAX_NORM)
    quantized_df = valid_df.withColumn(
        "vector", F.transform(scaled, lambda x: F.floor(x))
    )
    return deduplicate_by_id(quantized_df).withColumn("length", l2_norm("vector"))


def _compute_singular_vectors(
    vectors_df: DataFrame, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading and residual right singular vectors from the Gram matrix of all rows."""
    partial_grams_df = vectors_df.mapInArrow(
        partial(_compute_partial_gram, dimension), "i long, sums array<double>"
    )
    entries = (
        partial_grams_df.select("i", F.posexplode("sums"))
        .groupBy("i", "pos")
        .sum("col")
        .toArrow()
    )
    gram = np.zeros((dimension, dimension))
    gram[entries[0].to_numpy(), entries[1].to_numpy()] = entries[2].to_numpy()
    axes, eigenvalues, _ = np.linalg.svd(gram)
    cumulative_energy = np.cumsum(np.sqrt(eigenvalues))
    n_leading = (
        np.searchsorted(cumulative_energy, LEADING_ENERGY_RATIO * cumulative_energy[-1])
        + 1
    )
    return axes[:, :n_leading], axes[:, n_leading:]


def _compute_partial_gram(
    dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((dimension, dimension))
    for batch in batches:
        matrix = as_matrix(batch["vector"], dimension).astype(float)
        gram += matrix.T @ matrix
    yield pa.record_batch({"i": np.arange(dimension), "sums": to_list_array(gram)})


def _get_active_queries(
    queries_df: DataFrame, matches_df: DataFrame, shards_df: DataFrame, k: int
) -> DataFrame:
    """Return queries a later shard could improve, with their threshold (`floor`) and `last_shard`."""
    max_shard = shards_df.agg(F.max("shard")).first()[0] or 0
    shards_per_group = max_shard // MAX_CEILINGS + 1
    max_norms_df = shards_df.groupBy(F.floor(F.col("shard") / shards_per_group)).agg(
        F.max("shard"), F.max("length")
    )
    query_norm_bound = F.col("length") * (1 + TOLERANCE)
    candidate_shards = [
        F.when(query_norm_bound * max_norm >= F.col("floor"), end_shard)
        for _, end_shard, max_norm in max_norms_df.collect()
    ]

    threshold = F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor")
    thresholds_df = matches_df.groupBy(F.col("query_id").alias("vec_id")).agg(threshold)
    joined_df = queries_df.join(thresholds_df, "vec_id", "left").fillna(
        {"floor": -math.inf}
    )
    last_shard = F.array_max(F.array(F.lit(0), *candidate_shards))
    return joined_df.withColumn("last_shard", last_shard).filter("last_shard > 0")


class _RotatedVectors:
    """Quantized vectors with their norms, leading components and residual norms."""

    def __init__(
        self,
        vectors: pa.ChunkedArray,
        leading_axes: np.ndarray,
        residual_axes: np.ndarray,
    ):
        self.whole = as_matrix(vectors, len(leading_axes))
        self.length = np.linalg.norm(self.whole, axis=1)
        self.leading = self.whole @ leading_axes
        self.residual = np.linalg.norm(self.whole @ residual_axes, axis=1)

    def bounding(self, indices: np.ndarray) -> np.ndarray:
        """Return low-dimensional vectors whose inner products are upper bounds on the exact scores."""
        slack = math.sqrt(TOLERANCE) * self.length[indices]
        return np.column_stack([self.leading[indices], self.residual[indices], slack])


def _search_shard(
    axes: Broadcast, k: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    vectors = _RotatedVectors(shard["vector"], *axes.value)
    vector_ids = shard["vec_id"].to_numpy()
    queries = _RotatedVectors(block["query_vector"], *axes.value)
    query_ids = block["query_vec_id"].to_numpy()
    thresholds = block["query_floor"].to_numpy().copy()
    norm_order = np.argsort(-vectors.length)
    top_k = np.zeros((0, 3), np.int64)
    for start in range(0, len(vector_ids), VECTORS_PER_STEP):
        chunk_idx = norm_order[start : start + VECTORS_PER_STEP]
        active = np.flatnonzero(
            queries.length * vectors.length[chunk_idx[0]] * (1 + TOLERANCE)
            >= thresholds
        )
        if not len(active):
            break
        upper_bounds = queries.bounding(active) @ vectors.bounding(chunk_idx).T
        is_candidate = (upper_bounds >= thresholds[active, None]) & (
            query_ids[active, None] != vector_ids[chunk_idx]
        )
        query_idx, vector_idx = np.nonzero(is_candidate)
        query_idx = active[query_idx]
        vector_idx = chunk_idx[vector_idx]
        scores = _inner_products(queries.whole, query_idx, vectors.whole, vector_idx)

        top_k = np.vstack(
            [top_k, np.column_stack([query_idx, -scores, vector_ids[vector_idx]])]
        )
        top_k = top_k[np.lexsort(top_k.T[::-1])]
        ranks = concat_ranges(0, np.bincount(top_k[:, 0]))
        kth_best = top_k[ranks == k - 1]
        top_k = top_k[ranks < k]
        thresholds[kth_best[:, 0]] = np.maximum(
            thresholds[kth_best[:, 0]], -kth_best[:, 1]
        )
    return pa.table(
        {
            "query_id": query_ids[top_k[:, 0]],
            "vec_id": top_k[:, 2],
            "score": -top_k[:, 1],
        }
    )


def _inner_products(
    queries: np.ndarray, query: np.ndarray, vectors: np.ndarray, vector_idx: np.ndarray
) -> np.ndarray:
    """Score each (`query`, `vector_idx`) index pair, in blocks to limit the size of array copies."""
    scores = np.zeros(len(query), np.int64)
    for start in range(0, len(query), QUERIES_PER_BLOCK):
        pairs = slice(start, start + QUERIES_PER_BLOCK)
        scores[pairs] = np.einsum(
            "ij,ij->i", queries[query[pairs]], vectors[vector_idx[pairs]]
        )
    return scores
