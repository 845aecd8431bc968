"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each tree hashes a vector to 32 bits, one sign bit per random hyperplane, and is stored as a sorted
array of these hashes. A query descends to its longest matching prefix, then ascends all trees
synchronously, scoring the candidates that each shorter prefix adds (Bawa et al., "LSH Forest",
2005). It stops once a vector scoring as high as its k-th best would have been found with the target
probability (Aumueller et al., "PUFFINN", 2019), so the recall guarantee holds on any data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.llm.arrays import to_list_array, concat_ranges, splitmix64
from lauter.llm.vectors import (
    as_matrix,
    top_k_per_query,
    explode_range,
    filter_finite_vectors,
    deduplicate_by_id,
    hash_partition_id,
    search_tiles,
)
from lauter.sources.scratch import materialize

HASH_BITS = 32
VECTORS_PER_SHARD = 65_536
QUERIES_PER_BLOCK = 1_024
QUERY_BATCH_SIZE = 32
VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class HashForest:
    """An LSH forest index, backed by a table of `vec_id`, `vector` and `hashes` (one per tree)."""

    table: DataFrame
    n_trees: int
    seed: int

    def search(
        self, queries: DataFrame, k: int = 20, recall: float = 0.95
    ) -> DataFrame:
        """Return up to `k` nearest neighbours per query: `query_id`, `rank`, `vec_id`, `score`.

        `queries` has the same schema and filtering rules as the input to `build_forest`. The vector
        with a query's own id is excluded. Each true top-`k` neighbour is found with probability at
        least `recall`. Scores are exact inner products in double precision, and ties go to the
        smaller id. The result is empty if there are no queries or no vectors.
        """
        if k < 1 or not 0 < recall < 1:
            raise ValueError("k must be at least 1, and recall lie between 0 and 1")
        hashed_queries = build_forest(queries, self.n_trees, self.seed).table
        n_shards = max(1, math.ceil(self.table.count() / VECTORS_PER_SHARD))
        n_blocks = max(1, math.ceil(hashed_queries.count() / QUERIES_PER_BLOCK))
        candidates = search_tiles(
            self.table.withColumn("shard", hash_partition_id(n_shards)),
            hashed_queries.withColumn("shard", explode_range(0, n_shards - 1)),
            n_blocks,
            partial(_search_shard, _Goal.within_shard(k, recall, n_shards)),
            "double",
        )
        return top_k_per_query(candidates, k)


def build_forest(
    embeddings: DataFrame, n_trees: int = 128, seed: int = 0
) -> HashForest:
    """Build an index from `vec_id` and `embedding`. No training or sampling is needed.

    Rows are dropped if their id is null, or if their vector is null, zero or contains a null or
    non-finite component. Rows are deduplicated by id. Shorter vectors are treated as zero-padded,
    and other columns are ignored. Float vectors keep their type; all others are cast to double.
    """
    vectors = filter_finite_vectors(embeddings).filter(
        F.exists("vector", lambda x: x != 0)
    )
    element_type = (
        "float" if ("embedding", "array<float>") in embeddings.dtypes else "double"
    )
    vectors = vectors.withColumn(
        "vector", F.col("vector").cast(f"array<{element_type}>")
    )
    hashed = deduplicate_by_id(vectors).mapInArrow(
        partial(_hash_vectors, n_trees, seed),
        f"vec_id long, vector array<{element_type}>, hashes array<int>",
    )
    return HashForest(materialize(hashed, "forest"), n_trees, seed)


def _generate_hyperplanes(dimension: int, n_planes: int, seed: int) -> np.ndarray:
    """Generate Gaussian hyperplanes, seeded by position so vectors of any length are comparable."""
    positions = np.arange(dimension * n_planes, dtype=np.uint64).reshape(
        dimension, n_planes
    )
    bits = splitmix64(positions + splitmix64(np.array([seed])))
    radius = (bits >> np.uint64(32)) + 1.0
    angle = bits.astype(np.uint32)
    return np.sqrt(-2 * np.log(radius / 2**32)) * np.cos(2 * np.pi / 2**32 * angle)


def _hash_vectors(
    n_trees: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = as_matrix(batch["vector"])
        planes = _generate_hyperplanes(vectors.shape[1], n_trees * HASH_BITS, seed)
        for start in range(0, len(batch), VECTOR_BATCH_SIZE):
            rows = slice(start, start + VECTOR_BATCH_SIZE)
            hashes = np.packbits(vectors[rows] @ planes > 0, axis=1).view("<i4")
            yield batch[rows].append_column("hashes", to_list_array(hashes))


class _Goal(NamedTuple):
    """Search target: keep the top `k`, and find each of the top `n_sure` with this `recall`."""

    k: int
    n_sure: int
    recall: float

    @classmethod
    def within_shard(cls, k: int, recall: float, n_shards: int) -> "_Goal":
        """Derive the per-shard target. With many random shards, each holds few of the top `k`."""
        for n_sure in range(1, k + 1):
            tail_probability = Fraction(math.comb(k - 1, n_sure), n_shards**n_sure)
            if tail_probability <= (1 - recall) / 10:
                break
        return cls(k, n_sure, recall + tail_probability)


class _Shard:
    """In-memory index of one shard. Each tree has sorted hash `strings` and their `rows`."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        self.vectors = as_matrix(table["vector"])
        norms = np.sqrt(np.square(self.vectors, dtype=np.float64).sum(axis=1))
        self.shortest = norms.min()
        self.longest = norms.max()
        self.strings = as_matrix(table["hashes"]).view(np.uint32).T.copy()
        self.rows = np.empty(self.strings.shape, np.int32)
        for tree, tree_hashes in enumerate(self.strings):
            order = np.argsort(tree_hashes)
            self.strings[tree], self.rows[tree] = tree_hashes[order], order

    def descend(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's prefix start and end offsets in flattened `rows`, by depth and tree.

        Each tree is searched for all prefixes of a batch of queries at once, for cache locality.
        """
        suffix_masks = (2 ** np.arange(HASH_BITS, -1, -1) - 1).astype(np.uint32)
        for start in range(0, len(hashes), QUERY_BATCH_SIZE):
            batch = hashes[start : start + QUERY_BATCH_SIZE].view(np.uint32)
            lows, highs = np.empty(
                (2, len(batch), len(self.strings), len(suffix_masks)), np.intp
            )
            for tree, tree_hashes in enumerate(self.strings):
                probes = batch[:, tree, None]
                offset = tree * len(tree_hashes)
                lows[:, tree] = offset + tree_hashes.searchsorted(
                    probes & ~suffix_masks
                )
                highs[:, tree] = offset + tree_hashes.searchsorted(
                    probes | suffix_masks, "right"
                )
            yield from zip(lows.swapaxes(1, 2), highs.swapaxes(1, 2))

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        paths: tuple[np.ndarray, np.ndarray],
        goal: _Goal,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors found by ascending a query's `paths`."""
        query_norm = np.linalg.norm(query)
        is_unseen = self.ids != query_id
        ids, scores = self.ids[:0], np.zeros(0)
        for depth, starts, sizes in _ascend_trees(*paths):
            rows = self._unseen(starts, sizes, is_unseen)
            if len(rows) > len(ids) == goal.k and self.vectors.dtype == np.float32:
                rows = self._within_reach(rows, query, query_norm, scores[-1])
            scores = np.concatenate([scores, *self._scores(rows, query)])
            ids, scores = _select_top_k(
                np.concatenate([ids, self.ids[rows]]), scores, goal.k
            )
            if len(ids) == goal.k:
                if (
                    self._chance_found(scores[goal.n_sure - 1], query_norm, depth)
                    >= goal.recall
                ):
                    break
        return ids, scores

    def _gathered(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vectors at `rows` in batches small enough to stay in the CPU cache."""
        for start in range(0, len(rows), VECTOR_BATCH_SIZE):
            yield self.vectors.take(rows[start : start + VECTOR_BATCH_SIZE], axis=0)

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of inner products with `query`, in double precision."""
        for batch in self._gathered(rows):
            batch_f64 = batch.astype(np.float64, copy=False)
            yield np.einsum("ij,j->i", batch_f64, query[: batch.shape[1]])

    def _within_reach(
        self, rows: np.ndarray, query: np.ndarray, query_norm: float, min_score: float
    ) -> np.ndarray:
        """Prune rows whose single-precision inner product proves a score below `min_score`.

        `error` bounds the rounding and underflow error. Rows whose product overflows are kept.
        """
        dimension = self.vectors.shape[1]
        finfo = np.finfo(np.float32)
        with np.errstate(all="ignore"):
            term_error = finfo.eps * query_norm * self.longest + finfo.tiny * (
                1 + self.longest
            )
            error = (dimension + 2) * term_error
            query_f32 = query[:dimension].astype(np.float32)
            approx_scores = np.concatenate(
                [batch.dot(query_f32) for batch in self._gathered(rows)]
            )
            return rows[
                ~(np.isfinite(approx_scores) & (approx_scores < min_score - error))
            ]

    def _unseen(
        self, starts: np.ndarray, sizes: np.ndarray, is_unseen: np.ndarray
    ) -> np.ndarray:
        """Return the distinct unseen rows in the given tree ranges, and mark them as seen."""
        rows = np.sort(self.rows.take(concat_ranges(starts, sizes))).astype(np.intp)
        keep_mask = is_unseen.take(rows)
        keep_mask[1:] &= rows[1:] != rows[:-1]
        rows = rows.compress(keep_mask)
        is_unseen[rows] = False
        return rows

    def _chance_found(self, score: float, query_norm: float, depth: int) -> float:
        """Return a lower bound on the probability of a `depth`-bit collision at this score."""
        cosine = score / (query_norm * (self.longest if score > 0 else self.shortest))
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** len(self.strings)


def _ascend_trees(
    lows: np.ndarray, highs: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the depth and the starts and sizes of new candidate ranges for each step up the trees.

    The first step adds the longest prefix match. Each step also covers the following depths that
    add no candidates.
    """
    lows, highs = np.vstack([lows, lows[-1]]), np.vstack([highs, lows[-1]])
    starts = np.hstack([lows[:-1], highs[1:]])
    sizes = np.hstack([lows[1:], highs[:-1]]) - starts
    nonempty_depths = np.flatnonzero(sizes.any(axis=1)).tolist()
    for depth, next_depth in pairwise([*reversed(nonempty_depths), -1]):
        yield next_depth + 1, starts[depth], sizes[depth]


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_shard(goal: _Goal, vectors: pa.Table, queries: pa.Table) -> pa.Table:
    shard = _Shard(vectors)
    query_ids = queries["query_vec_id"].to_numpy()
    query_vecs = as_matrix(queries["query_vector"]).astype(np.float64, copy=False)
    query_vecs = np.pad(
        query_vecs, [(0, 0), (0, max(0, shard.vectors.shape[1] - query_vecs.shape[1]))]
    )
    query_args = zip(
        query_ids, query_vecs, shard.descend(as_matrix(queries["query_hashes"]))
    )
    ids, scores = zip(*(shard.nearest(*args, goal) for args in query_args))
    return pa.table(
        {
            "query_id": np.repeat(query_ids, list(map(len, ids))),
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )
