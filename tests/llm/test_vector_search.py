import math
from unittest.mock import patch

import numpy as np
import pytest

from lauter.llm import exact_search, hash_forest, queries
from lauter.llm.exact_search import exact_top_k
from lauter.llm.hash_forest import build_forest
from tests.llm.samples import read_sample_rows, create_partitioned_df
from tests.support import assert_matches_sql, rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
EDGE_CASE_ROWS = [
    (0, [1.0, 0.5]),
    (1, None),
    (2, [1.0, None]),
    (3, [math.nan, 1.0]),
    (4, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
    (5, [0.0, 0.0]),
    (6, []),
    *[(8, [0.5, 0.5])] * 2,
    (7, [0.5, 0.5]),
    (9, [-1.0]),
    (10, [0.25, 0.0, 4.0]),
]


def random_vectors(n_rows, spread):
    """Generate (id, vector) rows, a fifth of which share the same vector.

    Norms are log-normally distributed, with `spread` as sigma.
    """
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n_rows, 24)) * np.linspace(1, 0.2, 24)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= np.exp(spread * rng.normal(size=(n_rows, 1)))
    vectors[1::5] = vectors[0]
    return list(enumerate(vectors.astype(np.float32).tolist()))


def brute_force_search(records, query_stride, k, transform=np.asarray):
    ids = np.array([i for i, _ in records])
    vectors = transform(np.array([v for _, v in records]))
    results = []
    for query_id, query in zip(ids, vectors):
        if query_id % query_stride == 0:
            scores = (vectors * query).sum(axis=1)
            top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][
                :k
            ]
            results += [
                (query_id, rank, ids[idx], scores[idx])
                for rank, idx in enumerate(top_k, 1)
            ]
    return sorted(results)


def assert_recall(result, expected, min_recall):
    actual = {(query_id, vec_id): score for query_id, _, vec_id, score in rows(result)}
    hits = [(actual[q, v], score) for q, _, v, score in expected if (q, v) in actual]
    assert len(actual) == len(expected)
    assert len(hits) / len(expected) >= min_recall
    assert np.allclose(*zip(*hits), rtol=1e-12)


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_exact_search_matches_brute_force_across_shards(spark, monkeypatch, spread):
    monkeypatch.setattr(exact_search, "VECTORS_PER_SHARD", 300)
    monkeypatch.setattr(exact_search, "VECTORS_PER_STEP", 32)
    monkeypatch.setattr(exact_search, "QUERIES_PER_BLOCK", 100)
    monkeypatch.setattr(exact_search, "MAX_CEILINGS", 3)
    records = random_vectors(2_000, spread)
    vectors = create_partitioned_df(spark, records, EMBEDDINGS_SCHEMA)
    expected = brute_force_search(
        records, 10, 5, lambda x: np.floor(256 * x).astype(int)
    )
    assert rows(exact_top_k(vectors, vectors.filter("vec_id % 10 = 0"))) == expected


def test_exact_search_handles_edge_cases(spark):
    vectors = create_partitioned_df(
        spark, [*EDGE_CASE_ROWS, (11, [3e38, 1.0])], EMBEDDINGS_SCHEMA
    )
    result = rows(exact_top_k(vectors, vectors.filter("vec_id <= 5"), k=9, scale=4))
    assert [row[2:] for row in result if row[0] == 0] == [
        *[(7, 12), (8, 12), (10, 4), (5, 0), (6, 0), (9, -16)]
    ]
    assert [row[2:] for row in result if row[0] != 0] == [
        (i, 0) for i in (0, 6, 7, 8, 9, 10)
    ]


def test_exact_search_matches_sql_on_sample_data(spark, sample_dir):
    result = queries.highest_inner_products(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries.HIGHEST_INNER_PRODUCTS_SQL)


@pytest.mark.parametrize(("spread", "shard_size"), [(0.0, 10_000), (0.5, 2_000)])
def test_forest_search_meets_target_recall(spark, monkeypatch, spread, shard_size):
    monkeypatch.setattr(hash_forest, "VECTORS_PER_SHARD", shard_size)
    monkeypatch.setattr(hash_forest, "QUERIES_PER_BLOCK", 100)
    records = random_vectors(6_000, spread)
    vectors = create_partitioned_df(spark, records, EMBEDDINGS_SCHEMA)
    result = build_forest(vectors).search(
        vectors.filter("vec_id % 40 = 0"), k=10, recall=0.9
    )
    assert_recall(result, brute_force_search(records, 40, 10), 0.9)


def test_forest_search_handles_edge_cases(spark):
    vectors = create_partitioned_df(spark, EDGE_CASE_ROWS, EMBEDDINGS_SCHEMA)
    assert rows(build_forest(vectors).search(vectors.filter("vec_id <= 6"))) == [
        (0, 1, 7, 0.75),
        (0, 2, 8, 0.75),
        (0, 3, 10, 0.25),
        (0, 4, 9, -1.0),
    ]


def reference_forest_search(forest, query_stride, k, recall):
    """Search the forest one depth at a time, computing exact scores for every candidate."""
    ids, vectors, hashes = map(np.array, zip(*rows(forest.table)))
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        min_xor = (hashes ^ hashes[query]).astype(np.uint32).min(axis=1).astype(int)
        order = np.lexsort((ids, -scores))
        for depth in range(32, -1, -1):
            top_k = order[(min_xor[order] >> 32 - depth == 0) & (order != query)][:k]
            if len(top_k) == k:
                norm = norms.max() if scores[top_k[-1]] > 0 else norms.min()
                angle = np.arccos(
                    np.clip(scores[top_k[-1]] / (norms[query] * norm), -1, 1)
                )
                if 1 - (1 - (1 - angle / np.pi) ** depth) ** forest.n_trees >= recall:
                    break
        results += [
            (ids[query], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("scale", [1.0, 1e-23, 1e20])
def test_float32_rounding_underflow_and_overflow_do_not_drop_neighbours(spark, scale):
    matrix = np.array([vector for _, vector in random_vectors(1_000, 0.0)])
    matrix[2::5] = matrix[2] + 1e-7 * np.random.default_rng(1).normal(size=(200, 24))
    vectors = create_partitioned_df(
        spark, list(enumerate((scale * matrix).tolist())), EMBEDDINGS_SCHEMA
    )
    forest = build_forest(vectors, n_trees=16)
    result = forest.search(vectors.filter("vec_id % 21 = 0"), k=5, recall=0.8)
    assert rows(result) == reference_forest_search(forest, 21, 5, 0.8)


def test_few_candidates_are_scored_in_double_precision(spark):
    shard = build_forest(
        create_partitioned_df(spark, random_vectors(3_000, 0.0)[::5], EMBEDDINGS_SCHEMA)
    ).table
    query_df = shard.filter("vec_id < 50").toDF(
        *[f"query_{name}" for name in shard.columns]
    )
    score_fn = hash_forest._Shard._scores
    with patch.object(
        hash_forest._Shard, "_scores", autospec=True, side_effect=score_fn
    ) as spy:
        hash_forest._search_shard(
            hash_forest._Goal(5, 5, 0.99), shard.toArrow(), query_df.toArrow()
        )
    assert sum(len(call.args[1]) for call in spy.call_args_list) < 50 * query_df.count()


@pytest.mark.parametrize("kind", ["float", "double"])
def test_forest_preserves_input_precision_for_edge_cases(spark, kind):
    records = [*EDGE_CASE_ROWS, (11, [0.1, 0.0]), (11, [0.3, 0.0])]
    vectors = create_partitioned_df(
        spark, records, f"vec_id bigint, embedding array<{kind}>"
    )
    forest = build_forest(vectors)
    expected_score = float(np.float32(0.1)) if kind == "float" else 0.1
    assert dict(forest.table.dtypes)["vector"] == f"array<{kind}>"
    actual = rows(
        forest.search(vectors.filter("vec_id <= 6"), k=4), "rank", "vec_id", "score"
    )
    assert actual == [
        (1, 7, 0.75),
        (2, 8, 0.75),
        (3, 10, 0.25),
        (4, 11, expected_score),
    ]


def test_forest_search_meets_target_recall_on_sample_data(spark, sample_dir):
    records = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    result = queries.approximate_neighbours(spark, sample_dir)
    assert_recall(result, brute_force_search(records, 20, 20), 0.95)


def test_empty_vectors_or_queries_return_no_rows(spark):
    populated_df = create_partitioned_df(spark, EDGE_CASE_ROWS, EMBEDDINGS_SCHEMA)
    empty_df = create_partitioned_df(spark, [], EMBEDDINGS_SCHEMA)
    for vectors, query_df in [(populated_df, empty_df), (empty_df, populated_df)]:
        assert exact_top_k(vectors, query_df).count() == 0
        assert build_forest(vectors).search(query_df).count() == 0
