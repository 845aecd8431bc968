from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lauter.llm import jaccard_join as joining
from lauter.llm import queries
from lauter.llm.arrays import split_words
from lauter.llm.jaccard_join import drop_near_duplicates, jaccard_join
from lauter.llm.minhash_forest import MinHashForest
from lauter.llm.shingles import build_shingle_sets
from lauter.operators import components
from tests.llm.samples import (
    generate_text,
    replace_words,
    read_sample_rows,
    create_partitioned_df,
)
from tests.support import rows, values

LONG_TEXT = generate_text(9, 120_000)
EDGE_CASE_ROWS = [
    (None, "a text without any id at all"),
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Short  one"),
    (5, "short ONE"),
    (6, LONG_TEXT),
    (7, f"{LONG_TEXT} and more"),
    (8, f"{LONG_TEXT[: len(LONG_TEXT) // 2]} {generate_text(10, 60_000)}"),
    *[(9, "this very row comes twice over")] * 2,
    (9, "another text under the same id"),
    (10, "A text without any id at all"),
]


def brute_force_jaccard_join(records, threshold=0.8, shingle_size=5):
    shingle_sets = {}
    for doc_id, text in records:
        words = text.lower().split()
        starts = range(max(1, len(words) - shingle_size + 1))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    clusters, degrees = {doc_id: {doc_id} for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if min(len(left), len(right)) / max(len(left), len(right)) >= threshold:
            overlap = len(left & right)
            if overlap / (len(left) + len(right) - overlap) >= threshold:
                degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
                clusters |= dict.fromkeys(
                    clusters[a] | clusters[b], clusters[a] | clusters[b]
                )
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingle_sets
    )


def build_near_duplicate_corpus():
    """Build a corpus covering several near-duplicate patterns.

    Includes a large group with similarities above and below the threshold, exact duplicates,
    a chain of successive edits, and documents that share a passage.
    """
    texts = [replace_words(generate_text(0, 150), n % 4, n) for n in range(120)] + [
        generate_text(1, 200)
    ]
    for n in range(25):
        texts.append(replace_words(texts[-1], 3, n))
    texts += [
        f"{generate_text(2, 100)} {generate_text(100 + n, 5 + n)}" for n in range(40)
    ]
    return list(enumerate([*texts, "a b c d e f g h", "a b c d e f g h i"]))


def test_finds_all_pairs_in_groups_spanning_many_tiles(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joining, "SHINGLES_PER_BLOCK", 2_000)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 300)
    records = build_near_duplicate_corpus()
    assert rows(
        jaccard_join(create_partitioned_df(spark, records))
    ) == brute_force_jaccard_join(records)


def test_skipping_intra_cluster_pairs_preserves_clusters(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joining, "SHINGLES_PER_BLOCK", 600)
    records = build_near_duplicate_corpus()
    representative_ids = sorted(
        {cluster_id for _, cluster_id, _ in brute_force_jaccard_join(records)}
    )
    assert (
        values(drop_near_duplicates(create_partitioned_df(spark, records)), "doc_id")
        == representative_ids
    )


def test_large_cluster_replicates_each_document_to_few_tiles(spark, monkeypatch):
    original_tiles, row_counts = joining._tiles, []

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(joining, "_tiles", spy_on_tiles)
    monkeypatch.setattr(joining, "SHINGLES_PER_BLOCK", 1_500)
    records = [
        (doc_id, replace_words(generate_text(0, 150), 1, doc_id))
        for doc_id in range(1_000)
    ]
    assert values(
        drop_near_duplicates(create_partitioned_df(spark, records)), "doc_id"
    ) == [0]
    assert sum(row_counts) < 4 * len(records)


def test_supports_custom_threshold_and_shingle_size(spark):
    records = build_near_duplicate_corpus()
    result = jaccard_join(
        create_partitioned_df(spark, records), threshold=0.6, shingle_words=2
    )
    assert rows(result) == brute_force_jaccard_join(records, 0.6, 2)


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.99])
def test_prefix_length_meets_target_recall(recall):
    forest = MinHashForest(threshold=0.8, recall=recall, n_trees=6)
    n_found = 0
    for seed in range(400):
        words = generate_text(seed, 104).split()
        shingle_sets = build_shingle_sets(
            split_words(pa.array([" ".join(words), " ".join(words[:84])])), 5
        )
        n_found += forest.candidates(
            forest.paths(shingle_sets), ~np.eye(2, dtype=bool)
        )[0, 1]
    assert n_found / 400 == pytest.approx(
        forest.recall_at(forest.shortest_prefix), abs=0.06
    )
    assert n_found / 400 >= recall - 0.02


def test_rejects_too_few_trees():
    with pytest.raises(ValueError, match="too few"):
        MinHashForest(threshold=0.1, recall=0.99, n_trees=4)


def test_handles_edge_case_rows(spark):
    assert rows(jaccard_join(create_partitioned_df(spark, EDGE_CASE_ROWS))) == [
        (None, 10, 1),
        *[
            (1, 1, 0),
            (2, 2, 0),
            (3, 3, 0),
            (4, 4, 1),
            (5, 4, 1),
            (6, 6, 1),
            (7, 6, 1),
            (8, 8, 0),
        ],
        *[(9, 9, 0), (9, 9, 1), (9, 9, 1), (10, 10, 1)],
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = create_partitioned_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 4, 6, 8, 11, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_partitioned_df(spark, [])).count() == 0


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    records = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert rows(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == brute_force_jaccard_join(records)
