import math
from collections import Counter
from statistics import mean, variance

import pytest

from lauter.llm import queries
from lauter.llm.mixing import mix_sources, compute_source_rates
from tests.llm.samples import uses_python_udf, create_partitioned_df
from tests.support import get_executed_plan, rows

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def create_corpus(spark, source_sizes, n_partitions=3):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return create_partitioned_df(
        spark,
        [(i, "text", s) for i, s in enumerate(sources)],
        SOURCE_DOCS_SCHEMA,
        n_partitions,
    )


def test_copy_counts_are_poisson_and_sources_match_weights(spark):
    docs = create_corpus(spark, {"web": 12_000, "books": 3_000, "spam": 1_000})
    mixed_rows = rows(
        mix_sources(docs, {"web": 5, "books": 3, "absent": 9}),
        "source",
        "doc_id",
        "copy",
    )
    source_counts = Counter(source for source, _, _ in mixed_rows)
    assert source_counts == pytest.approx({"web": 10_000, "books": 6_000}, rel=0.04)

    copy_counts = Counter(
        doc_id for source, doc_id, _ in mixed_rows if source == "books"
    )
    for count, n_docs in Counter(copy_counts.values()).items():
        expected = 3_000 * math.exp(-2) * 2**count / math.factorial(count)
        assert abs(n_docs - expected) < 4 * math.sqrt(expected) + 1
    assert all(
        copy < copy_counts[doc_id]
        for source, doc_id, copy in mixed_rows
        if source == "books"
    )
    assert len(set(mixed_rows)) == len(mixed_rows)


def test_copy_counts_are_poisson_when_probability_of_zero_underflows(spark):
    mixed_df = mix_sources(create_corpus(spark, {"tiny": 100}), epochs=1_000)
    counts = [
        count
        for _, count in mixed_df.select("doc_id").groupBy("doc_id").count().collect()
    ]
    assert mean(counts) == pytest.approx(1_000, rel=0.02)
    assert variance(counts) == pytest.approx(1_000, rel=0.5)


def test_order_is_global_and_depends_only_on_seed(spark, as_if_large):
    def collect_mixed_rows(n_partitions, seed):
        docs = create_corpus(spark, {"hot": 300, "cold": 30, None: 30}, n_partitions)
        return (
            mix_sources(docs, seed=seed)
            .select("position", "doc_id", "source")
            .collect()
        )

    baseline = collect_mixed_rows(1, seed=0)
    assert (
        baseline
        == sorted(baseline)
        == collect_mixed_rows(5, seed=0)
        != collect_mixed_rows(1, seed=1)
    )
    assert {row.source for row in baseline} == {"hot", "cold", None}


def test_temperature_upsamples_small_sources(spark):
    rates = compute_source_rates(
        create_corpus(spark, {"large": 90, "small": 10}), temperature=2
    )
    assert rows(rates, "source", "share", "rate") == [
        ("large", pytest.approx(0.75), pytest.approx(75 / 90)),
        ("small", pytest.approx(0.25), pytest.approx(2.5)),
    ]


def test_edge_case_rows_are_replicated_unchanged(spark):
    records = [
        (None, None, None),
        (1, "", "a"),
        (2, "x" * 500_000, "a"),
        *[(3, "twice", "a")] * 2,
    ]
    docs = create_partitioned_df(spark, records, SOURCE_DOCS_SCHEMA).withColumnRenamed(
        "pos", "copy"
    )
    mixed_df = mix_sources(docs, temperature=1, epochs=12)
    assert mixed_df.columns == [*docs.columns, "rate", "copy_", "position"]
    counts = Counter(rows(mixed_df, "doc_id", "text", "source"))
    assert set(counts) == set(records)
    assert counts[3, "twice", "a"] % 2 == 0


def test_empty_input_or_zero_weight_returns_no_rows(spark):
    assert mix_sources(create_corpus(spark, {})).count() == 0
    assert mix_sources(create_corpus(spark, {"a": 5}), {"a": 0}).count() == 0


def test_mixes_sample_data_in_one_shuffle_without_python_udfs(spark, sample_dir):
    mixed_df = queries.mixed_documents(spark, sample_dir)
    assert get_executed_plan(mixed_df).count("- Exchange") == 1
    assert not uses_python_udf(mixed_df)
    assert mixed_df.count() == pytest.approx(1_000, rel=0.15)
