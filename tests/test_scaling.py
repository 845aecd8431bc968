"""Test scan pruning, skew handling and shared storage, which small result sets cannot verify."""

import random
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from lauter.operators.skew import (
    skew_join,
    with_preceding_max,
    with_preceding_sum,
    with_range_chunks,
)
from lauter.queries import audits, files, pages, reports, tables
from lauter.session import preferring, get_shuffle_defaults
from lauter.sources.scratch import (
    keeping_only_its_result,
    materialize,
    get_shared_folder,
)
from tests.support import create_df, get_executed_plan, rows, setting, values

JSON_PARSE_PLAN_MARKER = "from_json(MapType(StringType,ArrayType"


def test_gold_count_prunes_columns_and_shuffles_partial_counts_once(spark, sample_dir):
    plan = get_executed_plan(reports.grouped_count(spark, sample_dir))
    assert "ReadSchema: struct<id:string,brewery_type:string,country:string>" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    plan = get_executed_plan(
        files.parquet_scan(spark, sample_dir).filter("city = 'X'").select("id")
    )
    assert (
        "EqualTo(city,X)" in plan
        and "ReadSchema: struct<id:string,city:string>" in plan
    )


def test_country_scan_prunes_partitions(spark, awkward_dir):
    result = tables.silver_country_scan(spark, awkward_dir)
    partitions = {unquote(uri).split("/")[-2] for uri in result.inputFiles()}
    assert partitions == {"country=Velmora", "country=Quel%2FAmar", "country=007"}
    assert "Exchange" not in get_executed_plan(result)


def test_top_cities_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(reports.top_cities(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    "query", [pages.paged_scan, audits.extract_completeness, audits.source_freshness]
)
def test_page_body_is_parsed_once(spark, sample_dir, query):
    with setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
        assert (
            get_executed_plan(query(spark, sample_dir)).count(JSON_PARSE_PLAN_MARKER)
            == 1
        )


def test_single_response_pages_skip_sort_and_shuffle(spark, sample_dir):
    plan = get_executed_plan(pages.flatten_pages(spark, sample_dir))
    plan_above_scan = plan.partition("FileScan")[0]
    assert "LeftAnti" in plan_above_scan and not re.search(
        "Sort|Exchange", plan_above_scan
    )
    assert plan.count(JSON_PARSE_PLAN_MARKER) == 1


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 400 + [None] * 200 + [f"cold{n}" for n in range(200)]
    return create_df(spark, list(enumerate(keys)), "n long, key string")


@pytest.fixture
def lookup(spark):
    return create_df(
        spark,
        [("hot", 1), ("hot", 2), ("cold7", 3), (None, 4)],
        "key string, found int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, as_if_large, how):
    expected = skewed.join(lookup, "key", how)
    assert rows(skew_join(skewed, lookup, ["key"], "n", how)) == rows(expected)


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, lookup, as_if_large
):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined = skew_join(skewed, lookup, ["key"], "n", "left")
        key_partitions = set(rows(joined, "key", F.spark_partition_id()))
    for key in ("hot", None):
        assert (
            len(
                {
                    partition_id
                    for row_key, partition_id in key_partitions
                    if row_key == key
                }
            )
            == 8
        )


def test_running_aggregates_span_chunk_boundaries(spark):
    rng = random.Random(6)
    amounts = [None] * 12 + [rng.choice([None, rng.randrange(99)]) for _ in range(60)]
    series = [(key, n, amount) for key in "ab" for n, amount in enumerate(amounts)]
    window_args = (F.col("amount"), ["key"], ["n"], F.expr("n div 5"))
    df = create_df(spark, series, "key string, n int, amount int")
    summed = with_preceding_sum(df, "total", *window_args)
    result = rows(
        with_preceding_max(summed, "top", *window_args).filter("key = 'b'"),
        "n",
        "total",
        "top",
    )
    assert [total for _, total, _ in result] == [
        0,
        *accumulate(a or 0 for a in amounts[:-1]),
    ]
    assert [running_max for _, _, running_max in result] == [
        max((a for a in amounts[:n] if a is not None), default=None)
        for n in range(len(amounts))
    ]


def test_range_chunks_are_balanced_for_identical_timestamps(spark):
    hot_key_df = spark.range(4_000).withColumns({"key": F.lit("hot"), "at": F.lit(0)})
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        chunked = with_range_chunks(hot_key_df, ["key", "at", "id"])
    chunks = [chunk for _, chunk in rows(chunked, "id", "chunk")]
    assert chunks == sorted(chunks)
    assert max(Counter(chunks).values()) < 1_000


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert values(materialized, "id") == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_decorated_operator_cleans_up_intermediate_tables(spark):
    @keeping_only_its_result
    def double_ids(df):
        return materialize(df, "passing").selectExpr("2 * id AS id")

    assert values(double_ids(spark.range(3)), "id") == [0, 2, 4]
    assert not list(Path(get_shared_folder(spark)).glob("*/*/passing-*"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_shuffle_partitions_scale_with_cluster_unless_configured(spark):
    context = SimpleNamespace(master="yarn", defaultParallelism=4_000)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    assert list(get_shuffle_defaults(cluster_session).values()) == ["16000"]
    assert get_shuffle_defaults(spark) == {}


def test_config_defaults_respect_session_values_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: "1", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert spark.conf.get(unset_key, None) is None
