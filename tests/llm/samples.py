"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df, get_executed_plan

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = (
    "ba be bo da de di fa fo ga gu ka ke la li lo ma me mi na no pa ra re ri sa se ta ti"
).split()
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row document lines line_nos score start length pos col rank shard block vector words matches "
    "spans mentions identity entry size count source_key _salt"
).split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text, n_changes, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def create_partitioned_df(spark, records, schema=DOCS_SCHEMA, n_partitions=3):
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    conflicting_columns = {name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES}
    conflicting_columns["a.b"] = F.create_map(F.lit(1), F.lit(2))
    return (
        create_df(spark, records, schema)
        .coalesce(n_partitions)
        .withColumns(conflicting_columns)
    )


def read_sample_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def uses_python_udf(df):
    return any(
        keyword in get_executed_plan(df)
        for keyword in ("Python", "InArrow", "InPandas")
    )
