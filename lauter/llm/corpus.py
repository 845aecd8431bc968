"""Shared helpers for operators that process document DataFrames.

A document is a row with an integer `doc_id` and a `text`. Both are nullable and ids may not be
unique, so results are joined back to their rows on a composite key of id and text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import fits_broadcast
from lauter.functions.names import make_unique_name

SAMPLE_RESOLUTION = 1 << 40
# Maximum number of 64-bit words (one per row) in the Bloom filter, regardless of document count.
BLOOM_FILTER_WORDS = 1 << 20


def document_key() -> Column:
    """Build a null-safe document join key that sorts by id, with null ids first."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def nest_row(docs_df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with `temp_columns`."""
    aliased_columns = [column.alias(name) for name, column in temp_columns.items()]
    return docs_df.select(F.struct("*").alias("row"), *aliased_columns)


def unnest_row(nested_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Reverse `nest_row` and add `new_columns`, appending an underscore to names that collide."""
    existing_names = nested_df.schema["row"].dataType.names
    return nested_df.select(
        "row.*",
        *[
            column.alias(make_unique_name(name, existing_names))
            for name, column in new_columns.items()
        ]
    )


def join_by_document(
    docs_df: DataFrame, annotations_df: DataFrame, how: str
) -> DataFrame:
    """Join the wide `docs_df` to a narrow, materialized table with at most one row per `document`.

    The annotations are broadcast if they fit within the session's broadcast threshold. Otherwise,
    a shuffle hash join with the annotations as the build side avoids sorting the texts. For inner
    and left semi joins, a Bloom filter drops most unmatched rows before the shuffle.
    """
    if fits_broadcast(annotations_df):
        return docs_df.join(F.broadcast(annotations_df), "document", how)
    if how in ("inner", "left_semi"):
        docs_df = _apply_bloom_filter(docs_df, annotations_df)
    return docs_df.join(annotations_df.hint("shuffle_hash"), "document", how)


def _apply_bloom_filter(docs_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Keep rows that pass a Bloom filter of the annotation keys. False positives are possible."""
    bit_idx = F.pmod(F.xxhash64("document"), F.lit(64 * BLOOM_FILTER_WORDS))
    word_idx = F.shiftright(bit_idx, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
    )
    bloom_filter_df = annotations_df.groupBy(word_idx.alias("word_no")).agg(
        F.bit_or(mask).alias("word")
    )
    is_bit_set = (word_idx == F.col("word_no")) & (mask.bitwiseAND(F.col("word")) != 0)
    return docs_df.join(F.broadcast(bloom_filter_df), is_bit_set, "left_semi")


def bounded_sample(df: DataFrame, max_rows: int, key: Column) -> DataFrame:
    """Sample up to `max_rows` rows for model fitting, deterministically by the hash of `key`.

    Rows are prefiltered within each partition, so only about 2 * `max_rows` reach the final sort.
    """
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    sample_hash = F.pmod(F.xxhash64(key), F.lit(SAMPLE_RESOLUTION))
    candidates_df = df.filter(sample_hash < 2 * max_rows / n_rows * SAMPLE_RESOLUTION)
    return candidates_df.orderBy(sample_hash).limit(max_rows)
