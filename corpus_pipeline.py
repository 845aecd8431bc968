"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, and all but the last return the columns of `docs`. Each
result is checkpointed as Parquet in the shared directory and read back by the next stage, so losing
an executor only recomputes the running stage. The operators in `lauter.llm` document how they
handle nulls, empty and long texts, ties, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.names import column
from lauter.llm.jaccard_join import drop_near_duplicates
from lauter.llm.line_dedup import dedup_lines
from lauter.llm.mixing import mix_sources
from lauter.llm.queries import (
    TOXICITY_THRESHOLD,
    build_piece_records,
    train_toxicity_model,
)
from lauter.llm.toxicity import drop_toxic
from lauter.sources.inputs import read_input
from lauter.sources.scratch import scratch_tables


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    `n_chars` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    deduped_df = dedup_lines(docs)
    is_changed = F.size(column(deduped_df.columns[-1])) > 0
    filtered_df = deduped_df.filter(~is_changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        filtered_df = filtered_df.withColumn("n_chars", n_chars)
    return filtered_df.select(*map(column, docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch that upweights small sources. Copies keep their `doc_id`."""
    return mix_sources(docs).select(*map(column, docs.columns))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence."""
    return build_piece_records(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed pieces."""
    docs = read_input(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for name, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir), name)
        # Packing materializes its tokens, so its result survives cleanup of the scratch tables.
        return last_stage(spark, docs, sf_dir)
