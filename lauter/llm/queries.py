"""Queries that run each operator on its full input table with production settings.

Every query takes `(spark, data_dir)`, where `data_dir` contains `documents`, `labels`, `pages` and
`embeddings` as `NAME.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.llm.exact_search import exact_top_k
from lauter.llm.extraction import extract_articles, fit_extractor
from lauter.llm.hash_forest import build_forest
from lauter.llm.jaccard_join import jaccard_join
from lauter.llm.license_templates import COMMON_NAMES, TEMPLATES
from lauter.llm.licenses import scan_licenses
from lauter.llm.line_dedup import dedup_lines
from lauter.llm.mixing import mix_sources
from lauter.llm.packing import pack_documents
from lauter.llm.pii import detect_pii, format_spans
from lauter.llm.pii_mentions import KINDS
from lauter.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lauter.sources.inputs import read_input

TOKENIZER_FILENAME = "byte_bpe_50k.json"
END_ID = 1
TOXICITY_THRESHOLD = 0.3


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return build_piece_records(read_input(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out for model evaluation."""
    docs = read_input(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th embedding using the hash forest."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return build_forest(embeddings).search(embeddings.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join(read_input(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_input(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences. The base columns cover only the four most common names."""
    scanned = scan_licenses(read_input(spark, data_dir, "documents"))
    common_template_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match.template.isin(common_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.zeroifnull(F.array_max("matches.containment")).alias("score"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the rule-based matches."""
    detected = detect_pii(read_input(spark, data_dir, "documents"))
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    return detected.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with article markup."""
    pages = read_input(spark, data_dir, "pages")
    return extract_articles(pages, fit_extractor(pages)).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 1 of an earlier corpus line."""
    deduplicated = dedup_lines(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five neighbours by integer inner product for every 50th embedding."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return exact_top_k(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def build_piece_records(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with a checksum of `ids`. The directory defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    return pack_documents(docs, tokenizer_file, END_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_start",
        "ids",
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs`, excluding the held-out labels."""
    labels = read_input(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    """Return a predicate that assigns about 25% of document ids to the holdout set."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""
