"""Detect licence names and notices with an exact set-similarity join of text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. Words
are ranked by corpus frequency, rarest first, and three filters prune nearly all comparisons with no
false negatives (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). If a
template requires an overlap of o of its n words:

- prefix: the block must contain one of the template's n - o + 1 rarest words;
- length: the block must contain at least o words from the template vocabulary;
- position: starting at their rarest shared word, both must have at least o words remaining.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import repartition_for_parallelism, create_small_df
from lauter.llm.license_templates import TEMPLATES, WORD_PATTERN, Template, tokenize
from lauter.operators.skew import skew_join
from lauter.sources.scratch import materialize, scratch_tables

INDEX_SCHEMA = (
    "rank int, template_at int, template int, label string, template_ranks array<int>, "
    "key_ranks array<int>, min_overlap int, phrase array<string>"
)
MATCHES_SCHEMA = (
    "array<struct<start:bigint,template:int,label:string,containment:double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    block_words: int = 64,
) -> DataFrame:
    """Return `doc_id`, `n_words` and all template `matches` for each row.

    A block starts every `block_words` words and overlaps the next by enough to fit any template,
    so line breaks don't matter. A notice matches each block that contains at least the fraction
    `threshold` of its words, and a phrase matches wherever its words occur consecutively. Each
    match has the `start` of that block or occurrence as a zero-based word offset, the `template`
    index, its `label`, and the `containment`.

    Null or empty texts have no words and no matches, and long texts are not truncated. Every input
    row produces an output row, including duplicates and rows with a null id. Other columns are
    ignored, and empty input gives empty output. Ties in word frequency are broken alphabetically,
    which does not affect the result.
    """
    template_tokens = [tokenize(template.text) for template in templates]
    if not 0 < threshold <= 1 or block_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and block_words at least 1"
        )
    if not template_tokens or not all(template_tokens):
        raise ValueError("There must be a template, and each must have a word")
    vocabulary = sorted(
        {word for t in templates for word in tokenize(f"{t.text} {t.key_words}")}
    )
    block_length = block_words + max(map(len, template_tokens)) - 1

    with scratch_tables(docs.sparkSession) as store:
        blocks = store(
            _split_into_blocks(docs, vocabulary, block_words, block_length), "blocks"
        )
        word_order = _sort_by_block_frequency(blocks, vocabulary)
        index = create_small_df(
            docs.sparkSession,
            _build_prefix_index(templates, word_order, threshold),
            INDEX_SCHEMA,
        )
        pairs = _find_similar_pairs(
            blocks, store(index.coalesce(1), "index"), word_order
        )
        matches = (
            _extract_matches(pairs, block_words)
            .groupBy("row_no")
            .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        )
        rows = blocks.filter("block_start = 0").join(matches, "row_no", "left")
        matches_col = F.coalesce("matches", F.array().cast(MATCHES_SCHEMA)).alias(
            "matches"
        )
        return materialize(rows.select("doc_id", "n_words", matches_col), "licenses")


def _split_into_blocks(
    docs: DataFrame, vocabulary: list[str], stride: int, length: int
) -> DataFrame:
    """Split each text into one or more blocks, masking out-of-vocabulary words."""
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    tokenized = repartition_for_parallelism(docs.select("doc_id", "text")).select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        F.transform(words, lambda word: F.when(word.isin(vocabulary), word)).alias(
            "words"
        ),
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride)
    )
    blocks = tokenized.select(
        "row_no",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.transform(starts, lambda start: F.slice("words", start + 1, length)).alias(
            "blocks"
        ),
    )
    return blocks.select(
        "row_no", "doc_id", "n_words", F.posexplode_outer("blocks")
    ).select(
        "row_no",
        "doc_id",
        "n_words",
        (F.col("pos").cast("long") * stride).alias("block_start"),
        F.array_distinct(F.array_compact("col")).alias("tokens"),
        F.array_join("col", " ", "").alias("layout"),
    )


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by how many blocks contain each word. Other words are not counted."""
    counts = dict(blocks.select(F.explode("tokens")).groupBy("col").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    templates: Sequence[Template], word_order: list[str], threshold: float
) -> list[tuple]:
    """Build an inverted index with one row per word in each template's prefix."""
    rank_by_word = {word: rank for rank, word in enumerate(word_order, start=1)}
    rows = []
    for template_id, template in enumerate(templates):
        words = tokenize(template.text)
        ranks = sorted({rank_by_word[word] for word in words})
        key_ranks = [rank_by_word[word] for word in tokenize(template.key_words)]
        min_containment = 1 if template.is_phrase else threshold
        min_overlap = max(1, math.ceil(round(min_containment * len(ranks), 9)))
        phrase = words if template.is_phrase else []
        for pos, rank in enumerate(ranks[: len(ranks) - min_overlap + 1]):
            rows.append(
                (
                    rank,
                    pos,
                    template_id,
                    template.label,
                    ranks,
                    key_ranks,
                    min_overlap,
                    phrase,
                )
            )
    return rows


def _find_similar_pairs(
    blocks: DataFrame, index: DataFrame, word_order: list[str]
) -> DataFrame:
    """Return the distinct block-template pairs that meet the threshold, with their containment."""
    min_overlap = index.agg(F.min("min_overlap")).first()[0]
    ranks = F.transform(
        "tokens", lambda word: F.array_position(F.lit(word_order), word).cast("int")
    )
    eligible_blocks = blocks.filter(F.size("tokens") >= min_overlap)
    ranked = eligible_blocks.withColumn("ranks", F.sort_array(ranks))
    prefix = F.slice("ranks", 1, F.size("ranks") - min_overlap + 1)
    probes = ranked.select(
        "row_no",
        "block_start",
        "layout",
        "ranks",
        F.posexplode(prefix).alias("block_at", "rank"),
    )
    max_overlap = F.least(
        F.size("ranks") - F.col("block_at"),
        F.size("template_ranks") - F.col("template_at"),
    )
    candidates = skew_join(probes, index, ["rank"], "row_no").filter(
        (F.size("ranks") >= F.col("min_overlap"))
        & (max_overlap >= F.col("min_overlap"))
    )
    shared_ranks = F.array_intersect("ranks", "template_ranks")
    verified = candidates.filter(
        (F.size(shared_ranks) >= F.col("min_overlap"))
        & (F.array_min(shared_ranks) == F.col("rank"))
        & (F.size(F.array_except("key_ranks", "ranks")) == 0)
    )
    return verified.withColumn(
        "containment", F.size(shared_ranks) / F.size("template_ranks")
    )


def _extract_matches(pairs: DataFrame, stride: int) -> DataFrame:
    """Emit a `match` per notice pair, or per phrase occurrence starting before the next block."""
    tokenized = pairs.withColumn("words", F.split("layout", " "))

    def has_phrase_at(offset: Column) -> Column:
        return F.slice("words", offset + 1, F.size("phrase")) == F.col("phrase")

    positions = F.sequence(F.lit(0), F.least(F.size("words"), F.lit(stride)) - 1)
    offsets = F.when(
        F.size("phrase") > 0, F.filter(positions, has_phrase_at)
    ).otherwise(F.lit([0]))
    start = (F.col("block_start") + F.col("at")).alias("start")
    return tokenized.withColumn("at", F.explode(offsets)).select(
        "row_no", F.struct(start, "template", "label", "containment").alias("match")
    )
