"""Detect PII by bootstrapping from rule-based matches.

Rules match email addresses, IP addresses, card numbers and phone numbers in standard formats. These
matches are the seeds for learning the context patterns in which PII occurs. Patterns and
identifiers form a bipartite graph that is scored iteratively: a pattern by the share of its
identifiers known to be of one kind, and an identifier by the trusted patterns that match it
(Agichtein and Gravano, "Snowball", 2000). This finds formats that no rule covers, such as a local
number after "call me on".
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import repartition_for_parallelism
from lauter.llm.pii_mentions import (
    MENTION_HINT_PATTERN,
    KINDS,
    find_mentions,
    extract_context_patterns,
)
from lauter.operators.skew import skew_join
from lauter.sources.scratch import Materializer, materialize, scratch_tables

MENTIONS_SCHEMA = (
    "array<struct<kind:string,start:long,end:long,value:string,patterns:array<string>>>"
)
SPANS_SCHEMA = (
    "array<struct<start:long,end:long,kind:string,confidence:double,by_rule:boolean>>"
)
# A pattern's precision is estimated this many standard errors below the observed proportion.
WILSON_Z_SCORE = 2.5


def detect_pii(
    docs: DataFrame, seeds: DataFrame | None = None, min_confidence: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id` and its PII `spans`, sorted by start offset.

    Each span has `start` and exclusive `end` offsets in code points, a `kind`, a `confidence` and a
    `by_rule` flag. Pattern-based spans never overlap rule matches. `seeds` optionally supplies
    known identifiers as `value` and `kind`, including custom kinds. Patterns must reach
    `min_confidence`, and scoring repeats until no new identifiers are found.

    Null or empty texts have no spans, and long texts are scanned in full. Every input row produces
    an output row, including duplicates and rows with a null id, but duplicates do not affect
    pattern scores. Ties between kinds go to the alphabetically last one. Other columns are ignored.
    Empty input produces empty output.
    """
    with scratch_tables(docs.sparkSession) as store:
        texts = repartition_for_parallelism(
            docs.select(F.col("doc_id").cast("long"), "text")
        )
        scanned = texts.mapInArrow(
            _extract_mentions, f"doc_id long, mentions {MENTIONS_SCHEMA}"
        )
        scanned = store(
            scanned.withColumn("row_no", F.monotonically_increasing_id()), "mentions"
        )
        mentions = scanned.select("row_no", F.inline("mentions"))
        labelled_values = _bootstrap(mentions, seeds, min_confidence, store)

        unlabelled = mentions.filter(F.col("kind").isNull()).drop("kind")
        pattern_matches = skew_join(unlabelled, labelled_values, ["value"], "row_no")
        rule_matches = mentions.filter(F.col("kind").isNotNull()).withColumn(
            "confidence", F.lit(1.0)
        )
        spans = _as_spans(rule_matches, by_rule=True).union(
            _as_spans(pattern_matches, by_rule=False)
        )
        spans_by_row = spans.groupBy("row_no").agg(
            F.sort_array(F.collect_list("span")).alias("spans")
        )
        spans_or_empty = F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias(
            "spans"
        )
        return materialize(
            scanned.join(spans_by_row, "row_no", "left").select(
                "doc_id", spans_or_empty
            ),
            "spans",
        )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated kind:start:end entries, in `KINDS` order, then by start."""
    entries = F.transform(
        spans,
        lambda span: F.struct(
            F.array_position(F.lit(list(KINDS)), span.kind).alias("kind_no"),
            span.start.alias("start"),
            F.concat_ws(":", span.kind, span.start, span.end).alias("text"),
        ),
    )
    return F.array_join(F.sort_array(entries)["text"], ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a `<kind>` placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc.end + 1, span.start - acc.end)
        segment = F.when(
            span.start >= acc.end, F.format_string("%s<%s>", preceding_text, span.kind)
        )
        return F.struct(
            F.concat_ws("", acc.text, segment).alias("text"),
            F.greatest(acc.end, span.end).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.text, F.substr(text, acc.end + 1))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, initial, redact_span, append_remainder)


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    str_type = pa.string()
    list_type = pa.list_(pa.string())
    int_type = pa.int64()
    fields = {
        "kind": str_type,
        "start": int_type,
        "end": int_type,
        "value": str_type,
        "patterns": list_type,
    }
    for batch in batches:
        hint_mask = pc.match_substring_regex(
            batch["text"], MENTION_HINT_PATTERN
        ).to_pylist()
        mentions = [
            _find_mentions_with_context(text.as_py()) if has_hint else []
            for text, has_hint in zip(batch["text"], hint_mask)
        ]
        mentions_array = pa.array(mentions, pa.list_(pa.struct(fields)))
        yield pa.record_batch({"doc_id": batch["doc_id"], "mentions": mentions_array})


def _find_mentions_with_context(text: str) -> list[tuple]:
    return [
        (*m, text[m.start : m.end], extract_context_patterns(text, m))
        for m in find_mentions(text)
    ]


def _as_spans(mentions: DataFrame, by_rule: bool) -> DataFrame:
    span = F.struct(
        "start", "end", "kind", "confidence", F.lit(by_rule).alias("by_rule")
    )
    return mentions.select("row_no", span.alias("span"))


def _bootstrap(
    mentions: DataFrame,
    seeds: DataFrame | None,
    min_confidence: float,
    store: Materializer,
) -> DataFrame:
    """Return every seed or discovered `value` with its `kind` and `confidence`."""
    occurrences = mentions.select("value", F.explode("patterns").alias("pattern"))
    edges = store(occurrences.distinct(), "edges")
    seed_values = mentions.select("value", "kind")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value", "kind"))
    labelled_values = store(
        _select_most_likely_kind(
            seed_values.dropna().withColumn("confidence", F.lit(1.0))
        ),
        "seeds",
    )
    # Every iteration except the last labels at least one new value, so the loop terminates.
    while True:
        with scratch_tables(mentions.sparkSession) as iteration_store:
            graph = iteration_store(
                skew_join(edges, labelled_values, ["value"], "pattern", "left"), "graph"
            )
            scored = _score_patterns(graph)
            trusted = iteration_store(
                scored.filter(F.col("confidence") >= min_confidence), "patterns"
            )
            unlabelled_edges = graph.filter(F.col("kind").isNull()).select(
                "value", "pattern"
            )
            candidates = skew_join(unlabelled_edges, trusted, ["pattern"], "value")
            discovered = store(_select_most_likely_kind(candidates), "discovered")
        if discovered.isEmpty():
            return labelled_values
        labelled_values = labelled_values.union(discovered)


def _select_most_likely_kind(candidates: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        candidates.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _score_patterns(graph: DataFrame) -> DataFrame:
    """Compute the `confidence` that a `pattern` matches identifiers of each `kind`.

    Uses the lower bound of the Wilson score interval, so a high score requires many distinct
    identifiers.
    """
    by_kind = graph.groupBy("pattern", "kind").agg(
        F.count("*").alias("n"), F.sum("confidence").alias("support")
    )
    totals = by_kind.groupBy("pattern").agg(
        F.sum("n").alias("n"),
        F.collect_list(F.struct("kind", "support")).alias("kinds"),
    )
    n = F.col("n")
    support = F.col("support")
    z = WILSON_Z_SCORE
    margin = z * F.sqrt(support * (n - support) / n + z**2 / 4)
    confidence = ((support + z**2 / 2 - margin) / (n + z**2)).alias("confidence")
    return totals.select("pattern", "n", F.inline("kinds")).select(
        "pattern", "kind", confidence
    )
