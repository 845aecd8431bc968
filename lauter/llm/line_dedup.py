"""Deduplicate lines across a corpus, by exact match or within a small edit distance.

Two lines within k edits share a variant that each produces by deleting up to k characters (Bocek et
al., "Fast Similarity Search in Large Dictionaries", 2007). These deletion variants are hashed into
join keys, and the resulting candidate pairs are verified by edit distance.

One key per character would be far larger than the corpus itself. However, two lines that are one
edit apart share the same context: all text outside the window that contains the edit. Whole windows
are therefore deleted first, from halves down to a few dozen characters, and a window is split
further only while another line shares its context. No match is lost, and nearly all lines need only
two keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import union_all
from lauter.llm.corpus import document_key, nest_row, join_by_document, unnest_row
from lauter.operators.skew import skew_join
from lauter.sources.scratch import Materializer, materialize, scratch_tables

# Half widths are rounded down to a multiple of this, so that lines whose lengths differ by one
# character nearly always split at the same offsets.
HALF_WIDTH_STEP = 4
WINDOWS_PER_PASS = 16
MAX_FINAL_WIDTH = 32


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove every line within `max_edits` of an earlier line, even if that line is also removed.

    Lines are split on line feeds and ordered by `doc_id`, then by line number. An edit inserts,
    deletes or replaces one character. Leading and trailing whitespace is ignored, and blank lines
    are always kept. Every row is returned with its `text` deduplicated and a new `removed_lines`
    column of zero-based line numbers; if that name is taken, an underscore is appended.

    Lines may be of any length, but windows cannot be pruned when `max_edits` is 2 or more: a line
    of n characters then has about n ** max_edits variants, which is practical only for short lines.

    Null or empty texts are unchanged. Null ids sort first. Texts that share an id are ordered by
    their hash, and rows with the same id and text are treated as one document, so they all get the
    same result. Empty input gives empty output.
    """
    duplicates = find_duplicate_lines(docs, max_edits)
    rows = join_by_document(nest_row(docs, document=document_key()), duplicates, "left")
    has_duplicates = F.col("line_nos").isNotNull()
    with_lines = rows.withColumn(
        "lines", F.when(has_duplicates, F.split("row.text", "\n"))
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "line_nos"
    )
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda i: F.col("lines")[i]), "\n"
    )
    text = F.when(has_duplicates, deduped_text).otherwise(F.col("row.text"))
    return unnest_row(
        with_lines.withColumn("row", F.col("row").withField("text", text)),
        removed_lines=F.coalesce("line_nos", F.array().cast("array<int>")),
    )


def find_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return the sorted `line_nos` that `dedup_lines` removes from each affected `document`."""
    if max_edits < 0:
        raise ValueError("max_edits must be at least 0")
    texts = docs.select(document_key().alias("document"), "text")
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_hash_lines(texts), "lines")
        distinct_lines = lines.groupBy("line_hash", "contexts").agg(
            F.min("place").alias("first"), F.count("*").alias("n_places")
        )
        distinct_lines = store(distinct_lines, "distinct")
        duplicates = _find_exact_duplicates(
            lines, store(distinct_lines.filter("n_places > 1"), "frequent")
        )
        if max_edits == 1:
            duplicates = duplicates.union(
                _find_near_duplicates(_narrow_windows(texts, distinct_lines, store), 1)
            )
        elif max_edits > 1:
            whole_lines = _lookup_line_windows(
                texts, distinct_lines.select("first.*"), store
            )
            duplicates = duplicates.union(_find_near_duplicates(whole_lines, max_edits))
        return materialize(_group_by_document(duplicates.select("place.*")), "repeats")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _group_by_document(positions: DataFrame) -> DataFrame:
    return positions.groupBy("document").agg(
        F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Hash each non-blank line and the context of each of its halves."""
    lines = F.transform(F.split("text", "\n"), _trim_line)
    exploded = texts.select("document", F.posexplode(lines).alias("line_no", "window"))
    return _as_windows(exploded.filter(F.col("window") != "")).select(
        "place",
        F.xxhash64("window").alias("line_hash"),
        _split_window_in_half()["context"].alias("contexts"),
    )


def _as_windows(lines: DataFrame) -> DataFrame:
    """Convert each line to a single window with an empty context."""
    position = F.struct("document", "line_no").alias("place")
    context = F.lit(0).cast("long").alias("context")
    length = F.length("window").alias("length")
    return lines.select(position, context, "window", length)


def _lookup_line_windows(
    texts: DataFrame, positions: DataFrame, store: Materializer
) -> DataFrame:
    matched_docs = join_by_document(
        texts, store(_group_by_document(positions), "wanted"), "inner"
    )
    with_lines = matched_docs.select(
        "document", "line_nos", F.split("text", "\n").alias("lines")
    )
    exploded = with_lines.withColumn("line_no", F.explode("line_nos"))
    lines = exploded.withColumn("window", _trim_line(F.col("lines")[F.col("line_no")]))
    return store(_as_windows(lines), "windows")


def _find_exact_duplicates(lines: DataFrame, repeated_lines: DataFrame) -> DataFrame:
    occurrences = skew_join(lines, repeated_lines, ["line_hash", "contexts"], "place")
    return occurrences.filter(F.col("place") != F.col("first")).select("place")


def _split_window_in_half() -> Column:
    return _split_window(2, HALF_WIDTH_STEP)


def _split_window(n_parts: int, step: int = 1) -> Column:
    """Split `window` into subwindows, each with its `width` and a hash of its full context.

    The text before a part is measured from the start, and the text after it from the end, so an
    insertion or deletion within the part shifts neither. If a window that is one character shorter
    would split at different offsets, both splits are returned.
    """
    window, length = F.col("window"), F.col("length")
    lengths = [length, F.greatest(length - 1, F.lit(0))]
    widths = F.array(
        *[F.floor(n / (n_parts * step)).cast("int") * step for n in lengths]
    )

    def build_part(width: Column, part_no: Column) -> Column:
        start = part_no * width
        size = length - (n_parts - 1) * width
        before = F.substring(window, 1, start)
        after = F.substring(window, start + size + 1, length)
        return F.struct(
            F.xxhash64("context", width, part_no, before, after).alias("context"),
            F.substring(window, start + 1, size).alias("window"),
            width.alias("width"),
        )

    part_nos = F.lit(list(range(n_parts)))
    splits = F.transform(
        F.array_distinct(widths),
        lambda width: F.transform(part_nos, lambda i: build_part(width, i)),
    )
    return F.flatten(splits)


def _narrow_windows(
    texts: DataFrame, distinct_lines: DataFrame, store: Materializer
) -> DataFrame:
    """Split lines into short windows such that any two lines one edit apart share a context."""
    halves = distinct_lines.select("first", F.explode("contexts").alias("context"))
    shared = halves.groupBy("context").count().filter("count > 1").select("context")
    candidates = skew_join(
        halves, store(shared, "shared"), ["context"], "first", "left_semi"
    )
    pending = _lookup_line_windows(texts, candidates.select("first.*"), store)
    parts = _split_window_in_half()
    completed = []
    while True:
        windows = _filter_shared_contexts(
            pending.select("place", F.inline(parts)), store
        )
        completed.append(windows.filter(F.col("width") <= MAX_FINAL_WIDTH))
        pending = windows.filter(F.col("width") > MAX_FINAL_WIDTH)
        parts = _split_window(WINDOWS_PER_PASS)
        if pending.isEmpty():
            return union_all(completed)


def _filter_shared_contexts(windows: DataFrame, store: Materializer) -> DataFrame:
    """Keep the first occurrence of each window that shares its context with a different window.

    All lines generated from the same template share a context, so it may be a hot key.
    """
    hashed = F.xxhash64("window")
    contexts = windows.groupBy("context").agg(
        (F.min(hashed) < F.max(hashed)).alias("is_shared")
    )
    contexts = store(contexts.filter("is_shared").select("context"), "contexts")
    matched = skew_join(windows, contexts, ["context"], "place", "left_semi")
    earliest = matched.groupBy("context", "window", "width").agg(
        F.min("place").alias("place")
    )
    return store(earliest.withColumn("length", F.length("window")), "windows")


def _find_near_duplicates(windows: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of windows within `max_edits` of an earlier one with the same context.

    The deletion positions (`gaps`) determine the edit distance between two windows that share a
    variant. Each window is therefore compared only with the earliest one per `gaps` value, which
    avoids an all-pairs comparison.
    """
    variants = _generate_deletion_variants(windows, max_edits)
    first_occurrence = F.min(F.struct("place", "window")).alias("other")
    earliest = variants.groupBy("key", "gaps").agg(first_occurrence).drop("gaps")
    pairs = variants.join(earliest, "key").filter(F.col("other.place") < F.col("place"))
    return pairs.filter(F.levenshtein("window", "other.window", max_edits) >= 0).select(
        "place"
    )


def _generate_deletion_variants(windows: DataFrame, max_edits: int) -> DataFrame:
    variant = F.col("variant")
    delete_pos = F.col("gap")
    levels = [windows.withColumns({"variant": F.col("window"), "gaps": F.lit([1])})]
    for _ in range(max_edits):
        last_pos = F.element_at("gaps", -1)
        expandable = levels[-1].filter(last_pos <= F.length(variant))
        exploded = expandable.withColumn(
            "gap", F.explode(F.sequence(last_pos, F.length(variant)))
        )
        updates = {"variant": F.overlay(variant, F.lit(""), delete_pos, 1)}
        levels.append(
            exploded.withColumns(updates | {"gaps": F.array_append("gaps", delete_pos)})
        )
    join_key = F.xxhash64("context", variant).alias("key")
    return union_all(
        level.select(join_key, "gaps", "place", "window") for level in levels
    )
