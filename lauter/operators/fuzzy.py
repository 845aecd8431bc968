"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

If two strings are within edit distance k and the shorter is split into k + 1 segments, one segment
occurs unchanged in the longer at nearly the same position (Li et al., "Pass-Join", 2011). Strings
are therefore bucketed by segment. A common segment such as "brewing co" produces an oversized
bucket. With that segment removed, matching strings are still within edit distance k, so the
remainders are split again in the same way.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.operators.skew import skew_join
from lauter.sources.scratch import keeping_only_its_result, materialize

MAX_COMPARISONS_PER_BUCKET = 4_096
IDS_PER_TILE = 256


def find_fuzzy_pairs(df: DataFrame, max_edits: int) -> DataFrame:
    """Find all `id` pairs in the same `block` whose `text` is within edit distance `max_edits`.

    Ids must be unique and all columns non-null. Returns `left_id` < `right_id`, and `edits`.
    """
    df = materialize(df.select("id", "block", "text"), "texts")
    spellings = materialize(
        df.groupBy("block", "text").agg(
            F.min("id").alias("key"), F.count("*").alias("n_ids")
        ),
        "spellings",
    )
    exact_matches = spellings.filter(F.col("n_ids") > 1).select(
        "key", "key", F.lit(0), "n_ids"
    )
    return _expand_to_id_pairs(
        _find_similar_spellings(spellings, max_edits).union(exact_matches),
        df,
        spellings,
    )


@keeping_only_its_result
def _find_similar_spellings(spellings: DataFrame, max_edits: int) -> DataFrame:
    """Match distinct spellings, returning both keys, the edit distance and the second's id count.

    Each spelling is emitted once as the shorter side of a pair, with a null `surplus`, and once as
    the longer side for each allowed length difference in code points.
    """
    length_diffs = F.array(F.lit(None), *map(F.lit, range(max_edits + 1)))
    entries = (
        spellings.select(
            F.struct("*").alias("spelling"),
            F.col("text").alias("rest"),
            F.explode(length_diffs).alias("surplus"),
        )
        .withColumn("width", F.length("rest") - F.zeroifnull("surplus"))
        .filter(F.col("width") >= 0)
        .withColumn("bucket", F.xxhash64("spelling.block", "width"))
    )
    matches = []
    while True:
        entries = _split_into_buckets(entries, max_edits)
        oversized_buckets = materialize(
            _find_oversized_buckets(entries, max_edits), "crowded-buckets"
        )
        if oversized_buckets.isEmpty():
            return reduce(
                DataFrame.union, matches, _compare_within_buckets(entries, max_edits)
            ).distinct()
        entries_to_compare = skew_join(
            entries, oversized_buckets, ["bucket"], "rest", "left_anti"
        )
        matches.append(_compare_within_buckets(entries_to_compare, max_edits))
        entries_to_split = skew_join(
            entries, oversized_buckets, ["bucket"], "rest", "left_semi"
        )
        entries = materialize(entries_to_split, "texts")


def _split_into_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to a bucket per candidate segment and remove that segment from `rest`."""
    n_segments = max_edits + 1
    segment_shifts = [
        F.struct(F.lit(segment).alias("piece"), F.lit(shift).alias("shift"))
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
    ]
    segment = F.col("piece")
    shift = F.col("shift")
    width = F.col("width")
    start, end = (
        F.floor(width * i / n_segments).cast("int") for i in (segment, segment + 1)
    )
    # Some matching segment has at most `segment` edits before it and the remaining edits after it.
    is_valid_shift = F.when(F.col("surplus").isNull(), shift == 0).otherwise(
        F.abs(F.col("surplus") - shift) <= max_edits - segment
    )
    pos, length = start + shift + 1, end - start
    return (
        entries.select("*", F.inline(F.array(*segment_shifts)))
        .filter(is_valid_shift & (pos >= 1) & (end + shift <= F.length("rest")))
        .select(
            "spelling",
            "surplus",
            F.xxhash64("bucket", segment, F.substr("rest", pos, length)).alias(
                "bucket"
            ),
            F.overlay("rest", F.lit(""), pos, length).alias("rest"),
            (width - length).alias("width"),
        )
    )


def _find_oversized_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Find buckets worth splitting again. With `max_edits` code points left, most pairs match."""
    sizes = (
        entries.filter(F.col("width") > max_edits)
        .groupBy("bucket")
        .agg(
            F.count("*").cast("double").alias("n"), F.count("surplus").alias("n_longer")
        )
    )
    comparisons = (F.col("n") - F.col("n_longer")) * F.col("n_longer")
    return sizes.filter(
        F.greatest(comparisons, "n") > MAX_COMPARISONS_PER_BUCKET
    ).select("bucket")


def _compare_within_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    shorter = entries.filter(F.isnull("surplus")).select(
        "bucket", F.col("spelling").alias("a")
    )
    longer = entries.filter(F.col("surplus").isNotNull()).withColumnRenamed(
        "spelling", "b"
    )
    is_ordered = (F.col("surplus") > 0) | (F.col("a.key") < F.col("b.key"))
    return (
        shorter.join(longer, "bucket")
        .filter(is_ordered & (F.col("a.block") == F.col("b.block")))
        .select(
            F.col("a.key").alias("first_key"),
            F.col("b.key").alias("second_key"),
            F.levenshtein("a.text", "b.text", max_edits).cast("bigint").alias("edits"),
            "b.n_ids",
        )
        .filter(F.col("edits") >= 0)
    )


def _expand_to_id_pairs(
    matches: DataFrame, df: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Expand matching spellings into id pairs.

    The join is salted by `tile`, so the pairs of a frequent spelling are distributed across tasks.
    """
    n_tiles = F.ceil(F.col("n_ids") / IDS_PER_TILE)
    ids = skew_join(df, spellings, ["block", "text"], "id")
    first_ids = ids.select(F.col("key").alias("first_key"), F.col("id").alias("first"))
    second_ids = ids.select(
        F.col("key").alias("second_key"),
        F.pmod(F.xxhash64("id"), n_tiles).alias("tile"),
        F.col("id").alias("second"),
    )
    return (
        skew_join(first_ids, matches, ["first_key"], "first")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .repartition("second_key", "tile")
        .join(second_ids, ["second_key", "tile"])
        .filter((F.col("edits") > 0) | (F.col("first") < F.col("second")))
        .select(
            F.least("first", "second").alias("left_id"),
            F.greatest("first", "second").alias("right_id"),
            "edits",
        )
    )
