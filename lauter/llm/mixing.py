"""Mixing sources to target weights by Poisson replication.

A source that should make up the share w of the mix and makes up the share s of the corpus has to
be repeated w / s times. Each of its documents draws its number of copies from a Poisson
distribution with that mean, by inverting the distribution at a hash of the document. No document
needs to know of another, so a source of any size is never brought together.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import create_small_df
from lauter.llm.corpus import nest_row, unnest_row
from lauter.operators.skew import skew_join
from lauter.session import get_num_cores
from lauter.sources.scratch import materialize

# A higher rate is drawn as a sum of several draws. Up to this mean, the counts from
# COUNTS_PER_DRAW on are less likely than a double can tell from never.
MAX_MEAN_PER_DRAW = 16
COUNTS_PER_DRAW = 64


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat or leave out documents so that each source has its weight, and shuffle them all.

    The result has the columns of `docs`, then the source's repetition `rate`, `copy` (from 0) and
    `position`, a number from 0 to 1 by which the rows are ordered across all partitions. See
    `source_rates` for the weights. The same seed gives the same mix however `docs` is partitioned.

    Null is a source and an id like any other, and a text of any length is copied whole. Rows that
    repeat in id, source and text get the same draws. An added column whose name is taken gets an
    underscore appended. No rows give no rows.
    """
    rates = compute_source_rates(docs, weights, temperature, epochs)
    mixed_chars = rates.agg(F.sum(F.col("rate") * F.col("n_chars"))).first()[0] or 0
    n_tasks = max(
        get_num_cores(docs.sparkSession), math.ceil(mixed_chars / _bytes_per_task(docs))
    )

    identity = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    rows = nest_row(docs, source_key=_source_key(), identity=identity)
    rated = skew_join(
        rows, _build_sampling_distributions(rates), ["source_key"], "identity"
    )
    copies = rated.select(
        "row",
        "rate",
        "identity",
        F.posexplode(F.array_repeat(F.lit(0), _sample_copy_count())),
    )
    placed = copies.select(
        "row",
        "rate",
        "pos",
        _hash_to_uniform("identity", F.lit("position"), "pos").alias("position"),
    )
    # Positions are uniform, so even ranges are known without sampling the rows first.
    shuffled = placed.repartitionById(
        n_tasks, F.floor(F.col("position") * n_tasks).cast("int")
    )
    return unnest_row(
        shuffled.sortWithinPartitions("position"),
        rate=F.col("rate"),
        copy=F.col("pos"),
        position=F.col("position"),
    )


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Per `source`: its `n_chars`, its target `share` of the characters, and the `rate` to get it.

    Shares follow `weights`, and a source that isn't named there gets none. Without weights, they
    follow the sources' sizes to the power 1 / `temperature`, which lifts the small ones. The mix is
    `epochs` times as large as the corpus. A null or empty text counts as one character.
    """
    if temperature <= 0 or epochs < 0 or min((weights or {}).values(), default=0) < 0:
        raise ValueError(
            "temperature must be above 0, and epochs and weights at least 0"
        )
    chars = F.sum(F.greatest(F.length("text"), F.lit(1))).alias("n_chars")
    sizes = docs.groupBy(_source_key().alias("source_key")).agg(chars)
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n_chars", 1 / temperature))
    else:
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        named = create_small_df(
            docs.sparkSession, pairs, "source string, weight double"
        )
        keyed = named.select(_source_key().alias("source_key"), "weight")
        weighted = sizes.join(keyed, "source_key", "left").fillna({"weight": 0.0})
    weighted = materialize(weighted, "sources")

    all_chars, all_weight = weighted.agg(F.sum("n_chars"), F.sum("weight")).first()
    share = F.col("weight") / (all_weight or 1.0)
    rate = share * (epochs * (all_chars or 0)) / F.col("n_chars")
    return weighted.select(
        "source_key.source", "n_chars", share.alias("share"), rate.alias("rate")
    )


def _bytes_per_task(docs: DataFrame) -> int:
    """As much as the session lets one task read from files."""
    return (
        docs.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )


def _source_key() -> Column:
    """The source within a struct, where null equals null in a join."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _build_sampling_distributions(rates: DataFrame) -> DataFrame:
    """Per source: how many draws a document makes, and the cumulative distribution of each."""
    n_draws = F.ceil(F.col("rate") / MAX_MEAN_PER_DRAW)
    mean = F.col("rate") / n_draws
    log_factorials = F.lit(
        [math.lgamma(count + 1) for count in range(1, COUNTS_PER_DRAW)]
    )
    chances = F.transform(
        log_factorials, lambda f, at: F.exp((at + 1) * F.log(mean) - mean - f)
    )
    cumulative = F.aggregate(
        chances,
        F.array(F.exp(-mean)),
        lambda sums, chance: F.array_append(sums, F.element_at(sums, -1) + chance),
    )
    table = rates.filter(F.col("rate") > 0).select(
        _source_key().alias("source_key"),
        "rate",
        n_draws.alias("n_draws"),
        cumulative.alias("cumulative"),
    )
    return materialize(table, "distributions")


def _sample_copy_count() -> Column:
    draws = F.transform(
        F.sequence(F.lit(1), "n_draws"), lambda no: _hash_to_uniform("identity", no)
    )
    counts = F.transform(
        draws, lambda draw: F.size(F.filter("cumulative", lambda p: p <= draw))
    )
    return F.aggregate(counts, F.lit(0), lambda total, count: total + count)


def _hash_to_uniform(*keys: Column | str) -> Column:
    """A number from 0 up to 1 that looks random and depends only on the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
