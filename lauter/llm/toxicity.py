"""Scoring texts for toxicity, after undoing the disguises that slip insults past word lists.

Texts are first restored under a character model of the whole corpus; see `deobfuscation`. Labelled
texts then show how far each restored word and stem leans towards toxic texts, and which are
markers, that is, lean far more than chance allows. A logistic regression turns a text's markers and
its overall lean into its score. Only the text goes into a score, and no word list is built in.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.frames import repartition_for_parallelism
from lauter.llm.arrays import (
    TokenizedTexts,
    prefix_hashes,
    concat_ranges,
    split_batches,
    split_words,
    iter_text_slices,
)
from lauter.llm.char_model import count_char_ngrams
from lauter.llm.corpus import bounded_sample
from lauter.llm.deobfuscation import Deobfuscator
from lauter.llm.shingles import build_shingle_sets
from lauter.sources.scratch import Materializer, scratch_tables

# A word's features are the word and its first bytes, which stand in for its stem.
STEM_LENGTHS = (5, 6, 7)
# Few features are markers, and a marker multiplies the odds that its text is toxic by about this.
MARKER_PRIOR = 1e-3
MARKER_LIFT = 50.0
# Towards being a marker, a text counts for a stem once per distinct word with it, up to this often.
# In a text of more than FULL_WEIGHT_WORDS, which holds more by chance, each word counts for less.
MAX_OCCURRENCE_WEIGHT = 3
FULL_WEIGHT_WORDS = 400
# A lean is measured as if the feature had this many more sightings of average toxicity.
NEUTRAL_PSEUDOCOUNT = 20
MIN_OCCURRENCES = 8

N_TOP_MARKERS = 3
N_SIGNALS = N_TOP_MARKERS + 4
# Densities are taken as if every text had this many more words, which steadies short ones.
LENGTH_SMOOTHING_WORDS = 100
L2_PENALTY = 0.3
NEWTON_STEPS = 25
NEAR_DUPLICATE_SHINGLE_WORDS = 3


class Lexicon(NamedTuple):
    """How many toxic and clean examples hold each feature, and how many there are in all.

    `evidence` says how far a feature's weighted sightings speak for its being a marker.
    """

    features: np.ndarray
    n_toxic: np.ndarray
    n_clean: np.ndarray
    evidence: np.ndarray
    all_toxic: int
    all_clean: int


class _FeatureOccurrences(NamedTuple):
    """The distinct pairs of a text and a feature, and the pair for each feature of each word."""

    text_no: np.ndarray
    feature_ids: np.ndarray
    weights: np.ndarray
    of_words: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. It broadcasts the corpus's character counts and the examples' lexicon."""

    characters: Broadcast
    lexicon: Broadcast
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """From 0 to 1, how likely the whole text is toxic. Null scores as the empty text does."""
        characters = self.characters
        lexicon = self.lexicon
        weights = self.weights

        def scores(texts: pa.Array) -> pa.Array:
            restorer = Deobfuscator(characters.value)
            signals = np.zeros((len(texts), N_SIGNALS))
            for rows in iter_text_slices(texts):
                words = restorer.restore(texts[rows])
                signals[rows] = _compute_signals(words, Lexicon(*lexicon.value))
            return pa.array(_sigmoid((signals * weights).sum(axis=1)))

        # Marked like this, the costly call is neither repeated nor moved before a shuffle.
        return F.arrow_udf(scores, "double").asNondeterministic()(text)

    def restored(self, text: Column | str) -> Column:
        """The text as it is scored: its likeliest plain words, in lower case."""
        characters = self.characters

        def restore(texts: pa.Array) -> pa.Array:
            restorer = Deobfuscator(characters.value)
            parts = (restorer.restore(texts[rows]) for rows in iter_text_slices(texts))
            return pa.concat_arrays([words.joined() for words in parts])

        return F.arrow_udf(restore, "string")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Learn spelling from all `docs`, and toxicity from up to `max_examples` of the `labels`.

    `labels` has `doc_id` and `toxic`, 0 or 1. Labels with a null or without a document are ignored,
    and an id with both labels counts as toxic. Copies and most near copies of a text count as one
    example. Without examples of both kinds, all texts score alike: near 1 if there are only toxic
    ones, and otherwise near 0.
    """
    context = docs.sparkSession.sparkContext
    characters = context.broadcast(count_char_ngrams(docs))
    with scratch_tables(docs.sparkSession) as store:
        examples = _sample_training_examples(
            docs, labels, max_examples, characters, store
        )
        lexicon = context.broadcast(tuple(_build_lexicon(examples)))
        signals = examples.mapInArrow(
            partial(_compute_leave_one_out_signals, lexicon),
            "toxic boolean, signals array<double>",
        ).toArrow()
    matrix = (
        signals["signals"].combine_chunks().flatten().to_numpy().reshape(-1, N_SIGNALS)
    )
    weights = _fit_logistic_regression(matrix, signals["toxic"].to_numpy())
    return ToxicityModel(characters, lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id` and `score` for every row, be it a repeat or without an id; none for no rows.

    A null or empty text scores as one without known words, and a long one is read to its end.
    Equal texts get equal scores. Other columns are ignored.
    """
    texts = repartition_for_parallelism(docs.select("doc_id", "text"))
    return texts.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """The rows that score below `threshold`, with all their columns. See `score_toxicity`."""
    return repartition_for_parallelism(docs).filter(model.score("text") < threshold)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    characters: Broadcast,
    store: Materializer,
) -> DataFrame:
    """The restored texts of a sample of the labels, one for each family of near copies."""
    known = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    verdicts = store(
        known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    sample = bounded_sample(verdicts, max_examples, F.col("doc_id"))
    labelled = repartition_for_parallelism(docs.select("doc_id", "text")).join(
        F.broadcast(sample), "doc_id"
    )
    restored = labelled.select("toxic", "text").mapInArrow(
        partial(_restore_examples, characters),
        "toxic boolean, family long, text string",
    )
    return store(
        restored.groupBy("toxic", "family").agg(F.min("text").alias("text")), "examples"
    )


def _restore_examples(
    characters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    restorer = Deobfuscator(characters.value)
    for batch in split_batches(batches, "text"):
        words = restorer.restore(batch["text"])
        family = (
            build_shingle_sets(words, NEAR_DUPLICATE_SHINGLE_WORDS)
            .min_hashes(1)[:, 0]
            .astype(np.int64)
        )
        yield pa.record_batch(
            {"toxic": batch["toxic"], "family": family, "text": words.joined()}
        )


def _build_lexicon(examples: DataFrame) -> Lexicon:
    totals = examples.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    partial_counts = examples.mapInArrow(
        partial(_count_features, _smoothed_toxic_rate(*totals)),
        "feature long, n_toxic long, n_clean long, evidence double",
    )
    sums = [F.sum(name).alias(name) for name in ("n_toxic", "n_clean", "evidence")]
    counts = partial_counts.groupBy("feature").agg(*sums)
    in_toxic = F.col("n_toxic")
    in_clean = F.col("n_clean")
    may_be_marker = (in_toxic > 1) & (F.col("evidence") > 0)
    found = counts.filter(
        may_be_marker | (in_toxic + in_clean >= MIN_OCCURRENCES)
    ).toArrow()
    return Lexicon(*(column.to_numpy() for column in found.columns), *totals)


def _extract_word_features(words: TokenizedTexts) -> np.ndarray:
    """A row of features for each word of the vocabulary."""
    hashes = prefix_hashes(words.vocabulary, STEM_LENGTHS).astype(np.int64)
    return hashes + np.arange(hashes.shape[1])


def _count_distinct_pairs(
    text_no: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The distinct pairs of a text and an id, in order, and how often each occurs."""
    pairs, counts = np.unique(text_no << 32 | ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _compute_feature_occurrences(
    words: TokenizedTexts, text_no: np.ndarray, feature_ids: np.ndarray
) -> _FeatureOccurrences:
    """Weigh the features of distinct words, given as a row of `feature_ids` for each `text_no`."""
    keys = text_no[:, None] << 32 | feature_ids
    pairs, of_words, n_words = np.unique(keys, return_inverse=True, return_counts=True)
    brevity = np.minimum(
        1,
        (FULL_WEIGHT_WORDS + LENGTH_SMOOTHING_WORDS)
        / (words.per_text + LENGTH_SMOOTHING_WORDS),
    )
    weights = np.minimum(n_words * brevity[pairs >> 32], MAX_OCCURRENCE_WEIGHT)
    return _FeatureOccurrences(
        pairs >> 32, pairs & 0xFFFFFFFF, weights, of_words.reshape(keys.shape)
    )


def _count_features(
    toxic_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = split_words(batch["text"])
        text_no, word_ids, _ = _count_distinct_pairs(words.text_no, words.ids)
        of_words = _extract_word_features(words)
        features, feature_ids = np.unique(of_words, return_inverse=True)
        seen = _compute_feature_occurrences(
            words, text_no, feature_ids.reshape(of_words.shape)[word_ids]
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[seen.text_no]
        evidence = seen.weights * _log_likelihood_ratio(is_toxic, toxic_share)
        yield pa.record_batch(
            {
                "feature": features,
                "n_toxic": np.bincount(
                    seen.feature_ids[is_toxic], minlength=len(features)
                ),
                "n_clean": np.bincount(
                    seen.feature_ids[~is_toxic], minlength=len(features)
                ),
                "evidence": np.bincount(
                    seen.feature_ids, evidence, len(features)
                ).astype(float),
            }
        )


def _smoothed_toxic_rate(all_toxic: int, all_clean: int) -> float:
    return (max(all_toxic, 0) + 1) / (max(all_toxic, 0) + max(all_clean, 0) + 2)


def _log_likelihood_ratio(is_toxic: np.ndarray, toxic_share: float) -> np.ndarray:
    """The logarithm of how much likelier a sighting with each label is for a marker."""
    return is_toxic * np.log(MARKER_LIFT) - np.log1p(toxic_share * (MARKER_LIFT - 1))


def _lookup_feature_indices(words: TokenizedTexts, lexicon: Lexicon) -> np.ndarray:
    """Where each feature of each word stands in the lexicon. An unknown one stands at its end."""
    features = _extract_word_features(words)
    places = pc.index_in(pa.array(features.ravel()), pa.array(lexicon.features))
    return places.fill_null(len(lexicon.features)).to_numpy().reshape(features.shape)


def _compute_word_polarity(
    slots: np.ndarray, lexicon: Lexicon, own_label: bool | None = None
) -> np.ndarray:
    """Each word's lean. A sighting with `own_label` is left out, as if its text were no example."""
    own_toxic = own_label is True
    own_clean = own_label is False
    n_toxic = np.maximum(lexicon.n_toxic - own_toxic, 0)
    n_clean = np.maximum(lexicon.n_clean - own_clean, 0)
    share = _smoothed_toxic_rate(
        lexicon.all_toxic - own_toxic, lexicon.all_clean - own_clean
    )
    odds = (n_toxic / share + NEUTRAL_PSEUDOCOUNT) / (
        n_clean / (1 - share) + NEUTRAL_PSEUDOCOUNT
    )
    return np.append(np.log(odds) * (n_toxic + n_clean >= MIN_OCCURRENCES), 0)[
        slots
    ].mean(axis=1)


def _score_words(
    words: TokenizedTexts,
    text_no: np.ndarray,
    ids: np.ndarray,
    lexicon: Lexicon,
    labels: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """The evidence and the lean of each distinct word of each text, less the text's own part."""
    slots = _lookup_feature_indices(words, lexicon)
    evidence = np.append(lexicon.evidence, -np.inf)[slots]
    if labels is None:
        return evidence.max(axis=1)[ids], _compute_word_polarity(slots, lexicon)[ids]
    seen = _compute_feature_occurrences(words, text_no, slots[ids])
    share = _smoothed_toxic_rate(lexicon.all_toxic, lexicon.all_clean)
    own = seen.weights * _log_likelihood_ratio(labels[seen.text_no], share)
    if_toxic, if_clean = (
        _compute_word_polarity(slots, lexicon, label)[ids] for label in (True, False)
    )
    lean = np.where(labels[text_no], if_toxic, if_clean)
    return (evidence[ids] - own[seen.of_words]).max(axis=1), lean


def _compute_signals(
    words: TokenizedTexts, lexicon: Lexicon, is_toxic: np.ndarray | None = None
) -> np.ndarray:
    """What the regression sees of each text: 1, its lean, its markers' density, sum and strongest.

    If the texts are examples, `is_toxic` has their labels.
    """
    signals = np.zeros((words.n_texts, N_SIGNALS))
    signals[:, 0] = 1
    if not len(lexicon.features):
        return signals
    text_no, ids, uses = _count_distinct_pairs(words.text_no, words.ids)
    evidence, lean = _score_words(words, text_no, ids, lexicon, is_toxic)
    length = words.per_text + LENGTH_SMOOTHING_WORDS
    signals[:, 1] = np.bincount(text_no, lean, words.n_texts) / np.sqrt(length)

    marked = np.flatnonzero(evidence > 0)
    text_no, uses = text_no[marked], uses[marked]
    strength = _sigmoid(evidence[marked] + np.log(MARKER_PRIOR))
    density = np.bincount(text_no, strength * uses, words.n_texts) / length
    signals[:, 2] = np.tanh(LENGTH_SMOOTHING_WORDS * density)
    signals[:, 3] = np.log1p(np.bincount(text_no, strength**2, words.n_texts))
    order = np.lexsort((-strength, text_no))
    place = concat_ranges(0, np.bincount(text_no))
    strongest = order[place < N_TOP_MARKERS]
    place = place[place < N_TOP_MARKERS]
    signals[text_no[strongest], place - N_TOP_MARKERS] = strength[strongest]
    return signals


def _compute_leave_one_out_signals(
    lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        signals = _compute_signals(
            split_words(batch["text"]), Lexicon(*lexicon.value), is_toxic
        )
        yield pa.record_batch(
            {"toxic": batch["toxic"], "signals": pa.array(list(signals))}
        )


def _fit_logistic_regression(signals: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Weights by Newton's method, drawn slightly towards a model that finds nothing toxic."""
    prior = np.array([-3.0] + [0.0] * (N_SIGNALS - 1))
    weights = np.zeros(N_SIGNALS)
    for _ in range(NEWTON_STEPS):
        scores = _sigmoid(signals @ weights)
        slope = signals.T @ (scores - is_toxic) + L2_PENALTY * (weights - prior)
        curvature = (signals.T * scores * (1 - scores)) @ signals + L2_PENALTY * np.eye(
            N_SIGNALS
        )
        weights -= np.linalg.solve(curvature, slope)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
