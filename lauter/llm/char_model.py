"""A character n-gram language model trained on the alphabetic and numeric words of a corpus.

The model counts character 5-grams within words across all documents. Counts are exact, with one
key per n-gram, so unseen n-grams have a count of 0 and the model size grows with the number of
distinct n-grams.
"""

from collections.abc import Iterator
from itertools import batched
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.frames import repartition_for_parallelism
from lauter.llm.arrays import (
    code_points,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    split_batches,
    split_words,
)

# Each n-gram is packed into one integer, with its last symbol in the lowest bits. A 0 in that
# position is a wildcard: the key represents the context followed by any symbol.
ORDER = 5
SYMBOL_BITS = 12
ORDER_MASKS = [(1 << SYMBOL_BITS * n) - 1 for n in range(1, ORDER + 1)]
SYMBOL_MASK = ORDER_MASKS[0]
CONTEXT_MASK = ORDER_MASKS[-2]
BOUNDARY, DIGIT, FIRST_LETTER = 1, 2, 3
WORD_START_CONTEXT = sum(BOUNDARY << SYMBOL_BITS * n for n in range(ORDER - 1))

# Weight of the next lower-order estimate, as a pseudocount.
SMOOTHING = 8.0
UNSEEN_PROBABILITY = 0.01
MIN_PROBABILITY = 1e-5

PLAIN_WORD_PATTERN = r"^(\pL[\pL\pM]*|[0-9]+)$"
SLICES_PER_AGGREGATION = 8
WORDS_PER_STEP = 32_768


class CountTable:
    """A hash table of counts for distinct keys, using 24 to 32 bytes per key.

    Keys are hashed bijectively and sorted, so their high bits select the bucket to probe from.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        keys, n_bits = splitmix64(keys), max(len(keys).bit_length(), 1)
        sort_order = np.argsort(keys)
        self._shift = np.uint64(64 - n_bits)
        self._starts = sizes_to_offsets(
            np.bincount(self._buckets(keys), minlength=1 << n_bits)
        )
        # Append the maximum key as a sentinel so that every probe terminates.
        self._keys = np.append(keys[sort_order], ~np.uint64(0))
        self._counts = np.append(counts[sort_order], 0)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is missing."""
        keys = splitmix64(keys)
        slots = self._starts.take(self._buckets(keys))
        pending = np.flatnonzero(self._keys.take(slots) < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys.take(slots[pending]) < keys[pending]]
        return self._counts.take(slots) * (self._keys.take(slots) == keys)

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)


def count_char_ngrams(docs_df: DataFrame) -> CountTable:
    """Build the n-gram count table from the words in `text` that are all letters or all digits."""
    partial_counts_df = repartition_for_parallelism(docs_df.select("text")).mapInArrow(
        _count_partition_ngrams, "gram long, n long"
    )
    totals_df = partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n"))
    masks = [*ORDER_MASKS, *(mask & ~SYMBOL_MASK for mask in ORDER_MASKS)]
    keys = F.array(*[F.col("gram").bitwiseAND(mask) for mask in masks])
    counts = (
        totals_df.select(F.explode(keys).alias("key"), "n")
        .groupBy("key")
        .sum("n")
        .toArrow()
    )
    return CountTable(counts[0].to_numpy(), counts[1].to_numpy())


def to_symbols(codes: np.ndarray) -> np.ndarray:
    """Map code points to model symbols. Spaces become `BOUNDARY` and all digits become `DIGIT`."""
    symbols = codes.astype(np.int64) % (SYMBOL_MASK - FIRST_LETTER) + FIRST_LETTER
    symbols[(codes >= ord("0")) & (codes <= ord("9"))] = DIGIT
    symbols[codes == ord(" ")] = BOUNDARY
    return symbols


def negative_log_probability(
    table: CountTable, contexts: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return the negative log probability of each symbol given its context."""
    encoded = pa.array(contexts << SYMBOL_BITS | symbols).dictionary_encode()
    ngrams = encoded.dictionary.to_numpy()
    probs = np.full(len(ngrams), UNSEEN_PROBABILITY)
    for mask in ORDER_MASKS:
        context_counts = table.look_up(ngrams & (mask & ~SYMBOL_MASK))
        ngram_counts = table.look_up(ngrams & mask)
        probs = (ngram_counts + SMOOTHING * probs) / (context_counts + SMOOTHING)
    return -np.log(np.maximum(probs, MIN_PROBABILITY))[encoded.indices.to_numpy()]


def advance_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Shift one symbol into each context, resetting the context at word boundaries."""
    shifted = (contexts << SYMBOL_BITS | symbols) & CONTEXT_MASK
    return np.where(symbols == BOUNDARY, WORD_START_CONTEXT, shifted)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slice_counts = map(_count_words, split_batches(batches, "text"))
    for partial_counts in batched(slice_counts, SLICES_PER_AGGREGATION):
        word_counts = _sum_counts_by_key(pa.concat_tables(partial_counts), "word")
        plain_words = word_counts.filter(
            pc.match_substring_regex(word_counts["word"], PLAIN_WORD_PATTERN)
        )
        if len(plain_words):
            ngram_counts = pa.concat_tables(
                map(_count_ngrams, plain_words.to_batches(WORDS_PER_STEP))
            )
            yield from _sum_counts_by_key(ngram_counts, "gram").to_batches()


def _count_words(batch: pa.RecordBatch) -> pa.Table:
    tokens = split_words(batch["text"])
    counts = np.bincount(tokens.ids, minlength=len(tokens.vocabulary))
    return pa.table(
        {"word": pc.ascii_trim(tokens.vocabulary, punctuation), "n": counts}
    )


def _count_ngrams(words: pa.RecordBatch) -> pa.Table:
    codes, offsets = code_points(words["word"])
    symbols = np.insert(to_symbols(codes), offsets[1:], BOUNDARY)
    sizes = np.diff(offsets) + 1
    positions = concat_ranges(0, sizes)
    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        ngrams |= (
            np.where(positions < lag, BOUNDARY, np.roll(symbols, lag))
            << SYMBOL_BITS * lag
        )
    return _sum_counts_by_key(
        pa.table({"gram": ngrams, "n": np.repeat(words["n"].to_numpy(), sizes)}), "gram"
    )


def _sum_counts_by_key(counts: pa.Table, key: str) -> pa.Table:
    totals = counts.group_by(key, use_threads=False).aggregate([("n", "sum")])
    return pa.table({key: totals[key], "n": totals["n_sum"]})
