"""Vectorized NumPy and Arrow helpers for processing text batches without per-word loops."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text that a task processes at once, regardless of Spark's batch size.
SLICE_BYTES = 4 << 20
# Limit the cache by bytes, not word count: in scripts without spaces, one word can be a whole text.
MAX_CACHE_BYTES = 32 << 20


class TokenizedTexts(NamedTuple):
    """The flattened tokens of a batch of texts, stored as indices into a vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    text_no: np.ndarray
    n_texts: int

    @property
    def per_text(self) -> np.ndarray:
        return np.bincount(self.text_no, minlength=self.n_texts)

    def joined(self) -> pa.Array:
        """Join the tokens of each text with single spaces."""
        token_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(self.per_text), self.vocabulary.take(self.ids)
        )
        return pc.binary_join(token_lists, " ")


class MemoizedWordFunction:
    """Memoizes a function over distinct words, computing cache misses `batch_size` at a time."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        batch_size: int,
    ):
        self._compute = compute
        self._batch_size = batch_size
        self._words = pa.array([], pa.string())
        self._results = pa.array([], kind)

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._results.nbytes > MAX_CACHE_BYTES:
            self._words, self._results = self._words[:0], self._results[:0]
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(i, self._batch_size)
            for i in range(0, len(misses), self._batch_size)
        )
        self._results = pa.concat_arrays([self._results, *map(self._compute, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._results.take(cache_idx)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and tokenize them on whitespace. Null texts produce no tokens."""
    token_lists = pc.utf8_split_whitespace(
        pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    )
    tokens = token_lists.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    text_idx = token_lists.value_parent_indices().to_numpy()
    is_nonempty = (pc.binary_length(tokens.dictionary).to_numpy() > 0)[token_ids]
    return TokenizedTexts(
        tokens.dictionary, token_ids[is_nonempty], text_idx[is_nonempty], len(texts)
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty batches with about `SLICE_BYTES` of data in `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[column])
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings and their boundary offsets."""
    large_strings = strings.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null strings and their boundary offsets."""
    codes = np.frombuffer(
        utf8_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return codes, sizes_to_offsets(pc.utf8_length(strings).to_numpy())


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively using one step of the SplitMix64 generator."""
    values = values.astype(np.uint64)
    values += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Return prefix sums modulo 2**64, starting at 0. Subtracting two gives a range's hash."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])


def prefix_hashes(strings: pa.Array, lengths: Iterable[int] = ()) -> np.ndarray:
    """Return a row of 64-bit hashes per string: the full string, then its `lengths`-byte prefixes."""
    data, offsets = utf8_bytes(strings)
    starts, sizes = offsets[:-1], np.diff(offsets)
    sums = prefix_sums(splitmix64(concat_ranges(0, sizes) << 8 | data))
    ends = np.stack(
        [offsets[1:], *(starts + np.minimum(sizes, n) for n in lengths)], axis=1
    )
    return sums[ends] - sums[starts, None]
