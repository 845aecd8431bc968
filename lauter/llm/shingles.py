"""Word shingle sets and MinHash signatures for a batch of texts."""

from typing import NamedTuple

import numpy as np

from lauter.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    prefix_hashes,
    concat_ranges,
    prefix_sums,
    splitmix64,
)


class ShingleSets(NamedTuple):
    """64-bit hashes of each text's distinct shingles, as a flat array with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set, used to detect identical sets."""
        sums = [prefix_sums(self.hashes), prefix_sums(splitmix64(self.hashes))]
        return np.stack([np.diff(cumsum[self.offsets]) for cumsum in sums], axis=1)

    def min_hashes(self, n_hashes: int) -> np.ndarray:
        """Return one MinHash signature per set.

        Two signatures match in a column with probability equal to their sets' Jaccard similarity.
        """
        is_nonempty = self.sizes > 0
        values = self.hashes.astype(np.uint32)
        starts = self.offsets[:-1][is_nonempty]
        # Multiplying by an odd number permutes the 32-bit integers.
        factors = splitmix64(np.arange(n_hashes)).astype(np.uint32) | np.uint32(1)
        signatures = np.zeros((n_hashes, len(is_nonempty)), np.uint32)
        permuted = np.empty_like(values)
        for row, factor in zip(signatures, factors):
            row[is_nonempty] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
        return splitmix64(signatures.T)


def build_shingle_sets(words: TokenizedTexts, shingle_size: int) -> ShingleSets:
    """Hash the distinct shingles of `shingle_size` consecutive words in each text.

    A shorter text yields a single shingle, and an empty text yields none.
    """
    n_words = words.per_text
    # Pad each text with zeros so that shingles never cross text boundaries.
    padded = np.zeros(len(words.ids) + shingle_size * (words.n_texts + 1), np.uint64)
    word_hashes = prefix_hashes(words.vocabulary)[:, 0]
    padded[np.arange(len(words.ids)) + shingle_size * words.text_no] = word_hashes[
        words.ids
    ]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for i, factor in enumerate(splitmix64(np.arange(shingle_size)) | np.uint64(1)):
        hashes += padded[i : i - shingle_size] * factor

    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = sizes_to_offsets(n_words + shingle_size)[:-1]
    hashes = splitmix64(hashes[concat_ranges(starts, n_shingles)])
    offsets = sizes_to_offsets(n_shingles)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return ShingleSets(hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets])
