"""Batch encoding of texts to token ids, using a tokenizer file from the `tokenizers` library."""

import os
import re
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lauter.llm.arrays import (
    MemoizedWordFunction,
    to_binary_array,
    sizes_to_offsets,
    utf8_bytes,
)

ENCODE_BATCH_SIZE = 4_096
# Matches special tokens that cannot contain a split boundary.
ATOMIC_TOKEN_PATTERN = re.compile(r"[\w<>|/\[\]-]+", re.ASCII)


class Encoder:
    """Batch encoder whose ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never merges whitespace or punctuation with the preceding word, so texts
    can be split at those boundaries and each distinct word encoded only once. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(self._tokenizer)
        encode_words = partial(_encode_words, self._tokenizer, self._token_bytes)
        self._ids_of = MemoizedWordFunction(
            encode_words, pa.list_(pa.uint32()), ENCODE_BATCH_SIZE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty texts."""
        texts = texts.fill_null("")
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()

        data, text_offsets = utf8_bytes(texts)
        is_boundary = _is_safe_boundary(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).cast(pa.string()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.Array:
    # Concatenate adjacent words wherever the tokenizer is guaranteed to split them again.
    data, offsets = utf8_bytes(words)
    chunks = to_binary_array(data, offsets[~_is_safe_boundary(data)[offsets]]).cast(
        pa.string()
    )
    [encoding] = tokenizer.encode_batch_fast(
        [chunks.to_pylist()], is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.uint32)
    token_offsets = np.searchsorted(sizes_to_offsets(token_bytes[ids]), offsets)
    return pa.ListArray.from_arrays(token_offsets, ids)


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if splitting texts into words is unsafe."""
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    can_split = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(
            ATOMIC_TOKEN_PATTERN.fullmatch(token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not can_split:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes


def _is_safe_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space, newline, comma or period ends a word."""
    # Printable ASCII and two-byte characters from U+00C0 onward are never whitespace.
    can_end_word = (data > 0x20) & (data < 0x7F)
    can_end_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_end_word[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:-1] |= is_letter & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return is_boundary
