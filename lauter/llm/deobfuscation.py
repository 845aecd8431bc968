"""Restore words obfuscated by leetspeak, letter spacing or character repetition.

Obfuscation is modeled as a noisy channel. Each observed character has a few candidates: itself, a
look-alike letter, a word boundary, or a deletion. The candidates form a lattice, and the Viterbi
algorithm finds the lowest-cost path under the channel model and a character language model.
Decoding is vectorized across all distinct words in a batch, advancing one character per step.
"""

import unicodedata
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.arrays import (
    MemoizedWordFunction,
    TokenizedTexts,
    code_points,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)
from lauter.llm.char_model import (
    BOUNDARY,
    SYMBOL_MASK,
    WORD_START_CONTEXT,
    CountTable,
    advance_contexts,
    negative_log_probability,
    to_symbols,
)

# Digits, symbols and Cyrillic homoglyphs, mapped to the letters they can replace.
SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}

# Channel model costs, as negative log probabilities.
SUBSTITUTION_COST = 2.0
STRAY_SYMBOL_COST = 3.0
FILLER_COST = 0.5
DOUBLING_COST = 6.0
ELONGATION_COST = 1.0

MIN_SPACED_LETTERS = 3
# Longer spans without whitespace are decoded in chunks of this length.
MAX_LATTICE_LENGTH = 128
DECODE_BATCH_SIZE = 32_768

NOTHING, SPACE = 0, ord(" ")
RARE_SYMBOLS = "@$|+€*"
OUTER_PUNCTUATION = ".,;:?\"'"
SINGLE_CHAR_PATTERN = r"^[(\"']?[\pL\pN@$!|+*][.,;:!?)\"']*$"


class Lattices(NamedTuple):
    """Candidate arcs for each observed character. Arcs for character i start at `first_arc[i]`."""

    first_arc: np.ndarray
    n_arcs: np.ndarray
    repeat_cost: np.ndarray
    arc_point: np.ndarray
    arc_cost: np.ndarray


class Deobfuscator:
    """Deobfuscates texts using a character model's count `table`, caching decoded words."""

    def __init__(self, table: CountTable):
        self._decode = MemoizedWordFunction(
            partial(decode, table=table), pa.string(), DECODE_BATCH_SIZE
        )

    def restore(self, texts: pa.Array) -> TokenizedTexts:
        """Return the most likely original words of each text, lowercased and without punctuation."""
        observed = _merge_spaced_letters(split_words(texts))
        spans = pc.ascii_trim(
            observed.vocabulary, OUTER_PUNCTUATION
        ).dictionary_encode()
        decoded = split_words(self._decode(spans.dictionary))
        sizes = decoded.per_text
        span_ids = spans.indices.to_numpy()[observed.ids]
        token_ids = decoded.ids[
            concat_ranges(sizes_to_offsets(sizes)[span_ids], sizes[span_ids])
        ]
        text_idx = np.repeat(observed.text_no, sizes[span_ids])
        return TokenizedTexts(decoded.vocabulary, token_ids, text_idx, len(texts))


def decode(spans: pa.Array, table: CountTable) -> pa.Array:
    """Return the lowest-cost decoding of each lowercase string."""
    codes, offsets = code_points(spans)
    lattices = _build_lattices(codes)
    # A lattice with one candidate per character and no consecutive repeats has only one path.
    is_ambiguous = lattices.n_arcs > 1
    is_ambiguous[1:] |= codes[1:] == codes[:-1]
    needs_decoding = np.diff(sizes_to_offsets(is_ambiguous)[offsets]) > 0
    if not needs_decoding.any():
        return spans

    starts = offsets[:-1][needs_decoding]
    ends = offsets[1:][needs_decoding]
    n_chunks = -((starts - ends) // MAX_LATTICE_LENGTH)
    chunk_starts = (
        np.repeat(starts, n_chunks) + concat_ranges(0, n_chunks) * MAX_LATTICE_LENGTH
    )
    chunk_ends = np.minimum(
        chunk_starts + MAX_LATTICE_LENGTH, np.repeat(ends, n_chunks)
    )
    decoded_codes = _viterbi(lattices, chunk_starts, chunk_ends, table)[
        concat_ranges(starts, ends - starts)
    ]
    delimited = np.insert(
        decoded_codes, sizes_to_offsets(ends - starts)[1:-1], ord("\n")
    )
    decoded = (
        delimited[delimited != NOTHING]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
        .split("\n")
    )
    return pc.replace_with_mask(
        spans, pa.array(needs_decoding), pa.array(decoded, spans.type)
    )


def get_char_candidates(character: str) -> list[tuple[int, float]]:
    """Return the candidate (code point, cost) pairs for an observed character."""
    if unicodedata.category(character)[0] in "LMN":
        base_candidates = [(ord(character), 0.0)]
    else:
        cost = STRAY_SYMBOL_COST if character in RARE_SYMBOLS else 0.0
        base_candidates = [(SPACE, cost), (NOTHING, cost + FILLER_COST)]
    return base_candidates + [
        (ord(letter), SUBSTITUTION_COST) for letter in SUBSTITUTIONS.get(character, "")
    ]


def _merge_spaced_letters(tokens: TokenizedTexts) -> TokenizedTexts:
    """Merge each run of single-character tokens into one, so the decoder can remove its spaces."""
    is_single_char = pc.match_substring_regex(tokens.vocabulary, SINGLE_CHAR_PATTERN)
    positions = np.flatnonzero(
        is_single_char.to_numpy(zero_copy_only=False)[tokens.ids]
    )
    run_offsets = np.flatnonzero(
        np.diff(positions + tokens.text_no[positions], prepend=-2) > 1
    )
    sizes = np.diff(run_offsets, append=len(positions))
    starts = positions[run_offsets[sizes >= MIN_SPACED_LETTERS]]
    sizes = sizes[sizes >= MIN_SPACED_LETTERS]

    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    runs = TokenizedTexts(
        tokens.vocabulary, tokens.ids[concat_ranges(starts, sizes)], run_idx, len(sizes)
    ).joined()
    token_ids = tokens.ids.copy()
    drop_idx = concat_ranges(starts + 1, sizes - 1)
    token_ids[starts] = len(tokens.vocabulary) + np.arange(len(runs))
    vocabulary = pa.concat_arrays([tokens.vocabulary, runs])
    token_ids = np.delete(token_ids, drop_idx)
    text_idx = np.delete(tokens.text_no, drop_idx)
    return TokenizedTexts(vocabulary, token_ids, text_idx, tokens.n_texts)


def _build_lattices(codes: np.ndarray) -> Lattices:
    encoded = pa.array(codes).dictionary_encode()
    candidates = [
        get_char_candidates(chr(code)) for code in encoded.dictionary.to_pylist()
    ]
    arcs = np.array([arc for char_arcs in candidates for arc in char_arcs]).reshape(
        -1, 2
    )
    n_arcs = np.array(list(map(len, candidates)), int)
    char_ids = encoded.indices.to_numpy()
    run_lengths = np.diff(np.flatnonzero(np.diff(char_ids, prepend=-1, append=-1)))
    repeat_cost = np.repeat(
        np.where(run_lengths > 2, ELONGATION_COST, DOUBLING_COST), run_lengths
    )
    first_arc = sizes_to_offsets(n_arcs)[char_ids]
    arc_point = arcs[:, 0].astype(int)
    return Lattices(first_arc, n_arcs[char_ids], repeat_cost, arc_point, arcs[:, 1])


def _viterbi(
    lattices: Lattices, starts: np.ndarray, ends: np.ndarray, table: CountTable
) -> np.ndarray:
    """Return the best path's code point for each observed character in the [start, end) ranges."""
    positions = starts
    contexts = np.full(len(starts), WORD_START_CONTEXT)
    costs = np.zeros(len(starts))
    is_last = np.zeros(len(lattices.n_arcs), bool)
    is_last[ends - 1] = True
    trellis, active = [], np.arange(len(starts))
    while len(positions):
        parents, codes, contexts, step_costs = _extend_paths(
            lattices, positions, contexts, table
        )
        positions = positions[parents]
        costs = costs[parents] + step_costs
        needs_boundary = is_last[positions] & (contexts != WORD_START_CONTEXT)
        costs[needs_boundary] += negative_log_probability(
            table, contexts[needs_boundary], BOUNDARY
        )
        contexts[needs_boundary] = WORD_START_CONTEXT

        best = _select_best_per_state(positions, contexts, costs)
        trellis.append((positions[best], codes[best], active[parents[best]]))
        active = np.flatnonzero(~is_last[positions[best]])
        positions = positions[best[active]] + 1
        contexts = contexts[best[active]]
        costs = costs[best[active]]

    decoded_codes = np.full(len(is_last), NOTHING)
    path_idx = np.zeros(0, int)
    for positions, codes, backpointers in reversed(trellis):
        path_idx = np.concatenate([path_idx, np.flatnonzero(is_last[positions])])
        decoded_codes[positions[path_idx]] = codes[path_idx]
        path_idx = backpointers[path_idx]
    return decoded_codes


def _extend_paths(
    lattices: Lattices, positions: np.ndarray, contexts: np.ndarray, table: CountTable
) -> tuple[np.ndarray, ...]:
    """Return the parent path, code point, new context and cost of every one-character extension."""
    parents = np.repeat(np.arange(len(positions)), lattices.n_arcs[positions])
    arc_idx = concat_ranges(lattices.first_arc[positions], lattices.n_arcs[positions])
    codes = lattices.arc_point[arc_idx]
    channel_costs = lattices.arc_cost[arc_idx]
    prev_contexts = contexts[parents]
    symbols = to_symbols(codes)
    is_epsilon = (codes == NOTHING) | (
        (codes == SPACE) & (prev_contexts == WORD_START_CONTEXT)
    )
    next_contexts = np.where(
        is_epsilon, prev_contexts, advance_contexts(prev_contexts, symbols)
    )
    costs = channel_costs + np.where(
        is_epsilon, 0, negative_log_probability(table, prev_contexts, symbols)
    )

    repeats = np.flatnonzero(
        (codes > ord("9")) & (symbols == prev_contexts & SYMBOL_MASK)
    )
    return (
        np.concatenate([parents, parents[repeats]]),
        np.concatenate([codes, np.full(len(repeats), NOTHING)]),
        np.concatenate([next_contexts, prev_contexts[repeats]]),
        np.concatenate(
            [
                costs,
                channel_costs[repeats]
                + lattices.repeat_cost[positions[parents[repeats]]],
            ]
        ),
    )


def _select_best_per_state(
    positions: np.ndarray, contexts: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    states = pa.array(
        splitmix64(contexts).view(np.int64) + positions
    ).dictionary_encode()
    state_ids = states.indices.to_numpy()
    min_costs = np.full(len(states.dictionary), np.inf)
    np.minimum.at(min_costs, state_ids, costs)
    min_cost_idx = np.flatnonzero(costs == min_costs[state_ids])
    best = np.full(len(min_costs), len(costs))
    np.minimum.at(best, state_ids[min_cost_idx], min_cost_idx)
    return best
