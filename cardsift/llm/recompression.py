"""Recompression (Jeż, 2015): a parse in which equal substrings get the same symbols, except near their ends.

Each level compresses runs of the same symbol, then pairs of a left symbol and a right symbol. A symbol's name is a
hash of its content, and one bit of that hash assigns it to the left or right set at each level. All tasks therefore
compute the same names without a shuffle.

Each symbol also tracks its *context*: the range of words inspected to form it. Any occurrence of those words yields
the same symbol with the same context, regardless of the surrounding text. This gives an exact test for whether a
symbol is interior to a substring.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cardsift.llm.arrays import GOLDEN_RATIO_64, RangeHasher, run_start_mask, mix64

LEVELS = 8
# Symbols of this many words are selective enough. Preferring longer ones would only change anchors more often.
_LONG_SYMBOL = 5
_PIECE_WORDS = 1 << 17


class SymbolLevel(NamedTuple):
    """One parse level. Symbol ``i`` covers words ``cuts[i]:cuts[i + 1]`` and has the context ``lows[i]:highs[i]``."""

    names: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def recompress(words: np.ndarray) -> Iterator[tuple[SymbolLevel, np.ndarray]]:
    """Yield the symbols after each step and the indices of the newly created ones, starting with the input words."""
    cuts = np.arange(len(words) + 1)
    symbols = SymbolLevel(words, cuts, cuts[:-1], cuts[1:])
    yield symbols, cuts[:-1]
    for level in range(LEVELS):
        symbols, new_indices = _compress_runs(symbols, words)
        yield symbols, new_indices
        symbols, new_indices = _compress_pairs(symbols, level)
        yield symbols, new_indices


def _compress_runs(
    symbols: SymbolLevel, words: np.ndarray
) -> tuple[SymbolLevel, np.ndarray]:
    """Replace each run of identical symbols with a single symbol.

    One word is usually enough to show that a neighbour differs. Only otherwise is its full context included.
    """
    names, cuts, lows, highs = symbols
    new_lows = np.minimum(lows, cuts[:-1] - 1)
    new_highs = np.maximum(highs, cuts[1:] + 1)
    same_first_word = np.flatnonzero(~run_start_mask(words[cuts[:-1]]))
    same_last_word = np.flatnonzero(~run_start_mask(words[cuts[1:] - 1]))
    new_highs[same_first_word - 1], new_lows[same_last_word] = (
        highs[same_first_word],
        lows[same_last_word - 1],
    )

    is_run_start = run_start_mask(names)
    if is_run_start.all():
        return SymbolLevel(names, cuts, new_lows, new_highs), cuts[:0]
    bounds = np.flatnonzero(np.append(is_run_start, True))
    run_starts = bounds[:-1]
    run_lengths = np.diff(bounds)
    names = names[run_starts]
    runs = np.flatnonzero(run_lengths > 1)
    names[runs] = mix64(names[runs] + run_lengths[runs].view(np.uint64))
    return (
        SymbolLevel(
            names, cuts[bounds], new_lows[run_starts], new_highs[bounds[1:] - 1]
        ),
        runs,
    )


def _compress_pairs(symbols: SymbolLevel, level: int) -> tuple[SymbolLevel, np.ndarray]:
    """Replace each adjacent left-right pair with a single symbol.

    A left symbol's context includes the next symbol and a right symbol's the previous one, even if they do not merge.
    """
    names, cuts, lows, highs = symbols
    is_right = (names & np.uint64(1 << level)) > 0
    is_pair_end = np.concatenate([[False], is_right[1:] & ~is_right[:-1], [False]])
    bounds = np.flatnonzero(~is_pair_end)
    starts = bounds[:-1]
    pairs = np.flatnonzero(is_pair_end[starts + 1])
    new_names = names[starts]
    new_names[pairs] = mix64(
        new_names[pairs] * GOLDEN_RATIO_64 + names[starts[pairs] + 1]
    )
    context_indices = starts + ~is_right[starts]
    lows = np.append(-1, lows)
    highs = np.append(highs, cuts[-1] + 1)
    return (
        SymbolLevel(
            new_names, cuts[bounds], lows[context_indices], highs[context_indices]
        ),
        pairs,
    )


def window_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """Return an anchor for each window of ``width`` words: a high-level symbol determined only by those words.

    Equal windows get equal anchors, and adjacent windows usually share an anchor.
    """
    starts = range(0, len(words) - width + 1, _PIECE_WORDS)
    chunks = [
        _select_anchors(words[start : start + _PIECE_WORDS + width - 1], width)
        for start in starts
    ]
    return np.concatenate([words[:0], *chunks])


def _select_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """Select, for each window, the highest-priority symbol whose context lies within it.

    Windows are indexed by their end, and ``sparse_table[k, w]`` holds a priority for the 2**k windows from ``w``.
    The priority includes a hash of the context, so a common phrase does not produce a common anchor.
    """
    hasher = RangeHasher(words)
    size = len(words) + width + 1
    sparse_table = np.zeros((width.bit_length(), size), np.uint64)
    floor_log2 = np.array(
        [max(count, 1).bit_length() - 1 for count in range(width + 1)]
    )
    for (names, cuts, lows, highs), new_indices in recompress(words):
        lows = lows[new_indices]
        highs = highs[new_indices]
        eligible = np.flatnonzero(
            (highs - lows <= width) & (lows >= 0) & (highs <= len(words))
        )
        new_indices = new_indices[eligible]
        lows = lows[eligible]
        highs = highs[eligible]
        rank = np.minimum(cuts[new_indices + 1] - cuts[new_indices], _LONG_SYMBOL).view(
            np.uint64
        )
        priorities = (rank << 61) | (
            (names[new_indices] * GOLDEN_RATIO_64 + hasher.between(lows, highs)) >> 3
        )
        range_ends = lows + (width + 1)
        power = floor_log2[range_ends - highs]
        np.maximum.at(sparse_table.ravel(), power * size + highs, priorities)
        np.maximum.at(
            sparse_table.ravel(), power * size + range_ends - (1 << power), priorities
        )
    for power in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (power - 1)
        parent = sparse_table[power]
        child = sparse_table[power - 1]
        np.maximum(child, parent, out=child)
        np.maximum(child[half:], parent[:-half], out=child[half:])
    return sparse_table[0, width : len(words) + 1].copy()
