"""Vectorized word splitting into byte spans and 64-bit hashes. Only ASCII whitespace separates words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm.arrays import (
    GOLDEN_RATIO_64,
    get_string_buffers,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word ``i`` is ``content[starts[i]:ends[i]]``. Text ``t`` starts at word ``offsets[t]``, byte ``borders[t]``."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    borders: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.content, self.starts, self.ends - self.starts)


def split_words(texts: pa.Array, lower: bool = False) -> WordSpans:
    """Split texts into word spans, treating nulls as empty.

    Each text in ``content`` is followed by a space. ``lower`` affects only ASCII letters.
    """
    texts = (pc.ascii_lower(texts) if lower else texts).fill_null("")
    content, byte_offsets = get_string_buffers(
        pc.binary_join_element_wise(texts, *pa.array(["", " "], texts.type))
    )
    is_space = np.ones(len(content) + 1, bool)
    np.logical_or(content == 32, content - np.uint8(9) < 5, out=is_space[1:])
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T.copy()
    return WordSpans(
        content, starts, ends, np.searchsorted(starts, byte_offsets), byte_offsets
    )


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length byte spans, eight bytes at a time."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))

    def hash_chunk(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[pos] & _BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunk(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, counts)
    chunk_offsets = 8 * concat_ranges(1, counts)
    tail_hashes = hash_chunk(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(tail_hashes, counts_to_offsets(counts)[:-1])
    )
    return hashes
