"""Exact byte-pair encoding (BPE): merge the lowest-ranked pair first, taking the leftmost on ties."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

_MATRIX_WIDTH = 48


def byte_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: printable bytes map to themselves, the rest to code points from U+0100 up."""
    unprintable = [
        byte
        for byte in range(256)
        if not (33 <= byte <= 126 or (byte >= 161 and byte != 173))
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


class BpeMerges:
    """BPE merge rules from the ``model`` section of a tokenizer file.

    The vocabulary must contain every byte both with and without the end-of-word suffix.
    """

    def __init__(self, model: Mapping) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._inner, self._last = (
            np.array([vocab[char + end] for char in byte_to_unicode()])
            for end in ("", suffix)
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )

    def apply(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words as parallel (word index, token id) arrays, ordered within each word.

        Words with the same number of symbols form the rows of a matrix. Each iteration applies one merge per row,
        which removes a column, and then appends the words whose length matches the new width.
        """
        lengths = np.diff(offsets)
        symbols = self._inner[content]
        ends = offsets[1:][lengths > 0] - 1
        symbols[ends] = self._last[content[ends]]
        encoded = []
        for word in np.flatnonzero(lengths > _MATRIX_WIDTH):
            ids = self._merge_long(symbols[offsets[word] : offsets[word + 1]].tolist())
            encoded.append((np.full(len(ids), word), ids))
        words, rows = offsets[:0], symbols[:0]
        for width in range(min(lengths.max(initial=0), _MATRIX_WIDTH), 0, -1):
            new_words = np.flatnonzero(lengths == width)
            words = np.append(words, new_words)
            rows = np.append(
                rows, symbols[offsets[new_words, None] + np.arange(width)]
            ).reshape(-1, width)
            if width == 1:
                break
            # Pairs with no merge rule get rank -1, which sorts last when viewed as unsigned.
            ranks = self._pairs.get_indexer(
                (rows[:, :-1] << 32 | rows[:, 1:]).ravel()
            ).reshape(-1, width - 1)
            positions = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[np.arange(len(rows)), positions]
            encoded.append(
                (np.repeat(words[best_rank < 0], width), rows[best_rank < 0].ravel())
            )
            words, rows, positions, best_rank = (
                arr[best_rank >= 0] for arr in (words, rows, positions, best_rank)
            )
            rows[np.arange(len(rows)), positions] = self._merged[best_rank]
            rows = np.delete(rows, np.arange(len(rows)) * width + positions + 1)
        return tuple(map(np.concatenate, zip(*encoded, (words, rows.ravel()))))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Encode a single word of any length using a linked list and a min-heap of candidate pairs."""
        size, heap = len(symbols), []
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def push_pair(left: int, right: int) -> None:
            if (
                left >= 0
                and right < size
                and (pair := symbols[left] << 32 | symbols[right]) in self._pairs
            ):
                heapq.heappush(heap, (self._pairs.get_loc(pair), left, right, pair))

        for pos in range(size - 1):
            push_pair(pos, pos + 1)
        while heap:
            rank, left, right, pair = heapq.heappop(heap)
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = int(self._merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left], left)
                push_pair(left, next_pos[left])
        return [symbol for symbol in symbols if symbol >= 0]
