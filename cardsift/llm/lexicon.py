"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001), laid out for memory mapping.

Each arc consumes a byte and emits the common prefix of the remaining ids of all words that pass through it.
Equivalent states are deduplicated, so words share suffixes as well as prefixes.

The file holds little-endian 32-bit integers: the number of arcs, the start state, the arc keys (source state and
label, sorted ascending), the arc targets, the arc output offsets, and the outputs.
"""

from collections.abc import Mapping, Sequence
from itertools import count, groupby
from os.path import commonprefix

import numpy as np

from cardsift.llm.arrays import counts_to_offsets, concat_ranges

LONGEST_WORD = 128
# Label 0 marks the end of a word, and label n consumes byte n - 1.
_LABELS = 257


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the transducer. Words must be at most ``LONGEST_WORD`` bytes long."""
    states: dict[tuple, int] = {}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for byte, group in groupby(words, lambda entry: entry[0][depth : depth + 1]):
            group = list(group)
            prefix_ids = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = (
                build_state(group, depth + 1, len(prefix_ids))
                if byte
                else build_state([], 0, 0)
            )
            arcs.append((byte[0] + 1 if byte else 0, target, prefix_ids[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    arcs = [
        (state * _LABELS + label, *rest)
        for state_arcs, state in states.items()
        for label, *rest in state_arcs
    ]
    keys, targets, outputs = ([arc[field] for arc in arcs] for field in range(3))
    output_offsets = counts_to_offsets([len(output) for output in outputs]).tolist()
    output_ids = [token for output in outputs for token in output]
    return np.array(
        [len(arcs), start_state, *keys, *targets, *output_offsets, *output_ids], "<u4"
    ).tobytes()


class Lexicon:
    """A memory-mapped compiled lexicon. Processes on the same machine share its pages."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, "<u4", mode="r"))
        self.arc_count, self._start = data[:2].tolist()
        sections = np.split(
            data[2:], [self.arc_count, 2 * self.arc_count, 3 * self.arc_count + 1]
        )
        self._keys, self._targets, self._output_starts, self._outputs = sections

    def look_up(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words in one vectorized traversal.

        Return a mask of known words and parallel (word index, token id) arrays, ordered within each word.
        """
        lengths = np.diff(offsets)
        is_known = np.zeros(len(offsets) - 1, bool)
        active_words = np.arange(len(is_known) if self.arc_count else 0)
        states = np.full(len(active_words), self._start, np.uint32)
        transitions = []
        for depth in count():
            has_next = lengths[active_words] > depth
            keys = states * np.uint32(_LABELS)
            keys[has_next] += content[
                offsets[active_words[has_next]] + depth
            ] + np.uint32(1)
            arcs = self._keys.searchsorted(keys)
            found = self._keys.take(arcs, mode="clip") == keys
            transitions.append((active_words[found], arcs[found]))
            is_known[active_words[found & ~has_next]] = True
            active_words = active_words[found & has_next]
            states = self._targets[arcs[found & has_next]]
            if not len(active_words):
                break
        words, arcs = map(np.concatenate, zip(*transitions))
        starts = self._output_starts[arcs].astype(np.int64)
        sizes = (self._output_starts[arcs + 1] - starts) * is_known[words]
        return (
            is_known,
            np.repeat(words, sizes),
            self._outputs[concat_ranges(starts, sizes)],
        )
