"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), run inside tasks.

It reads and predicts *symbols*. The first ``shortlist`` symbols are words, in classes of ``class_size``. Each later
symbol stands for many rare words and is a class of its own. ``END`` closes a document and clears the state.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cardsift.llm.arrays import counts_to_offsets

END = 0
_SCORED_AT_ONCE = 4096


class Weights(NamedTuple):
    """Views into one flat vector. The three gates are update, reset and candidate, in this order."""

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray


class ForwardTrace(NamedTuple):
    """What a window computed, by step and lane: the states ``before`` and ``after``, and what lay between."""

    before: np.ndarray
    after: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


@dataclass(frozen=True)
class GruNetwork:
    shortlist: int
    class_size: int
    rare_classes: int
    hidden: int

    @property
    def word_classes(self) -> int:
        return math.ceil(self.shortlist / self.class_size)

    @property
    def class_of(self) -> np.ndarray:
        listed = np.arange(self.shortlist) // self.class_size
        return np.append(
            listed, self.word_classes + np.arange(self.rare_classes)
        ).astype(np.int16)

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        hidden = self.hidden
        classes = self.word_classes + self.rare_classes
        cell = [
            (self.shortlist + self.rare_classes, hidden),
            (3, hidden, hidden),
            (3, hidden, hidden),
            (3, 1, hidden),
        ]
        return [
            *cell,
            (classes, hidden),
            (classes, 1),
            (self.shortlist, hidden),
            (self.shortlist, 1),
        ]

    def unpack(self, vector: np.ndarray) -> Weights:
        bounds = pairwise(
            counts_to_offsets([math.prod(shape) for shape in self.shapes]).tolist()
        )
        return Weights(
            *(
                vector[start:end].reshape(shape)
                for (start, end), shape in zip(bounds, self.shapes)
            )
        )

    def initial(self, masses: np.ndarray, seed: int) -> np.ndarray:
        """Weights that predict each symbol in proportion to its mass, whatever came before."""
        size = sum(math.prod(shape) for shape in self.shapes)
        vector = (
            np.random.default_rng(seed)
            .normal(0, self.hidden**-0.5, size)
            .astype(np.float32)
        )
        weights = self.unpack(vector)
        weights.classes[:] = weights.words[:] = weights.gate_bias[:] = 0
        # Some units start with a short memory and others with a long one.
        weights.gate_bias[0] = np.linspace(-1, 3, self.hidden)
        weights.class_bias[:, 0] = np.log(
            np.bincount(self.class_of, masses) / masses.sum()
        )
        weights.word_bias[:, 0] = np.log(masses[: self.shortlist] / masses.sum())
        return vector

    def forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> ForwardTrace:
        """Read a window of ``inputs[step, lane]``, starting from each lane's ``state``."""
        before, after, recalled = np.empty((3, *inputs.shape, self.hidden), state.dtype)
        gates = (weights.embedding @ weights.input + weights.gate_bias).take(
            inputs, axis=1
        )
        for step, fresh in enumerate(inputs == END):
            previous = before[step]
            switches = gates[:2, step]
            candidate = gates[2, step]
            previous[:] = state
            previous[fresh] = 0
            from_state = previous @ weights.recurrent
            recalled[step] = from_state[2]
            switches[:] = 0.5 * np.tanh(0.5 * (switches + from_state[:2])) + 0.5
            np.tanh(candidate + switches[1] * from_state[2], out=candidate)
            state = np.add(
                candidate, switches[0] * (previous - candidate), out=after[step]
            )
        return ForwardTrace(before, after, gates, recalled)

    def predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """The log probability of each target: that of its class, plus that of the word within the class.

        With ``gradient``, also fills in its output layers and returns the loss's derivative by each state.
        """
        classes = self.class_of[targets]
        of_classes = gradient and (gradient.classes, gradient.class_bias)
        logs, by_state = _softmax(
            weights.classes, weights.class_bias, states, classes, of_classes
        )

        bounds = counts_to_offsets(
            np.bincount(classes, minlength=self.word_classes)[: self.word_classes]
        ).tolist()
        order = classes.argsort(kind="stable")[: bounds[-1]]
        states = states.take(order, axis=0)
        places = targets[order] % self.class_size
        for number, (start, end) in enumerate(pairwise(bounds)):
            own = slice(number * self.class_size, (number + 1) * self.class_size)
            rows = slice(start, end)
            of_words = gradient and (gradient.words[own], gradient.word_bias[own])
            within, back = _softmax(
                weights.words[own],
                weights.word_bias[own],
                states[rows],
                places[rows],
                of_words,
            )
            logs[order[rows]] += within
            if gradient:
                by_state[order[rows]] += back
        return logs, by_state

    def backpropagate(
        self,
        vector: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of a window's summed loss, cut off at its start, and the state at its end.

        A negative target is padding.
        """
        weights = self.unpack(vector)
        flat = np.zeros_like(vector)
        gradient = self.unpack(flat)
        trace = self.forward(weights, inputs, state)
        real = np.flatnonzero(targets >= 0)
        states = trace.after.reshape(-1, self.hidden)
        if len(real) == targets.size:
            _, by_state = self.predict(weights, states, targets.ravel(), gradient)
        else:
            by_state = np.zeros_like(states)
            _, by_state[real] = self.predict(
                weights, states[real], targets.ravel()[real], gradient
            )

        by_gate = np.empty_like(trace.gates)
        carried = np.zeros_like(state)
        backwards = np.ascontiguousarray(weights.recurrent.mT)
        for step, direct in reversed(
            list(enumerate(by_state.reshape(trace.after.shape)))
        ):
            (update, reset, candidate), previous, here = (
                trace.gates[:, step],
                trace.before[step],
                by_gate[:, step],
            )
            total = direct + carried
            kept = total * update
            np.multiply(total - kept, 1 - candidate * candidate, out=here[2])
            np.multiply(kept * (1 - update), previous - candidate, out=here[0])
            by_recall = here[2] * reset
            np.multiply(by_recall * (1 - reset), trace.recalled[step], out=here[1])
            by_product = np.array([here[0], here[1], by_recall])
            gradient.recurrent[:] += previous.T @ by_product
            carried = kept + (by_product @ backwards).sum(axis=0)
            carried[inputs[step] == END] = 0

        symbols = inputs.ravel().astype(np.intp)
        by_gate = by_gate.reshape(3, -1, self.hidden)
        gradient.input[:] = weights.embedding.take(symbols, axis=0).T @ by_gate
        gradient.gate_bias[:] = np.ones((1, len(symbols)), vector.dtype) @ by_gate
        for column, by_input in zip(
            gradient.embedding.T, (weights.input @ by_gate.mT).sum(axis=0)
        ):
            np.add.at(column, symbols, by_input)
        return flat, trace.after[-1]

    def log_likelihoods(
        self, vector: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """The log probability of each whole document. Its state is carried from window to window until it ends."""
        weights = self.unpack(vector)
        order = np.argsort(-np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        inputs = np.roll(symbols, 1)
        totals = np.zeros(len(order))
        state = np.zeros((len(order), self.hidden), vector.dtype)
        done = 0
        while lanes := np.count_nonzero(lengths > done):
            steps = np.arange(
                done, min(done + math.ceil(_SCORED_AT_ONCE / lanes), lengths[0])
            )[:, None]
            places = starts[:lanes] + steps
            real = np.flatnonzero(steps < lengths[:lanes])
            states = self.forward(
                weights, inputs.take(places, mode="clip"), state[:lanes]
            ).after
            targets = symbols[places.ravel()[real]]
            logs, _ = self.predict(
                weights, states.reshape(-1, self.hidden).take(real, axis=0), targets
            )
            totals[order[:lanes]] += np.bincount(real % lanes, logs, lanes)
            state, done = states[-1], done + len(steps)
        return totals


def _softmax(
    matrix: np.ndarray,
    bias: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    gradient: tuple | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    scores = matrix @ states.T
    scores += bias
    scores -= scores.max(axis=0)
    chosen = targets.astype(np.intp) * len(states) + np.arange(len(states))
    logs = scores.ravel()[chosen]
    sums = np.exp(scores, out=scores).sum(axis=0)
    logs -= np.log(sums)
    if not gradient:
        return logs, None
    scores *= 1 / sums
    scores.ravel()[chosen] -= 1
    gradient[0][:], gradient[1][:, 0] = scores @ states, scores @ np.ones_like(sums)
    return logs, scores.T @ matrix


class Trainer:
    """Truncated backpropagation through time with Adam (Kingma and Ba, 2015) and a falling rate."""

    def __init__(
        self,
        network: GruNetwork,
        vector: np.ndarray,
        rate: float,
        lanes: int,
        steps: int,
    ) -> None:
        self.vector = vector.copy()
        self._network = network
        self._rate = rate
        self._lanes = lanes
        self._steps = steps
        self._mean = np.zeros_like(vector)
        self._square = np.zeros_like(vector)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Learn once from every symbol of documents laid end to end."""
        state = np.zeros((self._lanes, self._network.hidden), self.vector.dtype)
        for inputs, targets in self._windows(symbols):
            gradient, state = self._network.backpropagate(
                self.vector, inputs, targets, state
            )
            self._updates += 1
            self._mean += 0.2 * (gradient - self._mean)
            self._square += 0.01 * (gradient * gradient - self._square)
            rate = (
                self._rate
                / math.sqrt(1 + self._updates / 50)
                / (1 - 0.8**self._updates)
            )
            # The loss is a sum, so the added 1 keeps a word that was seen once from taking a full step.
            self.vector -= (
                rate
                * self._mean
                / (np.sqrt(self._square / (1 - 0.99**self._updates)) + 1)
            )

    def _windows(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        padding = (0, -len(symbols) % self._lanes)
        inputs = (
            np.pad(np.roll(symbols, 1), padding, constant_values=END)
            .reshape(self._lanes, -1)
            .T.copy()
        )
        targets = (
            np.pad(symbols, padding, constant_values=-1)
            .reshape(self._lanes, -1)
            .T.copy()
        )
        for start in range(0, len(inputs), self._steps):
            yield inputs[start : start + self._steps], targets[
                start : start + self._steps
            ]
