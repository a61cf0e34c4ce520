"""NumPy routines for gradient boosting: per-block histograms and split selection from the aggregated histograms."""

import math
import sys
from collections.abc import Mapping, Sequence
from functools import reduce
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the tasks, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Wider levels take multiple passes, so histogram memory grows only linearly with tree depth.
LEAVES_PER_PASS = 64
_MIN_GAIN = 1e-6
_SMALL_ROW_COUNT = 2048
# Gradients are quantized to this step. Their sums are then exact, so a model does not depend on partitioning.
_GRADIENT_STEP = 2.0**-22

# (leaf, feature, threshold): the n-th split moves the leaf's rows above the threshold into a new leaf n.
Split = tuple[int, int, float]
# The splits in order, and each leaf's contribution to the log-odds.
Tree = tuple[list[Split], list[float]]
# A leaf's histogram as (pass, slot) references to histograms built for the same tree: the first minus all others.
Difference = list[tuple[int, int]]
# A block's data for one model: binned features, labels, row ID hashes and margins (log-odds).
BlockRows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def feature_columns(vectors: pa.ListArray) -> np.ndarray:
    """Convert feature vectors to a matrix with one contiguous row per feature."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), -1).T)


def get_leaf_rows(splits: Sequence[Split], columns: np.ndarray) -> list[np.ndarray]:
    """Return the row indices in each leaf. Each split scans only the rows of its own leaf."""
    leaf_rows = [np.arange(columns.shape[1])]
    for leaf, feature, threshold in splits:
        rows = leaf_rows[leaf]
        right_mask = columns[feature].take(rows) > threshold
        leaf_rows[leaf] = rows.compress(~right_mask)
        leaf_rows.append(rows.compress(right_mask))
    return leaf_rows


def assign_leaves(
    splits: Sequence[Split], columns: np.ndarray, leaf_mapping: Sequence[int] = ()
) -> np.ndarray:
    """Return each row's leaf ID, optionally remapped to a byte value through ``leaf_mapping``.

    When leaf IDs fit in a byte, vectorized operations on whole columns are faster than indexing rows.
    """
    branches = list(leaf_mapping or range(len(splits) + 1))
    if not 0 < len(splits) < 256:
        leaf_ids = np.empty(columns.shape[1], np.min_scalar_type(len(splits)))
        for leaf_id, rows in zip(branches, get_leaf_rows(splits, columns)):
            leaf_ids[rows] = leaf_id
        return leaf_ids
    for leaf, feature, threshold in reversed(splits):
        leaf_ids = (columns[feature] > threshold).view(np.uint8)
        leaf_ids *= branches[leaf] ^ branches.pop()
        leaf_ids ^= branches[leaf]
        branches[leaf] = leaf_ids
    return branches[0]


def add_trees(
    margins: np.ndarray, trees: Sequence[Tree], columns: np.ndarray
) -> np.ndarray:
    for splits, leaf_values in trees:
        margins = margins + np.array(leaf_values).take(
            assign_leaves(splits, columns), mode="wrap"
        )
    return margins


class SplitRequest(NamedTuple):
    """One model's request for a pass: split the given ``leaves`` of its current tree, and their siblings."""

    params: SimpleNamespace
    class_weights: tuple[float, float]
    recent_trees: list[Tree]
    features: list[int]
    salt: int
    splits: list[Split]
    leaves: list[int]
    parents: Sequence[Difference] = ()
    pass_no: int = 0


class SelectedSplits(NamedTuple):
    """The splits selected in one pass. ``places`` indexes the requested leaves followed by their siblings.

    ``cells`` holds flattened (feature, bin) indices. ``lows``, ``highs`` and ``total`` are the gradient and Hessian
    sums of the left children, the right children and the first leaf.
    """

    places: list[int]
    cells: list[int]
    lows: list[complex]
    highs: list[complex]
    total: complex


def build_histogram(request: SplitRequest, blocks: Sequence[BlockRows]) -> np.ndarray:
    """Sum gradients and Hessians over the given blocks, and count rows if a minimum leaf size is set.

    The axes are leaf, statistic (derivatives or row count), sampled feature and bin. The gradient and Hessian are
    packed as the real and imaginary parts of a complex number. Below the root, the requested leaves have few rows
    per block, so those rows are gathered from all blocks first, then scored and aggregated in one batch.
    """

    def get_sample_mask(hashes: np.ndarray) -> np.ndarray:
        if request.params.subsample == 1:
            return np.ones(len(hashes), bool)
        return hashes * np.uint64(request.salt) <= np.uint64(
            int(request.params.subsample * 2**64) - 1
        )

    if not request.splits:
        return sum(
            _build_block_histogram(
                request,
                bins,
                labels,
                margins,
                np.zeros_like(labels),
                get_sample_mask(hashes),
            )
            for bins, labels, hashes, margins in blocks
        )
    leaf_to_slot = np.full(len(request.splits) + 1, LEAVES_PER_PASS, np.uint8)
    filtered_blocks = []
    leaf_to_slot[request.leaves] = np.arange(len(request.leaves))
    for bins, labels, hashes, margins in blocks:
        slots = assign_leaves(request.splits, bins, leaf_to_slot.tolist())
        rows = np.flatnonzero(slots < LEAVES_PER_PASS)
        rows = rows.compress(get_sample_mask(hashes.take(rows, mode="wrap")))
        filtered_blocks.append(
            [
                values.take(rows, axis=-1, mode="wrap")
                for values in (bins, labels, margins, slots)
            ]
        )
    bins, labels, margins, slots = (
        np.concatenate(values, axis=-1) for values in zip(*filtered_blocks)
    )
    return _build_block_histogram(
        request, bins, labels, margins, slots, np.ones(len(labels), bool)
    )


def _build_block_histogram(
    request: SplitRequest,
    bins: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    slots: np.ndarray,
    sample_mask: np.ndarray,
) -> np.ndarray:
    params = request.params
    leaf_count = len(request.leaves)
    # Update arrays in place, because allocation costs more than the arithmetic here.
    probs = -add_trees(margins, request.recent_trees, bins)
    np.exp(probs, out=probs)
    probs += 1.0
    np.divide(1.0, probs, out=probs)
    weights = (np.array([0, *request.class_weights]) / _GRADIENT_STEP).take(
        (labels + 1) * sample_mask, mode="wrap"
    )
    gradients = probs - labels
    derivatives = np.empty(len(labels), complex)
    gradients *= weights
    hessians = np.multiply(weights, probs, out=weights)
    hessians *= np.subtract(1.0, probs, out=probs)
    derivatives.real, derivatives.imag = np.rint(gradients, out=gradients), np.rint(
        hessians, out=hessians
    )
    terms = (
        [derivatives, sample_mask.astype(complex)]
        if params.min_leaf_rows > 1
        else [derivatives]
    )
    columns = [bins[feature] for feature in request.features]
    sums, *counts = _sum_by_bin(terms, slots, leaf_count, columns, params.bins)
    return np.stack([sums * _GRADIENT_STEP, *counts], axis=1)


def _sum_by_bin(
    terms: Sequence[np.ndarray],
    slots: np.ndarray,
    leaves: int,
    columns: Sequence[np.ndarray],
    bins: int,
) -> np.ndarray:
    """Sum each term by leaf, feature and bin. For large inputs, features are paired to halve the additions."""

    def scatter_add(
        indices: np.ndarray, terms: Sequence[np.ndarray], *shape: int
    ) -> np.ndarray:
        indices = indices.astype(np.intp, copy=False)
        sums = np.zeros((len(terms), math.prod(shape)), complex)
        for term_sums, term in zip(sums, terms):
            np.add.at(term_sums, indices, term)
        return sums.reshape(len(terms), *shape)

    feature_count = len(columns)
    if len(slots) < _SMALL_ROW_COUNT:
        indices = (
            np.arange(feature_count)[:, None] * bins
            + slots * np.intp(feature_count * bins)
            + np.array(columns)
        )
        return scatter_add(
            indices.ravel(),
            [np.tile(term, feature_count) for term in terms],
            leaves,
            feature_count,
            bins,
        )
    sums = np.empty((len(terms), leaves, feature_count, bins), complex)
    ones = np.ones(bins, complex)
    leaf_offsets = slots.astype(np.min_scalar_type(leaves * bins**2)) * bins
    paired_count = feature_count // 2 * 2 if 2 * len(slots) > leaves * bins**2 else 0
    for i in range(0, paired_count, 2):
        indices = (
            leaf_offsets + columns[i]
            if leaves > 1
            else columns[i].astype(leaf_offsets.dtype)
        )
        indices *= bins
        indices += columns[i + 1]
        for term_sums, joint_histogram in zip(
            sums, scatter_add(indices, terms, leaves, bins, bins)
        ):
            term_sums[:, i], term_sums[:, i + 1] = (
                joint_histogram @ ones,
                ones @ joint_histogram,
            )
    for feature in range(paired_count, feature_count):
        sums[:, :, feature] = scatter_add(
            leaf_offsets + columns[feature], terms, leaves, bins
        )
    return sums


def choose_splits(
    request: SplitRequest, pass_histograms: Mapping[int, np.ndarray]
) -> SelectedSplits:
    """Select the best split for each leaf with enough gain, given this tree's fully aggregated histograms by pass."""
    params = request.params
    histograms = pass_histograms[request.pass_no]
    if request.parents:
        parents = [
            reduce(
                np.subtract,
                (pass_histograms[pass_no][slot] for pass_no, slot in parent),
            )
            for parent in request.parents
        ]
        histograms = np.concatenate([histograms, np.array(parents) - histograms])

    def score_leaf(derivatives: np.ndarray) -> np.ndarray:
        return derivatives.real**2 / (derivatives.imag + params.l2_penalty)

    totals = histograms[:, 0, 0].sum(axis=1)
    splittable = np.flatnonzero(totals.imag >= 2 * params.min_leaf_weight)
    left = (
        histograms[splittable]
        .cumsum(axis=3)
        .reshape(
            len(splittable), histograms.shape[1], histograms.shape[2] * params.bins
        )
    )
    right = left[..., -1:] - left
    is_valid = np.minimum(left[:, 0].imag, right[:, 0].imag) >= params.min_leaf_weight
    if params.min_leaf_rows > 1:
        is_valid &= (
            np.minimum(left[:, 1].real, right[:, 1].real) >= params.min_leaf_rows
        )
    split_scores = (score_leaf(left[:, 0]) + score_leaf(right[:, 0])) * is_valid
    leaf_idx = np.arange(len(splittable))
    best_idx = split_scores.argmax(axis=1)
    best_left = left[leaf_idx, 0, best_idx]
    best_right = right[leaf_idx, 0, best_idx]
    has_gain = (
        split_scores[leaf_idx, best_idx] - score_leaf(best_left + best_right)
        > _MIN_GAIN
    )
    return SelectedSplits(
        *(
            values[has_gain].tolist()
            for values in (splittable, best_idx, best_left, best_right)
        ),
        totals.item(0),
    )


class TreeGrower:
    """Builds one model's ``trees`` sequentially. Split thresholds are bin indices.

    Uses histogram subtraction: only the child with the smaller Hessian sum is aggregated, and its sibling's
    histogram is derived by subtracting it from the parent's.
    """

    def __init__(
        self,
        params: SimpleNamespace,
        class_weights: tuple[float, float],
        feature_count: int,
    ) -> None:
        self._params = params
        self._class_weights = class_weights
        self._feature_count = feature_count
        self.trees: list[Tree] = []
        self._start_tree()

    @property
    def is_done(self) -> bool:
        return len(self.trees) == self._params.n_estimators

    @property
    def most_histograms(self) -> int:
        """Upper bound on the histograms requested during the whole fit, counting one per leaf and statistic."""
        params = self._params
        return (
            params.n_estimators
            * 2 ** (params.max_depth - 1)
            * (1 + (params.min_leaf_rows > 1))
        )

    def request(self, applied_tree_count: int = 0) -> SplitRequest:
        """Build the next request. ``applied_tree_count`` is the number of trees already in the blocks' margins."""
        pending = self._open[-LEAVES_PER_PASS:]
        leaves = [smaller for smaller, *_ in pending] or [0]
        parents = [parent for *_, parent in pending]
        tree_state = self._features, self._salt, self._splits
        new_trees = self.trees[applied_tree_count:]
        return SplitRequest(
            self._params,
            self._class_weights,
            new_trees,
            *tree_state,
            leaves,
            parents,
            self._pass_no,
        )

    def choose(self, histograms: np.ndarray) -> SelectedSplits:
        """Choose splits in the current process, caching the histograms that pending leaves still depend on."""
        required_passes = {
            pass_no for *_, parent in self._open for pass_no, _ in parent
        }
        self._passes = {
            pass_no: self._passes[pass_no] for pass_no in required_passes
        } | {self._pass_no: histograms}
        return choose_splits(self.request(), self._passes)

    def accept(self, selected: SelectedSplits) -> None:
        """Apply the selected splits to the requested leaves and their siblings."""
        if pending := self._open[-LEAVES_PER_PASS:]:
            del self._open[-LEAVES_PER_PASS:]
            smaller, larger, depths, parents = zip(*pending)
            histogram_refs = [[(self._pass_no, slot)] for slot in range(len(pending))]
            self._split(
                smaller + larger,
                depths * 2,
                [*histogram_refs, *map(list.__add__, parents, histogram_refs)],
                selected,
            )
        else:
            self._totals = [selected.total]
            self._split([0], [0], [[(self._pass_no, 0)]], selected)
        self._pass_no += 1
        if not self._open:
            totals = np.array(self._totals)
            newton_steps = -totals.real / (totals.imag + self._params.l2_penalty)
            self.trees.append(
                (self._splits, (self._params.learning_rate * newton_steps).tolist())
            )
            self._start_tree()

    def _start_tree(self) -> None:
        """Initialize a new tree with its own feature sample and an odd salt for row subsampling."""
        rng = np.random.default_rng([self._params.seed, len(self.trees)])
        self._salt = int(rng.integers(2**63)) * 2 + 1
        sample_size = max(1, round(self._params.colsample_bytree * self._feature_count))
        self._features = sorted(
            rng.permutation(self._feature_count)[:sample_size].tolist()
        )
        self._splits, self._open, self._passes, self._pass_no = [], [], {}, 0

    def _split(
        self,
        leaves: Sequence[int],
        depths: Sequence[int],
        histogram_refs: Sequence[Difference],
        selected: SelectedSplits,
    ) -> None:
        params = self._params
        for slot, flat_idx, left, right in zip(
            selected.places, selected.cells, selected.lows, selected.highs
        ):
            leaf = leaves[slot]
            self._splits.append(
                (leaf, self._features[flat_idx // params.bins], flat_idx % params.bins)
            )
            self._totals[leaf] = left
            self._totals.append(right)
            if depths[slot] + 1 < params.max_depth:
                children = (
                    (leaf, len(self._splits))
                    if left.imag < right.imag
                    else (len(self._splits), leaf)
                )
                self._open.append((*children, depths[slot] + 1, histogram_refs[slot]))
