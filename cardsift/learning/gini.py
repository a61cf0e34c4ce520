"""NumPy routines for unpruned decision trees: class histograms, Gini split selection and subtree construction.

A node is identified by its path: the root is 1, and the children of p are 2p and 2p + 1. All sampling is determined
by the tree's salt and a node path or row hash, so a tree does not depend on where its nodes are built.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DEPTH = 30
# Rows with a bin above ``cut`` go to ``child + 1``. A leaf points to itself and has a threshold no bin can exceed.
NODE_DTYPE = np.dtype(
    [("child", "<i4"), ("feature", "<u2"), ("cut", "u1"), ("chance", "<f4")]
)
_NO_CUT = 255
_STEPS_PER_CHECK = 4
# Build histograms per node when nodes are this large or this few, so memory access is sequential rather than random.
_ROWS_ALONE = 1024
_LEAVES_ALONE = 8
# Quantiles of the Poisson(1) distribution, which models how often a row appears in a bootstrap sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(10)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# Maps a node's index within its level to its rows. Each row holds its feature bins, label and sample count.
Records = dict[int, np.ndarray]


class NodeSplits(NamedTuple):
    """Per-node results: the best split if ``found``, the child row counts, and the fraud probability as a leaf."""

    found: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    sizes: np.ndarray
    chances: np.ndarray


class TreeParams(NamedTuple):
    """One tree's sampling and weighting parameters. ``salt`` is odd, and each split considers ``tried`` features."""

    salt: int
    resampled: bool
    feature_count: int
    tried: int
    bins: int
    class_weights: tuple[float, float]

    def copies(self, hashes: np.ndarray) -> np.ndarray:
        """Return the number of times each row appears in the tree's training sample."""
        if not self.resampled:
            return np.ones(len(hashes), np.uint8)
        return _POISSON_LOOKUP.take(
            (hashes * np.uint64(self.salt) >> 48).view(np.int64), mode="wrap"
        )

    def features(self, paths: np.ndarray) -> np.ndarray:
        """Sample the candidate features for each node, indexed as ``[candidate][node]``."""
        path_hashes = paths.astype(np.uint64)
        for _ in range(2):
            path_hashes *= np.uint64(self.salt)
            path_hashes ^= path_hashes >> 32
        sort_keys = (
            path_hashes[:, None]
            * np.full(self.feature_count, self.salt, np.uint64).cumprod()
        )
        return np.ascontiguousarray(sort_keys.argsort(axis=1)[:, : self.tried].T)

    def counts(
        self,
        features: np.ndarray,
        columns: np.ndarray,
        labels: np.ndarray,
        sample_counts: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield one histogram of ``rows`` per candidate feature, indexed by class, node and bin."""
        shape = 2, features.shape[1], self.bins
        offsets = (labels.take(rows) * np.intp(features.shape[1]) + nodes) * self.bins
        weights = sample_counts.take(rows).astype(float)
        for node_features in features:
            flat_indices = offsets + _bins_at(
                columns, node_features * columns.shape[1], rows, nodes
            )
            yield np.bincount(flat_indices, weights, math.prod(shape)).reshape(shape)

    def node_counts(
        self, tried: Iterable[np.ndarray], labels: np.ndarray, sample_counts: np.ndarray
    ) -> np.ndarray:
        """Count one node's rows by candidate feature, class and bin. ``tried`` holds the binned candidate columns."""
        offsets = labels * np.min_scalar_type(2 * self.bins).type(self.bins)
        weights = sample_counts.astype(float)
        counts = [
            np.bincount(offsets + column, weights, 2 * self.bins) for column in tried
        ]
        return np.array(counts, float).reshape(-1, 2, self.bins)

    def leaf_counts(
        self,
        features: np.ndarray,
        columns: np.ndarray,
        labels: np.ndarray,
        sample_counts: np.ndarray,
        leaf_ids: np.ndarray,
        leaves: Sequence[int],
    ) -> np.ndarray:
        """Count the rows in the given ``leaves`` by candidate feature, class, leaf and bin."""

        def build_leaf_histogram(tried: np.ndarray, leaf: int) -> np.ndarray:
            gather = partial(
                np.take,
                indices=np.flatnonzero((leaf_ids == leaf) & sample_mask),
                mode="wrap",
            )
            return self.node_counts(
                (gather(columns[feature]) for feature in tried),
                gather(labels),
                gather(sample_counts),
            )

        sample_mask = sample_counts > 0
        if len(leaves) <= _LEAVES_ALONE:
            return np.stack(list(map(build_leaf_histogram, features.T, leaves)), axis=2)
        leaf_to_node = np.full(max(*leaves, int(leaf_ids.max())) + 1, -1)
        leaf_to_node[leaves] = np.arange(len(leaves))
        nodes = leaf_to_node.take(leaf_ids, mode="wrap")
        rows = np.flatnonzero((nodes >= 0) & sample_mask)
        return np.array(
            list(
                self.counts(features, columns, labels, sample_counts, rows, nodes[rows])
            )
        )

    def splits(
        self, paths: np.ndarray, features: np.ndarray, counts: Iterable[np.ndarray]
    ) -> NodeSplits:
        """Find the split with the lowest Gini impurity for each node.

        A node is split only if it contains both classes, has not reached the maximum depth, and has a candidate
        feature that yields two non-empty children.
        """
        (normal_weight, fraud_weight), nodes = self.class_weights, np.arange(len(paths))
        min_impurity = np.full(len(paths), np.inf)
        best = np.zeros((3, len(paths)), np.int64)
        for node_features, histogram in zip(features, counts):
            left = histogram.cumsum(axis=2)
            totals = left[..., -1:]
            with np.errstate(invalid="ignore"):
                child_impurities = [
                    a * b / (normal_weight * a + fraud_weight * b)
                    for a, b in (left, totals - left)
                ]
            impurities = np.fmin(child_impurities[0] + child_impurities[1], np.inf)
            thresholds = impurities.argmin(axis=1)
            is_better = impurities[nodes, thresholds] < min_impurity
            min_impurity = np.where(
                is_better, impurities[nodes, thresholds], min_impurity
            )
            best = np.where(
                is_better,
                [
                    node_features,
                    thresholds,
                    left[:, nodes, thresholds].sum(axis=0, dtype=np.int64),
                ],
                best,
            )
        n_normal, n_fraud = totals[..., 0]
        found = (
            np.isfinite(min_impurity)
            & (n_normal > 0)
            & (n_fraud > 0)
            & (paths < 2**MAX_DEPTH)
        )
        weights = normal_weight * n_normal + fraud_weight * n_fraud
        probs = np.divide(
            fraud_weight * n_fraud,
            weights,
            out=np.full(len(paths), 0.5),
            where=weights > 0,
        )
        return NodeSplits(
            found,
            best[0],
            best[1],
            np.column_stack([best[2], n_normal + n_fraud - best[2]]),
            probs,
        )

    def subtree(
        self,
        path: int,
        columns: np.ndarray,
        labels: np.ndarray,
        sample_counts: np.ndarray,
    ) -> np.ndarray:
        """Build the subtree rooted at ``path`` breadth-first, given all of that node's rows.

        Each large node stores its rows contiguously. Rows of small nodes are pooled and counted in one batch.
        """
        paths = np.array([path])
        rows = np.empty(0, np.intp)
        nodes = np.empty(0, np.intp)
        large_nodes = {
            0: np.ascontiguousarray(np.column_stack([columns.T, labels, sample_counts]))
        }
        pool = np.empty(large_nodes[0].shape[::-1], np.uint8)
        pool_size = 0
        levels, end = [], 0
        while len(paths):
            features = self.features(paths)
            counts_by_node = {
                node: self.node_counts(
                    (records[:, feature] for feature in features[:, node]),
                    *records.T[-2:]
                )
                for node, records in large_nodes.items()
            }
            counts = _complete_level_counts(
                self.counts(features, pool, *pool[-2:], rows, nodes), counts_by_node
            )
            splits = self.splits(paths, features, counts)
            level = np.empty(len(paths), NODE_DTYPE)
            children = 2 * (splits.found.cumsum() - 1)
            start, end = end, end + len(paths)
            level["child"] = np.where(
                splits.found, end + children, np.arange(start, end)
            )
            level["cut"] = np.where(splits.found, splits.cuts, _NO_CUT)
            level["feature"], level["chance"] = splits.features, splits.chances
            levels.append(level)

            active_indices = np.flatnonzero(splits.found.take(nodes, mode="wrap"))
            rows = rows.take(active_indices, mode="wrap")
            nodes = nodes.take(active_indices, mode="wrap")
            bins = _bins_at(pool, splits.features * pool.shape[1], rows, nodes)
            nodes = children.take(nodes, mode="wrap") + (
                bins > level["cut"].take(nodes, mode="wrap")
            )
            large_nodes, small_nodes = _partition_child_rows(
                large_nodes, splits, children
            )
            if small_nodes:
                records = np.concatenate(list(small_nodes.values()))
                offset = pool_size
                pool_size = pool_size + len(records)
                pool[:, offset:pool_size] = records.T
                rows = np.append(rows, np.arange(offset, pool_size))
                nodes = np.append(
                    nodes,
                    np.repeat(list(small_nodes), list(map(len, small_nodes.values()))),
                )
            paths = (2 * paths[splits.found, None] + [0, 1]).ravel()
        return np.concatenate(levels)


def _complete_level_counts(
    counts: Iterable[np.ndarray], counts_by_node: Mapping[int, np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield a level's histogram for each candidate feature, filling in the nodes that were counted individually."""
    for candidate_idx, histogram in enumerate(counts):
        histogram = histogram.astype(float, copy=False)
        for node, node_counts in counts_by_node.items():
            histogram[:, node] = node_counts[candidate_idx]
        yield histogram


def _partition_child_rows(
    parents: Records, splits: NodeSplits, children: np.ndarray
) -> tuple[Records, Records]:
    """Partition each parent's rows between its children.

    Returns the children large enough to process individually, followed by the rest.
    """
    large_nodes, small_nodes = {}, {}
    for node, records in parents.items():
        if splits.found[node]:
            right_mask = records[:, splits.features[node]] > splits.cuts.item(node)
            for child, mask in enumerate((~right_mask, right_mask), children[node]):
                child_records = records.take(np.flatnonzero(mask), axis=0, mode="wrap")
                (large_nodes if len(child_records) >= _ROWS_ALONE else small_nodes)[
                    child
                ] = child_records
    return large_nodes, small_nodes


def _bins_at(
    columns: np.ndarray, offsets: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Look up each row's bin for its node's feature. ``offsets`` holds the start of each node's feature column."""
    return columns.take(offsets.take(nodes, mode="wrap") + rows, mode="wrap")


def add_subtree_predictions(
    prob_sums: np.ndarray, subtree: np.ndarray, columns: np.ndarray, rows: np.ndarray
) -> None:
    """Traverse a subtree for the given ``rows`` and add their leaf probabilities to ``prob_sums`` in place."""
    children = subtree["child"].astype(np.intp)
    thresholds = subtree["cut"].copy()
    probs = subtree["chance"]
    offsets = subtree["feature"] * np.intp(columns.shape[1])
    nodes = np.zeros(len(rows), np.intp)
    while len(rows):
        for _ in range(_STEPS_PER_CHECK):
            right_mask = _bins_at(columns, offsets, rows, nodes) > thresholds.take(
                nodes, mode="wrap"
            )
            nodes = children.take(nodes, mode="wrap") + right_mask
        is_leaf = thresholds.take(nodes, mode="wrap") == _NO_CUT
        prob_sums[rows.compress(is_leaf)] += probs[nodes.compress(is_leaf)]
        rows = rows.compress(~is_leaf)
        nodes = nodes.compress(~is_leaf)
