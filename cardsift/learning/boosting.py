"""Second-order gradient boosting with logistic loss, training multiple models in shared passes over the data.

MLlib's boosted trees are first-order and unregularized, so they rank a rare class noticeably worse. They also
need a Spark job for every level of every tree of every model: 180,000 jobs for the tuning grid. Here each pass
aggregates gradient histograms (Chen and Guestrin, 2016) for one tree level across all folds and parameter
combinations. Within a model, trees are built sequentially.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cardsift.config import BoostParams
from cardsift.functions.scores import sigmoid
from cardsift.learning.binning import compute_bin_edges
from cardsift.learning.blocks import BLOCK_ROWS, BinnedBlocks
from cardsift.learning.training_sets import TrainingSet
from cardsift.learning.trees import TreeGrower, Tree, add_trees, feature_columns
from cardsift.operators.weights import ClassCounts, ClassWeights
from cardsift.schema import SCORE, VECTOR

Weighting = Callable[[ClassCounts], ClassWeights]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble. Its margin, the sum of one leaf value per tree, is the log-odds of fraud."""

    trees: Sequence[Tree]

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SCORE, sigmoid(predict_margins([self])[0]))

    def first(self, tree_count: int) -> BoostedTrees:
        return BoostedTrees(self.trees[:tree_count])


def predict_margins(models: Sequence[BoostedTrees]) -> Column:
    """Return an array column with each model's margin for the ``features`` column.

    A model that extends the previous one reuses its margin, so scoring all stages of an ensemble evaluates
    each tree only once.
    """
    steps, previous_trees = [], []
    for model in models:
        extends_previous = model.trees[: len(previous_trees)] == previous_trees
        steps.append(
            (
                extends_previous,
                model.trees[len(previous_trees) :] if extends_previous else model.trees,
            )
        )
        previous_trees = model.trees

    @arrow_udf("array<double>")
    def tree_margins(vectors: pa.Array) -> pa.Array:
        columns = feature_columns(vectors)
        margins = [np.zeros(len(vectors))]
        for reuse_margin, trees in steps:
            margins.append(
                add_trees(margins[-1 if reuse_margin else 0], trees, columns)
            )
        offsets = np.arange(len(vectors) + 1) * len(steps)
        return pa.ListArray.from_arrays(offsets, np.column_stack(margins[1:]).ravel())

    return tree_margins(VECTOR)


def fit_boosted(
    datasets: Sequence[TrainingSet],
    param_grid: Sequence[BoostParams],
    weighting: Weighting = ClassCounts.ratio_weights,
    block_rows: int = BLOCK_ROWS,
) -> list[list[BoostedTrees]]:
    """Fit every parameter combination on every training set and return the models as ``[dataset][params]``.

    Combinations that differ only in ``n_estimators`` share one fit.
    """
    if not datasets:
        return []
    for dataset in datasets:
        dataset.counts.require_both()
    largest = {
        replace(params, n_estimators=1): params
        for params in sorted(param_grid, key=lambda p: p.n_estimators)
    }
    models = {}
    for bins in {params.bins for params in param_grid}:
        # Parameter combinations are assigned to tasks round-robin, so sorting by cost balances the load.
        batch = sorted(
            (params for params in largest.values() if params.bins == bins),
            key=lambda p: p.max_depth,
        )
        models |= _fit_model_batch(datasets, batch, weighting, block_rows)
    return [
        [
            models[set_idx, largest[replace(params, n_estimators=1)]].first(
                params.n_estimators
            )
            for params in param_grid
        ]
        for set_idx in range(len(datasets))
    ]


def _fit_model_batch(
    datasets: Sequence[TrainingSet],
    param_grid: Sequence[BoostParams],
    weighting: Weighting,
    block_rows: int,
) -> dict[tuple[int, BoostParams], BoostedTrees]:
    edges = compute_bin_edges(
        [dataset.rows for dataset in datasets], param_grid[0].bins
    )
    growers = {
        (set_idx, param_idx): TreeGrower(
            SimpleNamespace(**asdict(params)),
            tuple(weighting(dataset.counts)),
            len(set_edges),
        )
        for set_idx, (dataset, set_edges) in enumerate(zip(datasets, edges))
        for param_idx, params in enumerate(param_grid)
    }
    fitted_trees = BinnedBlocks(datasets, edges, len(param_grid), block_rows).grow(
        growers
    )
    return {
        (set_idx, param_grid[param_idx]): BoostedTrees(
            [_with_thresholds(tree, edges[set_idx]) for tree in trees]
        )
        for (set_idx, param_idx), trees in fitted_trees.items()
    }


def _with_thresholds(tree: Tree, edges: Sequence[np.ndarray]) -> Tree:
    splits, leaf_values = tree
    return [
        (leaf, feature, edges[feature].item(bin_idx))
        for leaf, feature, bin_idx in splits
    ], leaf_values
