import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cardsift.config import FeatureSpec
from cardsift.learning import gini
from cardsift.learning.candidates import CANDIDATES
from cardsift.learning.gini import MAX_DEPTH, TreeParams, add_subtree_predictions
from cardsift.learning.training_sets import prepare_training_sets
from cardsift.operators.weights import ClassCounts

SPEC = FeatureSpec(passthrough=("v1", "v2", "v3"))
RULES = TreeParams(
    0x9E3779B97F4A7C15,
    resampled=True,
    feature_count=4,
    tried=4,
    bins=6,
    class_weights=(0.6, 2.5),
)


def make_noisy_training_sets(spark, *predicates):
    features = [
        f"double(pmod(xxhash64(id, '{name}'), 12)) {name}" for name in SPEC.features
    ]
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id txn_id", *features, "int(id % 5 = 0) fraud_class"
    )
    return prepare_training_sets(df, SPEC, list(map(expr, predicates)))


def collect_scores(model, training_set):
    return (
        model.score(training_set.rows)
        .toPandas()
        .sort_values("txn_id", ignore_index=True)
    )


@pytest.mark.parametrize("depth", [0, MAX_DEPTH - 3])
def test_splits_minimize_gini_impurity_and_tree_is_fully_grown(depth):
    rng = np.random.default_rng(0)
    columns = rng.integers(0, 6, (4, 600), np.uint8)
    labels = (rng.random(600) < 0.3).astype(np.uint8)
    sample_counts = rng.integers(1, 4, 600, np.uint8)
    weights = sample_counts * np.take(RULES.class_weights, labels)
    expected = np.zeros(600)
    nodes = RULES.subtree(2**depth, columns, labels, sample_counts)

    def compute_impurity(rows):
        fraud_rate = np.average(labels[rows], weights=weights[rows])
        return weights[rows].sum() * fraud_rate * (1 - fraud_rate)

    def check_subtree(node, rows, depth):
        left_child, feature, threshold, _ = nodes[node]
        split_masks = [
            column[rows] > edge
            for column in columns
            for edge in np.unique(column[rows])[:-1]
        ]
        assert (left_child != node) == bool(
            split_masks and len(set(labels[rows])) == 2 and depth < MAX_DEPTH
        )
        if left_child == node:
            expected[rows] = np.average(labels[rows], weights=weights[rows])
            return
        left_rows = rows[columns[feature, rows] <= threshold]
        right_rows = rows[columns[feature, rows] > threshold]
        min_impurity = min(
            compute_impurity(rows[mask]) + compute_impurity(rows[~mask])
            for mask in split_masks
        )
        assert compute_impurity(left_rows) + compute_impurity(
            right_rows
        ) == pytest.approx(min_impurity)
        check_subtree(left_child, left_rows, depth + 1)
        check_subtree(left_child + 1, right_rows, depth + 1)

    check_subtree(0, np.arange(600), depth)
    add_subtree_predictions(actual := np.zeros(600), nodes, columns, np.arange(600))
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def make_random_training_arrays(row_count, bins):
    rng = np.random.default_rng(0)
    columns = rng.integers(0, bins, (4, row_count), np.uint8)
    labels = rng.integers(0, 2, row_count, np.uint8)
    return columns, labels, rng.integers(1, 4, row_count, np.uint8)


@pytest.mark.parametrize("bins", [6, 128, 256])
def test_large_nodes_skip_per_row_bin_lookups_and_produce_same_subtree(
    monkeypatch, bins
):
    def build_subtree(large_node_threshold):
        lookup_sizes = []
        monkeypatch.setattr(gini, "_ROWS_ALONE", large_node_threshold)
        monkeypatch.setattr(
            gini,
            "_bins_at",
            lambda *args: lookup_sizes.append(len(args[-1])) or real_bins_at(*args),
        )
        return RULES._replace(tried=2, bins=bins).subtree(
            1, *make_random_training_arrays(5000, bins)
        ).tolist(), sum(lookup_sizes)

    real_bins_at = gini._bins_at
    subtrees, lookup_counts = zip(*map(build_subtree, (1, gini._ROWS_ALONE, 5000)))
    assert subtrees[0] == subtrees[1] == subtrees[2]
    assert 0 == lookup_counts[0] < lookup_counts[1] < lookup_counts[2]


@pytest.mark.parametrize("leaves", [[3], [25, 0, 7], list(range(25, 0, -2))])
def test_leaf_counts_are_exact_including_leaves_with_no_rows_in_block(leaves):
    (columns, labels, sample_counts), leaf_ids = (
        make_random_training_arrays(900, RULES.bins),
        np.arange(900).astype(np.uint8) % 20,
    )
    features = RULES.features(np.add(leaves, 1))
    expected = np.zeros((4, 2, len(leaves), RULES.bins))
    for (candidate_idx, leaf_idx), feature in np.ndenumerate(features):
        mask = leaf_ids == leaves[leaf_idx]
        np.add.at(
            expected,
            (candidate_idx, labels[mask], leaf_idx, columns[feature, mask]),
            sample_counts[mask] - 1,
        )
    actual = RULES.leaf_counts(
        features, columns, labels, sample_counts - 1, leaf_ids, leaves
    )
    np.testing.assert_array_equal(actual, expected)


def test_rows_are_bootstrapped_per_tree_and_features_are_sampled_per_node():
    hashes = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    counts_a = RULES.copies(hashes)
    counts_b = RULES._replace(salt=0xBF58476D1CE4E5B9).copies(hashes)
    assert [
        counts_a.mean(),
        counts_a.var(),
        np.corrcoef(counts_a, counts_b)[0, 1],
    ] == pytest.approx([1, 1, 0], abs=0.02)
    features = RULES._replace(feature_count=30, tried=6).features(np.arange(1, 20_001))
    assert {len(set(node_features)) for node_features in features.T} == {6}
    assert np.bincount(features.ravel()) == pytest.approx([4000] * 30, rel=0.06)


def test_decision_tree_trains_on_all_rows_and_predicts_weighted_leaf_fraud_rate(spark):
    (training_set,) = make_noisy_training_sets(spark, "true")
    large_training_set = replace(training_set, counts=ClassCounts(10**9, 10**7))
    assert CANDIDATES["tree"].within_bound(large_training_set) is large_training_set

    scores = collect_scores(*CANDIDATES["tree"].fit([training_set]), training_set)
    fraud_rate = scores.fraud_class.groupby(scores.features.map(tuple)).transform(
        "mean"
    )
    np.testing.assert_allclose(
        scores.probability_one, 4 * fraud_rate / (3 * fraud_rate + 1), atol=1e-7
    )
