import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import col, expr, lit, pmod

from cardsift.config import BoostParams, FeatureSpec
from cardsift.errors import MissingClassError
from cardsift.functions.hashing import seeded_hash
from cardsift.learning import blocks, trees
from cardsift.learning.binning import compute_bin_edges
from cardsift.learning.boosting import fit_boosted, predict_margins
from cardsift.learning.training_sets import prepare_training_sets
from cardsift.learning.trees import LEAVES_PER_PASS, get_leaf_rows
from cardsift.schema import DEFAULT_SEED
from tests.datasets import INF, make_txn, make_txn_df

SPEC = FeatureSpec(passthrough=("v2", "v5", "v9", "v27", "v28"))
SMALL_PARAMS = BoostParams(n_estimators=12, max_depth=3)
SUBSAMPLED_PARAMS = replace(SMALL_PARAMS, subsample=0.7, colsample_bytree=0.5)


@pytest.fixture(scope="module")
def rows(spark):
    return make_txn_df(
        spark,
        [
            *map(make_txn, range(400)),
            make_txn(400, v2=INF),
            make_txn(401, v5=-INF, amount=INF),
        ],
    )


@pytest.fixture(scope="module")
def sets(rows):
    return prepare_training_sets(rows, SPEC, [lit(True), col("txn_id") < 150])


@pytest.fixture(scope="module")
def sampled_model(sets):
    return fit_boosted(sets[:1], [SUBSAMPLED_PARAMS])[0][0]


def as_arrays(training_set):
    pdf = training_set.rows.toPandas()
    return np.stack(pdf.features).T, pdf.fraud_class.to_numpy()


def compute_class_quantiles(column, labels, bins):
    probs = np.arange(1, bins // 2) / (bins // 2)
    return np.union1d(
        *(
            np.quantile(column[labels == label], probs, method="inverted_cdf")
            for label in (0, 1)
        )
    )


def compute_reference_margins(columns, labels, params):
    """Compute training margins with sequential boosting, growing each tree to full depth and trying every threshold."""
    weights = np.where(labels == 1, sum(labels == 0) / sum(labels == 1), 1.0)
    split_masks = np.array(
        [
            column > edge
            for column in columns
            for edge in compute_class_quantiles(column, labels, params.bins)
        ]
    )
    margins = np.zeros(len(labels))

    def score_leaf(sums):
        return sums[..., 0] ** 2 / (sums[..., 1] + params.l2_penalty)

    def grow_tree(rows, statistics, depth):
        total = statistics[rows].sum(axis=0)
        right_sums = split_masks[:, rows] @ statistics[rows]
        min_child_sums = np.minimum(right_sums, total - right_sums)
        is_valid = (min_child_sums[:, 1] >= params.min_leaf_weight) & (
            min_child_sums[:, 2] >= params.min_leaf_rows
        )
        split_scores = (
            score_leaf(total - right_sums) + score_leaf(right_sums)
        ) * is_valid
        if depth < params.max_depth and split_scores.max() - score_leaf(total) > 1e-6:
            for is_right in (False, True):
                grow_tree(
                    rows[split_masks[split_scores.argmax(), rows] == is_right],
                    statistics,
                    depth + 1,
                )
        else:
            margins[rows] += params.learning_rate * (
                -total[0] / (total[1] + params.l2_penalty)
            )

    for _ in range(params.n_estimators):
        probs = 1 / (1 + np.exp(-margins))
        gradients, hessians = (
            np.rint(weights * term * 2**22) / 2**22
            for term in (probs - labels, probs * (1 - probs))
        )
        grow_tree(
            np.arange(len(labels)),
            np.column_stack([gradients, hessians, np.ones(len(labels))]),
            0,
        )
    return margins


def assert_matches_reference_boosting(training_set, param_grid, models):
    predicted_margins = np.array(
        [row[0] for row in training_set.rows.select(predict_margins(models)).collect()]
    )
    for params, margins in zip(param_grid, predicted_margins.T):
        np.testing.assert_allclose(
            margins,
            compute_reference_margins(*as_arrays(training_set), params),
            atol=1e-5,
        )


def test_models_match_sequential_reference(sets):
    regularized_params = replace(
        SMALL_PARAMS, n_estimators=4, min_leaf_rows=25, l2_penalty=5.0
    )
    param_grid = [
        SMALL_PARAMS,
        replace(SMALL_PARAMS, max_depth=1),
        regularized_params,
        replace(SMALL_PARAMS, bins=8),
    ]
    for training_set, models in zip(sets, fit_boosted(sets, param_grid)):
        assert_matches_reference_boosting(training_set, param_grid, models)


def test_deep_tree_grows_fully_when_levels_span_multiple_passes(spark):
    df = spark.range(4000, numPartitions=1).selectExpr(
        "id txn_id",
        "id % 64 v2",
        "id div 64 amount",
        "int(pmod(xxhash64(id), 2)) fraud_class",
    )
    (training_set,) = prepare_training_sets(
        df, FeatureSpec(passthrough=("v2",)), [lit(True)]
    )
    deep_params = BoostParams(
        n_estimators=2, max_depth=15, min_leaf_weight=0.2, l2_penalty=50.0
    )
    deeper_params = replace(deep_params, max_depth=40, l2_penalty=0.01)
    (models,) = fit_boosted([training_set], [deep_params, deeper_params])
    assert len(models[1].trees[0][0]) > 15 * LEAVES_PER_PASS
    assert_matches_reference_boosting(
        training_set, [deep_params, deeper_params], models
    )


@pytest.mark.parametrize(
    ("row_count", "bins"),
    [(1, 64), (500, 64), (20_000, 256), (20_000, 16), (90_000, 64)],
)
def test_build_histogram_is_exact_and_scores_only_rows_in_requested_leaves(
    monkeypatch, row_count, bins
):
    def spy_add_trees(margins, *args):
        scored_counts.append(len(margins))
        return original_add_trees(margins, *args)

    original_add_trees = trees.add_trees
    scored_counts = []
    rng = np.random.default_rng(0)
    monkeypatch.setattr(trees, "add_trees", spy_add_trees)
    columns = rng.integers(0, bins, (4, row_count), np.uint8)
    labels = rng.integers(0, 2, row_count, np.uint8)
    params = replace(SMALL_PARAMS, bins=bins, min_leaf_rows=2)
    splits = [(0, 0, bins // 2), (1, 1, bins // 2)]
    request = trees.SplitRequest(
        params, (1.0, 3.0), [([], [2.0])], [0, 2, 3], 1, splits, leaves=[2, 1]
    )

    actual = trees.build_histogram(
        request,
        [(columns, labels, np.zeros(row_count, np.uint64), np.full(row_count, -2.0))],
    )

    rows = np.flatnonzero(columns[0] > bins // 2)
    expected = np.zeros((2, 2, 3, bins), complex)
    for i, feature in enumerate(request.features):
        leaves = (columns[1, rows] <= bins // 2).astype(int)
        bin_indices = columns[feature, rows]
        np.add.at(
            expected,
            (leaves, 0, i, bin_indices),
            np.where(labels[rows], -1.5 + 0.75j, 0.5 + 0.25j),
        )
        np.add.at(expected, (leaves, 1, i, bin_indices), 1)
    np.testing.assert_array_equal(actual, expected)
    assert scored_counts == [len(rows)]


@pytest.mark.parametrize("split_count", [0, 3, 255, 300])
def test_assign_leaves_supports_default_and_custom_numbering(split_count):
    splits = [(leaf, 0, leaf) for leaf in range(split_count)]
    columns = np.arange(400)[None]
    leaves = np.minimum(columns[0], split_count)
    numbering = [(7 * leaf + 1) % 65 for leaf in range(split_count + 1)]
    np.testing.assert_array_equal(trees.assign_leaves(splits, columns), leaves)
    np.testing.assert_array_equal(
        trees.assign_leaves(splits, columns, numbering), np.take(numbering, leaves)
    )


def test_small_leaf_rows_are_batched_across_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    request = trees.SplitRequest(
        SUBSAMPLED_PARAMS, (1.0, 3.0), [], [0, 1], 3, [(0, 0, 55)], [1]
    )
    columns = rng.integers(0, 64, (2, 900), np.uint8)
    labels = rng.integers(0, 2, 900, np.uint8)
    single_block = (
        columns,
        labels,
        rng.integers(2**64, size=900, dtype=np.uint64),
        rng.normal(size=900),
    )
    expected = trees.build_histogram(request, [single_block])
    scored_batches = []
    monkeypatch.setattr(
        trees,
        "add_trees",
        lambda margins, *_: scored_batches.append(margins) or margins,
    )
    actual = trees.build_histogram(
        request, list(zip(*(np.split(values, 3, axis=-1) for values in single_block)))
    )
    np.testing.assert_array_equal(actual, expected)
    assert len(scored_batches) == 1


def test_bin_edges_approximate_exact_quantiles_regardless_of_partitioning(spark):
    df = spark.range(60_000).selectExpr(
        "int(id % 3 = 0) fraud_class",
        "array(pow(id - 20000, 3), 1.7e9 + id, double(id % 2)) features",
    )
    edges, repartitioned_edges = compute_bin_edges(
        [df.coalesce(1), df.repartition(7)], 64
    )
    pdf = df.toPandas()
    for column, actual, repartitioned in zip(
        np.stack(pdf.features).T, edges, repartitioned_edges
    ):
        np.testing.assert_array_equal(actual, repartitioned)
        exact = compute_class_quantiles(column, pdf.fraud_class.to_numpy(), 64)
        expected_ranks, ranks = (
            np.searchsorted(np.sort(column), cut_points, "right")
            for cut_points in (exact, actual)
        )
        assert np.abs(expected_ranks[:, None] - ranks).min(axis=1).max() <= 0.003 * len(
            column
        )


def test_model_is_independent_of_partitioning(sets, sampled_model):
    repartitioned_set = replace(sets[0], rows=sets[0].rows.repartition(7))
    assert fit_boosted([repartitioned_set], [SUBSAMPLED_PARAMS], block_rows=15) == [
        [sampled_model]
    ]


def test_multi_stage_histogram_aggregation_produces_same_model(
    sets, sampled_model, monkeypatch
):
    monkeypatch.setattr(blocks, "_DIRECT_SUM_LEAVES", 0)
    monkeypatch.setattr(blocks, "_FAN_IN", 3)
    assert (
        fit_boosted(sets, [SMALL_PARAMS, SUBSAMPLED_PARAMS], block_rows=15)[0][1]
        == sampled_model
    )


@pytest.fixture
def collected_bytes(monkeypatch):
    def spy_collect(self):
        rows = original_collect(self)
        sizes.append(len(pickle.dumps(rows)))
        return rows

    original_collect, sizes = RDD.collect, []
    monkeypatch.setattr(RDD, "collect", spy_collect)
    return sizes


def test_fit_with_many_histograms_collects_only_splits(sets, collected_bytes):
    deep_params = BoostParams(n_estimators=2, max_depth=12, min_leaf_weight=0.01)
    distributed_models = fit_boosted(sets[:1], [deep_params], block_rows=100)
    _, *bytes_per_pass = collected_bytes
    assert len(bytes_per_pass) > 4 and max(bytes_per_pass) < 2000
    assert distributed_models == fit_boosted(sets[:1], [deep_params])


def test_row_counts_for_min_leaf_rows_stay_on_executors(
    sets, collected_bytes, monkeypatch
):
    monkeypatch.setattr(blocks, "_DIRECT_SUM_LEAVES", 0)
    params = replace(SMALL_PARAMS, n_estimators=2, min_leaf_rows=20)
    (models,) = fit_boosted(sets[:1], [params], block_rows=100)
    assert max(collected_bytes[1:]) < 2000
    assert_matches_reference_boosting(sets[0], [params], models)


def test_layout_bounds_task_size_on_huge_table_and_uses_all_cores_on_small_grid():
    huge_layout = blocks.BlockLayout.plan(
        [300_000_000_000], setting_count=1, cores=8000, block_rows=50_000
    )
    assert (
        huge_layout.per_task * 50_000 < 2_000_000
        and huge_layout.spread == huge_layout.partitions
    )
    small_layout = blocks.BlockLayout.plan(
        [6000] * 5, setting_count=36, cores=8, block_rows=50_000
    )
    assert (small_layout.partitions, small_layout.spread) == (8, 1)


def test_grid_search_uses_one_task_per_fold_and_group_only_within_task_size_limit():
    search_layout = blocks.BlockLayout.plan(
        [600_000, *[600_001] * 4], setting_count=36, cores=12, block_rows=50_000
    )
    assert (search_layout.partitions, search_layout.per_task, search_layout.spread) == (
        60,
        13,
        1,
    )
    large_fold_layout = blocks.BlockLayout.plan(
        [1_600_001] * 5, setting_count=36, cores=12, block_rows=50_000
    )
    single_setting_layout = blocks.BlockLayout.plan(
        [600_000] * 50, setting_count=1, cores=12, block_rows=50_000
    )
    for layout in (large_fold_layout, single_setting_layout):
        assert layout.groups == 1 and layout.spread > 1 and layout.per_task <= 32


def test_large_grid_search_skips_distributed_passes_and_produces_same_models(
    spark, sets, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    param_grid = [
        replace(SUBSAMPLED_PARAMS, n_estimators=2, seed=seed)
        for seed in range(2 * cores)
    ]
    expected = fit_boosted(sets, param_grid)
    monkeypatch.setattr(
        blocks.BinnedBlocks,
        "histograms",
        lambda *_: pytest.fail("histograms left their tasks"),
    )
    assert fit_boosted(sets, param_grid, block_rows=15) == expected


@pytest.mark.parametrize(("block_count", "partitions"), [(400, 24), (780, 36)])
def test_final_task_wave_uses_all_cores(block_count, partitions):
    assert (
        blocks.BlockLayout.plan(
            [block_count * 10], setting_count=1, cores=12, block_rows=10
        ).partitions
        == partitions
    )


def test_training_recovers_from_full_cache_eviction(sets, sampled_model, monkeypatch):
    original_histograms = blocks.BinnedBlocks.histograms

    def aggregate_and_unpersist(self, requests):
        result = original_histograms(self, requests)
        self._cached[-1].unpersist(blocking=True)
        return result

    monkeypatch.setattr(blocks.BinnedBlocks, "histograms", aggregate_and_unpersist)
    monkeypatch.setattr(blocks, "_TREES_PER_UPDATE", 2)
    assert fit_boosted(sets[:1], [SUBSAMPLED_PARAMS], block_rows=150) == [
        [sampled_model]
    ]


def test_block_cache_is_deserialized_and_can_spill_to_disk(sets, monkeypatch):
    def spy_histograms(self, requests):
        storage_levels.append(self._cached[-1].getStorageLevel())
        return original_histograms(self, requests)

    original_histograms = blocks.BinnedBlocks.histograms
    storage_levels = []
    monkeypatch.setattr(blocks.BinnedBlocks, "histograms", spy_histograms)
    fit_boosted(sets[:1], [BoostParams(n_estimators=1, max_depth=1)], block_rows=150)
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ]


def test_pass_transfers_only_margins_to_python_and_fit_cleans_up_block_files(
    spark, monkeypatch
):
    def spy_histograms(self, requests):
        result = original_histograms(self, requests)
        sizes.append(self._cached[-1].map(pickle.dumps).map(len).sum())
        return result

    feature_names = tuple(f"v{i}" for i in range(1, 29))
    feature_exprs = (
        f"double(hash(id, '{name}')) {name}" for name in (*feature_names, "amount")
    )
    wide_df = spark.range(6000).selectExpr(
        "id txn_id", "int(id % 9 = 0) fraud_class", *feature_exprs
    )
    original_histograms = blocks.BinnedBlocks.histograms
    sizes = []
    monkeypatch.setattr(blocks.BinnedBlocks, "histograms", spy_histograms)
    monkeypatch.setattr(blocks, "_TREES_PER_UPDATE", 1)
    training_sets = prepare_training_sets(
        wide_df, FeatureSpec(passthrough=feature_names), [lit(True)]
    )
    fit_boosted(
        training_sets, [BoostParams(n_estimators=2, max_depth=1)], block_rows=2000
    )
    assert len(sizes) == 2 and max(sizes) < 9 * 6000
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/blocks-*"))


def test_unmounted_shared_storage_produces_same_model(sets, sampled_model, monkeypatch):
    monkeypatch.setattr(blocks, "mounted_path", lambda *_: None)
    assert fit_boosted(sets[:1], [SUBSAMPLED_PARAMS], block_rows=150) == [
        [sampled_model]
    ]


def test_pack_blocks_preserves_bins_label_and_hash_of_every_row(spark, sets):
    df = spark.range(900, numPartitions=4).selectExpr(
        "nullif(id % 700, 3) txn_id",
        "int(id % 3 = 0) fraud_class",
        "array(double(id % 5), double(id % 7)) features",
    )
    block_no = pmod(seeded_hash("block", DEFAULT_SEED), lit(6))
    row_hash = seeded_hash("rows", DEFAULT_SEED)
    expected = df.select(
        block_no,
        row_hash,
        "fraud_class",
        *(col("features")[i].cast("int") for i in (0, 1)),
    )
    actual = []
    for block in blocks.pack_blocks(
        [replace(sets[0], rows=df)], [[np.arange(7.0)] * 2], [6]
    ).collect():
        hashes, bins = np.frombuffer(block.hashes, np.int64), np.frombuffer(
            block.bins, np.uint8
        ).reshape(2, -1)
        actual += [
            (block.block_no, *row)
            for row in zip(hashes.tolist(), block.labels, *bins.tolist())
        ]
    assert sorted(actual) == sorted(map(tuple, expected.collect()))


def test_checkpoints_do_not_accumulate_during_training(spark, sets, monkeypatch):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))

    def spy_histograms(self, requests):
        result = original_histograms(self, requests)
        snapshots.append(frozenset(list_checkpoints() - initial_checkpoints))
        return result

    original_histograms = blocks.BinnedBlocks.histograms
    initial_checkpoints = list_checkpoints()
    snapshots = []
    monkeypatch.setattr(blocks.BinnedBlocks, "histograms", spy_histograms)
    monkeypatch.setattr(blocks, "_TREES_PER_UPDATE", 1)
    fit_boosted(sets[:1], [replace(SMALL_PARAMS, max_depth=1)], block_rows=150)
    assert (
        set(map(len, snapshots)) == {1}
        and len(set(snapshots)) == 3
        and list_checkpoints() == initial_checkpoints
    )


def test_model_with_fewer_estimators_is_prefix_of_larger_model(sets, sampled_model):
    assert fit_boosted(sets[:1], [replace(SUBSAMPLED_PARAMS, n_estimators=5)]) == [
        [sampled_model.first(5)]
    ]


def test_trees_respect_size_limits_and_seeded_subsampling(sets, sampled_model):
    param_grid = [
        replace(SMALL_PARAMS, max_depth=4, min_leaf_rows=20),
        replace(SUBSAMPLED_PARAMS, seed=1),
        replace(SUBSAMPLED_PARAMS, subsample=1),
    ]
    constrained_model, reseeded_model, all_rows_model = fit_boosted(
        sets[:1], param_grid
    )[0]
    columns, _ = as_arrays(sets[0])
    assert len(constrained_model.trees) == 12
    for splits, leaf_values in constrained_model.trees:
        assert (
            len(leaf_values) <= 16
            and min(map(len, get_leaf_rows(splits, columns))) >= 20
        )
    assert all(
        len({feature for _, feature, _ in splits}) <= 3
        for splits, _ in sampled_model.trees
    )
    assert sampled_model not in (reseeded_model, all_rows_model)


@pytest.mark.parametrize("members", ["fraud_class = 0", "false"])
def test_training_without_fraud_rows_raises_missing_class_error(rows, members):
    with pytest.raises(MissingClassError, match="0 fraud rows"):
        fit_boosted(prepare_training_sets(rows, SPEC, [expr(members)]), [SMALL_PARAMS])
