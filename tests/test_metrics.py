import numpy as np
import pytest
from pyspark.sql.functions import avg, explode, lit, sequence

from cardsift.functions.values import exact_ratio_key
from cardsift.operators.alerts import choose_thresholds
from cardsift.operators.calibration import fit_calibration
from cardsift.operators.curves import (
    curve_areas,
    estimate_curve_areas,
    plot_points,
    rank_auc,
    threshold_table,
)
from cardsift.operators.evaluation import evaluate, evaluate_scores
from cardsift.queries import evaluation, leaderboard
from tests import brute_force
from tests.datasets import read_pandas

TIED_PREDICTIONS = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (1, 0.6),
    (0, 0.55),
    (1, 0.5),
    (0, 0.3),
    (0, 0.3),
    (0, 0.2),
    (0, 0.1),
]


def scores(spark, pairs):
    return spark.createDataFrame(pairs, "fraud_class int, probability_one double")


def read_valid_predictions(data_dir, table):
    pdf = read_pandas(data_dir, table)
    return pdf[pdf.fraud_class.isin([0, 1]) & pdf.probability_one.between(0, 1)]


def test_metrics_with_imbalanced_classes(spark):
    counts = spark.createDataFrame(
        [(1, 1, 74), (0, 1, 90), (0, 0, 56_593), (1, 0, 18)],
        "y int, prediction int, n int",
    )
    df = counts.withColumn("row", explode(sequence(lit(1), "n")))
    expected = (56_775, 74, 90, 56_593, 18, 0.998098, 0.451220, 0.804348, 0.578125)
    assert evaluate(df, label="y").first() == pytest.approx(expected, abs=1e-6)


def test_ties_get_half_credit_in_auc_and_decision_threshold_is_exclusive(spark):
    metrics = evaluate_scores(scores(spark, TIED_PREDICTIONS)).select(
        "accuracy", "precision", "recall", "f1_score", "roc_auc"
    )
    assert metrics.first() == pytest.approx(
        (0.7, 0.6, 0.75, 0.666667, 0.854167), abs=1e-6
    )
    areas = curve_areas(threshold_table(scores(spark, TIED_PREDICTIONS))).first()
    assert (areas.roc_auc, areas.pr_auc) == pytest.approx((0.854167, 0.79375), abs=1e-6)


@pytest.mark.parametrize("cuts", [[], [0.8], [0.1, 0.3, 0.5, 0.55, 0.7]])
def test_auc_is_independent_of_bucket_boundaries(spark, cuts):
    auc = (
        rank_auc(scores(spark, TIED_PREDICTIONS), "probability_one", cuts=cuts)
        .first()
        .roc_auc
    )
    assert auc == pytest.approx(brute_force.roc_auc(*zip(*TIED_PREDICTIONS)))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_yields_no_auc_thresholds_or_plot_points(spark, label):
    df = scores(spark, [(label, 0.2), (label, 0.7)])
    assert curve_areas(threshold_table(df)).select("roc_auc", "pr_auc").first() == (
        None,
        None,
    )
    assert choose_thresholds(df).isEmpty() and plot_points(df).isEmpty()


def test_threshold_selection_allows_zero_recall_and_omits_infeasible_fpr_targets(spark):
    df = scores(spark, [(0, 0.9), (0, 0.8), (1, 0.7), *[(0, 0.1)] * 98])
    thresholds = {row.goal: row.threshold for row in choose_thresholds(df).collect()}
    assert thresholds == {"best_f1": 0.7, "fpr_0.05": 0.7, "fpr_0.01": 0.9}


def test_exact_ratio_key_orders_ratios_beyond_double_precision(spark):
    large = 10**12
    assert (large - 1) / large == large / (large + 1)
    ratios = spark.createDataFrame(
        [(large - 1, large), (large, large + 1), (1, 3), (2, 6)], "a bigint, b bigint"
    )
    lower, higher, third, two_sixths = (
        row[0] for row in ratios.select(exact_ratio_key(ratios.a, ratios.b)).collect()
    )
    assert third == two_sixths < lower < higher


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_auc_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores_by_model = dict(
        list(read_valid_predictions(data_dir, "fold_scores").groupby("model_id"))
    )
    estimates = leaderboard.approx_curve_areas(spark, data_dir).collect()
    assert sorted(row.model_id for row in estimates) == sorted(scores_by_model)
    for row in estimates:
        labels = scores_by_model[row.model_id].fraud_class
        probs = scores_by_model[row.model_id].probability_one
        assert (row.fraud_count, row.normal_count) == (
            sum(labels == 1),
            sum(labels == 0),
        )
        if labels.nunique() == 1:
            assert (row.roc_auc, row.pr_auc) == (None, None)
        else:
            assert row.roc_auc == pytest.approx(
                brute_force.roc_auc(labels, probs), abs=0.001
            )
            assert row.pr_auc == pytest.approx(
                brute_force.pr_auc(labels, probs), abs=0.005
            )


def test_auc_estimates_are_exact_when_scores_are_too_close_to_bin(spark):
    tiny_scores_df = scores(
        spark, [(label, score * 1e-200) for label, score in TIED_PREDICTIONS]
    )
    areas = estimate_curve_areas(tiny_scores_df).first()
    assert (areas.roc_auc, areas.pr_auc) == pytest.approx((0.854167, 0.79375), abs=1e-6)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_plot_points_are_exact_at_fraud_score_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = read_valid_predictions(data_dir, "scored_txns")
    normal_scores, fraud_scores = (
        pdf.probability_one[pdf.fraud_class == label] for label in (0, 1)
    )
    points = sorted(evaluation.curve_plot_points(spark, data_dir).collect())
    assert [point.point_no for point in points] == list(range(1, 201))
    for point in points:
        tp = sum(fraud_scores >= point.threshold)
        fp = sum(normal_scores >= point.threshold)
        expected = (
            len(fraud_scores),
            fp / len(normal_scores),
            tp / len(fraud_scores),
            tp / (tp + fp),
        )
        assert brute_force.is_approx_quantile(
            -fraud_scores, -point.threshold, point.point_no / 200
        )
        assert (
            point.fraud_count,
            point.fpr,
            point.recall,
            point.precision,
        ) == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_recalibration_minimizes_log_loss_and_matches_fraud_rate(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    pdf = read_valid_predictions(data_dir, "scored_txns")
    probs = pdf.probability_one.clip(1e-6, 1 - 1e-6).to_numpy()
    labels = pdf.fraud_class.to_numpy()
    (intercept, slope), loss = brute_force.fit_logistic_regression(
        np.log(probs / (1 - probs)), labels, np.ones(len(pdf)), 0
    )
    loss_before = -np.log(np.where(labels == 1, probs, 1 - probs)).mean()
    expected = (len(pdf), slope, intercept, loss_before, loss / len(pdf))
    assert evaluation.score_recalibration(spark, data_dir).first() == pytest.approx(
        expected, rel=1e-9
    )

    calibrated_df = evaluation.recalibrated_scores(spark, data_dir).where(
        "fraud_class IN (0, 1)"
    )
    assert calibrated_df.agg(avg("corrected_probability")).first()[0] == pytest.approx(
        labels.mean()
    )


def test_recalibration_converges_for_nearly_separable_classes(spark):
    pairs = [(0, 0.0)] * 300 + [(1, 1.0)] * 5 + [(1, 0.5), (0, 0.5001)]
    calibration = fit_calibration(scores(spark, pairs))
    assert (
        calibration.slope > 0 and 0 < calibration.loss_after <= calibration.loss_before
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        [(0, 0.1), (0, 0.9)],
        [(0, 0.4), (1, 0.4)],
        [(0, 0.9), (1, 0.1)],
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)],
    ],
    ids=["no rows", "one class", "one score", "separated", "touching"],
)
def test_recalibration_returns_no_coefficients_without_unique_finite_minimum(
    spark, pairs
):
    calibration = fit_calibration(scores(spark, pairs))
    assert (calibration.slope, calibration.intercept, calibration.loss_after) == (
        None,
        None,
        None,
    )
    assert calibration.used_rows == len(pairs) and (
        calibration.loss_before is None
    ) == (not pairs)
