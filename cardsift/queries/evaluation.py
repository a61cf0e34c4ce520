"""Evaluation queries over the production model's logged predictions."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.functions.scores import CONFUSION_CELLS, FRAUD_RATES
from cardsift.operators.alerts import (
    TXN_DATE,
    choose_thresholds,
    decile_lift,
    top_alerts_per_day,
)
from cardsift.operators.calibration import fit_calibration
from cardsift.operators.cleaning import deduplicate
from cardsift.operators.curves import plot_points, threshold_table
from cardsift.operators.evaluation import evaluate, evaluate_with_auc
from cardsift.queries.inputs import CONFUSION_SQL, IS_USABLE_SCORE_SQL, rank_sum_auc_sql
from cardsift.schema import AMOUNT, KEY, LABEL, MERCHANT, PREDICTION, SCORE
from cardsift.sources.csv_files import export_csv, read_csv
from cardsift.sources.literals import create_literal_df
from cardsift.sources.scratch import new_scratch_path
from cardsift.sources.tables import read_table

_USABLE_SCORES_SQL = f"(SELECT * FROM scored_txns WHERE {IS_USABLE_SCORE_SQL})"
_CURVE_SQL = f"""(
    SELECT DISTINCT probability_one AS threshold,
           count(*) FILTER (fraud_class = 1) OVER flagged AS true_positive,
           count(*) FILTER (fraud_class = 0) OVER flagged AS false_positive,
           count(*) FILTER (fraud_class = 1) OVER () AS frauds, count(*) FILTER (fraud_class = 0) OVER () AS normals,
           true_positive / (true_positive + false_positive) AS "precision", true_positive / nullif(frauds, 0) AS recall
    FROM {_USABLE_SCORES_SQL} WINDOW flagged AS (ORDER BY probability_one DESC))"""


def _read_scored_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_txns")


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, and the precision, recall and F1 of the fraud class."""
    return evaluate(_read_scored_txns(spark, data_dir))


EVALUATE_PREDICTIONS_SQL = f"""
SELECT * REPLACE (if(total_rows > 0, "precision", NULL) AS "precision", if(total_rows > 0, recall, NULL) AS recall,
                  if(total_rows > 0, f1_score, NULL) AS f1_score)
FROM (SELECT count(*) AS total_rows, {CONFUSION_SQL},
             count(*) FILTER (fraud_class = prediction) / nullif(total_rows, 0) AS accuracy
      FROM scored_txns)"""


def metrics_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per merchant to locate false negatives and false positives."""
    metrics_df = evaluate_with_auc(_read_scored_txns(spark, data_dir), [MERCHANT])
    return metrics_df.select(
        MERCHANT, "total_rows", *CONFUSION_CELLS, *FRAUD_RATES, "roc_auc"
    )


METRICS_BY_MERCHANT_SQL = f"""
SELECT counts.*, roc_auc
FROM (SELECT merchant_id, count(*) AS total_rows, {CONFUSION_SQL} FROM scored_txns GROUP BY merchant_id) counts
LEFT JOIN {rank_sum_auc_sql(_USABLE_SCORES_SQL, "merchant_id")} areas
    ON counts.merchant_id IS NOT DISTINCT FROM areas.merchant_id"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve, with one point per distinct score."""
    points_df = threshold_table(_read_scored_txns(spark, data_dir))
    return points_df.select(
        "threshold", "true_positive", "false_positive", "tpr", "fpr"
    )


ROC_CURVE_SQL = f"""
SELECT threshold, true_positive, false_positive, recall AS tpr, false_positive / nullif(normals, 0) AS fpr
FROM {_CURVE_SQL}"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision-recall curve, with one point per distinct score."""
    points_df = threshold_table(_read_scored_txns(spark, data_dir))
    return points_df.select(
        "threshold", "true_positive", "false_positive", "precision", "recall"
    )


PR_CURVE_SQL = f'SELECT threshold, true_positive, false_positive, "precision", recall FROM {_CURVE_SQL}'


def curve_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the ROC and precision-recall curves to 200 points evenly spaced in recall."""
    return plot_points(_read_scored_txns(spark, data_dir))


def threshold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the alert thresholds that maximize F1 overall and recall under each of three false positive rate caps."""
    return choose_thresholds(_read_scored_txns(spark, data_dir))


THRESHOLD_SELECTION_SQL = f"""
SELECT goal, threshold, true_positive, false_positive, "precision", recall,
       2 * true_positive / (true_positive + false_positive + frauds) AS f1_score
FROM {_CURVE_SQL}
JOIN (VALUES ('best_f1', 1), ('fpr_0.001', 0.001), ('fpr_0.01', 0.01), ('fpr_0.05', 0.05)) goals(goal, budget)
    ON false_positive <= budget * normals
WHERE frauds > 0 AND normals > 0
QUALIFY row_number() OVER (
    PARTITION BY goal ORDER BY if(goal = 'best_f1', f1_score, true_positive) DESC, threshold DESC) = 1"""


def daily_top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten highest-scoring transactions with a running fraud count."""
    alerts_df = top_alerts_per_day(deduplicate(_read_scored_txns(spark, data_dir), KEY))
    return alerts_df.select(
        TXN_DATE, "alert_rank", KEY, MERCHANT, AMOUNT, SCORE, LABEL, "frauds_so_far"
    )


DAILY_TOP_ALERTS_SQL = """
SELECT txn_at::DATE AS txn_date, (row_number() OVER ranked)::INTEGER AS alert_rank,
       txn_id, merchant_id, amount, probability_one, fraud_class,
       count(*) FILTER (fraud_class = 1) OVER ranked AS frauds_so_far
FROM (SELECT DISTINCT * FROM scored_txns WHERE txn_at IS NOT NULL AND probability_one BETWEEN 0 AND 1)
WINDOW ranked AS (PARTITION BY txn_at::DATE ORDER BY probability_one DESC, txn_id)
QUALIFY alert_rank <= 10"""


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative recall per score decile, and compare the mean score with the actual fraud rate."""
    return decile_lift(_read_scored_txns(spark, data_dir))


SCORE_DECILE_LIFT_SQL = f"""
SELECT decile, count(*) AS row_count, sum(fraud_class)::BIGINT AS fraud_count, avg(probability_one) AS mean_score,
       avg(fraud_class) AS fraud_ratio, fraud_ratio / nullif(any_value(overall_ratio), 0) AS lift,
       sum(fraud_count) OVER (ORDER BY decile) / nullif(sum(fraud_count) OVER (), 0) AS cumulative_recall
FROM (SELECT *, avg(fraud_class) OVER () AS overall_ratio,
             (10 * (rank() OVER (ORDER BY probability_one DESC) - 1) // count(*) OVER () + 1)::INTEGER AS decile
      FROM {_USABLE_SCORES_SQL})
GROUP BY decile"""


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a probability calibration on the logged scores; return its coefficients and log loss before and after."""
    calibration = fit_calibration(_read_scored_txns(spark, data_dir))
    schema = "used_rows bigint, slope double, intercept double, loss_before double, loss_after double"
    return create_literal_df(spark, [astuple(calibration)], schema)


def recalibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged score with its calibrated probability, which is null without a score or a calibration."""
    scored_df = _read_scored_txns(spark, data_dir)
    calibrated_score = fit_calibration(scored_df).corrected(col(SCORE))
    return scored_df.select(
        KEY, LABEL, SCORE, calibrated_score.alias("corrected_probability")
    )


def predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each row's label, prediction and fraud probability as CSV, and read the export back."""
    predictions_df = _read_scored_txns(spark, data_dir).select(LABEL, PREDICTION, SCORE)
    return read_csv(
        spark,
        export_csv(predictions_df, new_scratch_path(spark, "predictions")),
        predictions_df.schema,
    )


PREDICTIONS_EXPORT_SQL = (
    "SELECT fraud_class, prediction, probability_one FROM scored_txns"
)
