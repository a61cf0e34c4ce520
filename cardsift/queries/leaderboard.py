"""Model comparison queries over the out-of-fold scores and configs logged by a completed study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.config import TUNED_PARAMS
from cardsift.functions.scores import CONFUSION_CELLS, FRAUD_RATES
from cardsift.operators.curves import curve_areas, estimate_curve_areas, threshold_table
from cardsift.operators.evaluation import unpivot_confusion_matrix, evaluate_scores
from cardsift.operators.leaderboard import (
    CV_METRICS,
    select_best_config,
    fold_metrics,
    mean_fold_metrics,
    find_model_by_name,
    pooled_roc,
    rank_models,
    top_models,
)
from cardsift.plans.selection import BASELINE_NAME, hand_over, record_study_runs
from cardsift.queries.inputs import CONFUSION_SQL, IS_USABLE_SCORE_SQL, rank_sum_auc_sql
from cardsift.schema import FOLD, MODEL_ID
from cardsift.sources.literals import create_literal_df
from cardsift.sources.run_records import read_runs
from cardsift.sources.scratch import new_scratch_path
from cardsift.sources.tables import read_table

_TUNED_PARAMS_SQL = ", ".join(
    f"CASE WHEN json_type(tuned, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (tuned ->> '{name}')::{dtype} END"
    f" AS {name}"
    for name, dtype in TUNED_PARAMS.items()
)
_MODEL_SELECTION_CTES_SQL = f"""
WITH used AS (SELECT *, (probability_one > 0.5)::INTEGER AS prediction FROM fold_scores WHERE {IS_USABLE_SCORE_SQL}),
folds AS (
    FROM (SELECT model_id, fold, count(*) AS used_rows, {CONFUSION_SQL} FROM used GROUP BY model_id, fold)
    JOIN {rank_sum_auc_sql("used", "model_id, fold")} USING (model_id, fold)),
board AS (
    SELECT model_id, count(*)::INTEGER AS fold_count, avg(roc_auc) AS roc_auc, avg("precision") AS "precision",
           avg(recall) AS recall, avg(f1_score) AS f1_score,
           row_number() OVER (ORDER BY round(avg(roc_auc), 9) DESC NULLS LAST, model_id)::INTEGER AS model_rank
    FROM folds GROUP BY model_id),
leaders AS (FROM board WHERE model_rank <= 2 AND roc_auc IS NOT NULL),
configs AS (
    SELECT model_id, model_name, {_TUNED_PARAMS_SQL}
    FROM (SELECT *, json_extract(try_cast(config_json AS JSON), 'tuned_params') AS tuned FROM model_configs)),
best AS (
    SELECT *, count(*) OVER ()::INTEGER AS setting_count FROM board JOIN configs USING (model_id)
    WHERE roc_auc + {" + ".join(TUNED_PARAMS)} IS NOT NULL ORDER BY model_rank LIMIT 1),
baseline AS (FROM board WHERE model_id = (SELECT min(model_id) FROM configs WHERE model_name = '{BASELINE_NAME}'))"""


def _read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_scores")


def _read_model_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_configs")


def _build_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_models(mean_fold_metrics(_read_fold_scores(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, pooled across folds."""
    metrics_df = evaluate_scores(_read_fold_scores(spark, data_dir), [MODEL_ID])
    return metrics_df.select(
        MODEL_ID, "fraud_count", "normal_count", "skipped_rows", "roc_auc"
    )


ROC_AUC_SQL = f"""{_MODEL_SELECTION_CTES_SQL}
SELECT model_id, coalesce(fraud_count, 0) AS fraud_count, coalesce(normal_count, 0) AS normal_count,
       skipped_rows, roc_auc
FROM (SELECT model_id, count(*) FILTER (NOT {IS_USABLE_SCORE_SQL}) AS skipped_rows FROM fold_scores GROUP BY model_id)
LEFT JOIN {rank_sum_auc_sql("used", "model_id")} USING (model_id)"""


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall AUC, with the fraud rate as its baseline."""
    auc_df = curve_areas(
        threshold_table(_read_fold_scores(spark, data_dir), [MODEL_ID]), [MODEL_ID]
    )
    fraud_ratio = col("fraud_count") / (col("fraud_count") + col("normal_count"))
    return auc_df.select(
        MODEL_ID, "threshold_count", fraud_ratio.alias("fraud_ratio"), "pr_auc"
    )


PR_AUC_SQL = f"""{_MODEL_SELECTION_CTES_SQL},
points AS (
    SELECT DISTINCT model_id, probability_one, avg(fraud_class) OVER whole AS fraud_ratio,
           avg(fraud_class) OVER flagged AS height,
           sum(fraud_class) OVER flagged / nullif(sum(fraud_class) OVER whole, 0) AS recall
    FROM used WINDOW whole AS (PARTITION BY model_id), flagged AS (PARTITION BY model_id ORDER BY probability_one DESC))
SELECT model_id, count(*) AS threshold_count, fraud_ratio, if(fraud_ratio < 1, sum(area), NULL) AS pr_auc
FROM (SELECT *, (recall - lag(recall, 1, 0) OVER along) * (height + lag(height, 1, height) OVER along) / 2 AS area
      FROM points WINDOW along AS (PARTITION BY model_id ORDER BY probability_one DESC))
GROUP BY model_id, fraud_ratio"""


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC (within 0.001) and precision-recall AUC (within 0.005) without sorting."""
    return estimate_curve_areas(_read_fold_scores(spark, data_dir), [MODEL_ID])


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model and fold to assess stability across folds."""
    return fold_metrics(_read_fold_scores(spark, data_dir)).select(
        MODEL_ID, FOLD, "used_rows", "skipped_rows", *CV_METRICS
    )


CV_FOLD_METRICS_SQL = f"""{_MODEL_SELECTION_CTES_SQL}
SELECT model_id, fold, coalesce(used_rows, 0) AS used_rows, all_rows - coalesce(used_rows, 0) AS skipped_rows,
       roc_auc, "precision", recall, f1_score
FROM (SELECT model_id, fold, count(*) AS all_rows FROM fold_scores GROUP BY ALL)
LEFT JOIN folds USING (model_id, fold)"""


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's unweighted mean fold metrics, ranked by ROC AUC."""
    leaderboard_df = _build_leaderboard(spark, data_dir).join(
        _read_model_configs(spark, data_dir), MODEL_ID, "left"
    )
    return leaderboard_df.select(
        MODEL_ID, "model_name", "model_rank", "fold_count", *CV_METRICS
    )


CV_LEADERBOARD_SQL = f"{_MODEL_SELECTION_CTES_SQL} SELECT board.*, model_name FROM board LEFT JOIN configs USING (model_id)"


def model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard row of the untuned boosted trees, which tuning has to beat."""
    baseline_df = find_model_by_name(
        _build_leaderboard(spark, data_dir),
        _read_model_configs(spark, data_dir),
        BASELINE_NAME,
    )
    return baseline_df.select(MODEL_ID, "model_rank", "fold_count", *CV_METRICS)


MODEL_LOOKUP_SQL = f"{_MODEL_SELECTION_CTES_SQL} SELECT * FROM baseline"


def top_models_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold confusion matrices of the top two models."""
    confusion_df = unpivot_confusion_matrix(
        top_models(_build_leaderboard(spark, data_dir)),
        [MODEL_ID, "model_rank", "roc_auc"],
    )
    mean_auc = col("roc_auc").alias("cv_roc_auc")
    return confusion_df.select(
        MODEL_ID, "actual_class", "predicted_class", "model_rank", mean_auc, "row_count"
    )


TOP_MODELS_CONFUSION_SQL = f"""{_MODEL_SELECTION_CTES_SQL}
SELECT model_id, actual_class, predicted_class, model_rank, roc_auc AS cv_roc_auc,
       count(*) FILTER (fraud_class = actual_class AND prediction = predicted_class) AS row_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual_class, unnest([0, 1, 0, 1]) AS predicted_class FROM leaders)
JOIN used USING (model_id) GROUP BY ALL"""


def top_models_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold ROC curves of the top two models."""
    return pooled_roc(
        _read_fold_scores(spark, data_dir),
        top_models(_build_leaderboard(spark, data_dir)),
    )


TOP_MODELS_ROC_SQL = f"""{_MODEL_SELECTION_CTES_SQL}
SELECT DISTINCT model_id, probability_one AS threshold, model_rank,
       sum(fraud_class) OVER flagged / sum(fraud_class) OVER whole AS tpr,
       sum(1 - fraud_class) OVER flagged / sum(1 - fraud_class) OVER whole AS fpr
FROM used JOIN leaders USING (model_id)
WINDOW whole AS (PARTITION BY model_id), flagged AS (PARTITION BY model_id ORDER BY probability_one DESC)"""


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters of the tuned config with the highest mean fold AUC."""
    best_config_df = select_best_config(
        mean_fold_metrics(_read_fold_scores(spark, data_dir)),
        _read_model_configs(spark, data_dir),
    )
    return best_config_df.select(MODEL_ID, *TUNED_PARAMS, "roc_auc", "setting_count")


BEST_PARAMS_SQL = f"{_MODEL_SELECTION_CTES_SQL} SELECT model_id, {', '.join(TUNED_PARAMS)}, roc_auc, setting_count FROM best"

_SUMMARY_SCORES = {
    "tuned_roc_auc": "double",
    "n_samples": "bigint",
    "cv_folds": "int",
    "fraud_ratio": "double",
    "scale_pos_weight": "double",
    "cv_roc_auc": "double",
    "cv_precision": "double",
    "cv_recall": "double",
    "cv_f1": "double",
}


def selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training config with the best hyperparameters and return the metrics recorded in it."""
    config = hand_over(
        _read_fold_scores(spark, data_dir),
        _read_model_configs(spark, data_dir),
        new_scratch_path(spark, "selection"),
    )
    rows = []
    if config:
        summary_values = {**config["prototype_performance"], **config["fixed_params"]}
        rows.append(
            [config[MODEL_ID], *(summary_values[name] for name in _SUMMARY_SCORES)]
        )
    metrics_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in _SUMMARY_SCORES.items()
    )
    return create_literal_df(spark, rows, f"tuned_model_id bigint, {metrics_ddl}")


SELECTION_SUMMARY_SQL = f"""{_MODEL_SELECTION_CTES_SQL}
SELECT best.model_id AS tuned_model_id, best.roc_auc AS tuned_roc_auc, count(*) AS n_samples,
       best.fold_count AS cv_folds, avg(fraud_class) AS fraud_ratio,
       sum(1 - fraud_class) / sum(fraud_class) AS scale_pos_weight, baseline.roc_auc AS cv_roc_auc,
       baseline.precision AS cv_precision, baseline.recall AS cv_recall, baseline.f1_score AS cv_f1
FROM best JOIN used USING (model_id) LEFT JOIN baseline ON true GROUP BY ALL"""


def run_record_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each model's config and pooled metrics in a new runs table, and return the stored records."""
    runs_path = new_scratch_path(spark, "runs")
    record_study_runs(
        _read_fold_scores(spark, data_dir),
        _read_model_configs(spark, data_dir),
        runs_path,
    )
    metric_cols = (*CONFUSION_CELLS, "accuracy", *FRAUD_RATES, "auc_roc")
    return read_runs(spark, runs_path).select(
        MODEL_ID,
        "model_name",
        "n_estimators",
        "learning_rate",
        *metric_cols,
        "recorded_at",
    )


# The result of run_record_append without its timestamp.
RUN_METRICS_SQL = f"""{_MODEL_SELECTION_CTES_SQL}
SELECT pooled.*, model_name, n_estimators, learning_rate, roc_auc AS auc_roc
FROM (SELECT model_id, {CONFUSION_SQL}, avg((fraud_class = prediction)::INTEGER) AS accuracy
      FROM used GROUP BY model_id) pooled
JOIN {rank_sum_auc_sql("used", "model_id")} USING (model_id) LEFT JOIN configs USING (model_id)"""
