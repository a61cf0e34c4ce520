"""Comparing models by their held-out scores: ``(model, fold, class, probability_one)`` rows.

The scores are reduced to one row per model and fold first. Everything after that is as small as the study.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, row_number

from cardsift.functions.scores import CONFUSION_CELLS, FRAUD_RATES
from cardsift.operators.config_tables import get_tuned_configs
from cardsift.operators.curves import threshold_table
from cardsift.operators.evaluation import evaluate_scores
from cardsift.schema import FOLD, LABEL, MODEL_ID
from cardsift.sources.scratch import materialize

CV_METRICS = ("roc_auc", *FRAUD_RATES)
TOP_MODELS = 2

# Mean AUCs are compared at this many decimals, so that floating-point summation order cannot break a tie.
_AUC_DECIMALS = 9


def fold_metrics(
    scores: DataFrame, model_col: str = MODEL_ID, label: str = LABEL
) -> DataFrame:
    return evaluate_scores(scores, [model_col, FOLD], label)


def mean_fold_metrics(
    scores: DataFrame, model_col: str = MODEL_ID, label: str = LABEL
) -> DataFrame:
    """Return unweighted mean metrics and total counts across folds, for each model with valid scores.

    A single-class fold has no AUC and is excluded from the mean AUC.
    """
    count_cols = ("used_rows", "fraud_count", "normal_count", *CONFUSION_CELLS)
    return (
        fold_metrics(scores, model_col, label)
        .filter(col("used_rows") > 0)
        .groupBy(model_col)
        .agg(
            count("*").cast("int").alias("fold_count"),
            *(avg(name).alias(name) for name in CV_METRICS),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )


def _ranking_order(model_col: str, decimals: int | None) -> list[Column]:
    auc = col("roc_auc") if decimals is None else F.round("roc_auc", decimals)
    return [auc.desc_nulls_last(), col(model_col)]


def rank_models(
    metrics: DataFrame, model_col: str = MODEL_ID, decimals: int | None = _AUC_DECIMALS
) -> DataFrame:
    """Add ``model_rank`` by descending mean AUC, breaking ties by ascending ``model_col``."""
    return metrics.withColumn(
        "model_rank",
        row_number().over(Window.orderBy(*_ranking_order(model_col, decimals))),
    )


def top_models(ranked_df: DataFrame, top_n: int = TOP_MODELS) -> DataFrame:
    """Return the ``top_n`` highest-ranked models, excluding any without an AUC."""
    return ranked_df.filter((col("model_rank") <= top_n) & col("roc_auc").isNotNull())


def pooled_roc(
    scores: DataFrame,
    top_models_df: DataFrame,
    model_col: str = MODEL_ID,
    label: str = LABEL,
) -> DataFrame:
    """Compute the ROC curve of each of the ``top_models``, pooling its scores across folds."""
    ranks = broadcast(materialize(top_models_df.select(model_col, "model_rank")))
    curves = threshold_table(
        scores.join(ranks, model_col), [model_col, "model_rank"], label
    )
    return curves.select(model_col, "threshold", "model_rank", "tpr", "fpr")


def select_best_config(metrics: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the parsed tuned config with the highest mean AUC, with the number of candidates as ``setting_count``."""
    candidates = metrics.filter(col("roc_auc").isNotNull()).join(
        get_tuned_configs(configs), MODEL_ID
    )
    counted_df = candidates.withColumn(
        "setting_count", count("*").over(Window.partitionBy()).cast("int")
    )
    return top_models(rank_models(counted_df), 1)


def find_model_by_name(metrics: DataFrame, configs: DataFrame, name: str) -> DataFrame:
    """Return the metrics of the lowest model id with exactly this name, if that model has scores."""
    model_id = configs.filter(col("model_name") == name).agg(F.min(MODEL_ID)).scalar()
    return metrics.filter(col(MODEL_ID) == model_id)
