"""Confusion matrices and derived metrics, for any grouping of a prediction table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cardsift.functions.scores import (
    CONFUSION_CELLS,
    confusion_conditions,
    fraud_rates,
    is_valid_scored_row,
    predicted_class,
)
from cardsift.functions.values import conditional_counts
from cardsift.operators.curves import rank_auc
from cardsift.schema import LABEL, PREDICTION, SCORE


def _fraud_rates_or_null(has_rows: Column) -> dict[str, Column]:
    return {name: when(has_rows, rate) for name, rate in fraud_rates().items()}


def evaluate(
    predictions: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute the confusion matrix, accuracy, and fraud-class precision, recall and F1 in one aggregation.

    ``total_rows`` includes rows that fall outside the confusion matrix. The ratios are null for empty input.
    """
    conditions = {
        **confusion_conditions(label),
        "accuracy": col(label) == col(PREDICTION),
    }
    return (
        predictions.groupBy(*by)
        .agg(count("*").alias("total_rows"), *conditional_counts(conditions))
        .withColumns(
            {
                "accuracy": try_divide("accuracy", "total_rows"),
                **_fraud_rates_or_null(col("total_rows") > 0),
            }
        )
    )


def evaluate_with_auc(
    predictions: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute confusion counts and fraud-class metrics from logged predictions, and ROC AUC from valid scores."""
    conditions = {"total_rows": lit(True), **confusion_conditions(label)}
    masked_df = predictions.withColumn(
        SCORE, when(is_valid_scored_row(label), col(SCORE))
    )
    return rank_auc(masked_df, SCORE, by, label, conditions).withColumns(fraud_rates())


def evaluate_scores(
    scores: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute all metrics for a table that has scores but no predictions, predicting fraud above 0.5.

    Rows with an invalid label or score are excluded and counted as ``skipped_rows``. A group with no valid
    rows gets null metrics.
    """
    predictions = scores.withColumn(
        PREDICTION, when(is_valid_scored_row(label), predicted_class())
    )
    valid_count = col("fraud_count") + col("normal_count")
    return evaluate_with_auc(predictions, by, label).withColumns(
        {
            "used_rows": valid_count,
            "skipped_rows": col("total_rows") - valid_count,
            "accuracy": try_divide(
                col("true_positive") + col("true_negative"), valid_count
            ),
            **_fraud_rates_or_null(valid_count > 0),
        }
    )


def unpivot_confusion_matrix(matrices: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the four confusion columns into four rows of ``actual_class``, ``predicted_class``, ``row_count``."""
    cells = [
        struct(
            lit(actual).alias("actual_class"),
            lit(predicted).alias("predicted_class"),
            col(cell).alias("row_count"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return matrices.select(*id_cols, inline(array(*cells)))
