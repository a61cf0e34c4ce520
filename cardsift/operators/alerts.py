"""Fraud alerts from model scores: threshold selection, daily alert ranking and lift analysis."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from cardsift.functions.scores import is_probability
from cardsift.functions.values import exact_ratio_key
from cardsift.operators.curves import has_both_classes, threshold_table
from cardsift.operators.ordering import cumulative_window
from cardsift.schema import KEY, LABEL, TXN_AT, SCORE

FALSE_POSITIVE_BUDGETS = (0.001, 0.01, 0.05)
TXN_DATE = "txn_date"


def with_txn_date(df: DataFrame) -> DataFrame:
    """Add the transaction date, dropping rows with a null timestamp."""
    return df.filter(col(TXN_AT).isNotNull()).withColumn(
        TXN_DATE, col(TXN_AT).cast("date")
    )


def choose_thresholds(
    predictions: DataFrame,
    budgets: Sequence[float] = FALSE_POSITIVE_BUDGETS,
    label: str = LABEL,
) -> DataFrame:
    """Select the threshold with the best F1 and, for each budget, the one with the highest recall within it.

    A budget is a maximum false positive rate. Ties go to the highest threshold, and a goal
    that no threshold meets is omitted. All goals are evaluated in a single aggregation over the curve.
    """
    true_positives = col("true_positive")
    false_positives = col("false_positive")
    f1_terms = (
        2 * true_positives,
        true_positives + false_positives + col("fraud_count"),
    )
    columns = [
        "threshold",
        "true_positive",
        "false_positive",
        "precision",
        "recall",
        "f1_score",
    ]

    def select_best_point(goal: str, metric: Column, is_eligible: Column) -> Column:
        point = max_by(struct(*columns), when(is_eligible, struct(metric, "threshold")))
        return struct(lit(goal).alias("goal"), point.alias("point"))

    def is_within_budget(budget: float) -> Column:
        max_fpr = Fraction(budget).limit_denominator(1_000_000)
        return (
            false_positives * max_fpr.denominator
            <= col("normal_count") * max_fpr.numerator
        )

    goals = [
        select_best_point("best_f1", exact_ratio_key(*f1_terms), lit(True)),
        *(
            select_best_point(f"fpr_{budget}", true_positives, is_within_budget(budget))
            for budget in budgets
        ),
    ]
    # A lower threshold that adds no true positives is never optimal, so most points can be pruned.
    is_candidate = (col("frauds") > 0) | (
        true_positives + false_positives == col("normals")
    )
    return (
        threshold_table(predictions, label=label)
        .filter(has_both_classes() & is_candidate)
        .withColumn("f1_score", try_divide(*f1_terms))
        .agg(array(*goals).alias("goals"))
        .select(inline("goals"))
        .filter(col("point").isNotNull())
        .select("goal", "point.*")
    )


def top_alerts_per_day(
    predictions: DataFrame, max_alerts: int = 10, label: str = LABEL
) -> DataFrame:
    """Return each day's highest-scoring rows with ``alert_rank`` and ``frauds_so_far``. Ties go to the lower id.

    Spark applies the rank limit within each partition first, so a high-volume day is never shuffled whole to one task.
    """
    candidates = (
        with_txn_date(predictions)
        .filter(is_probability())
        .withColumn("_doubt", -col(SCORE))
    )
    return (
        candidates.withColumn(
            "alert_rank",
            row_number().over(cumulative_window([TXN_DATE], ["_doubt", KEY])),
        )
        .filter(col("alert_rank") <= max_alerts)
        .withColumn(
            "frauds_so_far",
            count_if(col(label) == 1).over(
                cumulative_window([TXN_DATE], ["alert_rank"])
            ),
        )
        .drop("_doubt")
    )


def decile_lift(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute fraud rate, lift and mean score per decile, highest scores first.

    Equal scores share a decile, so deciles can be uneven or missing.
    """
    rows_at_threshold = col("frauds") + col("normals")
    rows_above = col("true_positive") + col("false_positive") - rows_at_threshold
    total_rows = col("fraud_count") + col("normal_count")
    decile = (call_function("div", 10 * rows_above, total_rows) + 1).cast("int")
    fraud_ratio = F.sum("frauds") / F.sum(rows_at_threshold)
    return (
        threshold_table(predictions, label=label)
        .groupBy(decile.alias("decile"))
        .agg(
            F.sum(rows_at_threshold).alias("row_count"),
            F.sum("frauds").alias("fraud_count"),
            (
                F.sum(col("threshold") * rows_at_threshold) / F.sum(rows_at_threshold)
            ).alias("mean_score"),
            fraud_ratio.alias("fraud_ratio"),
            try_divide(fraud_ratio, F.max(col("fraud_count") / total_rows)).alias(
                "lift"
            ),
            F.max("recall").alias("cumulative_recall"),
        )
    )
