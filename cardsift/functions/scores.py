"""Expressions on labels, scores and confusion matrix counts. Fraud (1) is always the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, log1p, when

from cardsift.functions.values import ratio_or_zero
from cardsift.schema import LABEL, PREDICTION, SCORE

DECISION_THRESHOLD = 0.5

# The cells of the confusion matrix, as (actual class, predicted class).
CONFUSION_CELLS = {
    "true_positive": (1, 1),
    "false_positive": (0, 1),
    "true_negative": (0, 0),
    "false_negative": (1, 0),
}
FRAUD_RATES = ("precision", "recall", "f1_score")


def is_probability() -> Column:
    return col(SCORE).between(0.0, 1.0)


def is_valid_scored_row(label: str = LABEL) -> Column:
    """Check that a row has a binary label and a score in [0, 1], as evaluation curves require."""
    return col(label).isin(0, 1) & is_probability()


def predicted_class() -> Column:
    return (col(SCORE) > DECISION_THRESHOLD).cast("int")


def confusion_conditions(label: str = LABEL) -> dict[str, Column]:
    """Return a condition for each confusion matrix cell. Nulls and unknown classes match no cell."""
    return {
        cell: (col(label) == actual) & (col(PREDICTION) == predicted)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }


def fraud_rates() -> dict[str, Column]:
    """Compute precision, recall and F1 from the confusion matrix columns. A zero denominator gives 0."""
    tp = col("true_positive")
    fp = col("false_positive")
    fn = col("false_negative")
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def logit(probability: Column, epsilon: float) -> Column:
    """Return the log-odds of a probability after clipping it to ``[epsilon, 1 - epsilon]``."""
    clipped = least(greatest(probability, lit(epsilon)), lit(1.0 - epsilon))
    return log(clipped / (1.0 - clipped))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the per-row log loss (natural log) in a numerically stable form that avoids overflow."""
    negated_margin = when(label == 1, -log_odds).otherwise(log_odds)
    return greatest(negated_margin, lit(0.0)) + log1p(exp(-F.abs(negated_margin)))
