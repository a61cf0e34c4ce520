"""Platt scaling: calibrate the inflated scores of a class-weighted model into probabilities."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cardsift.functions.scores import is_valid_scored_row, log_loss, logit, sigmoid
from cardsift.schema import LABEL, SCORE
from cardsift.sources.scratch import materialize

_SCORE_EPSILON = 1e-6
_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so a step with a smaller expected relative improvement reaches the minimum.
_CONVERGENCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Calibration:
    """Fitted Platt scaling parameters, with the mean log loss before and after calibration.

    ``slope``, ``intercept`` and ``loss_after`` are ``None`` if the loss has no unique finite minimum.
    """

    used_rows: int
    slope: float | None
    intercept: float | None
    loss_before: float | None
    loss_after: float | None

    def corrected(self, score: Column) -> Column:
        """Return the calibrated probability, or null if the score is not in [0, 1] or no calibration was fitted."""
        if self.slope is None:
            return lit(None).cast("double")
        return when(
            score.between(0.0, 1.0),
            sigmoid(self.slope * logit(score, _SCORE_EPSILON) + self.intercept),
        )


def fit_calibration(predictions: DataFrame, label: str = LABEL) -> Calibration:
    """Fit ``sigmoid(slope * logit(score) + intercept)`` to the labels, without class weights or regularization."""
    logit_counts = materialize(
        predictions.filter(is_valid_scored_row(label))
        .groupBy(logit(col(SCORE), _SCORE_EPSILON).alias("x"), col(label).alias("y"))
        .agg(count("*").alias("n"))
    )
    summary_df = logit_counts.groupBy("y").agg(
        F.sum("n").alias("rows"),
        F.sum(col("n") * log_loss(col("x"), col("y"))).alias("loss"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )
    class_stats = sorted(summary_df.collect())
    used_rows = sum(stats.rows for stats in class_stats)
    loss_before = (
        sum(stats.loss for stats in class_stats) / used_rows if used_rows else None
    )
    if (
        len(class_stats) < 2
        or class_stats[0].high <= class_stats[1].low
        or class_stats[1].high <= class_stats[0].low
    ):
        return Calibration(used_rows, None, None, loss_before, None)

    # Centring where the classes overlap keeps the two parameters from being nearly collinear.
    normal, fraud = class_stats
    centre = (max(normal.low, fraud.low) + min(normal.high, fraud.high)) / 2
    initial_params = np.array([0.0, np.log(fraud.rows / normal.rows)])
    (slope, offset), loss = _minimize_log_loss(
        logit_counts.withColumn("x", col("x") - centre), initial_params
    )
    return Calibration(
        used_rows,
        slope,
        offset - slope * centre,
        loss_before,
        min(loss / used_rows, loss_before),
    )


def _minimize_log_loss(
    df: DataFrame, initial_params: np.ndarray
) -> tuple[list[float], float]:
    """Minimize log loss by Newton's method with step halving, which takes a few passes where L-BFGS takes dozens."""
    params = initial_params
    best_loss = np.inf
    step = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _loss_and_derivatives(df, *(params + step).tolist())
        if loss > best_loss * (1 + _CONVERGENCE_TOLERANCE):
            step /= 2
            continue
        params, best_loss = params + step, loss
        step = -np.linalg.solve(hessian, gradient)
        if -gradient @ step <= _CONVERGENCE_TOLERANCE * loss:
            return (params + step).tolist(), loss
    raise ArithmeticError(
        f"the calibration did not converge in {_MAX_ITERATIONS} passes"
    )


def _loss_and_derivatives(
    df: DataFrame, slope: float, offset: float
) -> tuple[float, np.ndarray, np.ndarray]:
    x, y, n = col("x"), col("y"), col("n")
    log_odds = slope * x + offset
    residual = n * (sigmoid(log_odds) - y)
    variance = n * sigmoid(log_odds) * sigmoid(-log_odds)
    terms = (
        n * log_loss(log_odds, y),
        residual * x,
        residual,
        variance * x * x,
        variance * x,
        variance,
    )
    loss, grad_slope, grad_offset, hess_slope, hess_cross, hess_offset = df.agg(
        *map(F.sum, terms)
    ).first()
    return (
        loss,
        np.array([grad_slope, grad_offset]),
        np.array([[hess_slope, hess_cross], [hess_cross, hess_offset]]),
    )
