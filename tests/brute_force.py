"""Brute-force reference implementations of the statistics that the library computes."""

import numpy as np


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    pos_scores = scores[labels == 1, None]
    neg_scores = scores[None, labels == 0]
    return float(np.mean((pos_scores > neg_scores) + 0.5 * (pos_scores == neg_scores)))


def pr_auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores, float)
    flagged = [labels[scores >= threshold] for threshold in np.unique(scores)[::-1]]
    precision = [subset.mean() for subset in flagged]
    recall = [subset.sum() / labels.sum() for subset in flagged]
    return float(np.trapezoid([precision[0], *precision], [0, *recall]))


def is_approx_quantile(values, value: float, share: float) -> bool:
    """Check that ``value`` occurs in ``values`` at an ascending rank within 0.001n + 1 of ``share * n``."""
    values = np.asarray(values, float)
    min_rank = np.sum(values < value) + 1
    max_rank = np.sum(values <= value)
    tolerance = 0.001 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= share * len(values) <= max_rank + tolerance
    )


def fit_logistic_regression(
    features, labels, weights, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit with Newton's method and return the coefficients (intercept first) and the regularized loss."""
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = l2_penalty * (np.arange(design.shape[1]) > 0)
    coefs = np.zeros(design.shape[1])
    for _ in range(300):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T @ (
            design * (weights * probs * (1 - probs))[:, None]
        ) + np.diag(ridge)
        coefs -= 0.2 * np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + ridge * coefs
        )
    losses = np.logaddexp(0, (1 - 2 * labels) * (design @ coefs))
    return coefs, float(weights @ losses + ridge @ coefs**2 / 2)
