"""In-memory logistic regression for a bounded number of rows."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: np.ndarray,
    linear_term: np.ndarray,
) -> np.ndarray:
    """Fit regularised logistic regression with damped Newton steps.

    Return the weights ``w`` that minimise the log loss plus ``w @ penalty @ w / 2 - linear_term @ w``.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + weights @ penalty @ weights / 2
            - linear_term @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probs = sigmoid(features @ weights)
        current_loss = compute_loss(weights)
        gradient = features.T @ (probs - targets) + penalty @ weights - linear_term
        step = np.linalg.solve(
            (features.T * (probs * (1 - probs))) @ features + penalty, gradient
        )
        if gradient @ step < 1e-6:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def calibrate(
    scores: np.ndarray, labels: np.ndarray, default: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling and return the intercept and slopes that map the columns of ``scores`` to log-odds.

    Labels are smoothed with one pseudo-count per class, so that separable scores get finite slopes. The result is
    regularised towards ``default``, and stays closer to it when there are fewer rows.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    penalty = 0.1 * np.eye(len(default))
    return fit_logistic(
        np.column_stack([np.ones(len(labels)), scores]),
        targets,
        penalty,
        penalty @ default,
    )
