"""Lasso logistic regression on a small, count-weighted dataset, using accelerated proximal gradient descent.

Correlated rule features need thousands of iterations to converge, and MLlib would run each as a separate Spark job.
"""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-7

# Safety limit only: the solver normally stops once every gradient component is below the tolerance.
MAX_STEPS = 50_000


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the mean log loss plus ``penalty`` times the weights' L1 norm."""
    sample_weights = counts / counts.sum()
    means = sample_weights @ features
    design = np.column_stack([np.ones(len(features)), features - means])
    step_size = 4 / np.linalg.eigvalsh(design.T * sample_weights @ design)[-1]
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)

    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(MAX_STEPS):
        probs = (1 + np.tanh(design @ lookahead / 2)) / 2
        updated = lookahead - step_size * ((sample_weights * (probs - labels)) @ design)
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(weights - lookahead).max() < step_size * TOLERANCE:
            break
        # Adaptive restart: reset momentum when it no longer points in a descent direction.
        momentum_steps = (
            0
            if (lookahead - weights) @ (weights - prev_weights) > 0
            else momentum_steps + 1
        )
        lookahead = weights + momentum_steps / (momentum_steps + 3) * (
            weights - prev_weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]
