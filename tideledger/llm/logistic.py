"""Logistic regression on sparse features with soft labels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tideledger.llm.label_model import sigmoid


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit weights by Newton's method, minimising cross-entropy plus the L2 term ``penalties @ weights**2 / 2``."""

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features.times(weights))
        current_loss = loss(weights)
        gradient = features.transposed_times(predicted - targets) + penalties * weights
        step = _newton_step(features, predicted * (1 - predicted), penalties, gradient)
        if not gradient @ step > 1e-3 * (current_loss + 1):
            return weights
        while loss(weights - step) > current_loss - 0.1 * gradient @ step:
            step /= 2
        weights -= step


def _newton_step(
    features: SparseMatrix,
    curvature: np.ndarray,
    penalties: np.ndarray,
    gradient: np.ndarray,
):
    """Approximately solve ``hessian @ step = gradient`` by preconditioned conjugate gradients."""
    diagonal = (
        features._replace(values=features.values**2).transposed_times(curvature)
        + penalties
    )
    step = np.zeros_like(gradient)
    residual = gradient.copy()
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > 1e-3 * initial_norm_sq:
        hessian_product = (
            features.transposed_times(curvature * features.times(direction))
            + penalties * direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return step
