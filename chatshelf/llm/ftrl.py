"""Logistic regression with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` are per-pass penalties. They scale with the number of passes, like the accumulated gradients,
    so more passes converge to the same sparse optimum without weakening regularization. Each step drops a fraction
    ``dropout`` of the row's features, so a feature that always co-occurs with others is still predictive on its own.
    """

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.01
    passes: int = 16
    dropout: float = 0.0
    seed: int = 0

    def fit(
        self, rows: Sequence[np.ndarray], labels: Sequence[int], n_features: int
    ) -> tuple[np.ndarray, float]:
        """Fit the weights and intercept from each row's distinct feature indices. The intercept has no L1 penalty."""
        rng = np.random.default_rng(self.seed)
        adjusted_grad_sums, squared_grad_sums = np.zeros((2, n_features + 1))
        l1 = np.append(np.full(n_features, self.l1), 0.0)

        def compute_weights(features: np.ndarray, passes: float) -> np.ndarray:
            sums = adjusted_grad_sums[features]
            soft_thresholded = np.sign(sums) * np.maximum(
                np.abs(sums) - passes * l1[features], 0.0
            )
            return -soft_thresholded / (
                (self.beta + np.sqrt(squared_grad_sums[features])) / self.alpha
                + passes * self.l2
            )

        for step in range(self.passes * len(rows)):
            row = rows[step % len(rows)]
            label = labels[step % len(rows)]
            features = np.append(row[rng.random(len(row)) >= self.dropout], n_features)
            weights = compute_weights(features, max(step / len(rows), 1.0))
            prev_squared_sums = squared_grad_sums[features]
            gradient = (1 + math.tanh(weights.sum() / 2)) / 2 - label
            sigma = (
                np.sqrt(prev_squared_sums + gradient**2) - np.sqrt(prev_squared_sums)
            ) / self.alpha
            adjusted_grad_sums[features] += gradient - sigma * weights
            squared_grad_sums[features] = prev_squared_sums + gradient**2

        weights = compute_weights(np.arange(n_features + 1), self.passes)
        return weights[:-1], float(weights[-1])
