"""A factorization machine classifier for sparse binary features.

Each feature has a linear weight and a short vector of latent factors. Each pair of features contributes the
inner product of their vectors, so the model can learn that two features are predictive only in combination.

Rendle, "Factorization machines", 2010.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for minimizing logistic loss with Adam.

    The L2 penalties are relative to the summed loss, so regularization weakens as the row count grows.
    """

    n_factors: int = 8
    n_steps: int = 1200
    batch_rows: int = 256
    learning_rate: float = 0.05
    weight_penalty: float = 0.3
    factor_penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Sequence[np.ndarray],
        labels: np.ndarray,
        n_features: int,
        n_weighted: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorizationMachine:
        """Fit a model on rows of distinct feature indices.

        All features have factors, but only the first ``n_weighted`` have a linear weight. Features absent from
        the training data contribute nothing. Unless both classes are present, only the bias is learned.
        """
        n_rows, n_positive = len(rows), int(labels.sum())
        prior = float(np.log((n_positive + 0.5) / (n_rows - n_positive + 1)))
        if not 0 < n_positive < n_rows:
            return cls(
                prior, np.zeros(n_features), np.zeros((n_features, config.n_factors))
            )

        feature_counts = np.zeros((2, n_features))
        for row, label in zip(rows, labels):
            feature_counts[label, row] += 1
        # Scale each weight by its feature's log-count ratio, so discriminative features are regularized less.
        # Wang and Manning, "Baselines and bigrams", 2012.
        frequencies = (
            feature_counts / [[n_rows - n_positive], [n_positive]] + 1 / n_rows
        )
        scale = np.abs(np.log(frequencies[1] / frequencies[0])) * (
            np.arange(n_features) < n_weighted
        )
        rng = np.random.default_rng(config.seed)
        bias = np.array([prior])
        raw_weights = np.zeros(n_features)
        factors = rng.normal(
            0, 0.1, (config.n_factors, n_features)
        ) * feature_counts.any(axis=0)
        optimizers = [_Adam(params) for params in (bias, raw_weights, *factors)]
        for step in range(config.n_steps):
            batch_indices = rng.integers(n_rows, size=config.batch_rows)
            x = _SparseBinaryMatrix([rows[i] for i in batch_indices], n_features)
            sums, pair_scale = [x.row_sums(factor) for factor in factors], _pair_scale(
                x.sizes
            )
            pair_terms = (
                sum(total**2 for total in sums)
                - x.row_sums(np.einsum("kf,kf->f", factors, factors))
            ) / 2
            logits = bias[0] + x.row_sums(raw_weights * scale) + pair_terms * pair_scale
            errors = (_sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
            pair_errors = errors * pair_scale
            shrinkage = config.factor_penalty / n_rows - x.feature_sums(pair_errors)
            gradients = (
                errors.sum(),
                x.feature_sums(errors) * scale
                + config.weight_penalty / n_rows * raw_weights,
                *(
                    x.feature_sums(pair_errors * total) + shrinkage * factor
                    for total, factor in zip(sums, factors)
                ),
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(
                    gradient, config.learning_rate * (1 - step / config.n_steps)
                )
        return cls(float(bias[0]), raw_weights * scale, factors.T.copy())

    def probability(self, features: Sequence[int] | np.ndarray) -> float:
        """Return the positive-class probability for one row's feature indices.

        Pairwise interactions are computed as half the difference between the squared sum and the sum of squares.
        """
        factors = self.factors[features]
        pair_term = ((factors.sum(axis=0) ** 2).sum() - (factors**2).sum()) / 2
        return float(
            _sigmoid(
                self.bias
                + self.weights[features].sum()
                + pair_term * _pair_scale(len(features))
            )
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _pair_scale(n_active: np.ndarray | int) -> np.ndarray:
    """Return a scale that stops pairwise interactions from dominating the linear term in rows with many features."""
    return 1 / np.sqrt(np.maximum(1, n_active))


class _SparseBinaryMatrix:
    """A binary matrix stored as the indices of its nonzero entries."""

    def __init__(self, rows: Sequence[np.ndarray], n_features: int):
        self.sizes = np.array([len(row) for row in rows])
        self._features = np.concatenate(rows, dtype=np.intp)
        self._n_features = n_features
        self._starts = (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]

    def row_sums(self, feature_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes))
        sums[self.sizes > 0] = np.add.reduceat(
            feature_values.take(self._features), self._starts
        )
        return sums

    def feature_sums(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._features, np.repeat(row_values, self.sizes), self._n_features
        )


class _Adam:
    """An in-place Adam optimizer. Kingma and Ba, "Adam: a method for stochastic optimization", 2015."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._mean = 0.0
        self._square = 0.0
        self._n_steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._n_steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.999 * self._square + 0.001 * gradient**2
        gradient_rms = np.sqrt(self._square / (1 - 0.999**self._n_steps)) + 1e-8
        self._values -= (
            learning_rate * self._mean / (1 - 0.9**self._n_steps) / gradient_rms
        )
