"""A second-order factorisation machine for sparse rows (Rendle, 2010), with logistic loss."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dayweave.llm.arrays import expand_ranges, sizes_to_offsets

_TRAINING_STEPS = 500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.05


class SparseRows(NamedTuple):
    """A CSR matrix: the ``columns`` and ``values`` of row ``i`` start at ``offsets[i]``. Rows must be non-empty."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = expand_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            sizes_to_offsets(sizes),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.columns) * self.values, self.offsets[:-1]
        )

    def weighted_column_sums(
        self, row_weights: np.ndarray, num_columns: int
    ) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, np.diff(self.offsets)),
            num_columns,
        )

    def squared(self) -> SparseRows:
        return self._replace(values=self.values**2)


class FactorisationMachine(NamedTuple):
    """A linear weight and latent factors per column. Pairwise interactions are dot products of the factors."""

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss: one row for the weights, then one per factor."""
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        num_columns = len(self.weights)
        factor_gradients = np.array(
            [
                rows.weighted_column_sums(errors * total, num_columns)
                for total in factor_sums
            ]
        )
        factor_gradients -= self.factors * rows.squared().weighted_column_sums(
            errors, num_columns
        )
        return np.vstack(
            [rows.weighted_column_sums(errors, num_columns), factor_gradients]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and the per-factor sums.

        Pairwise interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        factor_sums = [rows.dot(factor) for factor in self.factors]
        interactions = (
            sum(total**2 for total in factor_sums)
            - rows.squared().dot((self.factors**2).sum(axis=0))
        ) / 2
        return (
            1 + np.tanh((rows.dot(self.weights) + interactions) / 2)
        ) / 2, factor_sums


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit with mini-batch Adam and a per-column L2 penalty. With no training rows, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros((1 + rank, len(penalties)))
    model = FactorisationMachine(parameters[0], parameters[1:])
    if not len(labels):
        return model
    parameters[1:] = rng.normal(0, 0.01, model.factors.shape)
    first_moment, second_moment = np.zeros((2, *parameters.shape))
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        gradient = (
            model.gradient(rows.take(batch), labels[batch]) + penalties * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model
