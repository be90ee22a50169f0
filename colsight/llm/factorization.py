"""A second-order factorization machine on sparse rows (Rendle, "Factorization machines", 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from colsight.llm.batches import lengths_to_offsets

_BATCH_ROWS = 256
_MIN_STEPS = 400
_MIN_EPOCHS = 6
_LEARNING_RATE = 0.1


class SparseRows(NamedTuple):
    """A CSR matrix: row `i` is the slice `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        offsets = lengths_to_offsets(lengths)
        entries = np.repeat(
            self.bounds[row_indices] - offsets[:-1], lengths
        ) + np.arange(offsets[-1])
        columns = self.columns[entries]
        values = self.values[entries]
        return SparseRows(offsets, columns.astype(np.intp), values.astype(float))

    def owners(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@dataclass(frozen=True)
class FactorizationMachine:
    """log-odds = bias + sum of weights[i] x[i] + sum over i < j of <factors i, j> x[i] x[j]."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        weight_penalties: np.ndarray,
        factor_penalty: float,
        rank: int,
    ) -> "FactorizationMachine":
        """Minimise the summed logistic loss plus L2 penalties, using Adam on seeded mini-batches.

        `weight_penalties` has one entry per column. A model fitted on no rows always predicts 0.5.
        """
        rng = np.random.default_rng(0)
        num_features = len(weight_penalties)
        model = cls(
            np.zeros(1),
            np.zeros(num_features),
            rng.normal(0, 0.02, (rank, num_features)),
        )
        # Features absent from the training data must not keep their random initialisation.
        seen = np.zeros(num_features, bool)
        seen[rows.columns] = True
        model.factors[:, ~seen] = 0
        parameters = model.bias, model.weights, model.factors
        penalties = 0, weight_penalties, factor_penalty
        lr_scales = 1, 1, 0.2
        moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
        steps = (
            max(_MIN_STEPS, _MIN_EPOCHS * len(labels) // _BATCH_ROWS)
            if len(labels)
            else 0
        )
        for step in range(1, steps + 1):
            batch = rng.choice(
                len(labels), min(_BATCH_ROWS, len(labels)), replace=False
            )
            gradients = model._gradients(rows.take(batch), labels[batch])
            lr = (
                _LEARNING_RATE
                * (1 - step / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for (
                parameter,
                gradient,
                penalty,
                lr_scale,
                (first_moment, second_moment),
            ) in zip(parameters, gradients, penalties, lr_scales, moments):
                gradient = gradient + penalty / len(labels) * parameter
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                parameter -= (
                    lr_scale * lr * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and the per-factor sums for each row.

        Pairwise interactions are computed in linear time as ((sum)^2 - sum of squares) / 2.
        """
        row_ids = rows.owners()
        num_rows = len(rows.bounds) - 1
        squares = (self.factors**2).sum(axis=0)[rows.columns] * rows.values**2
        entry_terms = self.weights[rows.columns] * rows.values - squares / 2
        sums = [
            np.bincount(row_ids, f[rows.columns] * rows.values, num_rows)
            for f in self.factors
        ]
        log_odds = (
            self.bias
            + np.bincount(row_ids, entry_terms, num_rows)
            + sum(s**2 for s in sums) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), sums

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        probabilities, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_ids = rows.owners()
        num_features = len(self.weights)
        entry_grads = errors[row_ids] * rows.values
        factor_grads = [
            np.bincount(rows.columns, entry_grads * s[row_ids], num_features)
            for s in sums
        ]
        self_terms = self.factors * np.bincount(
            rows.columns, entry_grads * rows.values, num_features
        )
        weight_grads = np.bincount(rows.columns, entry_grads, num_features)
        return (
            errors.sum(),
            weight_grads,
            np.reshape(factor_grads, self_terms.shape) - self_terms,
        )
