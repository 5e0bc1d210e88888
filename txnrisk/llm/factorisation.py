"""A second-order factorisation machine (Rendle, 2010) for sparse features, trained with log loss."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from txnrisk.llm.texts import expand_counts, sizes_to_offsets

BATCH_ROWS = 64
MIN_STEPS = 200
LEARNING_RATE = 0.2
FACTOR_LEARNING_RATE = 0.03
PENALTY = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row i holds the `features` and `values` from offsets[i] to offsets[i + 1]. No row may be empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, n_rows: int, triplets: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> SparseRows:
        """Build the matrix from (rows, features, values) array triplets in coordinate format."""
        rows, features, values = map(np.concatenate, zip(*triplets))
        order = np.argsort(rows, kind="stable")
        return cls(
            sizes_to_offsets(np.bincount(rows, minlength=n_rows)),
            features[order].astype(np.int32),
            values[order].astype(np.float32),
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        row_idx, positions = expand_counts(sizes)
        entries = self.offsets[rows][row_idx] + positions
        return SparseRows(
            sizes_to_offsets(sizes), self.features[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """A factorisation machine with linear weights in row 0 of `parameters` and latent factors in the other rows.

    Two features' interaction weight is the dot product of their factors. A constant feature of 1 serves as the bias.
    """

    parameters: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, summing interactions in linear time as (square of sum - sum of squares) / 2."""
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        return (
            sums[0] + (sums[1:] ** 2 - rows.sums(terms[1:] ** 2)).sum(axis=0) / 2,
            sums,
            terms,
        )

    def margins(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.margins(rows))

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in the rows and the gradient of the mean log loss for their parameters."""
        margins, sums, terms = self._forward(rows)
        row_idx, _ = expand_counts(np.diff(rows.offsets))
        grads = sums.take(row_idx, axis=1) - terms
        grads[0] = 1.0
        grads *= ((_sigmoid(margins) - labels) / len(labels))[row_idx] * rows.values
        active_features = np.flatnonzero(np.bincount(rows.features))
        return active_features, np.stack(
            [np.bincount(rows.features, grad)[active_features] for grad in grads]
        )

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        epochs: int,
        seed: int,
    ) -> FactorisationMachine:
        """Minimise the L2-regularised log loss with mini-batch AdaGrad. With no rows, the model always predicts 0.5."""
        if not len(labels):
            return cls(np.zeros((1 + rank, n_features)))
        rng = np.random.default_rng(seed)
        model = cls(
            np.vstack([np.zeros(n_features), rng.normal(0.0, 0.01, (rank, n_features))])
        )
        learning_rates = np.array([LEARNING_RATE] + [FACTOR_LEARNING_RATE] * rank)[
            :, None
        ]
        sq_grad_sums = np.full_like(model.parameters, 1e-6)
        n_samples = max(MIN_STEPS * BATCH_ROWS, epochs * len(labels))
        sample_idx = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(-(-n_samples // len(labels)))]
        )
        for batch in np.array_split(sample_idx, len(sample_idx) // BATCH_ROWS):
            active_features, grads = model.gradient(rows.take(batch), labels[batch])
            grads += PENALTY * model.parameters[:, active_features]
            sq_grad_sums[:, active_features] += grads**2
            model.parameters[:, active_features] -= (
                learning_rates * grads / np.sqrt(sq_grad_sums[:, active_features])
            )
        return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))
