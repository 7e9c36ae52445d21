"""A factorization machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from aerolake.llm.arrays import lengths_to_offsets, concat_ranges

_BATCH_ROWS = 32
_MIN_STEPS = 400
_LINEAR_RATE, _FACTOR_RATE = 0.1, 0.01
_DECAY = 1e-4


class SparseRows(NamedTuple):
    """Non-empty sparse rows, stored as flat ``features`` and ``values`` with per-row ``lengths``."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


@dataclass
class FactorizationMachine:
    """A linear weight and a latent vector per feature. Interactions are dot products of the vectors."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, features: int, rank: int, epochs: int
    ) -> FactorizationMachine:
        """Minimize the logistic loss with AdaGrad. Training is deterministic for the same input."""
        rng = np.random.default_rng(0)
        model = cls(
            np.zeros(features, np.float32), np.zeros((features, rank), np.float32)
        )
        if not len(labels):
            return model
        active_features = np.flatnonzero(np.bincount(rows.features))
        model.factors[active_features] = rng.normal(
            0, 0.01, (len(active_features), rank)
        )
        accumulators = cls(
            np.full_like(model.weights, 1e-3), np.full_like(model.factors, 1e-3)
        )
        offsets = lengths_to_offsets(rows.lengths)
        num_batches = math.ceil(len(labels) / _BATCH_ROWS)
        for _ in range(max(epochs, math.ceil(_MIN_STEPS / num_batches))):
            for row_idx in np.array_split(rng.permutation(len(labels)), num_batches):
                entry_idx = concat_ranges(offsets[row_idx], rows.lengths[row_idx])
                batch = SparseRows(
                    rows.features[entry_idx],
                    rows.values[entry_idx],
                    rows.lengths[row_idx],
                )
                model._step(batch, labels[row_idx], accumulators)
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return _sigmoid(self.logits(rows).astype(float))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass in linear time: interactions are (squared sum - sum of squares) / 2."""
        offsets = lengths_to_offsets(rows.lengths)[:-1]
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = np.add.reduceat(terms, offsets)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", terms, terms) / 2
        )
        return (
            np.add.reduceat(unary_terms, offsets) + (sums**2).sum(axis=1) / 2,
            terms,
            sums,
        )

    def _step(
        self, rows: SparseRows, labels: np.ndarray, accumulators: FactorizationMachine
    ) -> None:
        logits, terms, sums = self._forward(rows)
        weight_grads = (_sigmoid(logits) - labels).repeat(rows.lengths) * rows.values
        factor_grads = (sums.repeat(rows.lengths, axis=0) - terms) * weight_grads[
            :, None
        ]
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        factor_grad_sums = np.stack(
            [np.bincount(inverse, grad) for grad in factor_grads.T], axis=1
        )
        for parameters, accumulator, gradient, learning_rate in (
            (
                self.weights,
                accumulators.weights,
                np.bincount(inverse, weight_grads),
                _LINEAR_RATE,
            ),
            (self.factors, accumulators.factors, factor_grad_sums, _FACTOR_RATE),
        ):
            gradient += _DECAY * parameters[active_features]
            accumulator[active_features] += gradient**2
            parameters[active_features] -= (
                learning_rate * gradient / np.sqrt(accumulator[active_features])
            )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
