"""A factorisation machine for binary classification on sparse features.

The logit of a row x is  bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j.  For each factor, the last sum
equals half of (sum_i v_i x_i)^2 - sum_i (v_i x_i)^2, so all pairwise interactions are computed in time linear
in the number of non-zero entries.
"""

import math
from typing import NamedTuple

import numpy as np

from siftwork.llm.arrays import counts_to_offsets, get_ragged_indices

INIT_SCALE = 0.01
ADAGRAD_INITIAL_ACCUMULATOR = 0.1
MIN_PROBABILITY = 1e-15


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format. Row `i` spans entries `offsets[i]:offsets[i + 1]` and must not be empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        row_lengths = self.offsets[rows + 1] - self.offsets[rows]
        row_indices, positions = get_ragged_indices(row_lengths)
        entry_indices = self.offsets[rows][row_indices] + positions
        return SparseRows(
            counts_to_offsets(row_lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )


class FactorisationMachine(NamedTuple):
    """Binary classifier with one row of `weights` per feature: its linear weight followed by its latent factors."""

    bias: float
    weights: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(rows.features, axis=0) * rows.values[:, None]
        sums = np.add.reduceat(terms, rows.offsets[:-1])
        sums_of_squares = np.add.reduceat(terms * terms, rows.offsets[:-1])
        logits = (
            self.bias
            + sums[:, 0]
            + (sums * sums - sums_of_squares)[:, 1:].sum(axis=1) / 2
        )
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int = 8,
        min_steps: int = 1_000,
        tolerance: float = 0.002,
        batch_rows: int = 32,
        rate: float = 0.1,
        decay: float = 0.003,
        seed: int = 0,
    ) -> "FactorisationMachine":
        """Minimise log loss with mini-batch AdaGrad over full shuffled epochs. With no rows, the model predicts 0.5.

        Training stops after the first epoch that improves the mean loss by less than `tolerance`, but runs for at
        least `min_steps` batches so that the latent factors can grow from their small initial values.
        """
        rng, weights = np.random.default_rng(seed), np.zeros(
            (n_features, 1 + rank), np.float32
        )
        if not len(labels):
            return cls(0.0, weights)
        weights[:, 1:] = rng.normal(0, INIT_SCALE, (n_features, rank))
        bias, bias_accumulator, accumulators = (
            0.0,
            ADAGRAD_INITIAL_ACCUMULATOR**2,
            np.full_like(weights, ADAGRAD_INITIAL_ACCUMULATOR**2),
        )

        def train_step(batch_indices: np.ndarray) -> float:
            nonlocal bias, bias_accumulator
            batch = rows.take(batch_indices)
            probabilities, terms, sums = cls(bias, weights)._forward(batch)
            errors, row_lengths = (probabilities - labels[batch_indices]) / len(
                batch_indices
            ), np.diff(batch.offsets)

            entry_gradients = np.repeat(sums, row_lengths, axis=0) - terms
            entry_gradients[:, 0] = 1
            entry_gradients *= (np.repeat(errors, row_lengths) * batch.values)[:, None]
            active_features, inverse_indices = np.unique(
                batch.features, return_inverse=True
            )
            gradient = (
                np.stack(
                    [
                        np.bincount(inverse_indices, column)
                        for column in entry_gradients.T
                    ],
                    1,
                )
                + decay * weights[active_features]
            )
            accumulators[active_features] += gradient**2
            weights[active_features] -= (
                rate * gradient / np.sqrt(accumulators[active_features])
            )
            bias_accumulator += errors.sum() ** 2
            bias -= float(rate * errors.sum() / np.sqrt(bias_accumulator))
            return -np.log(
                np.abs(1 - labels[batch_indices] - probabilities).clip(MIN_PROBABILITY)
            ).sum()

        n_batches, losses = math.ceil(len(labels) / batch_rows), []
        while (
            len(losses) < max(2, min_steps / n_batches)
            or losses[-2] - losses[-1] >= tolerance
        ):
            losses.append(
                sum(
                    map(
                        train_step,
                        np.array_split(rng.permutation(len(labels)), n_batches),
                    )
                )
                / len(labels)
            )
        # Zero out features not seen in training so that they do not keep their random initial weights.
        weights[(accumulators == accumulators.min()).all(axis=1)] = 0
        return cls(bias, weights)
