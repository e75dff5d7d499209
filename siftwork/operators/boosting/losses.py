"""Loss functions for gradient boosting. Margins are the summed tree outputs, with shape (outputs, examples)."""

import math
from typing import NamedTuple

import numpy as np

MIN_BASE_RATE = 1e-6


class Squared(NamedTuple):
    """Squared error loss for regression."""

    outputs: int = 1

    def start(self, mean_label: float) -> float:
        return mean_label

    def gradient_size(self, label_scale: float) -> float:
        return label_scale

    def predictions(self, margins: np.ndarray) -> np.ndarray:
        return margins

    def values(self, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (margins[0] - labels) ** 2

    def derivatives(
        self, margins: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return margins - labels, np.ones_like(margins)


class Logistic(NamedTuple):
    """Binary log loss for 0/1 labels. Margins start at the log-odds of the base rate if `from_base_rate`, else at 0."""

    outputs: int = 1
    from_base_rate: bool = True

    def start(self, mean_label: float) -> float:
        base_rate = min(max(mean_label, MIN_BASE_RATE), 1 - MIN_BASE_RATE)
        return math.log(base_rate / (1 - base_rate)) if self.from_base_rate else 0.0

    def gradient_size(self, label_scale: float) -> float:
        return 1.0

    def predictions(self, margins: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(margins / 2)) / 2

    def values(self, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (
            np.log1p(np.exp(-np.abs(margins[0])))
            + np.maximum(margins[0], 0)
            - labels * margins[0]
        )

    def derivatives(
        self, margins: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probabilities = self.predictions(margins)
        return probabilities - labels, probabilities * (1 - probabilities)


class Softmax(NamedTuple):
    """Multiclass log loss for labels 0 to `outputs - 1`, with one tree per class per round and a uniform prior."""

    outputs: int

    def start(self, mean_label: float) -> float:
        return 0.0

    def gradient_size(self, label_scale: float) -> float:
        return 1.0

    def predictions(self, margins: np.ndarray) -> np.ndarray:
        exp_margins = np.exp(margins - margins.max(axis=0))
        return exp_margins / sum(exp_margins)

    def values(self, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        shifted = margins - margins.max(axis=0)
        return (
            np.log(sum(np.exp(shifted)))
            - shifted[labels.astype(int), np.arange(len(labels))]
        )

    def derivatives(
        self, margins: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probabilities = self.predictions(margins)
        return probabilities - (
            labels == np.arange(self.outputs)[:, None]
        ), probabilities * (1 - probabilities)


Loss = Squared | Logistic | Softmax
LOSSES = {loss_cls.__name__: loss_cls for loss_cls in (Squared, Logistic, Softmax)}
