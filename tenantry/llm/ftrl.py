"""Logistic regression trained with follow-the-regularised-leader (proximal) updates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


@dataclass(frozen=True)
class LinearModel:
    """Weights of hashed features and a bias; a score is the sigmoid of their dot product."""

    weights: np.ndarray
    bias: float


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    size: int,
    *,
    epochs: int = 4,
    rate: float = 0.3,
    smoothing: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
    seed: int = 7,
) -> LinearModel:
    """Fit on sparse rows, each a pair (distinct feature numbers, values).

    Every feature has its own learning rate, which falls with the squared
    gradients it has seen; ``l1`` keeps features of little use at exactly zero.
    Without examples the model scores everything 0.5.
    """
    lead, squares = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(seed)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        free = np.sign(z) * np.maximum(np.abs(z) - l1, 0.0)
        return -free / ((smoothing + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            at, value = np.append(examples[k][0], size), np.append(examples[k][1], 1.0)
            w = weights(at)
            gradient = (sigmoid(float(w @ value)) - labels[k]) * value
            grown = squares[at] + gradient**2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    final = weights(slice(None))
    return LinearModel(final[:size].astype(np.float32), float(final[size]))
