"""Follow-the-regularised-leader updates for sparse models over hashed features."""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Per-coordinate state of FTRL-proximal; weights are derived from it on demand.

    The L1 term keeps a weight at exactly zero until the gradients of its feature
    agree enough, so rare words do not add noise.
    """

    def __init__(self, size: int, alpha: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, at: np.ndarray, gradient: np.ndarray, weights: np.ndarray) -> None:
        """One step; ``at`` holds distinct coordinates and ``weights`` their current weights."""
        n = self.n[at]
        grown = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = grown


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
