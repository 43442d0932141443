"""Train logistic regression on one shard of examples with FTRL-Proximal (McMahan et al., 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse feature vector: unique feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    """Convert a margin to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-Proximal optimiser and its hyperparameters.

    Each feature's learning rate is ``alpha / (beta + sqrt(sum of its squared gradients))``. The
    ``l1`` and ``l2`` penalties apply once per pass. A weight stays exactly zero until its
    accumulated gradient reaches ``l1`` per pass, which keeps the model sparse and cheap to
    broadcast.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 0.4
    l2: float = 0.0
    passes: int = 15

    def fit(
        self, examples: Sequence[Example], labels: np.ndarray, num_features: int
    ) -> tuple[np.ndarray, float]:
        """Fit and return the weights and the unregularised intercept. Labels must be in [0, 1]."""
        z, n = np.zeros((2, num_features))
        intercept = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        squared_error_sum, passes_done = 0.0, 0.0
        rng = np.random.default_rng(0)
        for _ in range(self.passes):
            for i in rng.permutation(len(examples)):
                indices, values = examples[i]
                passes_done += 1 / len(examples)
                n_old = n[indices]
                weights = self._weights(z[indices], n_old, max(passes_done, 1))
                error = sigmoid(weights @ values + intercept) - labels[i]
                gradient = error * values
                n[indices] = n_new = n_old + gradient * gradient
                z[indices] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
                squared_error_sum += error * error
                intercept -= (
                    self.alpha * error / (self.beta + math.sqrt(squared_error_sum))
                )
        return self._weights(z, n, self.passes), intercept

    def _weights(self, z: np.ndarray, n: np.ndarray, passes: float) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1 * passes, self.l1 * passes) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2 * passes
        )
