"""Boosting loss functions. Each maps residuals (target minus score) to negative gradients and Hessians."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SquaredError:
    """Squared error loss, for estimating the target's mean."""

    def derivatives(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the residuals as negative gradients, with a constant Hessian of 1."""
        return residuals, np.ones(len(residuals))


@dataclass(frozen=True)
class Pinball:
    """Pinball loss, for estimating the target's quantile at `level`.

    The loss is linear on either side of 0. Its expected Hessian is the `density` of the residuals at 0.
    """

    level: float
    density: float

    def derivatives(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return negative gradients and Hessians. Only residual signs matter, so outliers have no extra influence."""
        return self.level - (residuals < 0), np.full(len(residuals), self.density)


Loss = SquaredError | Pinball
