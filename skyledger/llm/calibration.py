"""Probability calibration of raw classifier scores (Platt scaling)."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_RIDGE = 1e-6


@dataclass(frozen=True)
class Sigmoid:
    """A logistic function that maps a score to the probability of the positive class."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
    ) -> "Sigmoid":
        """Fit using Newton's method. Label smoothing keeps the slope finite when the scores are separable."""
        targets = np.where(
            is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
        )
        features, params = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

        def loss(params: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, features @ params) - targets * (features @ params)
            )

        for _ in range(_NEWTON_STEPS):
            probs = cls(*params)(scores)
            hessian = features.T * (
                weights * probs * (1 - probs)
            ) @ features + _RIDGE * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
            while loss(params + step) > loss(params):
                step /= 2
            params += step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*params.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -self.slope * scores.astype(np.float64) - self.intercept)
        )
