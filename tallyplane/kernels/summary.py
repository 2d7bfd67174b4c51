"""Compact, mergeable sufficient statistics for linear regression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Features count as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11
# A column counts as constant when its standard deviation is below this fraction of its mean.
_CONSTANT_TOLERANCE = 1e-13
_NARROW = 1e-4


class FitError(ValueError):
    """Raised when a model cannot be fitted to the given rows."""


@dataclass(frozen=True)
class Summary:
    """Count, means and scatter matrix (centred cross products) of ``[features..., label]``.

    These are sufficient statistics for the squared error and its gradient, so one pass over the
    data supports least squares and any number of gradient steps. Coefficients are arrays
    ``[weights..., bias]``.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Summary":
        """Compute the summary of a matrix with rows ``[features..., label]``."""
        mean = values.sum(axis=0) / max(len(values), 1)
        centred = values - mean
        return cls(len(values), mean, centred.T @ centred)

    @classmethod
    def from_covariances(
        cls, n: int, mean: Sequence[float], upper_triangle: Sequence[float]
    ) -> "Summary":
        """Build a summary from the row-major upper triangle of the population covariance matrix."""
        covariance, (rows, columns) = np.empty((len(mean), len(mean))), np.triu_indices(
            len(mean)
        )
        covariance[rows, columns] = covariance[columns, rows] = upper_triangle
        return cls(n, np.array(mean), n * covariance)

    @property
    def width(self) -> int:
        return len(self.mean) - 1

    @property
    def is_far_from_origin(self) -> bool:
        """Whether any column varies so little relative to its mean that significant precision is lost."""
        stddev = np.sqrt(self.scatter.diagonal().clip(min=0) / max(self.n, 1))
        return bool(((stddev > 0) & (stddev < _NARROW * np.abs(self.mean))).any())

    def merge(self, other: "Summary") -> "Summary":
        if not self.n:
            return other
        weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        scatter = (
            self.scatter + other.scatter + self.n * weight * np.outer(delta, delta)
        )
        return Summary(self.n + other.n, self.mean + weight * delta, scatter)

    def less(self, offset_products: np.ndarray) -> "Summary":
        """Return a summary for least squares after subtracting a per-row offset from each label.

        ``offset_products`` holds the sum of the offsets times each centred feature, followed by
        the sum of the offsets.
        """
        mean = self.mean.copy()
        scatter = self.scatter.copy()
        mean[-1] -= offset_products[-1] / self.n
        scatter[-1, :-1] = scatter[:-1, -1] = (
            self.scatter[:-1, -1] - offset_products[:-1]
        )
        return Summary(self.n, mean, scatter)

    def keeping(self, feature_indices: Sequence[int]) -> "Summary":
        """Return the summary restricted to the given features and the label."""
        columns = [*feature_indices, self.width]
        return Summary(
            self.n, self.mean[columns], self.scatter[np.ix_(columns, columns)]
        )

    def standardized(self) -> "Summary":
        """Scale features to mean 0 and sample standard deviation 1. Constant features become 0."""
        if self.n < 2:
            raise FitError("standardising needs at least two usable rows")
        stddev = _deviations(self.scatter, self.mean, self.n) / np.sqrt(self.n - 1)
        scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
        scale[-1] = 1
        mean = np.append(np.zeros(self.width), self.mean[-1])
        return Summary(self.n, mean, self.scatter * np.outer(scale, scale))

    def least_squares(self, intercept: bool, ridge: float = 0.0) -> np.ndarray:
        """Return the coefficients minimising the sum of squared errors plus ``ridge * |weights|^2``."""
        self._require_rows()
        centre = self.mean if intercept else np.zeros_like(self.mean)
        cross_products = self.scatter + self.n * np.outer(
            self.mean - centre, self.mean - centre
        )
        if not np.isfinite(cross_products).all():
            raise FitError(
                "the values are too large to fit: their squares are not finite"
            )
        gram = cross_products[:-1, :-1] + ridge * np.eye(self.width)
        # Rescale to a correlation matrix so that the solve is independent of feature units.
        scale = _deviations(gram, centre[:-1], self.n)
        if not scale.all():
            raise FitError("the fit is not unique: a feature is constant")
        gram = gram / np.outer(scale, scale)
        if not ridge and np.linalg.eigvalsh(gram)[0] < _COLLINEARITY_TOLERANCE:
            raise FitError(
                "the fit is not unique: the features are collinear or the rows too few"
            )
        weights = np.linalg.solve(gram, cross_products[:-1, -1] / scale) / scale
        return np.append(weights, centre[-1] - centre[:-1] @ weights)

    def gradient(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the mean of ``[features, 1] * (prediction - label)``."""
        residual_weights, mean_residual = self._residual(coefficients)
        covariance = (self.scatter @ residual_weights)[:-1] / self.n
        return np.append(covariance + self.mean[:-1] * mean_residual, mean_residual)

    def mean_squared_error(self, coefficients: np.ndarray) -> float:
        residual_weights, mean_residual = self._residual(coefficients)
        return float(
            max(residual_weights @ self.scatter @ residual_weights, 0.0) / self.n
            + mean_residual**2
        )

    def _residual(self, coefficients: np.ndarray) -> tuple[np.ndarray, float]:
        self._require_rows()
        residual_weights = np.append(coefficients[:-1], -1.0)
        return residual_weights, self.mean @ residual_weights + coefficients[-1]

    def _require_rows(self) -> None:
        if not self.n:
            raise FitError("there are no usable rows to fit")


def _deviations(scatter: np.ndarray, mean: np.ndarray, n: int) -> np.ndarray:
    """Return each column's root sum of squared deviations, or 0 where it is only rounding error."""
    norms = np.sqrt(scatter.diagonal().clip(min=0))
    return np.where(norms > _CONSTANT_TOLERANCE * np.abs(mean) * np.sqrt(n), norms, 0.0)
