"""Exact ordinary least squares for small feature sets, where the coefficients are the main output.

A single aggregation computes the covariance matrix used to solve the normal equations. Unlike Spark ML's
solver, this has a well-defined result for collinear features: the minimum-norm slopes. Moments are
additive across groups, so many nested training sets can be fitted from a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fareloom.ml.base import JsonStateModel, TooFewRowsError
from fareloom.operators.moments import compute_moments

# Correlation matrix eigenvalues below this threshold are rounding noise and indicate collinear features.
COLLINEARITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Moments:
    """Moments of the features and the label (at the last index), computed on values shifted by ``pivots``."""

    n: int
    sums: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray
    pivots: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            self.n + other.n,
            self.sums + other.sums,
            low,
            high,
            self.products + other.products,
            self.pivots,
        )

    def solve(self) -> list[float]:
        """Solve the normal equations and return the intercept followed by the slopes."""
        shifted_mean = self.sums / self.n
        cov = self.products / self.n - np.outer(shifted_mean, shifted_mean)
        nonconstant = np.flatnonzero(
            ((self.low < self.high) & (cov.diagonal() > 0))[:-1]
        )
        # Detect collinearity on standardized features, but minimize the norm in the original units.
        stddev = np.sqrt(cov[nonconstant, nonconstant])
        eigvals, eigvecs = np.linalg.eigh(
            cov[np.ix_(nonconstant, nonconstant)] / np.outer(stddev, stddev)
        )
        eigvecs = eigvecs / stddev[:, None]
        is_nonzero = eigvals > COLLINEARITY_TOLERANCE
        solution = eigvecs[:, is_nonzero] @ (
            eigvecs[:, is_nonzero].T @ cov[nonconstant, -1] / eigvals[is_nonzero]
        )
        null_basis = np.linalg.qr(eigvecs[:, ~is_nonzero]).Q

        slopes = np.zeros(len(shifted_mean) - 1)
        slopes[nonconstant] = solution - null_basis @ (null_basis.T @ solution)
        mean = self.pivots + shifted_mean
        return [float(mean[-1] - slopes @ mean[:-1]), *slopes.tolist()]


def compute_moments_by_group(
    df: DataFrame, features: Sequence[str], label: str, group_key: Column
) -> dict[object, Moments]:
    """Compute moments per group for a low-cardinality key, such as month. Rows with missing values are dropped."""
    columns = [*features, label]
    return {
        row.group: Moments(
            row.n,
            *(
                np.array(row[name])
                for name in ("sums", "low", "high", "products", "pivots")
            ),
        )
        for row in compute_moments(
            df.dropna(subset=columns), columns, group_key
        ).collect()
    }


def linear_prediction(
    coefficients: Column | Sequence[float], features: Sequence[Column]
) -> Column:
    """Build a prediction expression from an intercept and slopes, given as numbers or as an array column."""
    return sum(
        (feature * coefficients[idx] for idx, feature in enumerate(features, 1)),
        lit(coefficients[0]),
    )


class LeastSquaresModel(JsonStateModel):
    """Adds ``prediction`` as a native column expression, so it supports both batch and streaming DataFrames."""

    @property
    def terms(self) -> dict[str, float]:
        """The intercept and feature coefficients, keyed by name."""
        return dict(
            zip(["intercept", *self.learned["features"]], self.learned["coefficients"])
        )

    @property
    def train_rows(self) -> int:
        """The number of rows used to fit the model."""
        return self.learned["rows"]

    def _transform(self, df: DataFrame) -> DataFrame:
        features = [col(name) for name in self.learned["features"]]
        return df.withColumn(
            "prediction", linear_prediction(self.learned["coefficients"], features)
        )


class LeastSquares(Estimator):
    """Ordinary least squares regression with an intercept and no regularization."""

    def __init__(self, features: Sequence[str], label: str) -> None:
        super().__init__()
        self.features = list(features)
        self.label = label

    def _fit(self, df: DataFrame) -> LeastSquaresModel:
        moments = compute_moments_by_group(
            df, self.features, self.label, lit(True)
        ).get(True)
        if moments is None:
            raise TooFewRowsError(f"no training rows for {self.label}")
        return LeastSquaresModel(
            {
                "features": self.features,
                "coefficients": moments.solve(),
                "rows": moments.n,
            }
        )
