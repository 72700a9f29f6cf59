"""Single-pass linear regression and principal component analysis.

Spark aggregates the means and covariances. The remaining work runs on the driver, on a matrix with
one row per variable regardless of table size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Variables are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix for a set of columns."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for a constant column."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix, with zeros in the row and column of a constant variable."""
        scale = np.where(self.deviations > 0, self.deviations, 1.0)
        return self.covariance / np.outer(scale, scale)


def _moment_aggregates(columns: Sequence[str]) -> list[Column]:
    values = [F.col(name).cast("double") for name in columns]
    upper_indices = zip(*np.triu_indices(len(values)))
    return [
        F.count("*").alias("rows"),
        F.array(*map(F.avg, values)).alias("means"),
        F.array(*(F.min(value) < F.max(value) for value in values)).alias("varies"),
        F.array(*(F.covar_pop(values[i], values[j]) for i, j in upper_indices)).alias(
            "covariances"
        ),
    ]


def _row_to_moments(row: Row) -> Moments:
    upper_triangle = np.zeros((len(row.means),) * 2)
    upper_triangle[np.triu_indices(len(row.means))] = row.covariances
    covariance = (upper_triangle + np.triu(upper_triangle, 1).T) * np.outer(
        row.varies, row.varies
    )
    return Moments(row.rows, np.array(row.means), covariance)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over rows with no missing ``columns``; return None if there are none."""
    row = df.dropna(subset=list(columns)).agg(*_moment_aggregates(columns)).first()
    return _row_to_moments(row) if row.rows else None


def compute_moments_by_model(
    df: DataFrame, model_column: str, columns: Sequence[str]
) -> dict[object, Moments]:
    """Compute moments for each value of ``model_column``, which must have low cardinality."""
    moments_df = (
        df.dropna(subset=list(columns))
        .groupBy(model_column)
        .agg(*_moment_aggregates(columns))
    )
    return {row[model_column]: _row_to_moments(row) for row in moments_df.collect()}


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model; ``r_squared`` is None for a constant target."""

    intercept: float
    slopes: list[float]
    r_squared: float | None


def fit_least_squares(moments: Moments, ridge: float = 0.0) -> LinearFit | None:
    """Regress the last column on the others; return None if the solution is not unique.

    ``ridge`` is an L2 penalty on the standardized slopes, expressed as an equivalent number of
    rows. Any positive value makes the solution unique.
    """
    correlation = moments.correlation
    stddevs = moments.deviations
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if not ridge and np.linalg.eigvalsh(feature_corr)[0] < _COLLINEARITY_TOLERANCE:
        return None
    regularized_corr = feature_corr + np.eye(len(feature_corr)) * ridge / moments.count
    standardized_slopes = np.linalg.solve(regularized_corr, target_corr)
    slopes = (
        standardized_slopes
        * stddevs[-1]
        / np.where(stddevs[:-1] > 0, stddevs[:-1], 1.0)
    )
    r_squared = (
        2 * standardized_slopes @ target_corr
        - standardized_slopes @ feature_corr @ standardized_slopes
    )
    return LinearFit(
        intercept=float(moments.means[-1] - slopes @ moments.means[:-1]),
        slopes=slopes.tolist(),
        r_squared=float(r_squared) if stddevs[-1] else None,
    )


def first_principal_component(moments: Moments) -> tuple[list[float], float] | None:
    """Return the correlation matrix's leading unit eigenvector and its explained variance ratio.

    The sign is chosen to make the largest-magnitude loading positive. Return None if any column is
    constant.
    """
    if not moments.deviations.all():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    loadings = eigenvectors[:, -1]
    max_index = np.argmax(np.abs(loadings).round(12))
    return (loadings * np.sign(loadings[max_index])).tolist(), float(
        eigenvalues[-1] / len(eigenvalues)
    )


def pearson(a: str, b: str) -> Column:
    """Aggregate the Pearson correlation of two non-null columns.

    Evaluates to null instead of raising an error if either column is constant.
    """
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )
