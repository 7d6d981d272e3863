"""Sufficient statistics for linear regression and correlation: counts, means and covariances.

Spark computes them in a single batch or streaming aggregation, and the results for separate groups
can be merged without rescanning the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql.functions import array, avg, count, covar_pop, struct
from pyspark.sql.types import ArrayType

from cablake.schemas import DOUBLE, LONG, build_schema

MOMENTS_TYPE = build_schema(
    rows=LONG, means=ArrayType(DOUBLE), covariances=ArrayType(DOUBLE)
)
# A standard deviation this small relative to the mean is treated as floating-point noise.
NOISE_TOLERANCE = 1e-12


def moments_agg(columns: Sequence[str]) -> Column:
    """Build the aggregate for `Moments.from_row`. Each row must be all null or all non-null."""
    pairs = combinations_with_replacement(columns, 2)
    return struct(
        count(columns[0]).alias("rows"),
        array(*map(avg, columns)).alias("means"),
        array(*(covar_pop(a, b) for a, b in pairs)).alias("covariances"),
    ).alias("moments")


@dataclass(frozen=True)
class Moments:
    """The row count, column means and population covariance matrix."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def empty(cls, num_cols: int) -> "Moments":
        return cls(0, np.zeros(num_cols), np.zeros((num_cols, num_cols)))

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        if row.rows == 0:
            return cls.empty(len(row.means))
        return cls(row.rows, np.array(row.means), symmetric_matrix(row.covariances))

    def to_row(self) -> Row:
        """Serialize to a `MOMENTS_TYPE` row; the inverse of `from_row`."""
        upper_triangle = self.covariance[np.triu_indices_from(self.covariance)]
        return Row(
            rows=self.rows,
            means=self.means.tolist(),
            covariances=upper_triangle.tolist(),
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows."""
        if not (self.rows and other.rows):
            return self if self.rows else other
        total_rows = self.rows + other.rows
        self_weight = self.rows / total_rows
        other_weight = other.rows / total_rows
        mean_diff = other.means - self.means
        within_cov = self_weight * self.covariance + other_weight * other.covariance
        between_cov = self_weight * other_weight * np.outer(mean_diff, mean_diff)
        return Moments(
            total_rows, self.means + other_weight * mean_diff, within_cov + between_cov
        )

    @property
    def deviations(self) -> np.ndarray:
        """Each column's standard deviation; 0 if it is constant or has overflowed."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.where(
            np.isfinite(stddev) & (stddev > NOISE_TOLERANCE * np.abs(self.means)),
            stddev,
            0.0,
        )

    def correlation(self, a: int, b: int) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        scale = self.deviations[a] * self.deviations[b]
        return float(np.clip(self.covariance[a, b] / scale, -1, 1)) if scale else None


def symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    size = int(np.sqrt(2 * len(upper_triangle)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
