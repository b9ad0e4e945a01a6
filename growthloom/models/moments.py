"""Sufficient statistics for least squares: counts, means and cross-products of a small number of columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthloom.functions.sql import array_sql, quoted


@dataclass(frozen=True)
class Moments:
    """The row count, means and centred sums of products (``scatter``) of a set of variables.

    Adding two instances gives the moments of the combined rows.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_variables: int) -> Moments:
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(n_variables), np.zeros((n_variables, n_variables)))

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / max(n, 1)
        between_scatter = np.outer(delta, delta) * self.n * other_weight
        return Moments(
            n,
            self.mean + delta * other_weight,
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def squares(self) -> np.ndarray:
        """Each variable's centred sum of squares, set to 0 when it is within floating-point error of zero."""
        squares = np.diag(self.scatter)
        return np.where(squares > 1e-24 * self.n * self.mean**2, squares, 0.0)

    def products_about(self, origin: np.ndarray) -> np.ndarray:
        """Return the cross-product matrix of ``[1, x - origin]``, where x holds the variables."""
        offset = np.concatenate([[1.0], self.mean - origin])
        return np.pad(self.scatter, (1, 0)) + self.n * np.outer(offset, offset)


def compute_moments(
    df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute moments per group in one scan. Expects no missing values and few groups, such as folds."""
    value_exprs = [f"double({quoted(name)})" for name in variables]
    stats_df = df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.expr(array_sql(f"avg({expr})" for expr in value_exprs)).alias("mean"),
        F.expr(upper_triangle_sql("covar_pop({}, {})", value_exprs)).alias(
            "covariance"
        ),
    )
    return {
        tuple(key): Moments(
            n, np.array(mean), n * from_upper_triangle(covariance, len(variables))
        )
        for *key, n, mean, covariance in stats_df.collect()
        if n > 0
    }


def upper_triangle_sql(template: str, exprs: Sequence[str]) -> str:
    """Build a SQL array by formatting ``template`` with each pair in a symmetric matrix's upper triangle."""
    pairs = zip(*np.triu_indices(len(exprs)))
    return array_sql(
        template.format(exprs[row], exprs[column]) for row, column in pairs
    )


def from_upper_triangle(upper: Sequence[float], size: int) -> np.ndarray:
    """Reconstruct a symmetric matrix from an ``upper_triangle_sql`` array."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper
    return matrix + np.triu(matrix, 1).T
