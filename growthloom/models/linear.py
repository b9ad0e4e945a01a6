"""Ordinary least squares from single-pass moments, plus utilities shared with logistic regression.

Collinear or constant covariates yield the minimum-norm solution instead of an error. Undefined statistics,
such as R squared for a constant label, are NaN.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.numeric import finite
from growthloom.functions.sql import literal, quoted
from growthloom.models.moments import Moments, compute_moments

INTERCEPT = "const"


@dataclass(frozen=True)
class Predictor:
    """Regression coefficients keyed by term. If ``logistic``, the linear predictor is a log-odds."""

    coefficients: Mapping[str, float]
    logistic: bool = False

    def score(self) -> Column:
        """Return the prediction, or null if any covariate is non-finite. Linear scores are not clipped."""
        terms = (
            weight * finite(term)
            for term, weight in self.coefficients.items()
            if term != INTERCEPT
        )
        linear_score = sum(terms, F.lit(self.coefficients.get(INTERCEPT, 0.0)))
        return 1 / (1 + F.exp(-linear_score)) if self.logistic else linear_score

    def residual_squares(self, moments: Moments) -> float:
        """Compute the linear score's residual sum of squares from the covariate and label moments."""
        slopes = [
            weight for term, weight in self.coefficients.items() if term != INTERCEPT
        ]
        contrast = np.append(slopes, -1.0)
        bias = self.coefficients.get(INTERCEPT, 0.0) + contrast @ moments.mean
        return max(
            float(contrast @ moments.scatter @ contrast + moments.n * bias**2), 0.0
        )


@dataclass(frozen=True)
class RegressionFit:
    """A predictor fitted on ``n`` rows, with standard errors and named goodness-of-fit metrics in ``quality``.

    ``null_log_likelihood`` is for the intercept-only model. ``unique`` is False if the inputs are collinear.
    """

    predictor: Predictor
    std_errors: np.ndarray
    n: int
    quality: Mapping[str, float]
    log_likelihood: float
    null_log_likelihood: float
    unique: bool
    converged: bool = True


class RegressionDesign:
    """A regression design with standardised inputs, so the fit does not depend on the covariates' scales.

    ``moments`` covers the covariates followed by the label. Solvers fit ``weights`` on the standardised
    inputs, and ``predictor`` and ``std_errors`` convert the results back to the original scale.
    """

    def __init__(
        self,
        moments: Moments,
        covariates: Sequence[str],
        label: str,
        intercept: bool = True,
    ):
        self.moments = moments
        self.covariates = tuple(covariates)
        self.label = label
        self.intercept = intercept

        # The design matrix is a column of ones (if fitting an intercept) followed by the covariates.
        self._inputs = slice(0 if intercept else 1, len(covariates) + 1)
        self._centres = moments.mean[:-1] if intercept else np.zeros(len(covariates))
        mean_squares = (
            moments.squares[:-1] / max(moments.n, 1)
            + (moments.mean[:-1] - self._centres) ** 2
        )
        self._scales = _safe_reciprocal(np.sqrt(mean_squares))

        back_transform = np.diag([1.0, *self._scales])
        back_transform[0, 1:] = -self._centres * self._scales
        self._restore = back_transform[self._inputs, self._inputs]

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        covariates: Sequence[str],
        label: str,
        intercept: bool = True,
    ) -> RegressionDesign:
        """Build a design from the moments of ``df`` in one scan. Rows must have no missing values."""
        moments_by_group = compute_moments(df, [*covariates, label])
        return cls(
            moments_by_group.get((), Moments.empty(len(covariates) + 1)),
            covariates,
            label,
            intercept,
        )

    @property
    def input_sql(self) -> list[str]:
        """SQL expressions for the standardised inputs."""
        covariate_exprs = [
            f"(double({quoted(name)}) - {literal(centre)}) * {literal(scale)}"
            for name, centre, scale in zip(self.covariates, self._centres, self._scales)
        ]
        return ["1D", *covariate_exprs][self._inputs]

    @property
    def has_full_rank(self) -> bool:
        """Whether the inputs are linearly independent."""
        gram = self._products()[self._inputs, self._inputs]
        return bool(
            np.linalg.matrix_rank(gram, rtol=1e-12, hermitian=True) == len(gram)
        )

    def solve_least_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the least-squares weights and the pseudo-inverse of the inputs' Gram matrix."""
        gram = self._products()
        gram_inverse = pseudo_inverse(gram[self._inputs, self._inputs])
        return gram_inverse @ gram[self._inputs, -1], gram_inverse

    def predictor(self, weights: np.ndarray, logistic: bool = False) -> Predictor:
        """Build a predictor by converting standardised weights to coefficients on the original scale."""
        terms = (INTERCEPT, *self.covariates)[self._inputs]
        return Predictor(dict(zip(terms, (self._restore @ weights).tolist())), logistic)

    def std_errors(self, covariance: np.ndarray) -> np.ndarray:
        """Compute the coefficients' standard errors from the covariance of the standardised weights."""
        return np.sqrt(np.diag(self._restore @ covariance @ self._restore.T).clip(0))

    def _products(self) -> np.ndarray:
        """Return the Gram matrix of a column of ones, the standardised covariates and the label."""
        scales = [1.0, *self._scales, 1.0]
        return self.moments.products_about(np.append(self._centres, 0.0)) * np.outer(
            scales, scales
        )


def fit_least_squares(design: RegressionDesign) -> RegressionFit:
    """Fit an OLS model with classical standard errors. Without an intercept, R squared is uncentred."""
    moments = design.moments
    weights, gram_inverse = design.solve_least_squares()
    predictor = design.predictor(weights)
    rss = predictor.residual_squares(moments)
    tss = moments.squares[-1] + (
        0.0 if design.intercept else moments.n * moments.mean[-1] ** 2
    )
    std_errors = design.std_errors(
        gram_inverse * safe_divide(rss, moments.n - len(weights))
    )
    log_likelihoods = (
        _normal_log_likelihood(sum_squares, moments.n)
        for sum_squares in (rss, moments.squares[-1])
    )
    metrics = {"r_squared": 1 - safe_divide(rss, tss)}
    return RegressionFit(
        predictor,
        std_errors,
        moments.n,
        metrics,
        *log_likelihoods,
        design.has_full_rank,
    )


def safe_divide(numerator: float, denominator: float) -> float:
    """Return the quotient, or NaN if the denominator is not positive."""
    return float(numerator / denominator) if denominator > 0 else math.nan


def pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
    """Pseudo-invert a positive semi-definite matrix, scaling it to unit diagonal to determine its rank."""
    scales = _safe_reciprocal(np.sqrt(np.diag(matrix)))
    scale_matrix = np.outer(scales, scales)
    return (
        np.linalg.pinv(matrix * scale_matrix, rcond=1e-12, hermitian=True)
        * scale_matrix
    )


def _normal_log_likelihood(rss: float, n: int) -> float:
    """Return the Gaussian log-likelihood for a residual sum of squares, using the variance ``rss / n``."""
    return -n / 2 * (math.log(2 * math.pi * rss / n) + 1) if rss > 0 else math.nan


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)
