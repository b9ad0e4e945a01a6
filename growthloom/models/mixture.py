"""Gaussian mixtures with full covariances, fitted by expectation-maximisation (EM) over distinct points.

Item counts are small integers, so a component often has zero variance in some direction. A ridge term on
the covariance diagonal keeps its density well defined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthloom.functions.sql import array_sql, literal, quoted
from growthloom.models.encoding import FeatureSpace
from growthloom.models.kmeans import fit_kmeans
from growthloom.models.points import PointBlock, WeightedPoints

RIDGE = 1e-6


@dataclass(frozen=True)
class GaussianMixture:
    """Component parameters, with the last computed mean log-likelihood and the convergence status."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -math.inf
    converged: bool = False

    def numbered_by(self, feature: int) -> GaussianMixture:
        """Return a copy with the components sorted by the mean of the given feature."""
        order = np.argsort(self.means[:, feature], kind="stable")
        return replace(
            self,
            weights=self.weights[order],
            means=self.means[order],
            covariances=self.covariances[order],
        )

    def density_terms(self) -> list[tuple[float, np.ndarray, np.ndarray]]:
        """Return ``(c, m, W)`` per component, where the weighted log-density at x is ``c - |(x - m) W|^2 / 2``."""
        terms = []
        for weight, mean, covariance in zip(self.weights, self.means, self.covariances):
            eigenvalues, eigenvectors = np.linalg.eigh(covariance)
            eigenvalues = eigenvalues.clip(RIDGE)
            log_const = math.log(weight) - np.log(2 * math.pi * eigenvalues).sum() / 2
            terms.append((log_const, mean, eigenvectors / np.sqrt(eigenvalues)))
        return terms

    def with_memberships(self, df: DataFrame, space: FeatureSpace) -> DataFrame:
        """Add membership probabilities ``p0``, ``p1``... and the most likely ``component`` (lowest index on ties)."""
        density_sql = array_sql(
            _log_density_sql(space, *term) for term in self.density_terms()
        )
        log_probs = F.col("_logs")
        odds = F.col("_odds")
        indices = range(len(self.weights))
        total_odds = sum(odds[index] for index in indices)
        return (
            space.encode(df, "*")
            .withColumn("_logs", F.expr(density_sql))
            .withColumn(
                "_odds",
                F.array(
                    *(
                        F.exp(log_probs[index] - F.array_max(log_probs))
                        for index in indices
                    )
                ),
            )
            .select(
                *map(quoted, df.columns),
                *((odds[index] / total_odds).alias(f"p{index}") for index in indices),
                (F.array_position(odds, F.array_max(odds)) - 1)
                .cast("int")
                .alias("component"),
            )
        )


def fit_mixture(
    points: WeightedPoints,
    components: int = 3,
    tolerance: float = 1e-3,
    max_steps: int = 500,
    seed: int = 0,
) -> GaussianMixture:
    """Fit a mixture to all points, iterating until the mean log-likelihood changes by less than ``tolerance``.

    The fit is initialised from the best of ten k-means runs on all points.
    """
    if points.space.levels:
        raise ValueError(
            "a Gaussian mixture takes measures only, no category indicators"
        )
    centres = (
        fit_kmeans(points, [components], seed=seed)[0, components].means - points.origin
    )
    # Near-zero covariances make the first E-step a hard assignment of each point to its nearest centre.
    initial_covariances = np.tile(RIDGE * np.eye(centres.shape[1]), (components, 1, 1))
    initial_mixture = GaussianMixture(
        np.full(components, 1 / components), centres, initial_covariances
    )
    if len(points) == 0:
        return initial_mixture
    fitted = _run_em(points, initial_mixture, tolerance, max_steps)
    return replace(fitted, means=fitted.means + points.origin)


def _run_em(
    points: WeightedPoints, mixture: GaussianMixture, tolerance: float, max_steps: int
) -> GaussianMixture:
    previous_loglik = -math.inf
    for _ in range(max_steps):
        sums = points.total(partial(_expected_moments, terms=mixture.density_terms()))
        n_components, n_features = mixture.means.shape
        moments = sums[1:].reshape(n_components, n_features + 1, n_features + 1)
        sizes = moments[:, 0, 0] + np.finfo(float).eps
        shifts = moments[:, 0, 1:] / sizes[:, None]
        covariances = (
            moments[:, 1:, 1:] / sizes[:, None, None]
            - shifts[:, :, None] * shifts[:, None, :]
        )
        loglik = float(sums[0] / sizes.sum())
        mixture = GaussianMixture(
            weights=sizes / sizes.sum(),
            means=mixture.means + shifts,
            covariances=covariances + RIDGE * np.eye(n_features),
            log_likelihood=loglik,
            converged=abs(loglik - previous_loglik) < tolerance,
        )
        if mixture.converged:
            break
        previous_loglik = loglik
    return mixture


def _expected_moments(block: PointBlock, terms: list) -> np.ndarray:
    """Return the log-likelihood and each component's weighted cross-products of ``[1, x - mean]``, flattened."""
    features, weights = block.dense, block.weights
    log_probs = np.array(
        [
            c - (((features - mean) @ whitener) ** 2).sum(axis=1) / 2
            for c, mean, whitener in terms
        ]
    )
    point_logliks = np.logaddexp.reduce(log_probs, axis=0)
    stats = [[weights[:, 0] @ point_logliks]]
    for (_, mean, _), responsibilities in zip(
        terms, np.exp(log_probs - point_logliks) * weights[:, 0]
    ):
        offsets = np.column_stack([np.ones(len(features)), features - mean])
        stats.append(((offsets.T * responsibilities) @ offsets).ravel())
    return np.concatenate(stats)


def _log_density_sql(
    space: FeatureSpace, log_const: float, mean: np.ndarray, whitener: np.ndarray
) -> str:
    """Build the SQL expression for one component's weighted log-density over the compact columns."""
    offsets, squares = space.offset_sql(mean), []
    for axis in whitener.T:
        projection = " + ".join(
            f"{literal(weight)} * {offset}" for weight, offset in zip(axis, offsets)
        )
        squares.append(f"pow({projection}, 2)")
    return f"{literal(log_const)} - ({' + '.join(squares)}) / 2"
