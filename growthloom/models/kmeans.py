"""Fit k-means for multiple initialisations, cluster counts and row subsets in shared passes over the data.

An elbow search that fits one model at a time scans the table thousands of times. Here, each pass updates the
centres of all active runs together. Every run iterates over the full dataset until it converges.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, cycle, islice
from typing import NamedTuple

import numpy as np

from growthloom.models.points import PointBlock, WeightedPoints
from growthloom.models.seeding import (
    merged_starts,
    spread_starts,
    sample_weighted_candidates,
)
from growthloom.settings import check_memory_limit

N_STARTS = 10
MAX_STEPS = 1000

# A run has converged once updating its centres would reduce its inertia by at most this fraction.
TOLERANCE = 1e-5
# Fraction of a centre's previous update added to the next one. Roughly halves the number of passes.
MOMENTUM = 0.7

_CELLS_PER_PASS = 2**22
_COPIES_OF_CENTRES = 4

log = logging.getLogger(__name__)

# (row subset index, number of clusters)
Problem = tuple[int, int]


class Run(NamedTuple):
    """A single k-means run: a row subset and the centres to fit to it."""

    subset: int
    centres: np.ndarray

    @property
    def problem(self) -> Problem:
        """The (subset, cluster count) key used to group runs when selecting the best fit."""
        return self.subset, len(self.centres)


@dataclass(frozen=True)
class Clustering:
    """Cluster statistics from assigning each row to the nearest of ``centres``.

    ``sizes``, ``means`` and ``spreads`` have one entry per cluster. An empty cluster uses its centre as its
    mean, and ``spreads`` holds the sum of squared distances to the mean.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray

    @property
    def inertia(self) -> float:
        """The within-cluster sum of squares."""
        return float(self.spreads.sum())

    @property
    def drifts(self) -> np.ndarray:
        """The reduction in each cluster's sum of squares from moving its centre to its mean."""
        return self.sizes * ((self.means - self.centres) ** 2).sum(axis=1)

    def has_settled(self, tolerance: float) -> bool:
        """Return whether the run has converged: an update would gain at most ``tolerance`` times the inertia."""
        return self.drifts.sum() <= tolerance * self.inertia or (
            tolerance > 0 and self.inertia == 0
        )

    def numbered_by(self, feature_index: int) -> Clustering:
        """Sort clusters by one feature's mean, breaking ties by the other features. Empty clusters sort last."""
        order = np.lexsort(
            [*self.means.T[::-1], self.means[:, feature_index], self.sizes == 0]
        )
        return Clustering(
            self.centres[order],
            self.means[order],
            self.sizes[order],
            self.spreads[order],
        )


def fit_kmeans(
    points: WeightedPoints,
    cluster_counts: Sequence[int],
    n_starts: int = N_STARTS,
    seed: int = 0,
) -> dict[Problem, Clustering]:
    """Fit k-means on all points and return the best of ``n_starts`` runs per subset and cluster count."""
    runs = initialise_runs(points, cluster_counts, n_starts, seed)
    return select_best_fits(runs, run_lloyd(points, runs, TOLERANCE, MOMENTUM))


def initialise_runs(
    points: WeightedPoints,
    cluster_counts: Sequence[int],
    n_starts: int = N_STARTS,
    seed: int = 0,
) -> list[Run]:
    """Create ``n_starts`` runs per subset and cluster count, alternating between the two seeding methods."""
    n_centres = points.n_subsets * n_starts * sum(cluster_counts)
    required_bytes = 8 * _COPIES_OF_CENTRES * n_centres * points.width
    check_memory_limit(
        points.spark,
        required_bytes,
        f"{n_centres} centres with {points.width} features",
    )
    candidates, subset_weights = sample_weighted_candidates(points)
    rng = np.random.default_rng(seed)
    runs = []
    for subset, weights in enumerate(subset_weights.T):
        for initialise in islice(cycle([spread_starts, merged_starts]), n_starts):
            initial_centres = initialise(candidates, weights, cluster_counts, rng)
            runs += [
                Run(subset, centres + points.origin) for centres in initial_centres
            ]
    return runs


def run_lloyd(
    points: WeightedPoints,
    runs: Sequence[Run],
    tolerance: float = 0.0,
    momentum: float = 0.0,
) -> list[Clustering]:
    """Apply Lloyd's algorithm to every run, breaking ties by lowest centre index.

    With a tolerance of 0, a run stops when no cluster assignment changes. If a ``momentum`` step
    overshoots, it is retried without momentum, so inertia never increases.
    """
    fits: dict[int, Clustering] = {}
    active_runs = {
        run_id: Run(run.subset, run.centres - points.origin)
        for run_id, run in enumerate(runs)
    }
    for _ in range(MAX_STEPS):
        current_runs, active_runs = active_runs, {}
        for (run_id, run), fit in zip(
            current_runs.items(),
            _compute_clusterings(points, list(current_runs.values())),
        ):
            prev_fit = fits.get(run_id, fit)
            if fit.inertia > prev_fit.inertia and (run.centres != prev_fit.means).any():
                active_runs[run_id] = Run(run.subset, prev_fit.means)
                continue
            fits[run_id] = fit
            if not fit.has_settled(tolerance):
                active_runs[run_id] = Run(
                    run.subset, fit.means + momentum * (fit.means - prev_fit.means)
                )
        if not active_runs:
            break
    else:
        log.warning(
            "%d of %d k-means runs had not settled after %d steps",
            len(active_runs),
            len(runs),
            MAX_STEPS,
        )
    origin = points.origin
    return [
        replace(fit, centres=fit.centres + origin, means=fit.means + origin)
        for fit in fits.values()
    ]


def select_best_fits(
    runs: Sequence[Run], fits: Sequence[Clustering]
) -> dict[Problem, Clustering]:
    """Select the fit with the fewest empty clusters for each problem, breaking ties by lowest inertia."""
    best_fits: dict[Problem, Clustering] = {}
    for run, fit in zip(runs, fits):
        candidates = best_fits.get(run.problem, fit), fit
        best_fits[run.problem] = min(
            candidates, key=lambda c: ((c.sizes == 0).sum(), c.inertia)
        )
    return best_fits


def _compute_clusterings(
    points: WeightedPoints, runs: Sequence[Run]
) -> Iterator[Clustering]:
    """Yield each run's cluster statistics over all points. Only very wide features need multiple passes."""
    max_run_cells = max(run.centres.size for run in runs)
    for batch in batched(runs, max(_CELLS_PER_PASS // max_run_cells, 1)):
        centres = np.vstack([run.centres for run in batch])
        offsets = np.cumsum([0, *(len(run.centres) for run in batch)])
        layout = [
            (run.subset, slice(start, end))
            for run, start, end in zip(batch, offsets, offsets[1:])
        ]
        cluster_sums = points.total(
            partial(_compute_cluster_sums, centres=centres, layout=layout), len(centres)
        )
        yield from (
            _build_clustering(run.centres, cluster_sums[rows])
            for run, (_, rows) in zip(batch, layout)
        )


def _compute_cluster_sums(
    block: PointBlock, centres: np.ndarray, layout: Sequence[tuple[int, slice]]
) -> np.ndarray:
    """Sum the squared norms, weights and coordinates of the points assigned to each centre in each run."""
    cluster_sums = np.zeros((len(centres), 2 + centres.shape[1]))
    # Reuse the distance matrix: each run's rows are overwritten in place with its assignment weights.
    assignments = block.excess_distances(centres)
    point_indices = np.arange(len(block.rows))
    for subset, rows in layout:
        nearest = rows.start + _argmin_by_column(assignments[rows])
        weights = block.weights[:, subset]
        assignments[rows] = 0.0
        assignments[nearest, point_indices] = weights
        for feature_indices, is_set in block.coded:
            np.add.at(cluster_sums, (nearest, 2 + feature_indices), weights * is_set)
    moments = np.column_stack([block.norms, np.ones(len(point_indices)), block.dense])
    cluster_sums[:, [0, 1, *(2 + block.columns)]] = assignments @ moments
    return cluster_sums


def _argmin_by_column(matrix: np.ndarray) -> np.ndarray:
    """Compute ``matrix.argmin(axis=0)``, several times faster for short, wide matrices."""
    reverse_ranks = np.arange(len(matrix), 0, -1, dtype=np.min_scalar_type(len(matrix)))
    return len(matrix) - ((matrix == matrix.min(axis=0)) * reverse_ranks[:, None]).max(
        axis=0
    )


def _build_clustering(centres: np.ndarray, cluster_sums: np.ndarray) -> Clustering:
    sum_squares = cluster_sums[:, 0]
    sizes = cluster_sums[:, 1]
    sums = cluster_sums[:, 2:]
    means = np.divide(
        sums, sizes[:, None], out=centres.astype(float), where=sizes[:, None] > 0
    )
    inertias = sum_squares - (sums * means).sum(axis=1)
    return Clustering(
        centres, means, sizes, np.where(inertias > 1e-14 * sum_squares, inertias, 0.0)
    )
