"""Initialisation of k-means centres using k-means|| (Bahmani et al., 2012).

Candidates are sampled in a few passes over all points, each favouring points far from existing candidates.
Initial centres are then chosen from the candidates, weighted by the number of rows nearest to each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np

from growthloom.models.points import PointBlock, WeightedPoints

SAMPLING_PASSES = 3
CANDIDATES_PER_PASS = 192
CANDIDATES_PER_SEED = 4
OVERSEEDING_FACTOR = 3

# Each pass uses different bits of a point's uniform draw.
_BITS_PER_PASS = 10


def sample_weighted_candidates(points: WeightedPoints) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct candidates, relative to the origin, and the total weight assigned to each per subset."""
    candidates = np.zeros((0, points.width))
    if len(points) == 0:
        return candidates, np.zeros((0, points.n_subsets))
    for pass_index in range(SAMPLING_PASSES):
        if len(candidates) < len(points):
            sample_block = partial(
                _sample_by_distance, candidates=candidates, number=pass_index
            )
            sampled_rows = points.total(
                sample_block, 1 + len(candidates), _select_top_candidates
            )[:, 1:]
            combined = np.vstack(
                [candidates, points.block(sampled_rows).spelt_out(points.width)]
            )
            candidates = np.array(
                list({point.tobytes(): point for point in combined}.values())
            )
    return candidates, points.total(
        partial(_sum_candidate_weights, candidates=candidates), len(candidates)
    )


def spread_starts(
    features: np.ndarray,
    weights: np.ndarray,
    cluster_counts: Sequence[int],
    random: np.random.Generator,
) -> list[np.ndarray]:
    """Initialise centres for each cluster count using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    seeds, _ = _select_seeds(features, weights, max(cluster_counts), random)
    return [
        _pad_or_truncate_centres(n_clusters, features[seeds])
        for n_clusters in cluster_counts
    ]


def merged_starts(
    features: np.ndarray,
    weights: np.ndarray,
    cluster_counts: Sequence[int],
    random: np.random.Generator,
) -> list[np.ndarray]:
    """Initialise centres for each cluster count by overseeding, then merging the closest clusters (Ward, 1963).

    These rarely converge to a poor local optimum, but are less diverse than those from ``spread_starts``.
    """
    seeds, assignments = _select_seeds(
        features, weights, OVERSEEDING_FACTOR * max(cluster_counts), random
    )
    member_weights = (assignments == np.arange(len(seeds))[:, None]) * weights
    sizes = member_weights.sum(axis=1)
    sums = member_weights @ features
    centres = {}
    for n_clusters in sorted(cluster_counts, reverse=True):
        while len(sizes) > n_clusters:
            target, source = _find_min_cost_merge(sums / sizes[:, None], sizes)
            sizes[target] += sizes[source]
            sums[target] += sums[source]
            sizes = np.delete(sizes, source)
            sums = np.delete(sums, source, axis=0)
        centres[n_clusters] = _pad_or_truncate_centres(
            n_clusters, sums / sizes[:, None]
        )
    return [centres[n_clusters] for n_clusters in cluster_counts]


def _sample_by_distance(
    block: PointBlock, candidates: np.ndarray, number: int
) -> np.ndarray:
    """Sample points in proportion to weight times squared distance by taking the smallest exponential keys."""
    rates = block.weights.sum(axis=1)
    if len(candidates):
        rates = rates * (block.norms + block.excess_distances(candidates).min(axis=0))
    is_eligible = rates > 0
    sampling_keys = (
        -np.log1p(-(block.draws[is_eligible] * 2 ** (_BITS_PER_PASS * number) % 1))
        / rates[is_eligible]
    )
    return _select_top_candidates(
        np.column_stack([sampling_keys, block.rows[is_eligible]])
    )


def _select_top_candidates(*arrivals: np.ndarray) -> np.ndarray:
    rows = np.vstack(arrivals)
    return rows[np.argsort(rows[:, 0])[:CANDIDATES_PER_PASS]]


def _sum_candidate_weights(block: PointBlock, candidates: np.ndarray) -> np.ndarray:
    assignments = block.excess_distances(candidates).argmin(axis=0)
    return np.column_stack(
        [
            np.bincount(assignments, weights, len(candidates))
            for weights in block.weights.T
        ]
    )


def _select_seeds(
    features: np.ndarray,
    weights: np.ndarray,
    max_seeds: int,
    random: np.random.Generator,
) -> tuple[list[int], np.ndarray]:
    """Return the row indices of up to ``max_seeds`` distinct seeds and each point's nearest-seed assignment."""
    norms = (features**2).sum(axis=1)
    seeds = []
    assignments = np.zeros(len(features), int)
    min_distances = np.full(len(features), np.inf)
    sampling_weights = weights
    while len(seeds) < max_seeds and sampling_weights.any():
        n_trials = CANDIDATES_PER_SEED if seeds else 1
        candidates = random.choice(
            len(features), n_trials, p=sampling_weights / sampling_weights.sum()
        )
        distances = (
            norms[candidates, None] + norms - 2 * features[candidates] @ features.T
        ).clip(0)
        best = (np.minimum(min_distances, distances) @ weights).argmin()
        distances[best, candidates[best]] = 0.0
        assignments[distances[best] < min_distances] = len(seeds)
        seeds.append(candidates[best])
        min_distances = np.minimum(min_distances, distances[best])
        sampling_weights = weights * min_distances
    return seeds, assignments


def _find_min_cost_merge(means: np.ndarray, sizes: np.ndarray) -> tuple[int, int]:
    """Return the pair of clusters whose merge least increases the within-cluster sum of squares."""
    products = means @ means.T
    distances = np.add.outer(np.diag(products), np.diag(products)) - 2 * products
    costs = distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
    np.fill_diagonal(costs, np.inf)
    return np.unravel_index(costs.argmin(), costs.shape)


def _pad_or_truncate_centres(n_clusters: int, centres: np.ndarray) -> np.ndarray:
    """Return the first ``n_clusters`` centres, repeated if there are too few, or zeros if there are none."""
    return np.resize(centres, (n_clusters, centres.shape[1]))
