"""Correlations between a feature space's measures and all its features, with pairwise deletion of nulls.

There are too many pairs to use one aggregate per pair, and MLlib's correlation matrix does not support
pairwise deletion. Instead, each task multiplies null-masked blocks of the measures and sums the measures by
category code. The partial moments are then merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from growthloom.models.blocks import aggregate_blocks
from growthloom.models.encoding import FeatureSpace
from growthloom.settings import check_memory_limit


class MeasureCorrelations(NamedTuple):
    """Pairwise ``counts`` and Pearson ``correlations`` (NaN for constants), indexed by feature and measure.

    ``level_counts`` holds the number of rows where each indicator is 1, out of ``n_rows``.
    """

    counts: np.ndarray
    correlations: np.ndarray
    level_counts: np.ndarray
    n_rows: int


class PairMoments(NamedTuple):
    """Square matrices whose entry (i, j) is computed over rows where features i and j are both non-null.

    ``means`` and ``squares`` refer to feature i; ``squares`` and ``products`` are centred sums.
    """

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def correlate_measures(df: DataFrame, space: FeatureSpace) -> MeasureCorrelations:
    """Correlate each measure with each feature in one scan. Per-row cost is independent of category cardinality."""
    n_measures = len(space.measures)
    cardinalities = np.diff(space.boundaries)
    # An extra constant column is appended to the measures to count rows.
    shape = (4, n_measures + 1, n_measures + 1)
    split = np.prod(shape)
    n_cells = int(split + 2 * shape[1] * cardinalities.sum())
    check_memory_limit(
        df.sparkSession, 8 * n_cells, f"the moments of {space.boundaries[-1]} features"
    )

    def summarise_block(rows: np.ndarray) -> np.ndarray:
        measures = np.column_stack([rows[:, :n_measures], np.zeros(len(rows))])
        level_stats = _level_sums(
            measures, rows[:, n_measures:].astype(int), cardinalities
        )
        return np.append(_block_moments(measures), level_stats)

    def merge_summaries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        moments = _merge_moments(
            left[:split].reshape(shape), right[:split].reshape(shape)
        )
        return np.append(moments, left[split:] + right[split:])

    totals = aggregate_blocks(
        space.encode(df), summarise_block, merge_summaries, summary_cells=n_cells
    )
    totals = np.zeros(n_cells) if totals is None else totals
    return _compute_correlations(
        PairMoments(*totals[:split].reshape(shape)),
        totals[split:].reshape(-1, 2, shape[1]),
    )


def _compute_correlations(
    moments: PairMoments, level_stats: np.ndarray
) -> MeasureCorrelations:
    """Compute correlations from moments, excluding the trailing constant column from the result."""
    scale = np.sqrt(moments.squares) * np.sqrt(moments.squares.T)
    products = (moments.products + moments.products.T) / 2
    np.fill_diagonal(products, np.diag(scale))

    n, mean, squares = (np.diag(matrix) for matrix in moments[:3])
    level_counts = level_stats[:, 0]
    sums = level_stats[:, 1]
    scale = np.vstack(
        [
            scale[:-1],
            np.sqrt(level_counts * (n - level_counts) / np.maximum(n, 1) * squares),
        ]
    )
    products = np.vstack([products[:-1], sums - level_counts * mean])
    counts = np.vstack(
        [moments.counts[:-1], np.broadcast_to(n, level_counts.shape)]
    ).astype(np.int64)
    correlations = np.divide(
        products, scale, out=np.full_like(scale, np.nan), where=scale > 0
    ).clip(-1, 1)
    return MeasureCorrelations(
        counts[:, :-1], correlations[:, :-1], level_counts[:, -1], int(n[-1])
    )


def _level_sums(
    measures: np.ndarray, codes: np.ndarray, cardinalities: Sequence[int]
) -> np.ndarray:
    """Return one row per category level with the measures' non-null counts followed by their sums."""
    agg_inputs = np.vstack([~np.isnan(measures.T), np.nan_to_num(measures.T)])
    sums = [
        np.column_stack(
            [
                np.bincount(category_codes, values, n_levels + 1)[1:]
                for values in agg_inputs
            ]
        )
        for category_codes, n_levels in zip(codes.T, cardinalities)
    ]
    return np.vstack([np.zeros((0, len(agg_inputs))), *sums])


def _block_moments(features: np.ndarray) -> np.ndarray:
    not_null = ~np.isnan(features)

    # Features without nulls share one all-true row mask, so aggregate per mask rather than per feature.
    cols_with_nulls = np.flatnonzero(~not_null.all(axis=0))
    row_masks = np.column_stack(
        [np.ones(len(features), bool), not_null[:, cols_with_nulls]]
    )
    mask_indices = np.zeros(features.shape[1], int)
    mask_indices[cols_with_nulls] = np.arange(1, len(cols_with_nulls) + 1)

    # Sums of binary features are exact. Centre the others on their median, which is robust to outliers.
    non_binary_cols = np.flatnonzero(
        (not_null & (features != 0) & (features != 1)).any(axis=0)
    )
    non_binary_values = features[:, non_binary_cols]
    origin = np.zeros(features.shape[1])
    origin[non_binary_cols] = [np.nanmedian(column) for column in non_binary_values.T]
    shifted = np.where(not_null, features - origin, 0.0)

    counts, sums, raw_squares = (
        x.T @ row_masks.astype(float) for x in (not_null, shifted, shifted**2)
    )
    offsets = sums / np.maximum(counts, 1)
    means = np.where(counts > 0, offsets + origin[:, None], 0.0)
    squares = (raw_squares - sums * offsets).clip(0)

    # Force zero variance for constant features so that rounding error cannot produce spurious correlations.
    for mask_index, row_mask in enumerate(row_masks.T):
        selected = non_binary_values[row_mask]
        min_values = np.fmin.reduce(selected, axis=0, initial=np.inf)
        is_constant = min_values == np.fmax.reduce(selected, axis=0, initial=-np.inf)
        means[non_binary_cols[is_constant], mask_index] = min_values[is_constant]
        squares[non_binary_cols[is_constant], mask_index] = 0.0

    products = shifted.T @ shifted - sums[:, mask_indices] * offsets[:, mask_indices].T
    return np.stack(
        [
            counts[:, mask_indices],
            means[:, mask_indices],
            squares[:, mask_indices],
            products,
        ]
    )


def _merge_moments(stacked_left: np.ndarray, stacked_right: np.ndarray) -> np.ndarray:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    left = PairMoments(*stacked_left)
    right = PairMoments(*stacked_right)
    counts = left.counts + right.counts
    delta = right.means - left.means
    right_weight = right.counts / np.maximum(counts, 1)
    merged = PairMoments(
        counts=counts,
        means=left.means + delta * right_weight,
        squares=left.squares
        + right.squares
        + delta * delta * left.counts * right_weight,
        products=left.products
        + right.products
        + delta * delta.T * left.counts * right_weight,
    )
    return np.stack(merged)
