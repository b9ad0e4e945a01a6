"""Anchors (minimizers) of fixed-length text windows, following Roberts et al. (2004).

A window's anchor is the minimum hash of its k-grams, where k is a third of the window length. It depends only
on the window's bytes, so identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from growthloom.llm.batches import differs_from_previous, concat_ranges
from growthloom.llm.text_blocks import mix_hashes

_WINDOWS_PER_BATCH = 2**17
_BYTE_HASHES = mix_hashes(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x2545F4914F6CDD1D


class WindowRuns(NamedTuple):
    """Runs of ``sizes`` consecutive windows beginning at ``starts``, each within one text and sharing one anchor.

    ``digests`` holds the hash of the bytes each run covers. ``recurs`` flags runs in which the anchor occurs
    more than once; these may contain duplicate windows.
    """

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray
    recurs: np.ndarray

    def only(self, selector: np.ndarray) -> WindowRuns:
        """Select runs by boolean mask or index array."""
        return WindowRuns(*(field[selector] for field in self))

    def at_most(self, max_size: int) -> WindowRuns:
        """Split long runs into chunks of at most ``max_size`` windows."""
        chunk_counts = -(-self.sizes // max_size)
        chunks = self.only(np.repeat(np.arange(len(chunk_counts)), chunk_counts))
        offsets = max_size * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        return chunks._replace(
            starts=chunks.starts + offsets,
            sizes=np.minimum(chunks.sizes - offsets, max_size),
        )


def find_anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> WindowRuns:
    """Group all windows of ``length`` bytes into runs by anchor, excluding those that cross a text boundary."""
    anchor_length = max(length // 3, 1)
    n_candidates = length - anchor_length + 1
    split_points = np.union1d(bounds, bounds - (length - 1))
    batches = [
        WindowRuns(
            *(np.zeros(0, dtype) for dtype in (int, int, np.uint64, np.uint64, bool))
        )
    ]
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + length - 1], anchor_length
        )
        minimizers = _rolling_reduce(
            hashes, n_candidates, lambda left, right, step: np.minimum(left, right)
        )
        is_run_start = differs_from_previous(minimizers)
        is_run_start[
            split_points[_find_range_slice(split_points, offset, len(is_run_start))]
            - offset
        ] = True
        starts = np.flatnonzero(is_run_start)
        sizes = np.diff(starts, append=len(is_run_start))
        prefix_sums = np.cumulative_sum(hashes, include_initial=True)
        digests = prefix_sums[starts + sizes + n_candidates - 1] - prefix_sums[starts]
        recurs = np.logical_or.reduceat(
            ~is_run_start & (hashes[n_candidates - 1 :] == minimizers), starts
        )
        batches.append(
            WindowRuns(
                starts + offset,
                sizes,
                mix_hashes(minimizers[starts]),
                mix_hashes(digests),
                recurs,
            )
        )
    runs = WindowRuns(*map(np.concatenate, zip(*batches)))
    return runs.only(
        runs.starts + length
        <= bounds[np.searchsorted(bounds, runs.starts, side="right")]
    )


def split_runs_into_windows(
    data: np.ndarray, runs: WindowRuns, length: int
) -> WindowRuns:
    """Split ``runs`` into single-window runs, each anchored by the hash of the full window."""
    starts = concat_ranges(runs.starts, runs.sizes)
    hashes = np.empty(len(starts), np.uint64)
    for offset in np.unique(starts // _WINDOWS_PER_BATCH) * _WINDOWS_PER_BATCH:
        batch_slice = _find_range_slice(starts, offset, _WINDOWS_PER_BATCH)
        batch_hashes = _rolling_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + length - 1], length
        )
        hashes[batch_slice] = mix_hashes(batch_hashes[starts[batch_slice] - offset])
    return WindowRuns(
        starts, np.ones_like(starts), hashes, hashes, np.zeros(len(starts), bool)
    )


def _find_range_slice(sorted_values: np.ndarray, start: int, size: int) -> slice:
    return slice(*np.searchsorted(sorted_values, [start, start + size]))


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        return left * np.uint64(pow(_BASE, step, 2**64)) + right

    return _rolling_reduce(_BYTE_HASHES.take(data), length, combine_hashes)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the width covered."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values
