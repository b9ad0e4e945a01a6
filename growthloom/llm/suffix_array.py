"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), run within a single task.

For any two positions, some shift smaller than ``COVER_PERIOD`` maps both into the cover sample. Once the
sampled suffixes are ranked, two suffixes that share their first ``COVER_PERIOD`` bytes can be ordered with one
rank comparison, regardless of their common prefix length. Sort keys are materialized one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from growthloom.llm.batches import differs_from_previous

COVER_PERIOD = 64
# Every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BUCKET = 2048

_IN_COVER = np.isin(
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
_SHIFTS = (_IN_COVER[:, None] & _IN_COVER).argmax(axis=2)
_COVER_INDEX = np.cumsum(_IN_COVER[0]) - 1
_SPLITTER_STRIDE = 16


def sorted_suffixes(
    text: np.ndarray, starts: np.ndarray, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> Iterator[np.ndarray]:
    """Yield the suffix array for positions ``starts`` in the byte array ``text``, one bucket at a time."""
    padded = np.pad(text, (0, COVER_PERIOD))
    ranks = _rank_sample_suffixes(padded, len(text), bucket_suffixes)
    for order, is_group_start in _iter_sorted_buckets(padded, starts, bucket_suffixes):
        _break_ties(order, is_group_start, ranks)
        yield order


def mark_repeated_starts(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over ``text`` marking ``starts`` whose ``length``-byte prefix also occurs at another start.

    Suffixes with the same prefix are adjacent in the suffix array.
    """
    is_repeated = np.zeros(len(text), bool)
    prefixes = _substring_view(text, f"S{length}")
    previous_suffix = starts[:0]
    for bucket in sorted_suffixes(text, starts):
        order = np.concatenate([previous_suffix, bucket])
        pairs = np.flatnonzero(np.diff(text[order + (length - 1)]) == 0)
        pairs = pairs[prefixes[order[pairs]] == prefixes[order[pairs + 1]]]
        is_repeated[order[pairs]] = is_repeated[order[pairs + 1]] = True
        previous_suffix = order[-1:]
    return is_repeated


def _substring_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view with one ``dtype`` value starting at each byte offset."""
    return np.ndarray(
        max(len(text) - np.dtype(dtype).itemsize + 1, 0), dtype, text, strides=(1,)
    )


def _iter_sorted_buckets(
    padded: np.ndarray, starts: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield range-partitioned suffix buckets sorted by ``COVER_PERIOD``-byte prefix, with tie group start masks."""
    range_keys = _substring_view(padded, ">u8")[starts].astype(np.uint64)
    splitters = np.unique(
        np.sort(range_keys[::_SPLITTER_STRIDE])[:: max(size // _SPLITTER_STRIDE, 1)]
    )
    bucket_ids = np.searchsorted(splitters, range_keys).astype(
        np.min_scalar_type(len(splitters))
    )
    prefixes = _substring_view(padded, f"S{COVER_PERIOD}")
    for bucket in np.split(
        starts[np.argsort(bucket_ids, kind="stable")],
        np.cumsum(np.bincount(bucket_ids))[:-1],
    ):
        keys = prefixes[bucket]
        order = np.argsort(keys)
        yield bucket[order], differs_from_previous(keys[order])


def _rank_sample_suffixes(
    padded: np.ndarray, length: int, bucket_suffixes: int
) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling, in multiples of the cover period.

    Positions past the end rank lowest, furthest first, so a suffix sorts before any suffix it is a prefix of.
    """
    positions = np.add.outer(
        np.arange(0, length + 2 * COVER_PERIOD, COVER_PERIOD), DIFFERENCE_COVER
    ).ravel()
    ranks = -1 - np.arange(len(positions))
    buckets = _iter_sorted_buckets(
        padded, positions[positions < length], bucket_suffixes
    )
    starts, is_group_start = map(np.concatenate, zip(*buckets))
    samples = _sample_index(starts)
    indices = np.arange(len(starts))
    step = len(DIFFERENCE_COVER)
    while len(samples):
        ranks[samples] = np.maximum.accumulate(indices * is_group_start)
        tied = _is_tied(is_group_start)
        samples, indices = samples[tied], indices[tied]
        keys = ranks[samples] * 2 * len(ranks) + ranks[samples + step]
        order = np.argsort(keys)
        samples = samples[order]
        is_group_start = differs_from_previous(keys[order])
        step = 2 * step
    return ranks


def _break_ties(
    order: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> None:
    """Quicksort all tie groups in a bucket at once, in place, comparing suffixes by sample rank."""
    indices = np.arange(len(order))
    while (tied := _is_tied(is_group_start)).any():
        indices = indices[tied]
        is_group_start = is_group_start[tied]
        suffixes = order[indices]
        group_ids = np.cumsum(is_group_start) - 1
        group_starts = np.flatnonzero(is_group_start)
        pivots = suffixes[
            (group_starts + np.append(group_starts[1:], len(indices))) // 2
        ][group_ids]
        shifts = _SHIFTS[suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
        comparisons = np.sign(
            ranks[_sample_index(suffixes + shifts)]
            - ranks[_sample_index(pivots + shifts)]
        )
        keys = 3 * group_ids + comparisons
        permutation = np.argsort(keys, kind="stable")
        order[indices], is_group_start = suffixes[permutation], differs_from_previous(
            keys[permutation]
        )


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // COVER_PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions % COVER_PERIOD]
    )
