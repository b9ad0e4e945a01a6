"""Helpers for processing Arrow batches of text as flat NumPy arrays.

Variable-length rows are concatenated into one array, with their offsets in ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20

Worker = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_slices(
    values: Column | str, worker_factory: Callable[[], Worker], result_type: str
) -> Column:
    """Apply a worker, created once per task, to a text or binary column in slices of bounded size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = worker_factory()
        for batch in batches:
            _, bounds = flatten_bytes(batch)
            slice_starts = run_starts(bounds[:-1] // SLICE_BYTES)
            for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
                yield worker(batch[start:end])
                # Workers are long-lived, and Arrow's memory pool would retain buffers of every size it allocated.
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in every filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(values)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of text or binary values. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the rows of a flat array as an Arrow binary array without copying the values."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets, starting at 0."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(differs_from_previous(values))


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))
