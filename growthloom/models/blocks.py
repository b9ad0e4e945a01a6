"""Compute table-wide matrix statistics that are too wide for column expressions.

Each task splits Arrow batches of numeric rows into small blocks and reduces them to one partial aggregate.
Partials are merged by tree aggregation, so no process receives more than ``FAN_IN`` arrays, or fewer if they
are large. Tasks are stateless and safe to retry.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

import growthloom

FAN_IN = 64
MAX_BLOCK_ROWS = 2500
MAX_BLOCK_CELLS = 2**22
MAX_MERGED_CELLS = 2**25

_PARTIALS_SCHEMA = "slot bigint, summary binary"

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(growthloom)

SummariseFunction = Callable[[np.ndarray], np.ndarray]
MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def aggregate_blocks(
    df: DataFrame,
    summarise: SummariseFunction,
    merge: MergeFunction = np.add,
    n_partitions: int | None = None,
    working_width: int = 1,
    summary_cells: int = 1,
    fan_in: int = FAN_IN,
) -> np.ndarray | None:
    """Apply ``summarise`` to each block (nulls become NaN) and merge the results. Return None for empty input.

    ``working_width`` is the number of values per row that ``summarise`` holds in memory, and ``summary_cells``
    is its approximate output size. Pass ``n_partitions``, if known, to avoid planning the input twice.
    """
    block_rows = min(MAX_BLOCK_ROWS, math.ceil(MAX_BLOCK_CELLS / working_width))
    fan_in = max(min(fan_in, MAX_MERGED_CELLS // summary_cells), 2)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            matrix = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                float,
            ).T
            for start in range(0, batch.num_rows, block_rows):
                summary = summarise(matrix[start : start + block_rows])
                acc = summary if acc is None else merge(acc, summary)
        if acc is not None:
            yield pa.record_batch(
                {"slot": [TaskContext.get().partitionId()], "summary": [_to_bytes(acc)]}
            )

    def merge_group(partials: pa.Table) -> pa.Table:
        parent_slot = partials["slot"][0].as_py() // fan_in
        return pa.table(
            {
                "slot": [parent_slot],
                "summary": [_to_bytes(_merge_in_order(partials, merge))],
            }
        )

    partials_df = df.mapInArrow(aggregate_partition, _PARTIALS_SCHEMA)
    n_partials = n_partitions or df.rdd.getNumPartitions()
    while n_partials > fan_in:
        groups = partials_df.selectExpr("*", f"slot DIV {fan_in} AS parent").groupBy(
            "parent"
        )
        partials_df = groups.applyInArrow(merge_group, _PARTIALS_SCHEMA)
        n_partials = math.ceil(n_partials / fan_in)
    collected = partials_df.toArrow()
    return _merge_in_order(collected, merge) if collected.num_rows else None


def _to_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def _merge_in_order(partials: pa.Table, merge: MergeFunction) -> np.ndarray:
    return reduce(
        merge,
        (
            np.load(io.BytesIO(data.as_py()))
            for data in partials.sort_by("slot")["summary"]
        ),
    )
