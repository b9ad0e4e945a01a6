"""Distributed running totals for groups that may be too large for a single task."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthloom.sources.workspace import broadcast_if_small, checkpoint_df

ROWS_PER_RANGE = 100_000
MAX_RANGES = 20_000


def running_totals(
    df: DataFrame,
    group_col: str,
    order_col: str,
    value_col: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add the exclusive running sum (``before``) and the ``total`` of ``value_col`` within each group.

    ``df`` must be checkpointed and have one row per group and finite ``order_col`` value, so that frequent
    values cannot cause skew. Above ``rows_per_range`` rows, it is range-partitioned at approximate quantiles.
    Ranges are summed in parallel, then offset by the totals of the preceding ranges. The boundaries only
    affect load balancing; the result is always exact.
    """
    n_ranges = min(math.ceil(df.count() / rows_per_range), MAX_RANGES)
    if n_ranges <= 1:
        return _with_cumulative_sum(df, [group_col], order_col, value_col)

    quantiles = df.approxQuantile(
        order_col, [index / n_ranges for index in range(1, n_ranges)], 0.25 / n_ranges
    )
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_range"
    ).transform(df)
    range_sums = bucketed_df.groupBy(group_col, "_range").agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = _with_cumulative_sum(range_sums, [group_col], "_range", value_col).select(
        group_col, "_range", F.col("before").alias("_offset"), "total"
    )
    return (
        _with_cumulative_sum(bucketed_df, [group_col, "_range"], order_col, value_col)
        .drop("total")
        .join(broadcast_if_small(checkpoint_df(offsets)), [group_col, "_range"])
        .select(*df.columns, F.expr("_offset + before AS before"), "total")
    )


def _with_cumulative_sum(
    df: DataFrame, partition_cols: list[str], order_col: str, value_col: str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_expr = F.sum(value_col)
    return df.withColumns(
        {
            "before": sum_expr.over(running_window) - F.col(value_col),
            "total": sum_expr.over(full_window),
        }
    )
