"""Deterministic sampling and train/test splits, including exact-size variants that avoid a global sort."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from growthloom.functions.draws import is_sampled, fast_hash_uniform, md5_uniform


def sample_fraction(
    df: DataFrame, key: str, fraction: float, salt: str = "sample"
) -> DataFrame:
    """Sample about ``fraction`` of the rows in one pass, keeping those whose hash-based ``draw`` is below it."""
    return df.filter(is_sampled(salt, key, fraction)).withColumn(
        "draw", md5_uniform(salt, key)
    )


def exact_sample(
    df: DataFrame, key: str, fraction: float, salt: str = "sample"
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, keeping those with the smallest hash-based ``draw``.

    The sample size is rounded half to even. ``key`` breaks ties between draws and must be unique and non-null.
    """
    row_count = df.count()
    draw = md5_uniform(salt, key)
    [in_sample] = build_exact_sample_filters(
        df, [draw], key, round(row_count * Fraction(str(fraction))), row_count
    )
    return df.filter(in_sample).withColumn("draw", draw)


def exact_split(
    df: DataFrame, key: str, test_fraction: float, salt: str = "split"
) -> DataFrame:
    """Add a ``side`` column: 'test' for exactly ``test_fraction`` of the rows (rounded up), otherwise 'train'."""
    row_count = df.count()
    test_size = math.ceil(row_count * Fraction(str(test_fraction)))
    [is_test] = build_exact_sample_filters(
        df, [fast_hash_uniform(salt, key)], key, test_size, row_count
    )
    return df.withColumn("side", F.when(is_test, "test").otherwise("train"))


def build_exact_sample_filters(
    df: DataFrame,
    draws: Sequence[Column],
    key: str,
    size: int,
    row_count: int,
    deviations: float = 6.0,
) -> list[Column]:
    """Build one filter per uniform draw column, selecting the ``size`` rows with the smallest values.

    The cutoff is expected within a few standard deviations of ``size / row_count`` (Meng, 2013). Rows below
    that interval are only counted, so just the ``O(sqrt(size))`` rows inside it are ranked. If a cutoff falls
    outside the interval, the search is retried with wider bounds.
    """
    if not 0 < size < row_count:
        return [F.lit(size > 0)] * len(draws)
    tie_breaker = F.col(key)
    draws_df = df.select(
        tie_breaker.alias("key"), F.posexplode(F.array(*draws)).alias("series", "draw")
    )
    margin = deviations * (math.sqrt(size) + 1)
    while True:
        cutoffs = _collect_rows_at_rank(
            draws_df,
            size,
            low=(size - margin) / row_count,
            high=(size + margin) / row_count,
        )
        if len(cutoffs) == len(draws):
            return [
                (draw <= cutoff.draw)
                & ((draw < cutoff.draw) | (tie_breaker <= cutoff.key))
                for draw, cutoff in zip(draws, cutoffs)
            ]
        if margin > row_count:
            raise ValueError(
                f"an exact sample needs a unique, non-null key, which {key} is not"
            )
        margin *= 4


def _collect_rows_at_rank(
    draws_df: DataFrame, rank: int, low: float, high: float
) -> list[Row]:
    """Collect the row at ``rank`` in each series, if its draw is in ``[low, high)``.

    Rows below ``low`` are aggregated into a single count per series.
    """
    draw = F.col("draw")
    in_range = draw >= low
    ranked_df = (
        draws_df.filter(draw < high)
        .groupBy(
            "series",
            F.when(in_range, draw).alias("draw"),
            F.when(in_range, F.col("key")).alias("key"),
        )
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY series ORDER BY draw NULLS FIRST, key) AS rank",
        )
    )
    return sorted(
        ranked_df.filter("draw IS NOT NULL").filter(F.col("rank") == rank).collect()
    )
