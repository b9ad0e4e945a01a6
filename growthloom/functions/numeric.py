"""Numeric helpers for missing values, binning and percentage thresholds."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthloom.functions.sql import finite_sql, is_finite_sql


def finite(name: str, otherwise: float | None = None) -> Column:
    """Cast a numeric or boolean column to double, replacing null, NaN and infinity with ``otherwise``."""
    return F.expr(finite_sql(name, otherwise))


def all_finite(*names: str) -> Column:
    """Return true where all the named columns are finite."""
    return F.expr(" AND ".join(map(is_finite_sql, names)))


def null_outside_range(name: str, below: float, at_least: float = -math.inf) -> Column:
    """Replace values outside ``at_least <= value < below`` with null."""
    value = F.col(name)
    return F.when((value >= at_least) & (value < below), value)


def snap_to_zero(name: str, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0."""
    value = F.col(name)
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def bin_number(value: Column, low: float, high: float, n_bins: int) -> Column:
    """Return the index of the equal-width bin containing ``value``. The last bin includes ``high``."""
    bin_index = (
        F.lit(0) if high == low else F.floor((n_bins * (value - low)) / (high - low))
    )
    return F.when(value.isNotNull(), F.least(bin_index, F.lit(n_bins - 1)).cast("int"))


def highest_percent_below(value: Column) -> Column:
    """Return the largest integer ``p`` in [0, 100] with ``value > p / 100``, or -1 if there is none.

    The nearest percent is checked against the inequality directly, because ``floor(100 * value)`` is off by
    one for values such as 0.29.
    """
    nearest = _nearest_percent(value)
    return F.when(value > nearest / 100, nearest).otherwise(nearest - 1)


def lowest_percent_above(value: Column) -> Column:
    """Return the smallest integer ``p`` in [0, 100] with ``value < p / 100``, or 101 if there is none."""
    nearest = _nearest_percent(value)
    return F.when(value < nearest / 100, nearest).otherwise(nearest + 1)


def _nearest_percent(value: Column) -> Column:
    return F.least(F.greatest(F.rint(100 * value), F.lit(0)), F.lit(100)).cast("int")
