"""Column helpers for projections and aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from growthloom.functions.sql import literal


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def constant_array(values: Iterable) -> Column:
    """Build an array literal in a single JVM call, whereas ``F.lit`` makes one call per element."""
    return F.expr(literal(values))


def explode_literals(values: Iterable) -> Column:
    """Explode a short list of literals, producing one row per value."""
    return F.explode(constant_array(values))


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row for each mapping of names to columns."""
    return F.inline(F.array(*(F.struct(*alias_columns(**row)) for row in rows)))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum a non-null column over the rows matching ``condition``, or return 0 if none match."""
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))


def group_total(value_col: str, *group_cols: str) -> Column:
    """Sum a column over a window partitioned by ``group_cols``. Intended for pre-aggregated rows."""
    return F.sum(value_col).over(Window.partitionBy(*group_cols))


def group_share(value_col: str, *group_cols: str) -> Column:
    """Return the row's value as a fraction of ``group_total``, or null if the total is 0."""
    return F.try_divide(value_col, group_total(value_col, *group_cols))
