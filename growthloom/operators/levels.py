"""Collect the distinct values (levels) of dimension columns, such as tiers, stores and categories.

Levels become grid rows, indicator columns and model parameters, so they are collected to the driver as
lists. Exceeding the ``settings.MAX_MODEL_BYTES_SETTING`` limit raises an error; levels are never truncated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from growthloom.settings import check_memory_limit

_LOW_CARDINALITY_THRESHOLD = 1000
_BYTES_PER_ROW = 200


def collect_distinct_levels(df: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a column."""
    return sorted(row[0] for row in _collect_distinct_rows(df.select(column), [column]))


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Map each column to its sorted distinct non-null values.

    The columns are scanned together and must have the same type.
    """
    vocabulary = {column: [] for column in columns}
    unpivoted = df.unpivot([], list(columns), "column_name", "level")
    for column, level in sorted(_collect_distinct_rows(unpivoted, columns)):
        vocabulary[column].append(level)
    return vocabulary


def _collect_distinct_rows(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect the distinct rows whose last column is non-null.

    Low-cardinality results take a single scan. Larger ones are checked against the memory limit first.
    """
    distinct_df = df.filter(df[-1].isNotNull()).distinct()
    rows = distinct_df.take(_LOW_CARDINALITY_THRESHOLD + 1)
    if len(rows) <= _LOW_CARDINALITY_THRESHOLD:
        return rows
    estimated_bytes = distinct_df.select(
        F.sum(F.octet_length(df[-1].cast("string")) + _BYTES_PER_ROW)
    ).first()[0]
    check_memory_limit(
        df.sparkSession, estimated_bytes, f"the distinct values of {', '.join(columns)}"
    )
    return distinct_df.collect()
