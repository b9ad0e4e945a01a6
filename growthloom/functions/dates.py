"""Strict parsing of dates and timezone-naive timestamps. Malformed or invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Validate the format first, as Spark's casts also accept padding, short fields, time zones and year 0000.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_date_strict(col_name: str) -> Column:
    """Parse a ``YYYY-MM-DD`` string column as a date."""
    return _cast_if_matches(col_name, _DATE_PATTERN, "date")


def parse_timestamp_strict(col_name: str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` strings as ``timestamp_ntz``, independent of the session time zone."""
    return _cast_if_matches(
        col_name, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz"
    )


def parse_and_filter(df: DataFrame, col_name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as ``col_name`` and keep the rows where it is not null.

    A plain filter would be pushed below the projection and parse every row twice. The ``explode`` blocks
    predicate pushdown for this column while still allowing it for other columns.
    """
    return df.withColumn(col_name, F.explode(F.array(parsed))).filter(
        F.col(col_name).isNotNull()
    )


def _cast_if_matches(col_name: str, pattern: str, data_type: str) -> Column:
    text = F.col(col_name)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
