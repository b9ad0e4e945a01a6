"""Safe SQL string builders for the few expressions generated over many features or model parameters.

Parsing such an expression from a string takes a single JVM call. Building it from ``Column`` objects takes
thousands of calls in every training iteration.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from numbers import Integral, Real

_PLAIN_TEXT_PATTERN = re.compile(r"[A-Za-z0-9_ :]*")
_LEVELS_PER_SEARCH = 128


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a Python value or nested sequence as a SQL literal.

    Strings with special characters are hex-encoded, so values taken from the data are never subject to
    escaping rules or variable substitution.
    """
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, Integral):
        return f"({int(value)})"
    if isinstance(value, Real):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, Iterable):
        return array_sql(literal(item) for item in value)
    raise TypeError(f"no SQL literal for a {type(value).__name__}")


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each SQL expression with its key, for use in ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def array_sql(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def is_finite_sql(name: str) -> str:
    """Build a SQL predicate that is true for finite values and null for null input."""
    return f"(abs(double({quoted(name)})) < double('Infinity'))"


def finite_sql(name: str, otherwise: float | None = None) -> str:
    """Build SQL that casts a column to double, replacing null and non-finite values with ``otherwise``."""
    return f"IF({is_finite_sql(name)}, double({quoted(name)}), {literal(otherwise)})"


def level_code_sql(name: str, levels: Sequence) -> str:
    """Build SQL for the 1-based index of a column's value in ``levels``, or 0 if it is not found.

    Large sets of string or integer levels are split into hash buckets, so each row searches only one bucket.
    """
    if not levels:
        return "0"
    n_buckets = math.ceil(len(levels) / _LEVELS_PER_SEARCH)
    if n_buckets == 1 or type(levels[0]) not in (str, int):
        return f"int(coalesce(array_position({literal(levels)}, {quoted(name)}), 0))"
    values = [[] for _ in range(n_buckets)]
    codes = [[0] for _ in range(n_buckets)]
    for code, level in enumerate(levels, 1):
        bucket = zlib.crc32(str(level).encode()) % n_buckets
        values[bucket].append(level)
        codes[bucket].append(code)
    bucket_sql = f"int(crc32(string({quoted(name)})) % {n_buckets})"
    position_sql = (
        f"int(array_position({literal(values)}[{bucket_sql}], {quoted(name)}))"
    )
    return f"coalesce({literal(codes)}[{bucket_sql}][{position_sql}], 0)"
