"""One-hot and multi-hot encoding of categorical columns as 0/1 arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthloom.functions.columns import constant_array
from growthloom.functions.sql import level_code_sql

_WORD_BITS = 64


def encode_level(col_name: str, levels: Sequence) -> Column:
    """Encode a column's value as its 1-based index in ``levels``, or 0 for null and unseen values."""
    return F.expr(level_code_sql(col_name, levels))


def one_hot(code: Column, n_levels: int) -> Column:
    """One-hot encode a level code by slicing a constant array with a single 1 at its centre."""
    padding = [0] * n_levels
    return F.slice(
        constant_array([*padding, 1, *padding]), n_levels + 2 - code, n_levels
    )


def collect_bitmask(code: Column, n_levels: int) -> Column:
    """Aggregate a group's level codes into a bitmask, using a fixed-size aggregation buffer."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), code % _WORD_BITS)
    words = range(n_levels // _WORD_BITS + 1)
    return F.array(
        *(
            F.bit_or(F.when(_word_index(code) == word, bit).otherwise(0))
            for word in words
        )
    )


def multi_hot(bitmask: Column, n_levels: int) -> Column:
    """Expand a ``collect_bitmask`` result into a multi-hot array. ``one_hot`` is much faster for one code."""

    def is_set(_: Column, index: Column) -> Column:
        code = index + 1
        return F.getbit(F.get(bitmask, _word_index(code)), code % _WORD_BITS).cast(
            "int"
        )

    return F.transform(F.array_repeat(F.lit(0), n_levels), is_set)


def decode_level(indicators: Column, levels: Sequence) -> Column:
    """Return the level of the last 1 in an indicator array, or null if there is none."""
    position_from_end = F.nullifzero(F.array_position(F.reverse(indicators), 1)).cast(
        "int"
    )
    return F.try_element_at(constant_array(levels), -position_from_end)


def _word_index(code: Column) -> Column:
    return (code / _WORD_BITS).cast("int")
