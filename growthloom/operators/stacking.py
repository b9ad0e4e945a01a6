"""Unpivot columns to long format, so they can be analysed in a single scan with a fixed output schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import constant_array
from growthloom.functions.numeric import finite
from growthloom.functions.sql import quoted


def unpivot_columns(
    df: DataFrame,
    values: Mapping[str, Column],
    value_name: str,
    id_cols: Sequence[str] = (),
    numbered: bool = False,
) -> DataFrame:
    """Return one row per input row and entry of ``values``, with ``id_cols``, ``column_name`` and ``value_name``.

    If ``numbered`` is true, the entry's index, ``column_no``, replaces its name as a smaller grouping key.
    With dozens of columns, the built-in ``unpivot`` would generate a method too long for the JVM to compile.
    """
    index = F.col("_place")
    name = F.get(constant_array(values), "_place")
    return (
        df.select(*id_cols, F.array(*values.values()).alias("_values"))
        .select(*id_cols, F.posexplode_outer("_values").alias("_place", value_name))
        .select(
            *id_cols,
            index.alias("column_no") if numbered else name.alias("column_name"),
            value_name,
        )
    )


def unpivot_finite(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``value``, keeping only finite numbers."""
    return unpivot_columns(
        df, {name: finite(name) for name in columns}, "value", id_cols
    ).filter("value IS NOT NULL")


def unpivot_as_text(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    numbered: bool = False,
) -> DataFrame:
    """Cast ``columns`` to strings and unpivot them into ``value_text``, keeping nulls."""
    string_exprs = {name: F.col(quoted(name)).cast("string") for name in columns}
    return unpivot_columns(df, string_exprs, "value_text", id_cols, numbered)
