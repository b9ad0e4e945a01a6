"""Per-column value counts, computed once and reused across univariate reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growthloom.functions.columns import constant_array, explode_literals, alias_columns
from growthloom.functions.sql import quoted
from growthloom.operators.stacking import unpivot_as_text


def count_column_values(
    df: DataFrame, label_col: str | None = None, categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` per ``column_name`` and ``value_text`` in a single scan. NaN is counted as null.

    If a boolean ``label_col`` is given, ``n_true`` and ``n_false`` hold the counts by label for
    ``categorical_cols``. Both are zero for all other columns.
    """
    # Adding zero normalizes -0.0 to 0.0.
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    normalized_df = df.withColumns(
        {name: F.nanvl(quoted(name), F.lit(None)) + 0.0 for name in float_cols}
    )
    id_cols = []
    count_exprs = {"n_rows": F.count("*")}
    if label_col:
        categorical_indices = [
            index for index, name in enumerate(df.columns) if name in categorical_cols
        ]
        label = F.when(
            F.col("column_no").isin(categorical_indices), F.col(quoted(label_col))
        )
        id_cols.append(quoted(label_col))
        count_exprs.update(n_true=F.count_if(label), n_false=F.count_if(~label))
    return (
        unpivot_as_text(normalized_df, df.columns, id_cols, numbered=True)
        .groupBy("column_no", "value_text")
        .agg(*alias_columns(**count_exprs))
        .select(
            F.get(constant_array(df.columns), "column_no").alias("column_name"),
            "value_text",
            *count_exprs,
        )
    )


def to_weighted_rows(
    counts_df: DataFrame, schema: StructType, label_col: str | None = None
) -> DataFrame:
    """Convert value counts for the columns in ``schema`` to typed rows weighted by ``n_rows``.

    Each row populates one column and leaves the others null, so the result suits univariate analyses that
    ignore nulls. With ``label_col``, each categorical value gets one row per observed non-null label, which
    is stored in that column.
    """
    column_name = F.col("column_name")
    value = F.col("value_text")
    weighted_df = counts_df.filter(column_name.isin(schema.names))
    extra_cols = ["n_rows"]
    if label_col:
        weighted_df = (
            weighted_df.withColumn("outcome", explode_literals([True, False]))
            .withColumn("n_rows", F.expr("IF(outcome, n_true, n_false)"))
            .filter("n_rows > 0")
        )
        extra_cols.append(F.col("outcome").alias(label_col))
    typed_cols = {
        field.name: F.when(column_name == field.name, value).cast(field.dataType)
        for field in schema
    }
    return weighted_df.select(*alias_columns(**typed_cols), *extra_cols)
