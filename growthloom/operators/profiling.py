"""Data profiling: missing values, value frequencies, threshold shares and group means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.columns import explode_rows, alias_columns, sum_if
from growthloom.functions.numeric import all_finite, finite
from growthloom.operators.stacking import unpivot_as_text, unpivot_finite
from growthloom.operators.tally import count_column_values
from growthloom.sources.tables import create_local_df

CONFIDENCE_Z_SCORE = 1.96

_KIND_BY_DATA_TYPE = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "integer"),
    **dict.fromkeys(("float", "double"), "float"),
    "boolean": "boolean",
}


def profile_columns(
    df: DataFrame, precomputed_counts: DataFrame | None = None
) -> DataFrame:
    """Return each column's kind, missing count (null, NaN or empty string) and exact distinct count.

    Pass an existing ``count_column_values(df)`` result as ``precomputed_counts`` to avoid another scan.
    """
    kinds = {
        name: _KIND_BY_DATA_TYPE.get(data_type, "text") for name, data_type in df.dtypes
    }
    is_missing = F.expr("value_text IS NULL OR value_text = ''")
    agg_exprs = alias_columns(
        n_rows=F.sum("n_rows"),
        n_missing=sum_if(is_missing, "n_rows"),
        n_distinct=F.count_if(~is_missing),
    )
    counts = (
        count_column_values(df) if precomputed_counts is None else precomputed_counts
    )
    column_stats = counts.groupBy("column_name").agg(*agg_exprs)
    return (
        create_local_df(
            df.sparkSession, kinds.items(), "column_name string, kind string"
        )
        .join(column_stats, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (n_distinct)",
            "try_divide(n_missing, n_rows) AS missing_share",
            "n_distinct",
            "n_distinct = 1 AS is_constant",
        )
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Return the count, share and natural log of the count for each non-null value in the columns.

    With ``by``, values are counted within each non-null group. A column may have as many distinct values as
    rows, so totals are joined back instead of computed over a window. For pre-aggregated input, where each
    value appears once per column and group, ``frequency`` names the count column.
    """
    keys = [*by, "column_name"]
    filtered_df = df.dropna(subset=list(by)) if by else df
    id_cols = [*by, frequency] if frequency else by
    unpivoted = unpivot_as_text(filtered_df, columns, id_cols).filter(
        "value_text IS NOT NULL"
    )
    if frequency:
        counts = unpivoted.select(*keys, "value_text", F.col(frequency).alias("n_rows"))
    else:
        counts = unpivoted.groupBy(*keys, "value_text").agg(
            F.count("*").alias("n_rows")
        )
    totals = counts.groupBy(*keys).agg(F.sum("n_rows").alias("total"))
    can_broadcast = not by
    return counts.join(
        F.broadcast(totals) if can_broadcast else totals, keys
    ).selectExpr(
        "* EXCEPT (total)", "n_rows / total AS row_share", "ln(n_rows) AS log_n_rows"
    )


def threshold_share(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """For each column, count the rows that meet its condition, fail it, or have no finite value."""

    def build_count_exprs(name: str, condition: Column) -> dict[str, Column]:
        is_finite = all_finite(name)
        return {
            "column_name": F.lit(name),
            "n_true": F.count_if(is_finite & condition),
            "n_false": F.count_if(is_finite & ~condition),
            "n_missing": F.count("*") - F.count_if(is_finite),
        }

    return df.agg(
        explode_rows(build_count_exprs(*entry) for entry in conditions.items())
    ).selectExpr(
        "*",
        "try_divide(n_true, n_true + n_false) AS share_of_known",
        "try_divide(n_true, n_true + n_false + n_missing) AS share_of_all",
    )


def top_n_rows(df: DataFrame, column: str, key_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``column``, with their rank in ``place``.

    Nulls and NaNs sort last, and ties are broken by ``key_col``.
    """
    sort_order = [F.desc_nulls_last(column), F.asc(key_col)]
    top_df = (
        df.withColumn(column, F.nanvl(column, F.lit(None)))
        .orderBy(*sort_order)
        .limit(n)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def mean_confidence_intervals(
    df: DataFrame, by: Sequence[str], value_col: str, frequency: str | None = None
) -> DataFrame:
    """Compute ``n_rows``, the ``mean`` of ``value_col`` and its 95% normal confidence interval per group.

    The interval is null for a single observation. For pre-aggregated input, ``frequency`` names the column
    of frequency weights.
    """
    if frequency:
        weight = F.when(F.isnotnull(value_col), F.col(frequency)).otherwise(0)
        window = Window.partitionBy(*by)
        n_rows = F.sum(weight)
        total = F.sum(weight * F.col(value_col))
        df = df.withColumn(
            "_offset",
            F.col(value_col) - F.try_divide(total.over(window), n_rows.over(window)),
        )
        mean = F.try_divide(total, n_rows)
        stddev = F.sqrt(F.try_divide(F.sum(weight * F.pow("_offset", 2)), n_rows - 1))
    else:
        n_rows = F.count(value_col)
        mean = F.avg(value_col)
        stddev = F.stddev(value_col)
    margin = CONFIDENCE_Z_SCORE * stddev / F.sqrt(n_rows)
    return df.groupBy(*by).agg(
        *alias_columns(
            n_rows=n_rows, mean=mean, ci_low=mean - margin, ci_high=mean + margin
        )
    )


def mean_by_level(
    df: DataFrame, columns: Sequence[str], target_col: str, frequency: str | None = None
) -> DataFrame:
    """Compute ``mean_confidence_intervals`` of a numeric or boolean target per column and non-null level."""
    id_cols = ["_target", frequency] if frequency else ["_target"]
    unpivoted = unpivot_as_text(_with_target(df, target_col), columns, id_cols).filter(
        "value_text IS NOT NULL"
    )
    return mean_confidence_intervals(
        unpivoted, ["column_name", "value_text"], "_target", frequency
    )


def mean_by_value(df: DataFrame, columns: Sequence[str], target_col: str) -> DataFrame:
    """Compute ``mean_confidence_intervals`` of the target for every finite value of each numeric column."""
    unpivoted = unpivot_finite(_with_target(df, target_col), columns, ["_target"])
    return mean_confidence_intervals(unpivoted, ["column_name", "value"], "_target")


def _with_target(df: DataFrame, target_col: str) -> DataFrame:
    return df.withColumn("_target", finite(target_col)).filter("_target IS NOT NULL")
