"""Pearson correlations and principal components of encoded features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import constant_array, alias_columns
from growthloom.models.encoding import FeatureSpace
from growthloom.models.pairwise import correlate_measures
from growthloom.operators.ranking import running_totals
from growthloom.operators.stacking import unpivot_as_text, unpivot_finite
from growthloom.settings import check_memory_limit
from growthloom.sources.tables import create_local_df
from growthloom.sources.workspace import checkpoint_df

MIN_REPORTED_VARIANCE = 1e-8
# Correlations that differ by no more than this share a rank.
RANK_TOLERANCE = 1e-9

_BYTES_PER_MATRIX_CELL = 40


def correlation_matrix(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Compute Pearson ``r`` for every ordered feature pair over its ``n_pairs`` pairwise-complete rows.

    ``r`` is null if either feature is constant on those rows. Any number of indicators is supported.
    """
    feature_names = constant_array(space.names)
    first_index = F.explode(F.array_distinct(F.array("x", "y")))
    return (
        _lower_triangle_correlations(df, space)
        .withColumn("first", first_index)
        .select(
            *alias_columns(
                feature_x=F.get(feature_names, "first"),
                feature_y=F.get(feature_names, F.expr("x + y - first")),
            ),
            "n_pairs",
            "r",
        )
    )


def principal_variances(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Compute the sample variance of each principal component of the standardised features, largest first.

    Features are scaled by their population standard deviation, and constant features become 0.
    """
    n_features = space.boundaries[-1]
    check_memory_limit(
        df.sparkSession,
        _BYTES_PER_MATRIX_CELL * n_features**2,
        f"the eigenvalues of {n_features} features",
    )
    x, y, counts, r = (
        column.to_numpy()
        for column in _lower_triangle_correlations(df, space).toArrow().columns
    )
    correlations = np.zeros((n_features, n_features))
    correlations[x, y] = np.nan_to_num(r)
    n, rows = int(counts.max()), []
    if n > 1:
        variances = np.linalg.eigvalsh(correlations)[::-1][:n] * n / (n - 1)
        variances[variances < MIN_REPORTED_VARIANCE] = 0.0
        total = variances.sum()
        rows = [
            (rank, value, value / total if total else None)
            for rank, value in enumerate(variances, 1)
        ]
    schema = "component int, explained_variance double, variance_share double"
    return create_local_df(df.sparkSession, rows, schema)


def target_correlations(
    df: DataFrame, measures: Sequence[str], categories: Sequence[str], target: Column
) -> DataFrame:
    """Correlate each measure and category level with a boolean ``target``, treating a null target as false.

    Returns ``(feature, n_pairs, r)``. Only one column of the correlation matrix is computed, and no vocabulary
    is needed because an indicator's correlation is derived from the counts of its level.
    """
    labelled_df = df.withColumn("_hit", F.coalesce(target, F.lit(False)))
    stats = _measure_variance_stats(labelled_df, measures).unionByName(
        _level_variance_stats(labelled_df, categories)
    )
    r = F.expr("try_divide(covariance, sqrt(variance * hit_rate * (1 - hit_rate)))")
    return stats.select("feature", "n_pairs", r.alias("r"))


def rank_correlations(correlations: DataFrame) -> DataFrame:
    """Add ``r_rank``: 1 plus the number of features whose ``r`` is higher by more than ``RANK_TOLERANCE``.

    Nulls share the last rank. Ranks come from a distributed running count, so no task sorts all features.
    """
    threshold = F.coalesce(F.col("r") + RANK_TOLERANCE, F.lit(-2.0))
    keyed_df = checkpoint_df(correlations.withColumn("at", -threshold))
    counts = keyed_df.selectExpr("at", "0 AS n").union(
        keyed_df.filter("r IS NOT NULL").selectExpr("-r", "1")
    )
    counts = checkpoint_df(
        counts.groupBy(F.lit(True).alias("all"), "at").agg(F.sum("n").alias("n"))
    )
    ranks = running_totals(counts, "all", "at", "n").selectExpr(
        "at", "int(before + 1) AS r_rank"
    )
    return keyed_df.join(ranks, "at").drop("at")


def screen_features(
    correlations: DataFrame, above: float, below: float = float("-inf")
) -> DataFrame:
    """Filter ``target_correlations`` output to ``r > above`` or ``r < below``, and add ``direction``."""
    r = F.col("r")
    selected_df = correlations.filter((r > above) | (r < below))
    return selected_df.withColumn(
        "direction", F.when(r > 0, "positive").otherwise("negative")
    )


def _lower_triangle_correlations(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Compute ``n_pairs`` and ``r`` for every pair of feature indices ``x >= y``."""
    spark = df.sparkSession
    stats = correlate_measures(df, space)
    n_measures = len(space.measures)
    n_features = space.boundaries[-1]
    indices = np.tril_indices(n_features, m=n_measures)
    columns = (*indices, stats.counts[indices], stats.correlations[indices])
    measure_correlations = create_local_df(
        spark, zip(*columns), "x int, y int, n_pairs bigint, r double"
    )
    if n_features == n_measures:
        return measure_correlations

    n = float(stats.n_rows)
    level_counts = constant_array(stats.level_counts)
    n_x, n_y = (F.get(level_counts, F.col(axis) - n_measures) for axis in "xy")
    n_xy = F.coalesce("together", F.lit(0))
    r = F.try_divide(n * n_xy - n_x * n_y, F.sqrt(n_x * (n - n_x) * (n_y * (n - n_y))))
    indicator_correlations = (
        spark.range(n_measures, n_features)
        .selectExpr("int(id) AS x", f"explode(sequence({n_measures}, int(id))) AS y")
        .join(_count_co_occurrences(df, space), ["x", "y"], "left")
        .select("x", "y", *alias_columns(n_pairs=F.lit(stats.n_rows), r=r))
    )
    return measure_correlations.unionByName(indicator_correlations)


def _count_co_occurrences(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Count co-occurrences, as ``together``, for each observed indicator pair ``x >= y``."""
    code_offsets = zip(space.compact_columns[len(space.measures) :], space.boundaries)
    indicators = F.array(
        *(F.nullifzero(code) + (offset - 1) for code, offset in code_offsets)
    )
    return (
        space.encode(df)
        .select(indicators.alias("indicators"))
        .selectExpr("indicators", "posexplode_outer(indicators) AS (place, x)")
        .selectExpr("x", "explode_outer(slice(indicators, 1, place + 1)) AS y")
        .groupBy("x", "y")
        .agg(F.count("*").alias("together"))
    )


def _measure_variance_stats(
    labelled_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    names_df = create_local_df(
        labelled_df.sparkSession, zip(measures), "feature string"
    )
    stats = (
        unpivot_finite(labelled_df, measures, ["_hit"])
        .groupBy(F.col("column_name").alias("feature"))
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("avg(int(_hit)) AS hit_rate"),
            F.expr("covar_pop(value, int(_hit)) AS covariance"),
            F.expr("IF(min(value) = max(value), 0D, var_pop(value)) AS variance"),
        )
    )
    return names_df.join(stats, "feature", "left").fillna(0, ["n_pairs"])


def _level_variance_stats(
    labelled_df: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Compute variance and target covariance per level. Nulls are counted so column totals cover all rows."""
    counts = (
        unpivot_as_text(labelled_df, categories, ["_hit"])
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("n_rows"), F.count_if("_hit").alias("hits"))
    )
    counts = checkpoint_df(counts)
    column_totals = counts.groupBy("column_name").agg(
        *alias_columns(n_pairs=F.sum("n_rows"), all_hits=F.sum("hits"))
    )
    return (
        counts.join(F.broadcast(column_totals), "column_name")
        .filter("value_text IS NOT NULL")
        .selectExpr(
            "concat(column_name, '_', value_text) AS feature",
            "n_pairs",
            "all_hits / n_pairs AS hit_rate",
            "(hits - n_rows * (all_hits / n_pairs)) / n_pairs AS covariance",
            "n_rows / n_pairs * (1 - n_rows / n_pairs) AS variance",
        )
    )
