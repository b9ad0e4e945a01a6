"""Distributions of numeric columns: quartiles, box plots, histograms and densities. Non-finite values are ignored.

Exact quartiles are computed from value frequencies and distributed running totals. Spark's built-in
``percentile`` would hold all distinct values of a column in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import alias_columns, sum_if
from growthloom.functions.numeric import bin_number, finite, snap_to_zero
from growthloom.operators.ranking import running_totals
from growthloom.operators.stacking import unpivot_columns, unpivot_finite
from growthloom.sources.tables import create_local_df
from growthloom.sources.workspace import checkpoint_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
MIN_REPORTED_DENSITY = 1e-12

# Beyond this many bandwidths a Gaussian kernel is exactly zero in double precision.
_KERNEL_CUTOFF_BANDWIDTHS = 39


def describe(
    df: DataFrame, columns: Sequence[str], frequency: str | None = None
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact interpolated quartiles.

    For pre-aggregated input, ``frequency`` names the column of value counts, which must all be positive.
    """
    sum_of_squares = F.expr(
        "IF(min(value) = max(value), 0, sum(copies * pow(value - mean, 2)))"
    )
    dispersion_aggs = alias_columns(
        std_dev=F.sqrt(F.try_divide(sum_of_squares, F.col("n_values") - 1)),
        min_value=F.min("value"),
        max_value=F.max("value"),
    )
    summary = (
        _values_with_quartiles(df, columns, frequency)
        .groupBy("column_name", "n_values", "mean", *QUARTILES)
        .agg(*dispersion_aggs)
        .select(
            "column_name",
            "n_values",
            "mean",
            "std_dev",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )
    return _fill_missing_summaries(summary, columns, ["n_values"])


def box_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the 1.5 IQR fences) and outlier counts."""
    side = F.col("side")
    inlier_value = F.when(side.isNull(), F.col("value"))
    whisker_aggs = alias_columns(
        whisker_low=F.min(inlier_value),
        whisker_high=F.max(inlier_value),
        n_low=sum_if(side == "low", "copies"),
        n_high=sum_if(side == "high", "copies"),
    )
    summary = (
        _flag_outliers(df, columns)
        .groupBy("column_name", "n_values", *QUARTILES)
        .agg(*whisker_aggs)
    )
    return _fill_missing_summaries(summary, columns, ["n_values", "n_low", "n_high"])


def box_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct value beyond the whiskers, with its ``side`` and row count."""
    outliers = _flag_outliers(df, columns).filter("side IS NOT NULL")
    return outliers.selectExpr("column_name", "value", "side", "copies AS n_rows")


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), accuracy: int = 5000
) -> DataFrame:
    """Compute exact count, min and max, and approximate quartiles with relative rank error up to ``1 / accuracy``."""
    probabilities = F.lit(list(QUARTILES.values()))

    def summarise(name: str) -> Column:
        value = finite(name)
        quartiles = F.percentile_approx(value, probabilities, accuracy)
        return F.struct(F.count(value), F.min(value), quartiles, F.max(value)).alias(
            name
        )

    return (
        df.groupBy(*by)
        .agg(*map(summarise, columns))
        .unpivot(list(by), list(columns), "column_name", "summary")
        .select(*by, "column_name", "summary.*")
        .toDF(*by, "column_name", "n_values", "min_value", "sketch", "max_value")
        .filter("n_values > 0")
        .withColumns(
            {name: F.get("sketch", index) for index, name in enumerate(QUARTILES)}
        )
        .select(*by, "column_name", "n_values", "min_value", *QUARTILES, "max_value")
    )


def collect_value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Collect each column's ``(min, max)``, omitting columns with no finite values."""
    bounds = df.agg(
        *(F.array(F.min(value), F.max(value)) for value in map(finite, columns))
    ).first()
    return {
        name: (low, high)
        for name, (low, high) in zip(columns, bounds)
        if low is not None
    }


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins."""
    ranges = collect_value_ranges(df, columns)
    bin_edges = create_local_df(
        df.sparkSession,
        [
            (
                name,
                bin_no,
                low + bin_no * (high - low) / bins,
                low + (bin_no + 1) * (high - low) / bins,
            )
            for name, (low, high) in ranges.items()
            for bin_no in range(bins)
        ],
        "column_name string, bin_no int, bin_low double, bin_high double",
    )
    bin_exprs = {
        name: bin_number(finite(name), *ranges.get(name, (0, 0)), bins)
        for name in columns
    }
    keys = ["column_name", "bin_no"]
    counts = (
        unpivot_columns(df, bin_exprs, "bin_no")
        .groupBy(keys)
        .agg(F.count("*").alias("n_values"))
    )
    return bin_edges.join(counts, keys, "left").fillna(0, ["n_values"])


def kernel_density(df: DataFrame, column: str, n_points: int = 200) -> DataFrame:
    """Compute an exact Gaussian kernel density estimate with Scott's bandwidth on a uniform grid from min to max.

    Each distinct value is evaluated only at grid points within the kernel cutoff. Returns an empty DataFrame
    if the column has fewer than two distinct values.
    """
    values = df.select(finite(column).alias("value")).dropna()
    n, std_dev, low, high = values.agg(
        *(agg_fn("value") for agg_fn in (F.count, F.stddev, F.min, F.max))
    ).first()
    if low == high:
        return create_local_df(
            df.sparkSession,
            [],
            "point_no int, x double, density double, bandwidth double",
        )

    bandwidth = std_dev * n**-0.2
    step = (high - low) / (n_points - 1)
    value = F.col("value")
    point_no = F.col("point_no")
    x = F.when(point_no == n_points - 1, high).otherwise(low + point_no * step)

    grid_position = (value - low) / step
    kernel_radius = _KERNEL_CUTOFF_BANDWIDTHS * bandwidth / step
    first_point = F.greatest(F.floor(grid_position - kernel_radius), F.lit(0))
    last_point = F.least(F.ceil(grid_position + kernel_radius), F.lit(n_points - 1))
    kernels = (
        values.groupBy("value")
        .agg(F.count("*").alias("copies"))
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .withColumn("distance", (x - value) / bandwidth)
        .selectExpr("point_no", "copies * exp(-distance * distance / 2) AS mass")
    )
    grid = df.sparkSession.range(n_points, numPartitions=1).selectExpr(
        "id AS point_no", "0D AS mass"
    )
    density = F.sum("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    output_columns = alias_columns(
        point_no=point_no.cast("int"),
        x=x,
        density=snap_to_zero("height", MIN_REPORTED_DENSITY),
        bandwidth=F.lit(bandwidth),
    )
    return (
        kernels.unionByName(grid)
        .groupBy("point_no")
        .agg(density.alias("height"))
        .select(output_columns)
    )


def _values_with_quartiles(
    df: DataFrame, columns: Sequence[str], frequency: str | None = None
) -> DataFrame:
    """Return each distinct ``value`` and its frequency (``copies``), with its column's count, mean and quartiles."""
    if frequency:
        counts = unpivot_finite(df, columns, [frequency]).withColumnRenamed(
            frequency, "copies"
        )
    else:
        counts = (
            unpivot_finite(df, columns)
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("copies"))
        )
    frequencies = checkpoint_df(counts)
    column_stats = (
        running_totals(frequencies, "column_name", "value", "copies")
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("n_values"),
            F.expr("sum(copies * value) / sum(copies)").alias("mean"),
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
        )
    )
    return frequencies.join(F.broadcast(column_stats), "column_name")


def _interpolate_quantile(probability: float) -> Column:
    """Interpolate between the two sorted values around position ``probability * (total - 1)``."""
    value = F.col("value")
    preceding_count = F.col("before")
    position = probability * (F.col("total") - 1)
    lower = F.max(F.when(preceding_count <= F.floor(position), value))
    upper = F.max(F.when(preceding_count <= F.ceil(position), value))
    return lower + (upper - lower) * F.max(position % 1)


def _flag_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``side``: "low" or "high" for values outside the box plot's fences, otherwise null."""
    value = F.col("value")
    fence_offset = WHISKER_IQR_MULTIPLIER * F.expr("q75 - q25")
    side = F.when(value < F.col("q25") - fence_offset, "low").when(
        value > F.col("q75") + fence_offset, "high"
    )
    return _values_with_quartiles(df, columns).withColumn("side", side)


def _fill_missing_summaries(
    summary: DataFrame, columns: Sequence[str], count_columns: list[str]
) -> DataFrame:
    """Add a summary row for each column without values, with ``count_columns`` set to zero."""
    names_df = create_local_df(
        summary.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(summary, "column_name", "left").fillna(0, count_columns)
