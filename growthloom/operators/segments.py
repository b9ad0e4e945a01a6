"""Customer segmentation with k-means: fitting, validation and profiling against other dimensions.

Features are not scaled. Cluster IDs are assigned in ascending order of one feature's mean, so they stay
consistent across fits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import constant_array, group_share, group_total
from growthloom.functions.draws import is_held_out
from growthloom.functions.sql import array_sql, quoted
from growthloom.models.encoding import FeatureSpace
from growthloom.models.kmeans import Clustering, Run, fit_kmeans, run_lloyd
from growthloom.models.points import distinct_points
from growthloom.operators.profiling import mean_confidence_intervals
from growthloom.sources.schemas import to_ddl
from growthloom.sources.tables import create_local_df

DEFAULT_NUM_CLUSTERS = 3


def fit_clusters(
    df: DataFrame,
    space: FeatureSpace,
    order_by: str,
    n_clusters: int = DEFAULT_NUM_CLUSTERS,
) -> Clustering:
    """Fit k-means on all rows and return the best of ten runs.

    To assign rows to clusters, pass the result's ``means`` to ``space.with_nearest``.
    """
    with distinct_points(df, space) as points:
        return fit_kmeans(points, [n_clusters])[0, n_clusters].numbered_by(
            space.measures.index(order_by)
        )


def elbow_curve(
    df: DataFrame, space: FeatureSpace, max_clusters: int = 15
) -> DataFrame:
    """Return ``(k, n_rows, inertia)`` for each k from 1 to ``max_clusters``.

    ``inertia`` is the lowest within-cluster sum of squares across ten runs.
    """
    with distinct_points(df, space) as points:
        fits = fit_kmeans(points, range(1, max_clusters + 1))
    rows = [(k, round(fit.sizes.sum()), fit.inertia) for (_, k), fit in fits.items()]
    return create_local_df(
        df.sparkSession, rows, "k int, n_rows bigint, inertia double"
    )


def cluster_stability(
    df: DataFrame,
    key: str,
    space: FeatureSpace,
    order_by: str,
    n_clusters: int = DEFAULT_NUM_CLUSTERS,
    test_fraction: float = 0.33,
) -> DataFrame:
    """Fit the 'train', 'test' and 'all' subsets separately and return each cluster's size, means and inertia."""
    is_test = is_held_out(key, test_fraction)
    subsets = {"train": ~is_test, "test": is_test, "all": F.lit(True)}
    with distinct_points(df, space, list(subsets.values())) as points:
        fits = fit_kmeans(points, [n_clusters])
    rows = []
    for subset_index, subset in enumerate(subsets):
        fit = fits[subset_index, n_clusters].numbered_by(space.measures.index(order_by))
        for cluster_id, (size, mean, inertia) in enumerate(
            zip(fit.sizes, fit.means, fit.spreads)
        ):
            means = [value if size else None for value in mean[: len(space.measures)]]
            rows.append(
                (
                    subset,
                    cluster_id,
                    round(fit.sizes.sum()),
                    round(size),
                    *means,
                    inertia,
                )
            )
    schema = f"subset string, cluster int, subset_size bigint, {_cluster_schema(space)}"
    return create_local_df(df.sparkSession, rows, schema)


def refit_centres(
    df: DataFrame, space: FeatureSpace, centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Run k-means to convergence from the given centroids, preserving segment IDs."""
    with distinct_points(df, space) as points:
        [fit] = run_lloyd(points, [Run(0, np.array(centres, float))])
    cluster_stats = zip(fit.sizes, fit.centres, fit.spreads + fit.drifts)
    rows = [
        (segment_id, round(size), *centre[: len(space.measures)], inertia)
        for segment_id, (size, centre, inertia) in enumerate(cluster_stats)
    ]
    return create_local_df(
        df.sparkSession, rows, f"segment int, {_cluster_schema(space)}"
    )


def feature_means(
    clustered_df: DataFrame, segment_col: str, features: Mapping[str, str]
) -> DataFrame:
    """Compute each feature's mean and 95% confidence interval per segment, along with its overall mean.

    ``features`` maps the columns of ``clustered_df`` to their display names.
    """
    # Exploding a hundred columns in one step generates a method too long for the JVM to compile.
    vector = F.expr(array_sql(f"double({quoted(column)})" for column in features))
    vectors_df = clustered_df.select(segment_col, vector.alias("vector"))
    unpivoted_df = vectors_df.select(
        segment_col, F.posexplode_outer("vector").alias("feature", "value")
    )
    return (
        mean_confidence_intervals(unpivoted_df, [segment_col, "feature"], "value")
        .selectExpr("*", "mean * n_rows AS total")
        .withColumn(
            "overall_mean",
            group_total("total", "feature") / group_total("n_rows", "feature"),
        )
        .withColumn("feature", F.get(constant_array(features.values()), "feature"))
        .drop("total")
    )


def share_within_group(df: DataFrame, within: str, of: str) -> DataFrame:
    """Return ``n_rows`` for each observed ``(within, of)`` pair and its ``share`` of the ``within`` group."""
    counts_df = df.groupBy(within, of).agg(F.count("*").alias("n_rows"))
    return counts_df.withColumn("share", group_share("n_rows", within))


def _cluster_schema(space: FeatureSpace) -> str:
    return to_ddl(
        {"n_rows": "bigint", **dict.fromkeys([*space.measures, "inertia"], "double")}
    )
