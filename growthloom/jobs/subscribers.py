"""Subscriber profiling and segmentation jobs, and reports built on the saved segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthloom.functions.numeric import finite
from growthloom.models.encoding import FeatureSpace
from growthloom.models.kmeans import Clustering
from growthloom.operators import (
    billing,
    correlation,
    distribution,
    profiling,
    segments,
    subscriber_segments,
)
from growthloom.operators.segments import DEFAULT_NUM_CLUSTERS
from growthloom.operators.subscriber_segments import has_full_profile
from growthloom.operators.tally import count_column_values, to_weighted_rows
from growthloom.sources.csv_files import read_csv, read_indexed_csv, write_indexed_csv
from growthloom.sources.folders import create_overwrite_writer
from growthloom.sources.reports import save_report, save_reports
from growthloom.sources.schemas import (
    SUBSCRIBER_CATEGORIES,
    SUBSCRIBER_FLAGS,
    SUBSCRIBER_NUMBERS,
    SUBSCRIBER_TIERS,
    SUBSCRIBERS,
    to_ddl,
)
from growthloom.sources.tables import read_input, create_local_df
from growthloom.sources.workspace import (
    build_once,
    cached,
    cached_aggregate,
    checkpoint_df,
)

STATUS = "current_sub_tf"

_FEATURE_LIST = {
    "position": "int",
    "header": "string",
    "data_type": "string",
    "feature": "string",
}


def export_subscribers(
    spark: SparkSession, subscribers_path: str, output_dir: str
) -> DataFrame:
    """Export the subscribers to ``subscribers`` as CSV with a leading row index, and read the export back."""
    subscribers = read_input(spark, subscribers_path, SUBSCRIBERS)
    path = f"{output_dir}/subscribers"
    write_indexed_csv(subscribers, path)
    return read_indexed_csv(spark, path, dict(subscribers.dtypes))


def profile_subscribers(
    spark: SparkSession, subscribers_path: str, output_dir: str
) -> DataFrame:
    """Profile the raw subscriber file before modelling. Value counts are computed once for all four reports.

    Writes ``columns`` (returned), ``numeric_summary``, ``value_counts`` and ``subscription_rates``.
    """
    categorical_cols = [
        *SUBSCRIBER_CATEGORIES,
        *(name for name in SUBSCRIBER_FLAGS if name != STATUS),
    ]
    value_count_cols = [*categorical_cols, STATUS]
    subscribers = read_input(spark, subscribers_path, SUBSCRIBERS)
    with cached_aggregate(
        count_column_values(subscribers, STATUS, categorical_cols)
    ) as counts:
        # Only the column profile needs the high-cardinality id and date columns.
        feature_counts = checkpoint_df(
            counts.filter(
                F.col("column_name").isin(*SUBSCRIBER_NUMBERS, *value_count_cols)
            )
        )
        numeric_df = to_weighted_rows(
            feature_counts, subscribers.select(*SUBSCRIBER_NUMBERS).schema
        )
        # Rebalance so that a small result is written as one file instead of one per partition of the counts.
        levels_df = to_weighted_rows(
            feature_counts, subscribers.select(*value_count_cols).schema
        ).hint("rebalance")
        by_status_df = to_weighted_rows(
            feature_counts, subscribers.select(*categorical_cols).schema, STATUS
        )
        return save_reports(
            output_dir,
            numeric_summary=distribution.describe(
                numeric_df, SUBSCRIBER_NUMBERS, frequency="n_rows"
            ),
            columns=profiling.profile_columns(subscribers, counts),
            value_counts=profiling.value_counts(
                levels_df, value_count_cols, frequency="n_rows"
            ),
            subscription_rates=profiling.mean_by_level(
                by_status_df, categorical_cols, STATUS, frequency="n_rows"
            ),
        )["columns"]


def correlate_subscribers(
    spark: SparkSession, subscribers_path: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the correlation matrix of all numeric and encoded columns.

    Writes ``correlations`` (returned) if ``output_dir`` is set.
    """
    subscribers = read_input(spark, subscribers_path, SUBSCRIBERS)
    matrix = correlation.correlation_matrix(
        subscribers, subscriber_segments.correlation_space(subscribers)
    )
    return save_report(output_dir, "correlations", matrix) if output_dir else matrix


def forecast_revenue(
    spark: SparkSession, subscribers_path: str, output_dir: str, bills: int = 3
) -> DataFrame:
    """Compute each price plan's churn by bills paid, and forecast payers and revenue for the next billing periods.

    Writes ``churn_by_bills_paid`` and ``revenue_forecast`` (returned).
    """
    columns = [
        "plan_type",
        STATUS,
        "payment_period",
        "monthly_price",
        "months_per_bill_period",
    ]
    churn_rates = billing.churn_by_bills_paid(
        read_input(spark, subscribers_path, SUBSCRIBERS, columns)
    )
    saved_rates = save_report(output_dir, "churn_by_bills_paid", churn_rates)
    return save_report(
        output_dir, "revenue_forecast", billing.revenue_forecast(saved_rates, bills)
    )


def segment_subscribers(
    spark: SparkSession,
    subscribers_path: str,
    output_dir: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Cluster the subscribers who have a full profile, numbering the clusters by ascending mean age.

    Writes ``tagged_subscribers`` (returned) with its ``feature_list``, ``row_counts``, ``cluster_means`` and
    ``status_correlates``, the features whose correlation with an active subscription is above 0.1.
    """
    with cached(_read_features(spark, subscribers_path)) as subscribers:
        tagged_df, space, fit = _assign_clusters(subscribers, clusters)
        predictors = [name for name in space.measures if name != STATUS]
        imputed_df = tagged_df.withColumns(
            {name: finite(name, space.missing) for name in predictors}
        )
        correlations = correlation.target_correlations(
            imputed_df, predictors, list(space.levels), F.col(STATUS)
        )
        row_counts = F.count("*").alias("n_read"), F.count_if(has_full_profile()).alias(
            "n_kept"
        )
        return save_reports(
            output_dir,
            **_build_cluster_tables(tagged_df, space),
            row_counts=subscribers.agg(*row_counts),
            status_correlates=correlation.screen_features(correlations, above=0.1),
            cluster_means=_build_cluster_means_table(spark, space, fit),
        )["tagged_subscribers"]


def report_segments(
    spark: SparkSession,
    subscribers_path: str,
    output_dir: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Save the tagged subscribers, or reuse an earlier run's output, and build the segment report from that table.

    Writes ``tagged_subscribers``, ``feature_list`` and ``segment_report`` (returned).
    """

    def save_tagged() -> None:
        tagged_df, space, _ = _assign_clusters(
            _read_features(spark, subscribers_path), clusters
        )
        save_reports(output_dir, **_build_cluster_tables(tagged_df, space))

    build_once(
        spark,
        [f"{output_dir}/tagged_subscribers"],
        subscribers_path,
        clusters,
        save_tagged,
    )
    return explain_segments(spark, output_dir)


def explain_segments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Report each feature's mean and 95% interval per cluster from a saved ``tagged_subscribers`` table.

    Writes ``segment_report`` (returned) to the same directory.
    """
    features = sorted(
        read_csv(spark, f"{output_dir}/feature_list", _FEATURE_LIST).collect()
    )
    schema = {
        "subid": "bigint",
        **{row.header: row.data_type for row in features},
        "cluster": "int",
    }
    tagged_df = read_csv(spark, f"{output_dir}/tagged_subscribers", schema)
    means = segments.feature_means(
        tagged_df, "cluster", {row.header: row.feature for row in features}
    )
    return save_report(
        output_dir, "segment_report", means.withColumnRenamed("n_rows", "n_subscribers")
    )


def report_tier_mix(
    spark: SparkSession,
    subscribers_path: str,
    tiers_path: str,
    output_dir: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Report the segment mix of the subscribers acquired by each spend tier.

    Writes ``tags`` (each subscriber's cluster, reused by a restart on the same input) and ``tier_mix``
    (returned).
    """
    tags_path = f"{output_dir}/tags"

    def save_tags() -> None:
        tagged_df, _, _ = _assign_clusters(
            _read_features(spark, subscribers_path), clusters
        )
        create_overwrite_writer(
            tagged_df.select("subid", "cluster"), tags_path
        ).parquet(tags_path)

    build_once(spark, [tags_path], subscribers_path, clusters, save_tags)
    tags = spark.read.schema("subid bigint, cluster int").parquet(tags_path)
    mix_df = subscriber_segments.tier_mix(
        tags, read_input(spark, tiers_path, SUBSCRIBER_TIERS), clusters
    )
    return save_report(output_dir, "tier_mix", mix_df)


def _read_features(spark: SparkSession, path: str) -> DataFrame:
    columns = ["subid", *SUBSCRIBER_NUMBERS, *SUBSCRIBER_FLAGS, *SUBSCRIBER_CATEGORIES]
    return read_input(spark, path, SUBSCRIBERS, columns)


def _assign_clusters(
    subscribers: DataFrame, clusters: int
) -> tuple[DataFrame, FeatureSpace, Clustering]:
    space = subscriber_segments.clustering_space(subscribers)
    complete_df = subscribers.filter(has_full_profile())
    fit = segments.fit_clusters(complete_df, space, "age", clusters)
    return space.with_nearest(complete_df, fit.means, "cluster"), space, fit


def _build_cluster_tables(
    tagged_df: DataFrame, space: FeatureSpace
) -> dict[str, DataFrame]:
    """Build the one-hot encoded subscriber table and the mapping from its headers to exact feature names."""
    encoded_df = space.one_hot(tagged_df, before=["subid"], after=["cluster"])
    rows = [
        (position, *column, space.names[position])
        for position, column in enumerate(encoded_df.dtypes[1:-1])
    ]
    feature_list = create_local_df(tagged_df.sparkSession, rows, to_ddl(_FEATURE_LIST))
    return {"tagged_subscribers": encoded_df, "feature_list": feature_list}


def _build_cluster_means_table(
    spark: SparkSession, space: FeatureSpace, fit: Clustering
) -> DataFrame:
    rows = [
        (cluster, feature, round(size), mean)
        for cluster, (size, means) in enumerate(zip(fit.sizes, fit.means))
        for feature, mean in zip(space.names, means)
        if size
    ]
    return create_local_df(
        spark, rows, "cluster int, feature string, n_subscribers bigint, mean double"
    )
