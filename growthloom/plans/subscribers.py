"""Feature engineering and segmentation for the video service's ``subscribers`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthloom.jobs.subscribers import (
    forecast_revenue,
    report_segments,
    report_tier_mix,
)
from growthloom.models.encoding import FeatureSpace
from growthloom.operators import correlation, segments, subscriber_segments
from growthloom.operators.subscriber_segments import has_full_profile
from growthloom.sources.schemas import SUBSCRIBER_TIERS, SUBSCRIBERS
from growthloom.sources.tables import read_table, table_path
from growthloom.sources.workspace import new_run_dir


def subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero clustering features for each subscriber with a complete profile."""
    profiles_df = read_table(spark, data_dir, SUBSCRIBERS).filter(has_full_profile())
    return subscriber_segments.nonzero_features(profiles_df)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PCA explained variance on the standardised features, to choose the number of components."""
    return correlation.principal_variances(*_load_full_profiles(spark, data_dir))


def subscriber_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for 1 to 15 subscriber clusters, to choose k."""
    return segments.elbow_curve(
        *_load_full_profiles(spark, data_dir)
    ).withColumnRenamed("n_rows", "n_subscribers")


def subscriber_segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters on each of the training, test and full subscriber sets to assess cluster stability."""
    profiles_df, feature_space = _load_full_profiles(spark, data_dir)
    return segments.cluster_stability(
        profiles_df, "subid", feature_space, "age"
    ).selectExpr(
        "subset",
        "cluster",
        "subset_size",
        "n_rows AS n_subscribers",
        "age AS mean_age",
        "weekly_consumption_hour AS mean_hours",
        "inertia",
    )


def subscriber_segment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save subscriber cluster assignments, then use them to report feature means and intervals per cluster."""
    return report_segments(
        spark, table_path(data_dir, SUBSCRIBERS), new_run_dir(spark, "segment-report")
    )


def segment_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment distribution of the subscribers acquired in each spend tier."""
    input_paths = table_path(data_dir, SUBSCRIBERS), table_path(
        data_dir, SUBSCRIBER_TIERS
    )
    return report_tier_mix(spark, *input_paths, new_run_dir(spark, "tier-mix"))


def age_group_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquisition channel mix by age group (nearest of 30, 45 and 60) to guide targeting."""
    return subscriber_segments.age_group_channel_mix(
        read_table(spark, data_dir, SUBSCRIBERS)
    )


def churn_revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast payers and revenue per price plan for the next three billing cycles from historical churn."""
    return forecast_revenue(
        spark, table_path(data_dir, SUBSCRIBERS), new_run_dir(spark, "forecast")
    )


def _load_full_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureSpace]:
    subscribers_df = read_table(spark, data_dir, SUBSCRIBERS)
    return subscribers_df.filter(
        has_full_profile()
    ), subscriber_segments.clustering_space(subscribers_df)
