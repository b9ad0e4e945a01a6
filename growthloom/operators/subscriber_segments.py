"""Subscriber feature encoding and segment breakdowns by spend tier and channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import (
    constant_array,
    explode_literals,
    group_share,
    group_total,
    alias_columns,
    sum_if,
)
from growthloom.functions.numeric import all_finite, finite
from growthloom.models.encoding import FeatureSpace
from growthloom.operators.economics import TRACKED_CHANNEL, build_tier_members
from growthloom.operators.levels import build_vocabulary
from growthloom.sources.schemas import (
    SUBSCRIBER_CATEGORIES,
    SUBSCRIBER_FLAGS,
    SUBSCRIBER_NUMBERS,
)

# Ages at or above this limit are birth years or typos.
AGE_LIMIT = 100
AGE_GROUPS = (30, 45, 60)
VIEWING_HABITS = (
    "num_weekly_services_utilized",
    "weekly_consumption_hour",
    "num_ideal_streaming_services",
)


def has_full_profile() -> Column:
    """Return whether a subscriber reported all viewing habits and a plausible age."""
    return all_finite("age", *VIEWING_HABITS) & (F.col("age") < AGE_LIMIT)


def clustering_space(subscribers_df: DataFrame) -> FeatureSpace:
    """Build the clustering feature space, excluding IDs and dates.

    Missing numeric and boolean values are imputed with 0, and categorical columns are one-hot encoded.
    """
    levels = build_vocabulary(subscribers_df, SUBSCRIBER_CATEGORIES)
    return FeatureSpace((*SUBSCRIBER_NUMBERS, *SUBSCRIBER_FLAGS), levels)


def correlation_space(subscribers_df: DataFrame) -> FeatureSpace:
    """Build a variant of ``clustering_space`` that skips imputation and one-hot encodes sex and status."""
    flags = [name for name in SUBSCRIBER_FLAGS if name != "male_tf"]
    boolean_levels = dict.fromkeys(("male_tf", "current_sub_tf"), (False, True))
    levels = {
        **boolean_levels,
        **build_vocabulary(subscribers_df, SUBSCRIBER_CATEGORIES),
    }
    return FeatureSpace((*SUBSCRIBER_NUMBERS, *flags), levels, missing=None)


def nonzero_features(subscribers_df: DataFrame) -> DataFrame:
    """Return the ``clustering_space`` features in sparse long format, without a vocabulary or a shuffle."""
    measures = (*SUBSCRIBER_NUMBERS, *SUBSCRIBER_FLAGS)
    one_hot_names = [
        F.concat(F.lit(f"{name}_"), name) for name in SUBSCRIBER_CATEGORIES
    ]
    feature_arrays = alias_columns(
        names=F.concat(constant_array(measures), F.array(*one_hot_names)),
        amounts=F.concat(
            F.array(*map(finite, measures)),
            F.array_repeat(F.lit(1.0), len(one_hot_names)),
        ),
    )
    return (
        subscribers_df.select("subid", *feature_arrays)
        .selectExpr("subid", "amounts", "posexplode_outer(names) AS (place, feature)")
        .selectExpr("subid", "feature", "amounts[place] AS feature_value")
        .filter("feature IS NOT NULL AND feature_value != 0")
    )


def tier_mix(
    assignments_df: DataFrame, tiers_df: DataFrame, n_clusters: int
) -> DataFrame:
    """Compute each spend tier's subscriber distribution across clusters, including zero-count pairs."""
    count_exprs = alias_columns(
        tier_subscribers=F.sum("entries"),
        n_subscribers=sum_if(F.expr("tagged_as = cluster"), "entries"),
    )
    return (
        build_tier_members(assignments_df, tiers_df)
        .groupBy("tier", F.col("cluster").alias("tagged_as"))
        .agg(F.sum("entries").alias("entries"))
        .withColumn("cluster", explode_literals(range(n_clusters)))
        .groupBy("tier", "cluster")
        .agg(*count_exprs)
        .selectExpr("*", "n_subscribers / tier_subscribers AS cluster_share")
    )


def age_group_channel_mix(
    subscribers_df: DataFrame, age_groups: Sequence[int] = AGE_GROUPS
) -> DataFrame:
    """Count subscribers per tracked channel and nearest age group. Ties go to the younger group.

    ``affinity`` is the group's share of the channel divided by its overall share, so 1 means no preference.
    """
    age, ages = F.col("age"), sorted(age_groups)
    bucket_index = sum(
        (age > (low + high) / 2).cast("int") for low, high in zip(ages, ages[1:])
    )
    group_keys = alias_columns(
        channel=F.col(TRACKED_CHANNEL),
        age_group=F.get(constant_array(ages), bucket_index),
    )
    overall_share = group_total("n_subscribers", "age_group") / group_total(
        "n_subscribers"
    )
    return (
        subscribers_df.filter(
            all_finite("age") & (age < AGE_LIMIT) & F.isnotnull(TRACKED_CHANNEL)
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_subscribers"),
            F.count_if("current_sub_tf").alias("n_current"),
        )
        .withColumn("group_share", group_share("n_subscribers", "channel"))
        .withColumn("affinity", F.col("group_share") / overall_share)
    )
