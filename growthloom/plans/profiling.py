"""Exploratory analysis of ``subscribers``: distributions, frequencies and correlations with retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthloom.functions.numeric import null_outside_range
from growthloom.jobs.subscribers import (
    STATUS,
    correlate_subscribers,
    export_subscribers,
)
from growthloom.operators import (
    correlation,
    distribution,
    profiling,
    regression,
    sampling,
)
from growthloom.operators.subscriber_segments import AGE_LIMIT
from growthloom.sources.schemas import (
    SUBSCRIBER_CATEGORIES,
    SUBSCRIBER_FLAGS,
    SUBSCRIBER_NUMBERS,
    SUBSCRIBERS,
)
from growthloom.sources.tables import read_table, table_path
from growthloom.sources.workspace import new_run_dir

HOURS = "weekly_consumption_hour"
OTHER_FLAGS = tuple(name for name in SUBSCRIBER_FLAGS if name != STATUS)
BOXED_COLUMNS = ("age", "monthly_price", "discount_price", "join_fee", "payment_period")

# Subscription regression covariates: two raw columns and one indicator for each of three categorical columns.
SCREENED_COLUMNS = ("payment_period", "trial_completed")
SCREENED_LEVELS = {
    "intended_use": "exclusive content",
    "preferred_genre": "comedy",
    "attribution_survey": "referral",
}


def subscribers_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write subscribers to CSV with an index column and read them back as a downstream analysis would."""
    return export_subscribers(
        spark, table_path(data_dir, SUBSCRIBERS), new_run_dir(spark, "export")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, missing count and distinct count, and flag constant columns."""
    return profiling.profile_columns(read_table(spark, data_dir, SUBSCRIBERS))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column."""
    return distribution.describe(
        read_table(spark, data_dir, SUBSCRIBERS), SUBSCRIBER_NUMBERS
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column by subscription status."""
    subscribers_with_status = read_table(spark, data_dir, SUBSCRIBERS).filter(
        F.isnotnull(STATUS)
    )
    return distribution.approximate_quartiles(
        subscribers_with_status, SUBSCRIBER_NUMBERS, by=[STATUS]
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics to detect outliers in age, prices, join fee and payment periods."""
    return distribution.box_summary(
        read_table(spark, data_dir, SUBSCRIBERS), BOXED_COLUMNS
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond the box plot whiskers for each column in ``BOXED_COLUMNS``."""
    return distribution.box_outliers(
        read_table(spark, data_dir, SUBSCRIBERS), BOXED_COLUMNS
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin viewing hours, ideal number of streaming services and valid ages into 30 equal-width bins each."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS).withColumn(
        "age", null_outside_range("age", below=AGE_LIMIT)
    )
    return distribution.histogram(
        subscribers, [HOURS, "num_ideal_streaming_services", "age"]
    )


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of weekly viewing hours."""
    return distribution.kernel_density(read_table(spark, data_dir, SUBSCRIBERS), HOURS)


def heaviest_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 subscribers by reported viewing hours, to inspect extreme values."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS).select(
        "subid", HOURS, "preferred_genre", STATUS
    )
    return profiling.top_n_rows(subscribers, HOURS, "subid", 100)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical, boolean and date columns."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS)
    return profiling.value_counts(subscribers, SUBSCRIBERS.of_type("string", "boolean"))


def value_counts_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical and boolean columns by subscription status."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS)
    return profiling.value_counts(
        subscribers, [*SUBSCRIBER_CATEGORIES, *OTHER_FLAGS], by=[STATUS]
    )


def threshold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize subscribers on each side of the age, price and fee thresholds, before any filtering."""
    threshold_conditions = {
        "age": F.col("age") < AGE_LIMIT,
        "monthly_price": F.col("monthly_price") > 4,
        "discount_price": F.col("discount_price") > 4,
        "join_fee": F.col("join_fee") > 0,
    }
    return profiling.threshold_share(
        read_table(spark, data_dir, SUBSCRIBERS), threshold_conditions
    )


def mean_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscription rate and 95% confidence interval per category level, flag and year of age."""
    age_years = F.floor(null_outside_range("age", below=AGE_LIMIT, at_least=0))
    subscribers = read_table(spark, data_dir, SUBSCRIBERS).withColumn("age", age_years)
    rates = profiling.mean_by_level(
        subscribers, [*SUBSCRIBER_CATEGORIES, *OTHER_FLAGS, "age"], STATUS
    )
    return rates.toDF(
        "feature",
        "level_text",
        "n_subscribers",
        "subscription_rate",
        "ci_low",
        "ci_high",
    )


def mean_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscriber count and subscription rate for each distinct value of each numeric column."""
    rates = profiling.mean_by_value(
        read_table(spark, data_dir, SUBSCRIBERS), SUBSCRIBER_NUMBERS, STATUS
    )
    return rates.toDF(
        "feature", "value", "n_subscribers", "subscription_rate", "ci_low", "ci_high"
    )


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all numeric and encoded columns."""
    return correlate_subscribers(spark, table_path(data_dir, SUBSCRIBERS))


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the encoded features whose absolute correlation with subscription status exceeds 0.2."""
    correlations = correlation.target_correlations(
        read_table(spark, data_dir, SUBSCRIBERS),
        measures=[
            *SUBSCRIBER_NUMBERS,
            "trial_completed",
            "initial_credit_card_declined",
        ],
        categories=["male_tf", *SUBSCRIBER_CATEGORIES],
        target=F.col(STATUS),
    )
    return correlation.screen_features(correlations, above=0.2, below=-0.2)


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all numeric and encoded variables by their correlation with subscription status."""
    indicators = {
        f"{name}_{str(value).lower()}": F.col(name).eqNullSafe(value)
        for name in ("male_tf", STATUS)
        for value in (True, False)
    }
    flags = [name for name in SUBSCRIBER_FLAGS if name != "male_tf"]
    correlations = correlation.target_correlations(
        read_table(spark, data_dir, SUBSCRIBERS).withColumns(indicators),
        measures=[*SUBSCRIBER_NUMBERS, *flags, *indicators],
        categories=SUBSCRIBER_CATEGORIES,
        target=F.col(STATUS),
    )
    return correlation.rank_correlations(correlations)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random train/test split with a test fraction of exactly 33%."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS).select("subid", STATUS)
    return sampling.exact_split(subscribers, "subid", 0.33)


def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated and holdout R-squared for a five-feature linear model of subscription status."""
    indicator_levels = {**SCREENED_LEVELS, STATUS: True}
    indicators = {
        name: F.col(name).eqNullSafe(level) for name, level in indicator_levels.items()
    }
    model_input = (
        read_table(spark, data_dir, SUBSCRIBERS)
        .dropna(subset=SCREENED_COLUMNS)
        .withColumns(indicators)
    )
    return regression.cross_validate(
        model_input, "subid", [*SCREENED_COLUMNS, *SCREENED_LEVELS], STATUS
    )
