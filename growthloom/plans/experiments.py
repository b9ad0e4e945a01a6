"""Analyses of the web page A/B test in ``ab_trial``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthloom.jobs.experiments import ingest_exposures, update_daily_summary
from growthloom.operators import experiments
from growthloom.sources.schemas import EXPOSURES
from growthloom.sources.tables import read_table, table_path
from growthloom.sources.workspace import new_run_dir


def exposure_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid exposures, quarantine the rest, and return all rows with date parts and status."""
    ingested = ingest_exposures(
        spark, table_path(data_dir, EXPOSURES), new_run_dir(spark, "ingest")
    )
    return ingested.drop("market", "loaded_at")


def conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exposures, purchases and conversion rate per calendar month and arm."""
    exposures = read_table(spark, data_dir, EXPOSURES)
    return experiments.conversion_summary(
        exposures, ["exposure_year", "exposure_month"]
    )


def conversion_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily conversion summary incrementally by upserting each batch into a stored table."""
    return update_daily_summary(
        spark, table_path(data_dir, EXPOSURES), new_run_dir(spark, "summary")
    )


def proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-sided (B > A) and two-sided conversion rate z-tests on the trial period and on all data."""
    return experiments.overall_tests(_load_valid_exposures(spark, data_dir))


def market_ztests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sided z-test per market to find where B outperforms or underperforms A."""
    trial_exposures = _load_market_exposures(spark, data_dir).filter("in_trial")
    return experiments.z_test(experiments.arm_counts(trial_exposures, ["market"]))


def daily_cumulative_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the z-test on each day's cumulative data to check whether early results hold."""
    return experiments.cumulative_tests(_load_valid_exposures(spark, data_dir))


def required_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's required B sample size for a 3-percentage-point lift; flag underpowered markets."""
    sizes = experiments.sample_sizes(
        _load_market_exposures(spark, data_dir), by=["market"]
    )
    return sizes.select("market", "baseline_n", "p0", "required_n", "n_b", "too_small")


def subsample_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the z-test on ten subsamples of arm B, each of exactly the required sample size."""
    return experiments.subsample_tests(_load_valid_exposures(spark, data_dir))


def subsample_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's z-test rejection rate across ten subsamples of about the required size."""
    return experiments.rejection_rates(
        _load_market_exposures(spark, data_dir), ["market"]
    )


def trial_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each market for population shift since the pre-trial period and an arm split unlike the others."""
    return experiments.trial_balance(
        experiments.filter_valid_exposures(read_table(spark, data_dir, EXPOSURES))
    )


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and buyers per market and arm to show how repeat visits inflate counts."""
    return experiments.unique_visitors(
        _load_market_exposures(spark, data_dir).filter("in_trial"), ["market", "arm"]
    )


def _load_valid_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.filter_valid_exposures(read_table(spark, data_dir, EXPOSURES))


def _load_market_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_valid_exposures(spark, data_dir).filter("market IS NOT NULL")
