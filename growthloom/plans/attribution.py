"""Analyses of the advertising experiment in ``journeys``, ``campaign_spend`` and ``allocation_plan``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthloom.jobs.attribution import (
    plan_budget,
    report_acquisition_costs,
    store_credits,
)
from growthloom.operators import acquisition, allocation, attribution, sampling
from growthloom.operators.attribution import SINGLE_TOUCH_MODELS, CreditRules
from growthloom.operators.levels import collect_distinct_levels
from growthloom.operators.spend import parse_spend
from growthloom.sources.schemas import ALLOCATION_PLAN, CAMPAIGN_SPEND, JOURNEYS
from growthloom.sources.tables import read_table, table_path
from growthloom.sources.workspace import checkpoint_df, new_run_dir

REPORTED_TIERS = (1, 2, 3)


def key_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's ordered path with its first, last and last non-direct channel."""
    return attribution.key_touchpoints(read_table(spark, data_dir, JOURNEYS))


def channel_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct touchpoint channels and their reach."""
    return attribution.channel_reach(read_table(spark, data_dir, JOURNEYS))


def top_converting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 channel paths by conversions in each spend tier."""
    return attribution.top_paths(read_table(spark, data_dir, JOURNEYS))


def first_last_touch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how credit shifts between channels when switching from first-touch to last-touch attribution."""
    return attribution.first_last_matrix(read_table(spark, data_dir, JOURNEYS))


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 10% of journeys in a single pass. Sampled journeys stay in the sample as the table grows."""
    sample_df = sampling.sample_fraction(
        read_table(spark, data_dir, JOURNEYS), "journey_id", 0.1
    )
    return sample_df.select("journey_id", "draw", "convert_tf", "tier")


def exact_fraction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 10% of journeys, deterministically by journey ID."""
    sample_df = sampling.exact_sample(
        read_table(spark, data_dir, JOURNEYS), "journey_id", 0.1
    )
    return sample_df.select("journey_id", "draw", "convert_tf", "tier")


def journey_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit per conversion and channel for all five models, write it by model and read it back."""
    return store_credits(
        spark, table_path(data_dir, JOURNEYS), new_run_dir(spark, "credits")
    )


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attributed conversions per model and channel, overall and by spend tier."""
    return attribution.channel_attribution(read_table(spark, data_dir, JOURNEYS))


def credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each model's total credit with conversions and report credit with no touchpoint, tier or spend."""
    return attribution.audit_credits(
        read_table(spark, data_dir, JOURNEYS), _spend(spark, data_dir)
    )


def average_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's cost per attributed conversion over the whole experiment."""
    credit_df = attribution.credit_totals(read_table(spark, data_dir, JOURNEYS), by=())
    return acquisition.average_cac(credit_df, _spend(spark, data_dir))


def marginal_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute marginal customer acquisition cost (CAC) per model, channel and spend tier."""
    return acquisition.marginal_cac(*_load_credit_and_spend(spark, data_dir))


def cumulative_cac_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative spend, conversions and average CAC alongside marginal CAC to show channel saturation."""
    return acquisition.cost_curve(*_load_credit_and_spend(spark, data_dir)).drop(
        "marginal_conversions", "marginal_spend"
    )


def cac_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report marginal conversions, spend and CAC per model and channel, pivoted across the three tiers."""
    credit_df = attribution.credit_totals(read_table(spark, data_dir, JOURNEYS))
    marginal_df = acquisition.marginal_cac(
        credit_df, _spend(spark, data_dir), REPORTED_TIERS
    )
    return acquisition.cac_report(marginal_df, REPORTED_TIERS)


def attribution_cac_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acquisition cost job, which builds a report per model from journeys, and return marginal CAC."""
    input_paths = table_path(data_dir, JOURNEYS), table_path(data_dir, CAMPAIGN_SPEND)
    return report_acquisition_costs(
        spark, *input_paths, new_run_dir(spark, "acquisition-costs")
    )


def budget_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the budget job and return next week's spend and expected conversions per model and channel."""
    input_paths = table_path(data_dir, JOURNEYS), table_path(data_dir, CAMPAIGN_SPEND)
    return plan_budget(spark, *input_paths, new_run_dir(spark, "budget"))


def compare_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare proposed spend per channel across the three single-touch models."""
    return allocation.compare_plans(
        read_table(spark, data_dir, ALLOCATION_PLAN), SINGLE_TOUCH_MODELS
    )


def plan_expected_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate conversions for each proposed spend amount from the experiment results."""
    converted_df = read_table(spark, data_dir, JOURNEYS).filter("convert_tf")
    credit_df = attribution.credit_totals(
        converted_df, CreditRules(SINGLE_TOUCH_MODELS)
    )
    plan_df = read_table(spark, data_dir, ALLOCATION_PLAN)
    return allocation.evaluate_plan(
        plan_df, credit_df, _spend(spark, data_dir), SINGLE_TOUCH_MODELS
    )


def _spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_spend(read_table(spark, data_dir, CAMPAIGN_SPEND))


def _load_credit_and_spend(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return credit totals, parsed spend and the tiers observed in the journeys."""
    credit_df = checkpoint_df(
        attribution.credit_totals(read_table(spark, data_dir, JOURNEYS))
    )
    return (
        credit_df,
        _spend(spark, data_dir),
        collect_distinct_levels(credit_df.filter("tier > 0"), "tier"),
    )
