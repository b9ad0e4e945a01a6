"""Jobs that compute unit economics per spend tier from subscriber, tier and spend files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthloom.operators import economics, reinvestment
from growthloom.operators.economics import Pricing
from growthloom.operators.spend import parse_spend
from growthloom.sources.reports import save_report, save_reports
from growthloom.sources.schemas import SUBSCRIBER_TIERS, SUBSCRIBERS, TIER_SPEND
from growthloom.sources.tables import read_input
from growthloom.sources.workspace import checkpoint_df


def report_tier_economics(
    spark: SparkSession,
    subscribers_path: str,
    tiers_path: str,
    spend_path: str,
    output_dir: str,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Compute each spend tier's customer count, acquisition cost, lifetime value, profit and budget.

    Writes ``tier_economics`` (returned), ``channel_costs`` and ``tier_coverage``.
    """
    subscribers = _read_accounts(spark, subscribers_path, economics.TRACKED_CHANNEL)
    tiers = read_input(spark, tiers_path, SUBSCRIBER_TIERS)
    spend = parse_spend(read_input(spark, spend_path, TIER_SPEND))
    members = checkpoint_df(
        economics.preaggregate_members(economics.build_tier_members(subscribers, tiers))
    )
    return save_reports(
        output_dir,
        tier_economics=economics.tier_economics(members, spend, pricing),
        channel_costs=economics.channel_tier_cac(members, spend),
        tier_coverage=economics.tier_coverage(subscribers, tiers),
    )["tier_economics"]


def compare_budgets(
    spark: SparkSession,
    subscribers_path: str,
    tiers_path: str,
    spend_path: str,
    output_dir: str,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Compare reinvestment budget allocations under survey-based and tracking-based attribution.

    Writes ``budget_plans`` (returned) and ``budget_shift``, which contains the fraction of the budget
    reallocated between channels and each plan's total expected subscribers.
    """
    subscribers = _read_accounts(
        spark, subscribers_path, *economics.CHANNEL_SOURCES.values()
    )
    members = economics.build_tier_members(
        subscribers, read_input(spark, tiers_path, SUBSCRIBER_TIERS)
    )
    spend = parse_spend(read_input(spark, spend_path, TIER_SPEND))
    plans = save_report(
        output_dir,
        "budget_plans",
        reinvestment.budget_sensitivity(members, spend, pricing),
    )
    budget_shift = plans.selectExpr(
        "try_divide(sum(abs(spend_shift)), 2 * max(budget)) AS moved_share",
        *(
            f"sum({source}_expected) AS {source}_expected"
            for source in economics.CHANNEL_SOURCES
        ),
    )
    save_report(output_dir, "budget_shift", budget_shift)
    return plans


def _read_accounts(spark: SparkSession, path: str, *channel_cols: str) -> DataFrame:
    return read_input(
        spark, path, SUBSCRIBERS, ["subid", "current_sub_tf", *channel_cols]
    )
