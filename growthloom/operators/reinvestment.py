"""Budget allocation for reinvesting a share of subscription profit in paid channels."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.columns import group_total, alias_columns
from growthloom.operators import economics
from growthloom.operators.economics import CHANNEL_SOURCES, Pricing
from growthloom.sources.workspace import checkpoint_df


def reinvestment_budget(
    members: DataFrame, spend: DataFrame, pricing: Pricing = Pricing()
) -> int:
    """Return the amount of profit to reinvest, rounded down, or 0 if there is a loss.

    Profit is total revenue across tiers minus the latest cumulative spend. Summing per-tier profits would
    double-count earlier spend in every later tier.
    """
    tier_metrics = economics.tier_economics(members, spend, pricing)
    profit = (
        tier_metrics.selectExpr(
            "sum(revenue) - max_by(cumulative_spend, tier)"
        ).first()[0]
        or 0.0
    )
    return max(math.floor(round(profit * pricing.reinvested_share, 7)), 0)


def allocate_to_cheapest_steps(history: DataFrame, budget: float) -> DataFrame:
    """Greedily allocate a budget to the spend increments (steps) of a ``channel_history``, lowest CAC first.

    Each increment can be funded once more at its observed CAC, giving ``tested_spend``. Any remaining budget
    is ``untested_spend``, which is split across channels in inverse proportion to ``latest_cac`` and assumed
    to convert at that CAC. This is optimistic under diminishing returns.
    """
    increment = F.col("spend_rise")
    cac = F.col("cost")
    cac_window = Window.orderBy(cac.asc_nulls_last(), "tier", "channel")
    remaining_budget = budget - (F.sum(increment).over(cac_window) - increment)
    allocation = F.when(
        cac.isNotNull(), F.greatest(F.least(increment, remaining_budget), F.lit(0.0))
    ).otherwise(0.0)
    agg_exprs = alias_columns(
        past_spend=F.max_by("spend", "tier"),
        tested_spend=F.sum("bought"),
        tested_subscribers=F.sum(_expected_subscribers("bought", "cost")),
        latest_cac=F.max_by(cac, F.when(increment > 0, F.col("tier"))),
    )
    surplus = F.greatest(F.round(budget - group_total("tested_spend"), 6), F.lit(0.0))
    return (
        history.withColumn(
            "cost", F.when(increment > 0, F.try_divide(increment, "subscribed"))
        )
        .withColumn("bought", allocation)
        .groupBy("channel")
        .agg(*agg_exprs)
        .withColumn("untested_spend", surplus * _inverse_cost_share("latest_cac"))
        .withColumn(
            "untested_subscribers",
            _expected_subscribers("untested_spend", "latest_cac"),
        )
    )


def reinvestment_plan(
    members: DataFrame, spend: DataFrame, pricing: Pricing = Pricing()
) -> DataFrame:
    """Run ``allocate_to_cheapest_steps`` on the reinvestment ``budget`` for each ``channel_source``."""
    members = _checkpoint_member_counts(members)
    budget = reinvestment_budget(members, spend, pricing)
    plans = (
        allocate_to_cheapest_steps(
            economics.channel_history(members, spend, column), budget
        ).select(
            F.lit(source).alias("channel_source"),
            "*",
            F.lit(budget).cast("bigint").alias("budget"),
        )
        for source, column in CHANNEL_SOURCES.items()
    )
    return reduce(DataFrame.unionByName, plans)


def budget_sensitivity(
    members: DataFrame, spend: DataFrame, pricing: Pricing = Pricing()
) -> DataFrame:
    """Compare reinvestment budget allocations under tracked and survey attribution.

    For each source, the budget is split in inverse proportion to CAC (total spend per current member), so a
    cheaper channel always gets more. A channel with no spend or no members has a null CAC and is allocated 0.
    """
    members = _checkpoint_member_counts(members)
    budget = F.lit(reinvestment_budget(members, spend, pricing)).cast("bigint")
    plans = economics.cac_by_source(members, spend).withColumn("budget", budget)
    for source in CHANNEL_SOURCES:
        cac_col = f"{source}_cac"
        spend_col = f"{source}_spend"
        plans = (
            plans.withColumn(cac_col, F.when(F.col(cac_col) > 0, F.col(cac_col)))
            .withColumn(spend_col, budget * _inverse_cost_share(cac_col))
            .withColumn(f"{source}_expected", _expected_subscribers(spend_col, cac_col))
        )
    return plans.selectExpr(
        "channel",
        "budget",
        *(
            f"{source}_{metric}"
            for metric in ("cac", "spend")
            for source in CHANNEL_SOURCES
        ),
        "survey_spend - technical_spend AS spend_shift",
        *(f"{source}_expected" for source in CHANNEL_SOURCES),
    )


def _checkpoint_member_counts(members: DataFrame) -> DataFrame:
    return checkpoint_df(
        economics.preaggregate_members(members, list(CHANNEL_SOURCES.values()))
    )


def _inverse_cost_share(cac_col: str) -> Column:
    inverse_cac = F.coalesce(1 / F.col(cac_col), F.lit(0.0))
    return F.coalesce(
        F.try_divide(inverse_cac, F.sum(inverse_cac).over(Window.partitionBy())),
        F.lit(0.0),
    )


def _expected_subscribers(spend_col: str, cac_col: str) -> Column:
    return F.coalesce(F.col(spend_col) / F.col(cac_col), F.lit(0.0))
