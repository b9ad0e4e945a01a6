"""Customer acquisition cost (CAC) from an experiment exposing comparable populations to increasing spend tiers.

``credit`` has columns ``(model, channel, tier, conversions)`` and ``spend`` has ``(tier, channel, spend)``.
Both are pre-aggregated, so this module does not read journey-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import alias_columns
from growthloom.functions.numeric import snap_to_zero
from growthloom.operators.spend import channel_spend_increments, tier_increments

MARGINAL_METRICS = ("marginal_conversions", "marginal_spend", "marginal_cac")

# Sums of fractional credit within this tolerance are treated as equal, to allow for floating-point error.
ZERO_TOLERANCE = 1e-6


def average_cac(credit: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute spend per attributed conversion across all tiers for each model and channel.

    A channel with no conversions has a CAC of 0, or null if it also has no spend.
    """
    conversions = credit.groupBy("model", "channel").agg(
        F.sum("conversions").alias("conversions")
    )
    channel_spend = spend.groupBy("channel").agg(F.sum("spend").alias("spend"))
    cac = F.expr(
        "CASE WHEN conversions > 0 THEN spend / conversions WHEN spend != 0 THEN 0 END"
    )
    return (
        conversions.join(channel_spend, "channel", "left")
        .fillna(0)
        .select("model", "channel", "conversions", "spend", cac.alias("average_cac"))
    )


def cost_curve(credit: DataFrame, spend: DataFrame, tiers: Sequence[int]) -> DataFrame:
    """Compute cumulative and marginal spend, conversions and CAC for each model, channel and tier in ``tiers``.

    Marginal metrics are based on differences from the previous tier and may be negative. The running totals
    of those differences equal each tier's own values. CAC is null when its denominator is zero.
    """
    metrics = alias_columns(
        cumulative_spend=F.col("spend"),
        cumulative_conversions=F.col("conversions"),
        average_cac=F.try_divide("spend", snap_to_zero("conversions", ZERO_TOLERANCE)),
        marginal_conversions=snap_to_zero("conversions_rise", ZERO_TOLERANCE),
        marginal_spend=snap_to_zero("spend_rise", ZERO_TOLERANCE),
    )
    return (
        tier_increments(credit, ["model", "channel"], "conversions", tiers)
        .join(channel_spend_increments(spend, tiers), ["channel", "tier"], "left")
        .fillna(0)
        .select("model", "channel", "tier", *metrics)
        # Add 0.0 to normalise the -0.0 produced by zero marginal spend over negative marginal conversions.
        .withColumn(
            "marginal_cac", F.try_divide("marginal_spend", "marginal_conversions") + 0.0
        )
    )


def marginal_cac(
    credit: DataFrame, spend: DataFrame, tiers: Sequence[int]
) -> DataFrame:
    """Compute the cost per additional customer for each model, channel and tier in ``tiers``."""
    return cost_curve(credit, spend, tiers).select(
        "model", "channel", "tier", *MARGINAL_METRICS
    )


def cac_report(marginal_df: DataFrame, tiers: Sequence[int]) -> DataFrame:
    """Pivot the output of ``marginal_cac`` to one row per model and channel, with three columns per tier."""
    if not tiers:
        return marginal_df.select("model", "channel")
    pivoted_df = (
        marginal_df.groupBy("model", "channel")
        .pivot("tier", list(tiers))
        .max(*MARGINAL_METRICS)
    )
    metric_cols = [f"{metric}_t{tier}" for tier in tiers for metric in MARGINAL_METRICS]
    return pivoted_df.toDF("model", "channel", *metric_cols)
