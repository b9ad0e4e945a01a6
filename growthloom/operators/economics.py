"""Subscriber acquisition cost and revenue by spend tier (the multi-month period of acquisition).

``members`` is the output of ``build_tier_members``. ``spend`` has the columns ``(tier, channel, spend)``,
where each amount is the cumulative spend up to and including that tier.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.columns import (
    explode_rows,
    group_share,
    group_total,
    alias_columns,
    sum_if,
)
from growthloom.operators.copies import count_duplicates, expand_duplicates
from growthloom.operators.levels import collect_distinct_levels
from growthloom.operators.spend import channel_spend_increments, total_spend_increments

# Attribution sources for a subscriber's sign-up channel: technical tracking and a self-reported survey.
CHANNEL_SOURCES = {"technical": "attribution_technical", "survey": "attribution_survey"}
TRACKED_CHANNEL = CHANNEL_SOURCES["technical"]


@dataclass(frozen=True)
class Pricing:
    """Pricing assumptions. A current subscriber in tier N is worth ``monthly_price * months_per_tier * N``.

    Profit and lifetime value are net of cumulative spend, or of incremental spend if ``cumulative`` is false.
    """

    monthly_price: float = 4.7343
    months_per_tier: int = 4
    reinvested_share: float = 0.1
    cumulative: bool = True

    def applied_to(self, history: DataFrame) -> DataFrame:
        """Add each tier's ``gross_value`` per current subscriber and the ``cost`` to deduct from revenue."""
        gross_value = float(self.monthly_price * self.months_per_tier) * F.col("tier")
        cost = F.col("spend" if self.cumulative else "spend_rise")
        return history.withColumns({"gross_value": gross_value, "cost": cost})


def outer_join_tiers(subscribers: DataFrame, tiers: DataFrame) -> DataFrame:
    """Full outer join subscribers to tiers, adding ``found_in`` to indicate which sides each row came from.

    Spark cannot split a skewed key in a full outer join, so duplicate tier rows are collapsed before the
    join and expanded afterwards.
    """
    found_in = (
        F.when(F.isnull("copies"), "subscribers_only")
        .when(F.isnull("known"), "tiers_only")
        .otherwise("both")
    )
    joined = (
        _with_shuffle_join_hint(subscribers)
        .withColumn("known", F.lit(True))
        .join(count_duplicates(tiers), "subid", "full")
        .withColumns({"found_in": found_in, "copies": F.coalesce("copies", F.lit(1))})
        .drop("known")
    )
    return expand_duplicates(joined).drop("copy")


def build_tier_members(subscribers: DataFrame, tiers: DataFrame) -> DataFrame:
    """Join subscribers to their tiers, first aggregating duplicate tier rows into an ``entries`` count."""
    entries = (
        tiers.filter("tier IS NOT NULL")
        .groupBy("subid", "tier")
        .agg(F.count("*").alias("entries"))
    )
    return _with_shuffle_join_hint(subscribers).join(entries, "subid")


def tier_coverage(subscribers: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return a single row with the count and share of subscribers who have no tier."""
    tiered_ids = (
        tiers.filter("tier IS NOT NULL")
        .selectExpr("subid", "TRUE AS tiered")
        .distinct()
    )
    return (
        _with_shuffle_join_hint(subscribers)
        .join(tiered_ids, "subid", "left")
        .selectExpr(
            "count(*) AS n_subscribers", "count_if(tiered IS NULL) AS n_without_tier"
        )
        .selectExpr(
            "*", "try_divide(n_without_tier, n_subscribers) AS share_without_tier"
        )
    )


def status_counts(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``subscribed`` and ``lapsed`` members per group, excluding members with a null status."""
    is_current = F.col("current_sub_tf")
    count_exprs = alias_columns(
        subscribed=sum_if(is_current, "entries"), lapsed=sum_if(~is_current, "entries")
    )
    return members.filter(is_current.isNotNull()).groupBy(*by).agg(*count_exprs)


def tier_conversion(members: DataFrame) -> DataFrame:
    """Return per-tier counts and shares of current and lapsed members that have a tracked channel."""
    return _tracked_status_counts(members).selectExpr(
        "*",
        "subscribed / (subscribed + lapsed) AS subscribed_share",
        "lapsed / (subscribed + lapsed) AS lapsed_share",
    )


def channel_conversion(members: DataFrame) -> DataFrame:
    """Return current and lapsed member counts, with shares, per channel source, tier and channel."""
    return (
        status_counts(
            _unpivot_channel_sources(members), ["channel_source", "tier", "channel"]
        )
        .selectExpr("*", "subscribed / (subscribed + lapsed) AS subscribed_share")
        .withColumn(
            "share_of_tier", group_share("subscribed", "channel_source", "tier")
        )
    )


def channel_history(
    members: DataFrame, spend: DataFrame, channel_col: str = TRACKED_CHANNEL
) -> DataFrame:
    """Return ``spend``, ``spend_rise`` and acquired members' ``status_counts`` per paid channel and tier."""
    counts = status_counts(
        members.withColumn("channel", F.col(channel_col)), ["tier", "channel"]
    )
    return (
        channel_spend_increments(spend)
        .join(counts, ["tier", "channel"], "left")
        .fillna(0)
    )


def channel_tier_cac(
    members: DataFrame, spend: DataFrame, channel_col: str = TRACKED_CHANNEL
) -> DataFrame:
    """Compute CAC by paid channel and tier as incremental spend per current and per lapsed member."""
    return channel_history(members, spend, channel_col).selectExpr(
        "tier",
        "channel",
        "spend_rise AS incremental_spend",
        "subscribed",
        "lapsed",
        "try_divide(spend_rise, subscribed) AS cac",
        "try_divide(spend_rise, lapsed) AS lapsed_cac",
    )


def cac_decomposition(
    members: DataFrame, spend: DataFrame, channel_col: str = TRACKED_CHANNEL
) -> DataFrame:
    """Split each tier's blended CAC across all channels by their share of its current members."""
    current_members = members.withColumn("channel", F.col(channel_col)).filter(
        "current_sub_tf AND channel IS NOT NULL"
    )
    return (
        status_counts(current_members, ["tier", "channel"])
        .withColumn("tier_subscribed", group_total("subscribed", "tier"))
        .join(total_spend_increments(spend), "tier")
        .selectExpr(
            "tier",
            "channel",
            "subscribed",
            "tier_subscribed",
            "spend_rise / tier_subscribed AS blended_cac",
        )
        .selectExpr("*", "blended_cac * subscribed / tier_subscribed AS cac_part")
    )


def tier_economics(
    members: DataFrame, spend: DataFrame, pricing: Pricing = Pricing()
) -> DataFrame:
    """Compute member counts, blended CAC, revenue, profit, CLV and reinvestment budget per tier.

    CAC is based on the tier's incremental spend. The budget is truncated toward zero to an integer, and is
    negative if the tier made a loss.
    """
    # Round before truncating so that floating-point error cannot cause an off-by-one budget.
    budget = F.round(F.col("profit") * pricing.reinvested_share, 7).cast("bigint")
    return (
        pricing.applied_to(_tier_history(members, spend))
        .selectExpr(
            "tier",
            "subscribed",
            "lapsed",
            "spend AS cumulative_spend",
            "spend_rise AS incremental_spend",
            "try_divide(spend_rise, subscribed) AS blended_cac",
            "try_divide(spend_rise, lapsed) AS lapsed_cac",
            "gross_value * subscribed AS revenue",
            "gross_value * subscribed - cost AS profit",
        )
        .withColumns({"clv": F.try_divide("profit", "subscribed"), "budget": budget})
    )


def clv_vs_cac(
    members: DataFrame, spend: DataFrame, pricing: Pricing = Pricing()
) -> DataFrame:
    """Compare customer lifetime value (CLV) with the acquisition cost (CAC) per current member.

    ``clv`` is already net of CAC, so ``clv_minus_cac`` is the margin left after acquiring a second customer.
    Lapsed members generate no revenue.
    """
    return (
        pricing.applied_to(_tier_history(members, spend))
        .withColumn("cac", F.try_divide("cost", "subscribed"))
        .selectExpr(
            "tier",
            "subscribed",
            "lapsed",
            "gross_value",
            "cac",
            "gross_value - cac AS clv",
            "gross_value - cac - cac AS clv_minus_cac",
            "try_divide(gross_value - cac, cac) AS clv_to_cac",
            "try_divide(0 - cost, lapsed) AS lapsed_clv",
        )
    )


def cac_by_source(members: DataFrame, spend: DataFrame) -> DataFrame:
    """Rank paid channels by CAC (latest cumulative spend per current member) for each channel source."""
    tiers = collect_distinct_levels(spend, "tier")
    current_members = members.filter(
        F.col("current_sub_tf") & F.col("tier").isin(tiers)
    )
    count_exprs = [
        sum_if(F.col("channel_source") == source, "entries").alias(
            f"{source}_subscribers"
        )
        for source in CHANNEL_SOURCES
    ]
    counts = (
        _unpivot_channel_sources(current_members).groupBy("channel").agg(*count_exprs)
    )
    latest_spend = (
        spend.filter(F.col("tier") == max(tiers, default=0))
        .filter("channel IS NOT NULL")
        .drop("tier")
    )

    cac_exprs, rank_exprs = {}, {}
    for source in CHANNEL_SOURCES:
        cac_exprs[f"{source}_cac"] = cac = F.try_divide(
            "spend", f"{source}_subscribers"
        )
        cac_window = Window.orderBy(cac.asc_nulls_last())
        rank_exprs[f"{source}_rank"] = F.when(
            cac.isNotNull(), F.rank().over(cac_window)
        )
    return (
        latest_spend.join(counts, "channel", "left")
        .fillna(0)
        .withColumns({**cac_exprs, **rank_exprs})
    )


def source_agreement(subscribers: DataFrame) -> DataFrame:
    """Count subscribers per tracked and survey channel pair, with the pair's share of each marginal total."""
    tracked_col, survey_col = CHANNEL_SOURCES.values()
    share_exprs = {
        f"share_of_{source}": group_share("n_subscribers", column)
        for source, column in CHANNEL_SOURCES.items()
    }
    return (
        subscribers.filter(F.isnotnull(tracked_col) & F.isnotnull(survey_col))
        .groupBy(tracked_col, survey_col)
        .agg(
            F.count("*").alias("n_subscribers"),
            F.count_if("current_sub_tf").alias("n_current"),
        )
        .withColumns({**share_exprs, "agree": F.col(tracked_col) == F.col(survey_col)})
    )


def preaggregate_members(
    members: DataFrame, channel_cols: Sequence[str] = (TRACKED_CHANNEL,)
) -> DataFrame:
    """Aggregate members to one row per tier, ``channel_cols`` and status, for reuse across reports."""
    return members.groupBy("tier", *channel_cols, "current_sub_tf").agg(
        F.sum("entries").alias("entries")
    )


def _with_shuffle_join_hint(subscribers: DataFrame) -> DataFrame:
    """Drop null join keys and hint a sort-merge join.

    Subscribers and tiers grow together, so neither should be broadcast based on a size estimate.
    """
    return subscribers.filter("subid IS NOT NULL").hint("merge")


def _unpivot_channel_sources(members: DataFrame) -> DataFrame:
    """Unpivot to one row per member and channel source, dropping null channels."""
    sources = explode_rows(
        {"channel_source": F.lit(name), "channel": F.col(column)}
        for name, column in CHANNEL_SOURCES.items()
    )
    return members.select("*", sources).filter("channel IS NOT NULL")


def _tier_history(members: DataFrame, spend: DataFrame) -> DataFrame:
    return (
        total_spend_increments(spend)
        .join(_tracked_status_counts(members), "tier", "left")
        .fillna(0)
    )


def _tracked_status_counts(members: DataFrame) -> DataFrame:
    return status_counts(members.filter(F.col(TRACKED_CHANNEL) != ""), ["tier"])
