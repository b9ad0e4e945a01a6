"""Advertising spend by tier and channel. Tiers are spend levels numbered from 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import constant_array, group_total, sum_if
from growthloom.functions.numeric import snap_to_zero
from growthloom.operators.levels import collect_distinct_levels

# A raw spend row has a tier label such as 'tier2' and a dict literal such as {'banner': 910.5, 'direct': 0}.
_TIER_LABEL_PATTERN = r"\Atier([1-9][0-9]*)\z"
_SPEND_ENTRY_PATTERN = (
    r"'([^']*)'\s*:\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]{1,2})?)"
)
_SPEND_DICT_PATTERN = rf"\A\s*\{{\s*(?:{_SPEND_ENTRY_PATTERN}\s*(?:,\s*{_SPEND_ENTRY_PATTERN}\s*)*+)?\}}\s*\z"


def parse_spend(raw_df: DataFrame) -> DataFrame:
    """Parse tier labels and spend dict literals into ``(tier, channel, spend)`` rows.

    Malformed rows are dropped. Duplicate channel keys keep the last amount. An empty dict produces one row
    with a null channel, so its tier is preserved.
    """
    entry_pattern = F.lit(_SPEND_ENTRY_PATTERN)
    reversed_entries_df = raw_df.filter(
        F.col("spend").rlike(_SPEND_DICT_PATTERN)
    ).select(
        F.regexp_extract("tier", _TIER_LABEL_PATTERN, 1).try_cast("int").alias("tier"),
        F.reverse(F.regexp_extract_all("spend", entry_pattern, 1)).alias("channels"),
        F.reverse(F.regexp_extract_all("spend", entry_pattern, 2)).alias("amounts"),
    )
    return (
        reversed_entries_df.filter("tier IS NOT NULL")
        .withColumn("channel", F.explode_outer(F.array_distinct("channels")))
        .selectExpr(
            "tier",
            "channel",
            "double(amounts[int(array_position(channels, channel)) - 1]) AS spend",
        )
    )


def tier_increments(
    df: DataFrame, group_cols: Sequence[str], measure: str, tiers: Sequence[int]
) -> DataFrame:
    """Sum ``measure`` per group and tier in ``tiers``, and add its increment as ``<measure>_rise``.

    The increment is relative to ``tier - 1``, whether or not that tier is in ``tiers``. Missing tiers count
    as 0, and tier 1 has a baseline of 0. ``df`` is expected to be pre-aggregated.
    """
    tier_total = sum_if(F.expr("tier = step"), measure)
    previous_total = sum_if(F.expr("tier = step - 1 AND step > 1"), measure)
    return (
        df.fillna(0, [measure])
        .withColumn("step", F.explode(constant_array(tiers).cast("array<int>")))
        .groupBy(*group_cols, "step")
        .agg(
            tier_total.alias(measure),
            (tier_total - previous_total).alias(f"{measure}_rise"),
        )
        .withColumnRenamed("step", "tier")
    )


def channel_spend_increments(
    spend_df: DataFrame, tiers: Sequence[int] | None = None
) -> DataFrame:
    """Return ``(channel, tier, spend, spend_rise)`` for each channel. ``tiers`` defaults to all input tiers."""
    tiers = collect_distinct_levels(spend_df, "tier") if tiers is None else tiers
    return tier_increments(
        spend_df.filter("channel IS NOT NULL"), ["channel"], "spend", tiers
    )


def total_spend_increments(spend_df: DataFrame) -> DataFrame:
    """Return ``(tier, spend, spend_rise)`` for each input tier, summed across channels."""
    return tier_increments(
        spend_df, [], "spend", collect_distinct_levels(spend_df, "tier")
    )


def incremental_spend_report(spend_df: DataFrame) -> DataFrame:
    """Report spend and incremental spend per channel and tier, with each increment's share of the channel total."""
    increments_df = channel_spend_increments(spend_df).withColumn(
        "all_rises", group_total("spend_rise", "channel")
    )
    return increments_df.select(
        "tier",
        "channel",
        "spend",
        F.col("spend_rise").alias("incremental_spend"),
        F.try_divide("spend_rise", snap_to_zero("all_rises", 1e-9)).alias(
            "increment_share"
        ),
    )
