"""Analyses of subscription spend in ``subscribers``, ``subscriber_tiers`` and ``tier_spend``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthloom.operators import economics, reinvestment, spend
from growthloom.sources.schemas import (
    CAMPAIGN_SPEND,
    SUBSCRIBER_TIERS,
    SUBSCRIBERS,
    TIER_SPEND,
)
from growthloom.sources.tables import read_table


def spend_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend by study, tier and channel, with each increment and its share of the channel's spend."""
    campaign_spend, subscriber_spend = (
        spend.incremental_spend_report(
            spend.parse_spend(read_table(spark, data_dir, table))
        )
        for table in (CAMPAIGN_SPEND, TIER_SPEND)
    )
    return campaign_spend.selectExpr("'campaign' AS study", "*").unionByName(
        subscriber_spend.selectExpr("'subscriber' AS study", "*")
    )


def subscriber_tier_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join subscribers to their spend tiers, keeping unmatched rows from both tables."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS)
    accounts = subscribers.select(
        "subid", "current_sub_tf", *economics.CHANNEL_SOURCES.values()
    )
    return economics.outer_join_tiers(
        accounts, read_table(spark, data_dir, SUBSCRIBER_TIERS)
    )


def tier_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current and lapsed subscribers per tier to compare retention across spend levels."""
    return economics.tier_conversion(_load_tier_members(spark, data_dir))


def tier_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current and lapsed subscribers per tier and channel, under technical and survey attribution."""
    return economics.channel_conversion(_load_tier_members(spark, data_dir))


def channel_tier_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incremental spend per current and per lapsed subscriber for each paid channel and tier."""
    return economics.channel_tier_cac(
        _load_tier_members(spark, data_dir), _spend(spark, data_dir)
    )


def cac_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each tier's blended customer acquisition cost (CAC) to channels by subscriber share."""
    return economics.cac_decomposition(
        _load_tier_members(spark, data_dir), _spend(spark, data_dir)
    )


def tier_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer counts, blended CAC, lifetime value, profit and reinvestment budget per tier."""
    return economics.tier_economics(
        _load_tier_members(spark, data_dir), _spend(spark, data_dir)
    )


def clv_vs_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tier's customer lifetime value (CLV) with its CAC, as a difference and a ratio."""
    return economics.clv_vs_cac(
        _load_tier_members(spark, data_dir), _spend(spark, data_dir)
    )


def attribution_source_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each paid channel's CAC and rank under technical and survey attribution."""
    return economics.cac_by_source(
        _load_tier_members(spark, data_dir), _spend(spark, data_dir)
    )


def attribution_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sign-up channels from technical and survey attribution to show mismatches."""
    return economics.source_agreement(read_table(spark, data_dir, SUBSCRIBERS))


def profit_reinvestment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 10% of profit to the cheapest tested spend increments, for each attribution source."""
    return reinvestment.reinvestment_plan(
        _load_tier_members(spark, data_dir), _spend(spark, data_dir)
    )


def _load_tier_members(spark: SparkSession, data_dir: str) -> DataFrame:
    subscribers = read_table(spark, data_dir, SUBSCRIBERS)
    return economics.build_tier_members(
        subscribers, read_table(spark, data_dir, SUBSCRIBER_TIERS)
    )


def _spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.parse_spend(read_table(spark, data_dir, TIER_SPEND))
