"""Streaming queries that process all available files in a data directory and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthloom.jobs.streams import follow, follow_offers, follow_ticket_clusters
from growthloom.jobs.tickets import fit_ticket_model
from growthloom.sources.schemas import CHURN_CUSTOMERS, TICKET_LINES
from growthloom.sources.tables import table_path
from growthloom.sources.workspace import new_run_dir
from growthloom.streaming.monitors import MONITORS


def stream_ab_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the A/B test result for each market, deduplicating redelivered exposures."""
    return _run_monitor(spark, data_dir, "trial-verdicts")


def stream_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attributed conversions by attribution model, tier and channel."""
    return _run_monitor(spark, data_dir, "channel-credit")


def stream_ticket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's basket and published segment, updated for late-arriving lines."""
    return _run_monitor(spark, data_dir, "ticket-segments")


def ticket_model_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the ticket clustering model, then score the ticket line stream with the saved model."""
    lines_path = table_path(data_dir, TICKET_LINES)
    run_dir = new_run_dir(spark, "ticket-clusters")
    fit_ticket_model(spark, lines_path, f"{run_dir}/model")
    return follow_ticket_clusters(spark, f"{run_dir}/model", lines_path, run_dir)


def stream_store_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold of each menu item by store and hourly window."""
    return _run_monitor(spark, data_dir, "hourly-demand")


def stream_churn_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers with a saved churn model and flag those above 60% churn risk for the retention offer."""
    customers_path = table_path(data_dir, CHURN_CUSTOMERS)
    return follow_offers(
        spark, customers_path, customers_path, new_run_dir(spark, "offers")
    )


def _run_monitor(spark: SparkSession, data_dir: str, monitor: str) -> DataFrame:
    source_path = table_path(data_dir, MONITORS[monitor].source)
    return follow(spark, monitor, source_path, new_run_dir(spark, monitor))
