"""Basket, store and customer segment analyses of the restaurant chain's ``ticket_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthloom.jobs.tickets import fit_ticket_mixture, report_cluster_hours
from growthloom.operators import baskets, segments, ticket_segments
from growthloom.operators.ticket_segments import (
    BASKET_AND_STORE_SPACE,
    BASKET_SPACE,
    PUBLISHED_CENTRES,
)
from growthloom.sources.schemas import TICKET_LINES
from growthloom.sources.tables import read_table, table_path
from growthloom.sources.workspace import new_run_dir


def ticket_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets that fail the data quality checks for basket building, with violation counts per check."""
    return baskets.audit_tickets(read_table(spark, data_dir, TICKET_LINES))


def store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct coordinates reported by each store."""
    return baskets.store_directory(read_table(spark, data_dir, TICKET_LINES))


def store_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each ticket's stores as 0/1 indicators and include the store decoded from them."""
    return baskets.store_indicators(read_table(spark, data_dir, TICKET_LINES))


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per ticket: item counts, hour of day and store indicators."""
    return baskets.with_store_flags(_load_baskets(spark, data_dir))


def ticket_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published segment's mean item counts, mean order hour and ticket count per store."""
    return ticket_segments.segment_profile(
        _load_segmented_baskets(spark, data_dir), "segment", len(PUBLISHED_CENTRES)
    )


def dominant_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's most common published segment, with the store's coordinates."""
    return ticket_segments.top_published_segments_by_store(
        read_table(spark, data_dir, TICKET_LINES)
    )


def segment_hour_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of order hours for each published segment."""
    hourly_df = segments.share_within_group(
        _load_segmented_baskets(spark, data_dir), within="segment", of="order_hour"
    )
    return hourly_df.withColumnsRenamed({"n_rows": "n_tickets", "share": "hour_share"})


def ticket_centre_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the segments on all tickets, warm-starting from the published centroids and preserving segment IDs."""
    centroids_df = segments.refit_centres(
        _load_baskets(spark, data_dir), BASKET_SPACE, PUBLISHED_CENTRES
    )
    return centroids_df.withColumnRenamed("n_rows", "n_tickets")


def ticket_segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters on each of the training, test and full ticket sets to assess cluster stability."""
    baskets_df = _load_baskets(spark, data_dir)
    clusters_df = segments.cluster_stability(
        baskets_df, "ticket_id", BASKET_AND_STORE_SPACE, "order_hour"
    )
    return clusters_df.withColumnRenamed("n_rows", "n_tickets")


def ticket_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for 1 to 15 ticket clusters, to choose k."""
    curve_df = segments.elbow_curve(
        _load_baskets(spark, data_dir), BASKET_AND_STORE_SPACE
    )
    return curve_df.withColumnRenamed("n_rows", "n_tickets")


def ticket_cluster_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save ticket cluster assignments, then use them to report the distribution of order hours per cluster."""
    return report_cluster_hours(
        spark, table_path(data_dir, TICKET_LINES), new_run_dir(spark, "hours")
    )


def ticket_gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component mixture, save the component profiles and return per-ticket membership probabilities."""
    lines_path = table_path(data_dir, TICKET_LINES)
    return fit_ticket_mixture(spark, lines_path, new_run_dir(spark, "mixture")).drop(
        "location_id"
    )


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.build_baskets(read_table(spark, data_dir, TICKET_LINES))


def _load_segmented_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_segments.with_published_segment(_load_baskets(spark, data_dir))
