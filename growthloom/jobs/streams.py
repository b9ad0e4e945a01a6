"""Streaming jobs over a directory of Parquet files, or ``csv`` files with exactly the declared columns.

By default, jobs process the available data and exit, which suits scheduled runs. Set ``every`` to a trigger
interval such as ``1 minute`` to keep them running. In both modes, a restart resumes from the checkpoint in
the output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthloom.operators.ticket_model import TicketModel
from growthloom.sources.schemas import CHURN_CUSTOMERS
from growthloom.sources.tables import read_input, stream_input
from growthloom.streaming import offers
from growthloom.streaming.monitors import MONITORS, build_cluster_monitor


def follow(
    spark: SparkSession,
    monitor: str,
    inbox_path: str,
    output_dir: str,
    every: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Keep a monitor current: trial-verdicts, channel-credit, ticket-segments or hourly-demand.

    Writes ``table`` (returned) and ``checkpoint``.
    """
    if monitor not in MONITORS:
        raise ValueError(
            f"the monitor must be one of {list(MONITORS)}, not {monitor!r}"
        )
    stream_monitor = MONITORS[monitor]
    stream_monitor.start(
        stream_input(spark, inbox_path, stream_monitor.source, csv), output_dir, every
    ).awaitTermination()
    return stream_monitor.current(spark, output_dir)


def follow_ticket_clusters(
    spark: SparkSession,
    model_path: str,
    inbox_path: str,
    output_dir: str,
    every: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Assign streaming tickets to clusters with a saved model, updating them when line items arrive late.

    Writes ``table`` (returned) and ``checkpoint``. A new model requires a new output directory.
    """
    monitor = build_cluster_monitor(TicketModel.load(spark, model_path))
    monitor.start(
        stream_input(spark, inbox_path, monitor.source, csv), output_dir, every
    ).awaitTermination()
    return monitor.current(spark, output_dir)


def follow_offers(
    spark: SparkSession,
    history_path: str,
    inbox_path: str,
    output_dir: str,
    every: str | None = None,
    csv: bool = False,
    threshold: float = offers.OFFER_THRESHOLD,
) -> DataFrame:
    """Score incoming customers with a churn model trained on historical data and flag offer eligibility.

    Writes ``model`` (fitted only once), ``offers`` (returned) and ``checkpoint``.
    """
    offers.save_model(read_input(spark, history_path, CHURN_CUSTOMERS), output_dir)
    customer_stream = stream_input(spark, inbox_path, CHURN_CUSTOMERS, csv)
    offers.start(customer_stream, output_dir, every, threshold).awaitTermination()
    return offers.current(spark, output_dir)
