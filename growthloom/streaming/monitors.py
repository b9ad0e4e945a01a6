"""Streaming aggregations over exposures, journeys and ticket lines, built from the batch operators.

None of them uses a watermark, so late rows are always included and after the last micro-batch each result
equals the batch analysis of all data received.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from growthloom.operators.attribution import CreditRules, journey_credits
from growthloom.operators.baskets import build_baskets, hourly_demand
from growthloom.operators.experiments import (
    TrialConfig,
    arm_counts,
    filter_valid_exposures,
    z_test,
)
from growthloom.operators.ticket_model import TicketModel
from growthloom.operators.ticket_segments import with_published_segment
from growthloom.sources.keyed_table import KeyedTable, RangePartitionedTable
from growthloom.sources.schemas import EXPOSURES, JOURNEYS, TICKET_LINES, Table
from growthloom.streaming.sinks import upsert_changes


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation of one input table, upserted into a result table on the given keys.

    Set ``grows`` if the result grows with the input. Its key must then be a single sequential ID.
    """

    source: Table
    aggregate: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    grows: bool = False

    def start(
        self, stream: DataFrame, output_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query."""
        return upsert_changes(
            self.aggregate(stream), self._table(output_dir), output_dir, every
        )

    def current(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
        return self._table(output_dir).read(spark)

    def _table(self, output_dir: str) -> KeyedTable | RangePartitionedTable:
        path = f"{output_dir}/table"
        return (
            RangePartitionedTable(path, *self.keys)
            if self.grows
            else KeyedTable(path, self.keys)
        )


def market_verdicts(
    exposures: DataFrame, trial: TrialConfig = TrialConfig()
) -> DataFrame:
    """Run a two-sided z-test per market on deduplicated exposures. Rows with a null id are all counted."""
    df = filter_valid_exposures(exposures, trial).filter(
        "in_trial AND market IS NOT NULL"
    )
    df = df.select("id", "exposure_day", "treated", "market", "purchase_tf")
    deduplicated_df = _deduplicate_stream(df.filter("id IS NOT NULL")).unionByName(
        df.filter("id IS NULL")
    )
    return z_test(arm_counts(deduplicated_df, ["market"]), trial)


def tier_credit(journeys: DataFrame, rules: CreditRules = CreditRules()) -> DataFrame:
    """Sum attributed conversions and count contributing journeys per model, non-null tier and channel."""
    return (
        journey_credits(journeys.filter("tier IS NOT NULL"), rules)
        .groupBy("model", "tier", "channel")
        .agg(F.sum("credit").alias("conversions"), F.count("*").alias("n_journeys"))
    )


def segmented_tickets(lines: DataFrame) -> DataFrame:
    """Return each ticket's basket and published segment. Late-arriving lines update both."""
    return with_published_segment(build_baskets(lines))


def build_cluster_monitor(model: TicketModel) -> Monitor:
    """Build a monitor of each ticket's basket and nearest fitted cluster. Late-arriving lines update both."""
    return Monitor(
        TICKET_LINES,
        lambda lines: model.tag(build_baskets(lines)),
        ("ticket_id",),
        grows=True,
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming ``dropDuplicates`` shuffles every copy of a row to one task, so rows are first deduplicated
    within each Arrow batch. A hot key, such as a crawler's repeated event, then shuffles one row per batch.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


MONITORS = {
    "trial-verdicts": Monitor(EXPOSURES, market_verdicts, ("market",)),
    "channel-credit": Monitor(JOURNEYS, tier_credit, ("model", "tier", "channel")),
    "ticket-segments": Monitor(
        TICKET_LINES, segmented_tickets, ("ticket_id",), grows=True
    ),
    "hourly-demand": Monitor(
        TICKET_LINES, hourly_demand, ("location_id", "hour_start")
    ),
}
