"""Streaming sinks that upsert query results into a keyed table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from growthloom.sources.folders import exists, touch
from growthloom.sources.keyed_table import KeyedTable, RangePartitionedTable

# Without a watermark, state grows with the number of keys. RocksDB keeps it on disk instead of on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_checkpointed_writer(
    stream: DataFrame, output_dir: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``output_dir``."""
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def upsert_changes(
    agg_df: DataFrame,
    table: KeyedTable | RangePartitionedTable,
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert the groups updated by each micro-batch into ``table``, using the batch ID as the version.

    The table and the checkpoint must be reset together. If only one of them is reset, the query fails.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _validate_table_ownership(batch_df.sparkSession, table, batch_id, output_dir)
        if not table.upsert(batch_df, batch_id):
            # The table already has this replayed batch, but Spark commits its state only if it is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = (
        create_checkpointed_writer(agg_df, output_dir, every)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    with _apply_state_store_defaults(agg_df.sparkSession):
        return writer.start()


def _validate_table_ownership(
    spark: SparkSession,
    table: KeyedTable | RangePartitionedTable,
    batch_id: int,
    output_dir: str,
) -> None:
    """Mark a new table as owned by this query, or check an existing table's owner and version.

    Batch IDs are valid versions only for the query, and therefore the checkpoint, that created the table.
    """
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    marker_path = f"{output_dir}/_query-{query_id}"
    latest_version = table.latest_version(spark)
    if latest_version is None and batch_id == 0:
        touch(spark, marker_path)
    elif latest_version not in (batch_id - 1, batch_id) or not exists(
        spark, marker_path
    ):
        raise RuntimeError(
            f"{table.path} does not belong to this checkpoint; start in a new output folder"
        )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
