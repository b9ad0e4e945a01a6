"""Intermediate results that survive executor loss, stored in the cluster's shared checkpoint directory."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthloom.sources.folders import exists, touch

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 2**20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CACHE_COALESCING_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="growthloom-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large result like ``checkpoint_df``, but as Parquet to allow column pruning.

    Upstream shuffle files are cleaned up as soon as the write finishes.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_aggregate(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a result that ends in a shuffle like ``cached``, coalescing its partitions by size.

    Spark would otherwise keep every shuffle partition, however small, and each reader would run a task on it.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_CACHE_COALESCING_SETTING)
    conf.set(_CACHE_COALESCING_SETTING, "true")
    try:
        with cached(df):
            yield df
    finally:
        if previous_value != "true":
            conf.set(_CACHE_COALESCING_SETTING, previous_value)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a checkpointed or cached DataFrame if its estimated size fits in ``max_bytes``.

    A larger DataFrame is shuffled, and adaptive query execution then splits skewed partitions.
    """
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return F.broadcast(df) if size_bytes <= max_bytes else df


def build_once(
    spark: SparkSession,
    outputs: Sequence[str],
    input_path: str,
    settings: object,
    build: Callable[[], None],
) -> None:
    """Call ``build`` to overwrite ``outputs``, unless it already completed for the same input and settings.

    A marker file written after the build fingerprints the input files' paths, sizes and modification times,
    so a restarted job skips completed work but never reuses a partial or stale result. List every directory
    that can be overwritten independently: each holds its own marker, which is deleted with its data.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_path)
    )
    fingerprint = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    digest = hashlib.sha256(repr((*fingerprint, settings)).encode()).hexdigest()[:16]
    marker_paths = [f"{output}/_built-{digest}" for output in outputs]
    if not all(exists(spark, marker_path) for marker_path in marker_paths):
        build()
        for marker_path in marker_paths:
            touch(spark, marker_path)
