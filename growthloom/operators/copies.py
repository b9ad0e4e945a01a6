"""Preserve duplicate rows across a shuffle without causing data skew.

Identical rows are collapsed to a count before the shuffle and expanded after it, so a heavily duplicated
row is never concentrated in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 20_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(
    counts_df: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Expand each row ``copies`` times, replacing that column with a 1-based ``copy`` index.

    Heavily duplicated rows are split into chunks that are expanded by separate tasks.
    """
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    single_chunk_df = counts_df.filter(copies <= copies_per_chunk).withColumn(
        "first_copy", F.lit(1)
    )
    multi_chunk_df = (
        counts_df.filter(copies > copies_per_chunk)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), copies, F.lit(copies_per_chunk))),
        )
        .repartition(
            _get_shuffle_partitions(counts_df), "first_copy", *counts_df.columns
        )
    )
    copy_indices = F.sequence(
        first_copy, F.least(first_copy + (copies_per_chunk - 1), copies)
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .withColumn("copy", F.explode(copy_indices))
        .drop("copies", "first_copy")
    )


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a surrogate ``row_key`` that distinguishes duplicate rows and is independent of row order."""
    # Hashing the columns directly would skip nulls, so (null, 5) and (5, null) would collide.
    row_json = F.to_json(F.struct(*df.columns))
    return (
        expand_duplicates(count_duplicates(df))
        .withColumn("row_key", F.xxhash64(row_json, "copy"))
        .drop("copy")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    """Return an explicit partition count so AQE does not coalesce the chunks, which are tiny until expanded."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
