"""Partition a corpus into size-bounded blocks and count key frequencies across all blocks.

Rows are hash-partitioned to avoid skew from any one source or group of duplicates. Within a query, all passes
over the blocks reuse the same shuffle files; only compact side inputs are exchanged between passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthloom.llm.batches import to_binary_array, flatten_bytes, run_starts

BLOCK_BYTES = 6 * 2**20
MAX_BLOCKS_PER_TASK = 64

_BYTES_PER_ROW = 64
_MAX_BLOCK_COUNT = 255

# Maps a block's rows and optional side input to the output columns.
BlockFunction = Callable[[pa.Table, pa.Table | None], Sequence]


@dataclass(frozen=True)
class TextBlocks:
    """A corpus whose rows have a ``text`` column and a ``block`` id."""

    rows: DataFrame
    n_blocks: int
    n_tasks: int

    @classmethod
    def deal(
        cls, df: DataFrame, id_column: str, block_bytes: int = BLOCK_BYTES
    ) -> TextBlocks:
        """Assign rows to blocks by hashing id and ``text``. The non-null text size sets the block count."""
        spark = df.sparkSession
        total_bytes = (
            df.select(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        min_blocks = max(
            math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
        )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = max(
            min(min_blocks, shuffle_partitions),
            math.ceil(min_blocks / MAX_BLOCKS_PER_TASK),
        )
        n_blocks = n_tasks * math.ceil(min_blocks / n_tasks)
        block_id = F.pmod(F.xxhash64(id_column, "text"), F.lit(n_blocks)).cast("int")
        return cls(df.withColumn("block", block_id), n_blocks, n_tasks)

    def each(
        self,
        func: BlockFunction,
        schema: StructType | str,
        side_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with its side input from ``side_df`` if provided.

        Rows are sorted by text, so positions within a block are stable across passes.
        """
        schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        arrow_schema = to_arrow_schema(schema)

        def process_block(rows, side_input):
            return pa.table(
                list(func(rows.sort_by("text"), side_input)), arrow_schema.names
            ).cast(arrow_schema)

        blocks = self.grouped(self.rows, "block")
        if side_df is None:
            return blocks.applyInArrow(lambda rows: process_block(rows, None), schema)
        return blocks.cogroup(self.grouped(side_df, "block")).applyInArrow(
            process_block, schema
        )

    def grouped(self, df: DataFrame, number: str) -> GroupedData:
        """Group by the zero-based id column ``number``, distributing groups evenly across tasks."""
        return df.repartitionById(self.n_tasks, number).groupBy(number)


@dataclass(frozen=True)
class GlobalKeyCounter:
    """Computes approximate corpus-wide frequencies for each block's 64-bit keys.

    Counts are pre-aggregated per block, so even a hot key costs one entry per block. Each block sends one
    row per bucket with 32 bits per key, and receives one byte per key and measure. That byte is the
    *magnitude* (bit length) of the total: 1 for one occurrence, 2 for two or three, and so on. All blocks get
    the same result for a key. Hash collisions can inflate a count, but a repeated key never appears unique.
    """

    n_buckets: int
    n_measures: int = 1

    def take(
        self,
        blocks: TextBlocks,
        extract_keys: BlockFunction,
        side_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return magnitudes as a side input. ``extract_keys`` returns the keys, then each measure's weights."""

        def count_block_keys(rows: pa.Table, side_input: pa.Table | None) -> Sequence:
            keys, *weights = extract_keys(rows, side_input)
            slots, positions = self._slots(keys)
            counts = (
                _sum_by_position(positions, weights)
                .clip(max=_MAX_BLOCK_COUNT)
                .astype(np.uint8)
            )
            bucket_starts = run_starts(slots >> 32)
            offsets = np.append(bucket_starts, len(slots))
            return (
                np.full(len(bucket_starts), rows["block"][0].as_py()),
                slots[bucket_starts] >> 32,
                to_binary_array(slots.astype(np.uint32), offsets),
                to_binary_array(counts.ravel(), offsets * self.n_measures),
            )

        def merge_bucket_counts(partials):
            counts, offsets = flatten_bytes(partials["counts"])
            _, positions = np.unique(
                flatten_bytes(partials["keys"])[0].view(np.uint32), return_inverse=True
            )
            _, magnitudes = np.frexp(
                _sum_by_position(positions, counts.reshape(-1, self.n_measures).T)
            )
            packed = to_binary_array(
                magnitudes.astype(np.uint8)[positions].ravel(), offsets
            ).cast(pa.binary())
            return partials.select(["block", "bucket"]).append_column(
                "magnitudes", packed
            )

        partials_df = blocks.each(
            count_block_keys,
            "block int, bucket int, keys binary, counts binary",
            side_df,
        )
        buckets = blocks.grouped(partials_df, "bucket")
        return buckets.applyInArrow(
            merge_bucket_counts, "block int, bucket int, magnitudes binary"
        )

    def answers(self, side_input: pa.Table) -> np.ndarray:
        """Unpack the magnitudes of a block's distinct keys, with one column per measure."""
        return flatten_bytes(side_input.sort_by("bucket")["magnitudes"])[0].reshape(
            -1, self.n_measures
        )

    def magnitudes(self, keys: np.ndarray, side_input: pa.Table) -> np.ndarray:
        """Look up the magnitudes for ``keys``, which must be exactly the keys the block submitted."""
        return self.answers(side_input)[self._slots(keys)[1]]

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct (bucket, low 32 key bits) pairs and each key's index into them."""
        return np.unique(
            (keys >> 32) % self.n_buckets << 32 | keys & 0xFFFFFFFF, return_inverse=True
        )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit hashes so that any of their bits can be used for bucketing."""
    mixed = (hashes ^ hashes >> 32) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> 32


def _sum_by_position(
    positions: np.ndarray, weights: Sequence[np.ndarray]
) -> np.ndarray:
    return np.column_stack([np.bincount(positions, measure) for measure in weights])
