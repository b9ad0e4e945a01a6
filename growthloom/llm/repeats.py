"""Exact substring deduplication (Lee et al., 2022) using sharded suffix arrays.

A global suffix array would be several times the size of the corpus. Instead, suffixes are sharded by the
anchor of their first ``length`` bytes, so suffixes with the same prefix land in the same shard. Each shard is
sorted blockwise and independently. Consecutive suffixes are shuffled together as a single text excerpt.

1. Count anchors globally. A suffix with a unique anchor cannot be a duplicate and is not shuffled.
2. Split hot anchors, which occur in many distinct excerpts and would cause skew. Their suffixes are rekeyed
   on all of their first ``length`` bytes and recounted.
3. Within each shard, deduplicate excerpts, sort their suffixes and compare adjacent ones.
4. Shuffle the duplicate spans back to their source blocks and remove them.

Hashes are used only for partitioning. Every removal is verified by a byte comparison.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growthloom.functions.sql import quoted
from growthloom.llm.anchors import (
    WindowRuns,
    find_anchored_runs,
    split_runs_into_windows,
)
from growthloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    sanitize_text,
)
from growthloom.llm.suffix_array import mark_repeated_starts
from growthloom.llm.text_blocks import BLOCK_BYTES, GlobalKeyCounter, TextBlocks

REPEAT_BYTES = 200
HOT_KEY_THRESHOLD = 2**15

_SHARDS_PER_BLOCK = 2
_SAMPLES_PER_HOT_KEY = 64
_SPANS_SCHEMA = pa.schema({"block": pa.int32(), "start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"


def split_repeated_spans(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Replace the text column with ``removed`` byte spans and ``kept`` bytes, preserving other columns.

    A byte is removed if it is part of a ``length``-byte substring that also occurs elsewhere, in the same
    document or another. Spans are maximal, zero-based and end-exclusive. With ``whole_characters``, partially
    covered characters are kept. Null text is treated as empty, and duplicate rows count as repeats. IDs only
    distribute duplicates across blocks, so they may be null. Existing ``removed`` and ``kept`` columns are
    overwritten. ``crowd`` is the hot-key threshold for anchors.
    """
    if length < 2:
        raise ValueError("a repeat must be at least two bytes long")
    other_columns = docs.drop(text_column, "removed", "kept").columns
    rows = docs.select(
        *(
            F.col(quoted(name)).alias(f"other{index}")
            for index, name in enumerate(other_columns)
        ),
        F.xxhash64(quoted(id_column)).alias("id"),
        sanitize_text(quoted(text_column)).alias("text"),
    )
    blocks = TextBlocks.deal(rows, "id", block_bytes)
    key_counter = GlobalKeyCounter(blocks.n_blocks, n_measures=2)
    search = _RepeatSearch(
        length, crowd, _SHARDS_PER_BLOCK * blocks.n_blocks, key_counter
    )

    anchor_counts = key_counter.take(blocks, search.anchors).withColumn(
        "of_windows", F.lit(False)
    )
    window_counts = key_counter.take(blocks, search.crowded_windows, anchor_counts)
    counts = anchor_counts.unionByName(
        window_counts.withColumn("of_windows", F.lit(True))
    )
    excerpts = blocks.each(
        search.excerpts,
        "shard int, text binary, block int, starts array<bigint>",
        counts,
    )

    def find_shard_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search.spans(batches)

    def deduplicate_block(block: pa.Table, block_spans: pa.Table) -> Sequence:
        return *block.columns[: len(other_columns)], *_remove_spans(
            block["text"], block_spans, whole_characters
        )

    spans = blocks.grouped(excerpts, "shard").applyInArrow(
        find_shard_spans, "block int, start bigint, end bigint"
    )
    schema = StructType(
        [*rows.schema[: len(other_columns)], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return blocks.each(deduplicate_block, schema, spans).toDF(
        *other_columns, "removed", "kept"
    )


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``split_repeated_spans``, preserving rows, columns and character boundaries."""
    aliases = {name: f"column{index}" for index, name in enumerate(docs.columns)}
    result = split_repeated_spans(
        docs.toDF(*aliases.values()),
        length,
        True,
        aliases[id_column],
        aliases[text_column],
    )
    return (
        result.withColumn(aliases[text_column], F.col("kept").cast("string"))
        .select(*aliases.values())
        .toDF(*aliases)
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side logic for steps 1-3 in the module docstring."""

    length: int
    crowd: int
    n_shards: int
    census: GlobalKeyCounter

    def anchors(self, block: pa.Table, side_input: None) -> Sequence:
        return self._weighted(
            find_anchored_runs(*flatten_bytes(block["text"]), self.length)
        )

    def crowded_windows(self, block: pa.Table, anchor_counts: pa.Table) -> Sequence:
        if not self._is_crowded(self.census.answers(anchor_counts)).any():
            return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
        return self._weighted(
            self._by_anchor_count(*flatten_bytes(block["text"]), anchor_counts)[1]
        )

    def excerpts(self, block: pa.Table, counts: pa.Table) -> Sequence:
        """Return the block's distinct excerpts that may contain duplicates, with their shards and start offsets."""
        data, offsets = flatten_bytes(block["text"])
        runs, windows = self._by_anchor_count(
            data, offsets, counts.filter(~pc.field("of_windows"))
        )
        magnitudes = self.census.magnitudes(
            windows.anchors, counts.filter(pc.field("of_windows"))
        )
        windows = windows.only(magnitudes[:, 0] > 1)
        raw_bytes = data.tobytes()
        starts_by_excerpt = defaultdict(list)
        for candidates in (runs.at_most(2 * self.length), windows):
            ends = candidates.starts + candidates.sizes + (self.length - 1)
            shards = candidates.anchors % self.n_shards
            for start, end, shard in zip(
                candidates.starts.tolist(), ends.tolist(), shards.tolist()
            ):
                starts_by_excerpt[shard, raw_bytes[start:end]].append(start)
        return (
            pa.array([shard for shard, _ in starts_by_excerpt], pa.int32()),
            pa.array([text for _, text in starts_by_excerpt], pa.binary()),
            np.full(len(starts_by_excerpt), block["block"][0].as_py()),
            pa.array(list(starts_by_excerpt.values()), pa.list_(pa.int64())),
        )

    def spans(self, excerpts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream a shard's duplicate spans, keeping only one copy of each excerpt in memory."""
        unique_locations: dict[bytes, tuple[int, int] | None] = {}
        for batch in excerpts:
            duplicate_spans = []
            for text, block, starts in zip(
                *batch.select(["text", "block", "starts"]).to_pydict().values()
            ):
                locations = [(block, start) for start in starts]
                if len(locations) == 1 and text not in unique_locations:
                    unique_locations[text] = locations[0]
                    continue
                if first_location := unique_locations.get(text):
                    locations.append(first_location)
                unique_locations[text] = None
                duplicate_spans += [
                    (block_id, start, start + len(text))
                    for block_id, start in locations
                ]
            yield pa.record_batch(
                list(np.array(duplicate_spans, int).reshape(-1, 3).T),
                schema=_SPANS_SCHEMA,
            )
        yield self._spans_within(unique_locations)

    def _spans_within(
        self, unique_locations: dict[bytes, tuple[int, int] | None]
    ) -> pa.RecordBatch:
        sizes = np.array([len(text) for text in unique_locations])
        offsets = lengths_to_offsets(sizes)
        text = np.frombuffer(b"".join(unique_locations), np.uint8)
        suffixes = concat_ranges(offsets[:-1], sizes - (self.length - 1))
        starts, ends = _true_runs(
            mark_repeated_starts(text, suffixes, self.length), offsets
        )
        excerpt_ids = np.searchsorted(offsets, starts, side="right") - 1
        blocks, source_offsets = np.array(
            [location or (-1, 0) for location in unique_locations.values()]
        )[excerpt_ids].T
        shifts = source_offsets - offsets[excerpt_ids]
        spans = pa.record_batch(
            [blocks, starts + shifts, ends + shifts + (self.length - 1)],
            schema=_SPANS_SCHEMA,
        )
        return spans.filter(blocks >= 0)

    def _by_anchor_count(
        self, data: np.ndarray, offsets: np.ndarray, counts: pa.Table
    ) -> tuple[WindowRuns, WindowRuns]:
        """Return runs for repeated anchors that are not hot, and individual windows for hot anchors."""
        runs = find_anchored_runs(data, offsets, self.length)
        magnitudes = self.census.magnitudes(runs.anchors, counts)
        is_hot = self._is_crowded(magnitudes)
        repeated_runs = runs.only((magnitudes[:, 0] > 1) & ~is_hot)
        return repeated_runs, split_runs_into_windows(
            data, runs.only(is_hot), self.length
        )

    def _weighted(self, runs: WindowRuns) -> Sequence:
        """Return anchors with two measures: all occurrences, and occurrences in hash-sampled excerpts.

        Many copies of a few excerpts are deduplicated within their shard. They are unlikely to be sampled,
        which distinguishes them from a hot anchor with many distinct excerpts.
        """
        return (
            runs.anchors,
            1 + runs.recurs,
            runs.digests % max(self.crowd // _SAMPLES_PER_HOT_KEY, 1) == 0,
        )

    def _is_crowded(self, magnitudes: np.ndarray) -> np.ndarray:
        expected_samples = min(self.crowd, _SAMPLES_PER_HOT_KEY)
        return (
            magnitudes
            >= [self.crowd.bit_length(), (expected_samples // 2).bit_length()]
        ).all(axis=1)


def _remove_spans(
    texts: pa.ChunkedArray, spans: pa.Table, whole_characters: bool
) -> tuple[pa.Array, pa.Array]:
    """Remove ``spans`` and return each text's merged spans and remaining bytes."""
    data, offsets = flatten_bytes(texts)
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, spans["start"].to_numpy(), 1)
    np.add.at(coverage_deltas, spans["end"].to_numpy(), -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    if whole_characters:
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        while len(
            mid_char_splits := continuations[
                is_removed[continuations] != is_removed[continuations - 1]
            ]
        ):
            is_removed[mid_char_splits] = is_removed[mid_char_splits - 1] = False

    starts, ends = _true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    removed_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    remaining_bytes = to_binary_array(
        data[~is_removed], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return pa.ListArray.from_arrays(span_offsets, removed_spans), remaining_bytes


def _true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal True runs in ``mask``, split at ``offsets``."""
    boundaries = np.union1d(offsets, np.flatnonzero(mask[1:] != mask[:-1]) + 1)
    is_true_run = mask[boundaries[:-1]]
    return boundaries[:-1][is_true_run], boundaries[1:][is_true_run]
