"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Planning uses only the histogram of piece lengths, which has at most ``capacity`` rows regardless of corpus
size. Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.columns import alias_columns
from growthloom.functions.sql import quoted
from growthloom.llm.tokens import ID_BYTES, token_ids
from growthloom.sources.tables import create_local_df
from growthloom.sources.workspace import (
    broadcast_if_small,
    checkpoint_df,
    stage_as_parquet,
)

CAPACITY = 4096
PIECES_PER_SALT = 100_000

_SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, copies bigint, sequence bigint, offset bigint"


class PackingPattern(NamedTuple):
    """A layout of ``(length, copies)`` pairs totalling ``used`` tokens, shared by ``count`` sequences."""

    used: int
    contents: tuple[tuple[int, int], ...]
    count: int

    def adding(self, length: int, copies: int, count: int) -> PackingPattern:
        """Return a pattern for ``count`` sequences with ``copies`` more pieces, no longer than the existing ones."""
        contents = dict(self.contents)
        contents[length] = contents.get(length, 0) + copies
        return PackingPattern(
            self.used + length * copies, tuple(contents.items()), count
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, the document's
    ``doc_tokens`` and the piece's packed ``ids``. Other columns are dropped. Null or empty text produces
    only ``end_id``. Every row is treated as a document, even if its id is null or duplicated.
    """
    end_token = F.lit(end_id.to_bytes(ID_BYTES, "little"))
    ids = F.concat(token_ids(quoted(text_column), tokenizer_path), end_token)
    doc_tokens = F.col("doc_tokens")
    start = F.col("start")
    return (
        docs.select(*alias_columns(doc_id=F.col(quoted(id_column)), ids=ids))
        .withColumn("doc_tokens", (F.length("ids") / ID_BYTES).cast("bigint"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(capacity)))
        )
        .select(
            "doc_id",
            "start",
            F.least(doc_tokens - start, F.lit(capacity)).alias("length"),
            "doc_tokens",
            F.substring(
                "ids", (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
            ).alias("ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pieces_per_salt: int = PIECES_PER_SALT
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, overwriting any existing columns with those names.

    ``length`` must be between 1 and ``capacity``. Sequence ids start at 0, and each sequence is filled from
    offset 0 without gaps. Pieces of the same length are ordered by hash, so the result is deterministic.
    Duplicate rows each get their own slot.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece = F.struct(*map(quoted, pieces.columns))
    pieces = stage_as_parquet(
        pieces.select("length", *alias_columns(draw=F.xxhash64(piece), piece=piece)),
        "pieces",
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    # Each length adds at most three patterns, and each pattern has at most sqrt(2 * capacity) distinct lengths.
    slots = create_local_df(
        pieces.sparkSession, _slots(plan_patterns(histogram, capacity)), _SLOTS_SCHEMA
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(pieces, histogram, pieces_per_salt)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "piece.*",
            (
                F.col("sequence")
                + F.call_function("div", relative_rank, F.col("copies"))
            ).alias("sequence_id"),
            (F.col("offset") + relative_rank % F.col("copies") * F.col("length")).alias(
                "offset"
            ),
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces from ``tokenize_into_pieces`` into one row per sequence, without padding.

    Each row has ``n_tokens``, the packed ``ids``, and its pieces' ``doc_ids``, ``starts`` and ``lengths`` in order.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    pieces = F.col("pieces")
    return (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            *alias_columns(
                n_tokens=F.sum("length"), pieces=F.sort_array(F.collect_list(piece))
            )
        )
        .select(
            "sequence_id",
            "n_tokens",
            *alias_columns(
                doc_ids=pieces["doc_id"],
                starts=pieces["start"],
                lengths=pieces["length"],
            ),
            F.aggregate(
                pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest sequences with room, starting new sequences as needed."""
    heap: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if heap and heap[0].used + length <= capacity:
                pattern, copies = heapq.heappop(heap), 1
            else:
                copies = min(capacity // length, remaining)
                pattern = PackingPattern(0, (), remaining // copies)
            count = min(pattern.count, remaining)
            heapq.heappush(heap, pattern.adding(length, copies, count))
            if count < pattern.count:
                heapq.heappush(heap, pattern._replace(count=pattern.count - count))
            remaining -= count * copies
    return sorted(heap, reverse=True)


def _slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a row for each length in each pattern, with its rank range and starting sequence id and offset."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.contents:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.count
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += length * copies
        sequence_id += pattern.count


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], pieces_per_salt: int
) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length. Frequent lengths are salted to avoid skew."""
    mean_count = sum(histogram.values()) // max(len(histogram), 1)
    salt_counts = (
        (length, 1 + count // min(pieces_per_salt, 4 * mean_count))
        for length, count in histogram.items()
    )
    salted = pieces.join(
        F.broadcast(
            create_local_df(
                pieces.sparkSession, salt_counts, "length bigint, salts bigint"
            )
        ),
        "length",
    ).withColumn("salt", F.pmod("draw", "salts"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("draw")) - 1
    )
    return salted.join(
        broadcast_if_small(checkpoint_df(salt_offsets)), ["length", "salt"]
    ).select("length", "piece", (F.col("before") + local_rank).alias("rank"))
