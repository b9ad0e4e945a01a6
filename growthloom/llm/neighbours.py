"""Nearest neighbours by inner product, using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated and quantized to its sign bits. A per-vector scale
turns the signs into an unbiased estimate of any inner product, and a second scalar bounds the error. Only
vectors whose upper bound reaches a query's current top-k threshold are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.sql import quoted
from growthloom.llm.batches import flatten_bytes
from growthloom.sources.workspace import stage_as_parquet

MIN_CODE_BITS = 256
# The error bound, in standard deviations of the estimate.
CONFIDENCE = 3.0
QUERY_BLOCK_BYTES = 128 * 2**20
SHARD_ROWS = 500_000

_QUERY_BATCH_SIZE = 128
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """A one-bit quantizer defined by a centroid (``centre``) and a ``rotation`` into one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> Quantizer:
        """Create a quantizer. Short vectors are implicitly zero-padded to ``min_bits`` to reduce the error."""
        n_bits = 64 * math.ceil(max(len(centre), min_bits) / 64)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centre)))
        )
        return cls(centre, basis.T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, scale factor and standard error for a unit-norm query."""
        rotated = (vectors - self.centre) @ self.rotation
        n_bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scales = np.divide(
            squared_norms, l1_norms, out=np.zeros(len(vectors)), where=l1_norms > 0
        )
        deviations = np.sqrt(
            (n_bits * scales**2 - squared_norms).clip(0) / (n_bits - 1)
        )
        return np.packbits(rotated > 0, axis=1), scales, deviations

    def estimates(
        self, queries: np.ndarray, codes: np.ndarray, scales: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each query's estimated inner products with the encoded vectors."""
        signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[start : start + _QUERY_BATCH_SIZE]
            max_norms = np.abs(query_batch).max(axis=1)
            dot_products = (query_batch / max_norms[:, None] @ self.rotation).astype(
                np.float32
            ) @ signs.T
            for query, max_norm, query_products in zip(
                query_batch, max_norms, dot_products
            ):
                yield query_products * scales * max_norm + query @ self.centre


@dataclass(frozen=True)
class VectorIndex:
    """A stored table of ``id``, ``vector``, ``code``, ``scale`` and ``deviation``, and its quantizer."""

    rows: DataFrame
    quantizer: Quantizer

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = CONFIDENCE,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        query_block_bytes: int = QUERY_BLOCK_BYTES,
        shard_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """Return each query's top ``k`` matches, excluding its own id: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Scores are exact inner products in double precision, and ties go to the smaller id. Queries are
        cleaned as in ``build_index``. Each task holds one block of queries and their top matches, about
        ``query_block_bytes`` in total, and streams through one index shard. Neither side has to fit in a task's
        memory, and the longer a task runs, the fewer vectors it has to score exactly.
        """
        quantizer = self.quantizer
        dimension = len(self.quantizer.centre)
        queries = stage_as_parquet(
            _pad_vectors(
                _select_valid_vectors(queries, id_column, vector_column), dimension
            ),
            "queries",
        )
        n_blocks = max(
            math.ceil(queries.count() * 8 * (dimension + 2 * k) / query_block_bytes), 1
        )
        n_shards = max(
            math.ceil(self.rows.count() / shard_rows),
            math.ceil(queries.sparkSession.sparkContext.defaultParallelism / n_blocks),
        )

        def assign_tiles(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            bucketed = df.withColumn(bucket_col, F.pmod(F.hash("id"), F.lit(n_buckets)))
            replicated = bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            return replicated.select(
                *df.columns, (F.col("block") * n_shards + F.col("shard")).alias("tile")
            )

        matches = (
            assign_tiles(self.rows, "shard", n_shards, "block", n_blocks)
            .unionByName(
                assign_tiles(queries, "block", n_blocks, "shard", n_shards),
                allowMissingColumns=True,
            )
            .repartitionById(n_blocks * n_shards, "tile")
            .sortWithinPartitions(F.isnotnull("code"), "id")
            .mapInArrow(
                lambda batches: _search_tile(batches, quantizer, k, confidence),
                "query_id bigint, vec_id bigint, score double",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )


def build_index(
    vectors: DataFrame,
    min_bits: int = MIN_CODE_BITS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Build an index by quantizing all valid vectors relative to their centroid. Other columns are ignored.

    A row is dropped if its id is null, or its vector is null, zero or has a null or non-finite component.
    For duplicate ids, the first vector in sort order is kept. Short vectors are padded with zeros.
    """
    valid_vectors = stage_as_parquet(
        _select_valid_vectors(vectors, id_column, vector_column), "vectors"
    )
    components = valid_vectors.select(F.posexplode("vector"))
    means = (
        components.groupBy("pos")
        .agg(F.avg("col").cast("float"))
        .orderBy("pos")
        .collect()
    )
    quantizer = Quantizer.around(
        np.array([mean for _, mean in means] or [0.0]), min_bits, seed
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scales, deviations = quantizer.encode(_to_matrix(batch["vector"]))
            columns = [
                *batch.columns,
                pa.array(map(bytes, codes), pa.binary()),
                scales,
                deviations,
            ]
            yield pa.record_batch(
                columns, ["id", "vector", "code", "scale", "deviation"]
            )

    vector_type = valid_vectors.schema["vector"].dataType.simpleString()
    schema = (
        f"id bigint, vector {vector_type}, code binary, scale double, deviation double"
    )
    encoded = _pad_vectors(valid_vectors, len(quantizer.centre)).mapInArrow(
        encode_batches, schema
    )
    return VectorIndex(stage_as_parquet(encoded, "vector-index"), quantizer)


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one valid vector per id. Floats are only upcast inside tasks, which halves table and shuffle sizes."""
    df = vectors.select(
        F.col(quoted(id_column)).cast("bigint"), quoted(vector_column)
    ).toDF("id", "vector")
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    valid_vectors = df.where(F.isnotnull("id") & is_finite & is_nonzero)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _pad_vectors(df: DataFrame, dimension: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0).cast("float"), dimension - F.size("vector"))
    return df.withColumn("vector", F.concat(F.slice("vector", 1, dimension), zeros))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _search_tile(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer, k: int, confidence: float
) -> Iterator[pa.RecordBatch]:
    """Find the top-k matches within a tile. Query rows have a null ``code`` and must precede the index rows."""
    collectors: list[_TopKMatches] = []
    for batch in batches:
        n_queries = batch["code"].null_count
        if n_queries:
            collectors.append(_TopKMatches(batch[:n_queries], quantizer, k, confidence))
        if n_queries < len(batch):
            candidates = _CandidateBatch.of(batch[n_queries:], k)
            for collector in collectors:
                collector.offer(candidates)
    return (collector.matches() for collector in collectors)


class _CandidateBatch(NamedTuple):
    """A batch of index rows, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, k: int) -> _CandidateBatch:
        """Convert an Arrow batch. Duplicate vectors tie, so keep the first ``k``, plus one for a possible self-match."""
        vectors = _to_matrix(batch["vector"])
        keep_mask = (
            pd.Series(map(bytes, vectors))
            .to_frame("key")
            .groupby("key", sort=False)
            .cumcount()
            <= k
        )
        codes = flatten_bytes(batch["code"])[0].reshape(len(batch), -1)
        ids, scales, deviations = (
            batch[name].to_numpy() for name in ("id", "scale", "deviation")
        )
        return cls(
            *(column[keep_mask] for column in (ids, vectors, codes, scales, deviations))
        )


class _TopKMatches:
    """The running top-k matches for a batch of queries."""

    def __init__(
        self,
        query_batch: pa.RecordBatch,
        quantizer: Quantizer,
        k: int,
        confidence: float,
    ):
        self._quantizer, self._k = quantizer, k
        self._query_ids = np.array(query_batch["id"])
        self._queries = _to_matrix(query_batch["vector"])
        self._margins = confidence * np.linalg.norm(self._queries, axis=1)
        self._ids = np.zeros((len(query_batch), k), np.int64)
        self._scores = np.zeros((len(query_batch), k))
        self._filled = np.zeros(len(query_batch), int)

    def offer(self, batch: _CandidateBatch) -> None:
        """Score the candidates whose upper bound reaches a query's k-th best score, and update its top k."""
        for row, estimates in enumerate(
            self._quantizer.estimates(self._queries, batch.codes, batch.scales)
        ):
            candidates = self._contenders(row, estimates, batch)
            candidates = candidates[batch.ids[candidates] != self._query_ids[row]]
            # Sum row by row so that identical vectors get identical scores in every batch.
            exact_scores = (batch.vectors[candidates] * self._queries[row]).sum(axis=1)
            ids = np.concatenate(
                [self._ids[row, : self._filled[row]], batch.ids[candidates]]
            )
            scores = np.concatenate(
                [self._scores[row, : self._filled[row]], exact_scores]
            )
            top_k = np.lexsort((ids, -scores))[: self._k]
            self._filled[row] = len(top_k)
            self._ids[row, : len(top_k)], self._scores[row, : len(top_k)] = (
                ids[top_k],
                scores[top_k],
            )

    def matches(self) -> pa.RecordBatch:
        """Return one row per match, skipping unfilled top-k slots."""
        is_filled = np.arange(self._k) < self._filled[:, None]
        columns = [
            np.repeat(self._query_ids, self._filled),
            self._ids[is_filled],
            self._scores[is_filled],
        ]
        return pa.record_batch(columns, schema=_MATCHES_SCHEMA)

    def _contenders(
        self, row: int, estimates: np.ndarray, batch: _CandidateBatch
    ) -> np.ndarray:
        upper_bounds = estimates + self._margins[row] * batch.deviations
        if self._filled[row] == self._k:
            return np.flatnonzero(upper_bounds >= self._scores[row, -1])
        # Until there are k matches, derive the threshold from the top estimates. Use k + 1 to allow for a self-match.
        n_top = min(self._k + 1, len(estimates))
        shortlist = np.argpartition(-estimates, min(2 * n_top, len(estimates)) - 1)[
            : 2 * n_top
        ]
        threshold = np.sort(batch.vectors[shortlist] @ self._queries[row])[-n_top]
        return np.union1d(shortlist, np.flatnonzero(upper_bounds >= threshold))
