"""Input for iterative model fitting: a table's distinct feature vectors, weighted by row count.

Duplicate rows are aggregated before the only shuffle, so a frequent basket or profile becomes one weighted
point, and later passes read the cached points instead of the table. Points are centred on an origin near
their mean, so that sums of squares do not lose precision when a feature's values are far from zero.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.draws import fast_hash_uniform
from growthloom.functions.sql import alias_expressions, array_sql, quoted
from growthloom.models.blocks import MergeFunction, aggregate_blocks
from growthloom.models.encoding import FeatureSpace
from growthloom.sources.workspace import cached

MIN_POINTS_PER_TASK = 2048
# Up to this many levels, multiplying by a category's one-hot columns is faster than looking up its code.
MAX_DENSE_LEVELS = 64


class PointBlock(NamedTuple):
    """A batch of points, stored both as compact ``rows`` and as features relative to the origin.

    ``dense`` holds the features whose indices are in ``columns``. For each high-cardinality category,
    ``coded`` holds each row's active feature index and a mask of the rows that have one. ``weights`` has one
    column per subset, and ``draws`` holds a deterministic uniform value that depends only on the point.
    """

    rows: np.ndarray
    dense: np.ndarray
    columns: np.ndarray
    coded: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    draws: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, boundaries: Sequence[int], origin: np.ndarray
    ) -> PointBlock:
        """Build a block from rows containing measures, category codes, weights and a uniform draw."""
        n_measures = boundaries[0]
        n_compact = boundaries[0] + len(boundaries) - 1
        dense = [rows[:, :n_measures] - origin[:n_measures]]
        columns = list(range(n_measures))
        sparse = []
        for (start, end), codes in zip(
            pairwise(boundaries), rows[:, n_measures:n_compact].astype(int).T
        ):
            if end - start <= MAX_DENSE_LEVELS:
                dense.append(codes[:, None] == np.arange(1, end - start + 1))
                columns += range(start, end)
            else:
                sparse.append((start + (codes - 1).clip(0), codes > 0))
        return cls(
            rows,
            np.hstack(dense),
            np.array(columns, int),
            sparse,
            rows[:, n_compact:-1],
            rows[:, -1],
        )

    @property
    def norms(self) -> np.ndarray:
        """The squared L2 norm of each point."""
        return np.einsum("ij,ij->i", self.dense, self.dense) + sum(
            is_set for _, is_set in self.coded
        )

    def excess_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared distances minus each point's squared norm, with shape ``(n_centres, n_points)``."""
        terms = np.column_stack(
            [np.einsum("ij,ij->i", centres, centres), -2 * centres[:, self.columns]]
        )
        partial_distances = (
            terms @ np.column_stack([np.ones(len(self.dense)), self.dense]).T
        )
        for feature_indices, is_set in self.coded:
            partial_distances -= centres.take(feature_indices, axis=1) * (2 * is_set)
        return partial_distances

    def spelt_out(self, n_features: int) -> np.ndarray:
        """Expand the block into a full dense feature matrix."""
        features = np.zeros((len(self.dense), n_features))
        features[:, self.columns] = self.dense
        for feature_indices, is_set in self.coded:
            features[np.arange(len(features)), feature_indices] = is_set
        return features


class WeightedPoints:
    """Cached points with one weight per subset of rows. Subsets may overlap.

    ``df`` contains the compact columns of ``space``, followed by the weight columns.
    """

    def __init__(self, df: DataFrame, space: FeatureSpace):
        self.space = space
        self.spark = df.sparkSession
        self.width = space.boundaries[-1]
        self.n_subsets = len(df.columns) - len(space.compact_columns)
        # Round the mean and clamp it to the observed range so integer and constant features stay exact.
        measures = space.compact_columns[: len(space.measures)]
        agg_exprs = {
            "n_points": "count(*)",
            "n_partitions": "coalesce(max(_partition), 0) + 1",
            "origin": array_sql(
                f"least(greatest(rint(avg({x})), min({x})), max({x}))" for x in measures
            ),
        }
        stats = (
            df.withColumn("_partition", F.spark_partition_id())
            .selectExpr(*alias_expressions(agg_exprs))
            .first()
        )
        self.origin = np.pad(
            [value or 0.0 for value in stats.origin], (0, self.width - len(measures))
        )
        self.block = partial(
            PointBlock.of, boundaries=space.boundaries, origin=self.origin
        )
        self._count = stats.n_points
        self._tasks = min(
            stats.n_partitions, max(1, math.ceil(len(self) / MIN_POINTS_PER_TASK))
        )
        self._frame = df.coalesce(self._tasks).withColumn(
            "_draw", fast_hash_uniform(0, *space.compact_columns)
        )

    def __len__(self) -> int:
        return self._count

    def total(
        self,
        summarise: Callable[[PointBlock], np.ndarray],
        n_centres: int = 1,
        merge: MergeFunction = np.add,
    ) -> np.ndarray:
        """Summarise and merge all blocks in one distributed pass, sized for comparing with ``n_centres`` centres."""
        to_block = self.block
        if len(self) == 0:
            return summarise(to_block(np.zeros((0, len(self._frame.columns)))))
        size_hints = {
            "working_width": n_centres,
            "summary_cells": n_centres * self.width,
        }
        return aggregate_blocks(
            self._frame,
            lambda rows: summarise(to_block(rows)),
            merge,
            self._tasks,
            **size_hints,
        )


@contextmanager
def distinct_points(
    df: DataFrame, space: FeatureSpace, subsets: Sequence[Column] = ()
) -> Iterator[WeightedPoints]:
    """Deduplicate ``df`` into weighted points and cache them for the duration of the context.

    Weights count the rows matching each condition in ``subsets``, or all rows if none are given. Category
    levels set to None in ``space`` are inferred from the cached points, without rescanning ``df``.
    """
    group_keys = [
        F.expr(sql).alias(name) for name, sql in zip(space.measures, space.measure_sql)
    ]
    group_keys += [F.col(quoted(name)) for name in space.levels]
    weights = [
        F.count_if(condition).alias(f"_subset{i}")
        for i, condition in enumerate(subsets or [F.lit(True)])
    ]
    with cached(df.groupBy(group_keys).agg(*weights)) as points_df:
        space = space.completed_from(points_df)
        yield WeightedPoints(
            space.encode(points_df, *points_df.columns[len(group_keys) :]), space
        )
