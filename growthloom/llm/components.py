"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthloom.sources.workspace import checkpoint_df

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to a representative node of its ``component``.

    Self-loops are ignored. Each iteration merges every node into the minimum of its two-hop neighbourhood
    under a random ordering. This contracts stars and cliques in one iteration, and any graph in a logarithmic
    number of iterations. Once at most ``edges_per_task`` edges remain, a single task finishes the computation.
    Every iteration is checkpointed.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while edges.count() > edges_per_task:
        contractions.append(_find_two_hop_minimum(edges, salt=len(contractions)))
        edges = _deduplicate_edges(
            map_to_components(
                map_to_components(edges, "a", contractions[-1]), "b", contractions[-1]
            )
        )
    components = checkpoint_df(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
    )
    for contraction in reversed(contractions):
        components = checkpoint_df(
            map_to_components(contraction, "component", components)
        )
    return components


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their component ids, leaving unmatched nodes unchanged."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("_name", column))
        .select(df.columns)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return checkpoint_df(edges.filter("a != b").select(*endpoints).distinct())


def _find_two_hop_minimum(edges: DataFrame, salt: int) -> DataFrame:
    def select_min_component(candidates: DataFrame) -> DataFrame:
        sort_key = F.xxhash64(F.lit(salt), "component")
        return checkpoint_df(
            candidates.groupBy("node").agg(
                F.min_by("component", sort_key).alias("component")
            )
        )

    endpoint = F.explode(F.array("a", "b"))
    neighbours = edges.withColumn("node", endpoint).select(
        "node", endpoint.alias("component")
    )
    return select_min_component(
        map_to_components(neighbours, "component", select_min_component(neighbours))
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: link each edge's larger root to the smaller and compress paths until convergence."""
    endpoints = np.hstack(
        [
            np.zeros((2, 0), int),
            *(np.array([batch["a"], batch["b"]]) for batch in batches),
        ]
    )
    nodes, edges = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
