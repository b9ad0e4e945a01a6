"""A ticket clustering model that can be saved and used for batch or streaming scoring of baskets."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from growthloom.models.encoding import FeatureSpace
from growthloom.models.kmeans import Run, fit_kmeans, run_lloyd
from growthloom.models.points import distinct_points
from growthloom.operators.segments import DEFAULT_NUM_CLUSTERS
from growthloom.operators.ticket_segments import BASKET_AND_STORE_SPACE
from growthloom.sources.folders import create_overwrite_writer
from growthloom.sources.tables import create_local_df

_MODEL_SCHEMA = "cluster int, centre array<double>, stores array<bigint>"
# Saved centroids are served as is, so the best run is refined to a tight convergence tolerance.
_SERVING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TicketModel:
    """Cluster ``centres`` in a feature ``space`` of items, order hour and the stores seen during training."""

    space: FeatureSpace
    centres: np.ndarray

    @classmethod
    def fit(
        cls, baskets_df: DataFrame, n_clusters: int = DEFAULT_NUM_CLUSTERS
    ) -> TicketModel:
        """Fit k-means on all baskets, keep the best of ten runs and order clusters by ascending mean hour."""
        with distinct_points(baskets_df, BASKET_AND_STORE_SPACE) as points:
            best_fit = fit_kmeans(points, [n_clusters])[0, n_clusters]
            if not best_fit.has_settled(_SERVING_TOLERANCE):
                [best_fit] = run_lloyd(
                    points, [Run(0, best_fit.means)], _SERVING_TOLERANCE
                )
        return cls(
            points.space,
            best_fit.numbered_by(points.space.measures.index("order_hour")).means,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TicketModel:
        """Load a model written by ``save``."""
        rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        space = replace(BASKET_AND_STORE_SPACE, levels={"location_id": rows[0].stores})
        return cls(space, np.array([row.centre for row in rows]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids and the store IDs of their one-hot features, overwriting any existing model."""
        store_ids = self.space.levels["location_id"]
        rows = [
            (cluster_id, centre, store_ids)
            for cluster_id, centre in enumerate(self.centres.tolist())
        ]
        create_overwrite_writer(
            create_local_df(spark, rows, _MODEL_SCHEMA).coalesce(1), path
        ).parquet(path)

    def tag(self, baskets_df: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and the ``distance`` to it. Unseen stores are encoded as all zeros."""
        return self.space.with_nearest(
            baskets_df, self.centres, "cluster", distance_name="distance"
        )
