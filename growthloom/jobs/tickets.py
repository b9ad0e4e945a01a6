"""Customer segmentation jobs over point-of-sale ticket lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from growthloom.models.mixture import GaussianMixture, fit_mixture
from growthloom.models.points import distinct_points
from growthloom.operators import ticket_segments
from growthloom.operators.baskets import MENU, build_baskets, store_positions
from growthloom.operators.segments import DEFAULT_NUM_CLUSTERS
from growthloom.operators.ticket_model import TicketModel
from growthloom.operators.ticket_segments import BASKET_SPACE
from growthloom.sources.csv_files import read_csv
from growthloom.sources.folders import create_overwrite_writer
from growthloom.sources.reports import save_report, save_reports
from growthloom.sources.schemas import TICKET_LINES, to_ddl
from growthloom.sources.tables import read_input, create_local_df
from growthloom.sources.workspace import cached

_TAGGED_TICKETS_SCHEMA = {
    "ticket_id": "bigint",
    "location_id": "bigint",
    "order_hour": "int",
    **dict.fromkeys(MENU, "bigint"),
    "cluster": "int",
}

log = logging.getLogger(__name__)


def segment_tickets(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Cluster tickets by items, hour and store, numbering the clusters by ascending mean hour.

    Writes ``tagged_tickets`` (returned), ``cluster_profile``, ``store_map`` and the ``model``.
    """
    lines = read_input(spark, lines_path, TICKET_LINES)
    with cached(build_baskets(lines)) as baskets:
        model = TicketModel.fit(baskets, clusters)
        model.save(spark, f"{output_dir}/model")
        tagged_df = model.tag(baskets).select(*_TAGGED_TICKETS_SCHEMA)
        return save_reports(
            output_dir,
            tagged_tickets=tagged_df,
            cluster_profile=ticket_segments.segment_profile(
                tagged_df, "cluster", clusters
            ),
            store_map=ticket_segments.store_map(
                tagged_df, "cluster", store_positions(lines)
            ),
        )["tagged_tickets"]


def fit_ticket_model(
    spark: SparkSession,
    lines_path: str,
    model_path: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Fit the ticket clustering model and save its centroids and stores, for tagging tickets later."""
    baskets = build_baskets(read_input(spark, lines_path, TICKET_LINES))
    TicketModel.fit(baskets, clusters).save(spark, model_path)
    return spark.read.parquet(model_path)


def report_cluster_hours(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Cluster and save the tickets, then report each cluster's order hours from the saved table.

    Writes ``tagged_tickets`` and ``cluster_hours`` (returned).
    """
    with cached(build_baskets(read_input(spark, lines_path, TICKET_LINES))) as baskets:
        tagged_df = TicketModel.fit(baskets, clusters).tag(baskets)
        save_report(
            output_dir, "tagged_tickets", tagged_df.select(*_TAGGED_TICKETS_SCHEMA)
        )
    return explain_ticket_clusters(spark, output_dir, clusters)


def explain_ticket_clusters(
    spark: SparkSession, output_dir: str, clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Report each cluster's order hours from a saved ``tagged_tickets`` table, without refitting.

    Writes ``cluster_hours`` (returned) to the same directory.
    """
    tagged_df = read_csv(spark, f"{output_dir}/tagged_tickets", _TAGGED_TICKETS_SCHEMA)
    return save_report(
        output_dir, "cluster_hours", ticket_segments.cluster_hours(tagged_df, clusters)
    )


def fit_ticket_mixture(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    components: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Soft-cluster tickets by items and hour with a Gaussian mixture, numbering the components by mean hour.

    Writes ``memberships`` (Parquet; returned), ``mixture`` (weights, means and convergence) and
    ``component_profile``.
    """
    path = f"{output_dir}/memberships"
    with cached(build_baskets(read_input(spark, lines_path, TICKET_LINES))) as baskets:
        with distinct_points(baskets, BASKET_SPACE) as points:
            mixture = fit_mixture(points, components).numbered_by(
                BASKET_SPACE.names.index("order_hour")
            )
        memberships = mixture.with_memberships(baskets, BASKET_SPACE)
        create_overwrite_writer(memberships, path).parquet(path)
    if not mixture.converged:
        log.warning("The Gaussian mixture did not converge")
    tagged_df = spark.read.schema(memberships.schema).parquet(path)
    save_reports(
        output_dir,
        mixture=_build_mixture_table(spark, mixture),
        component_profile=ticket_segments.segment_profile(
            tagged_df, "component", components
        ),
    )
    return tagged_df


def _build_mixture_table(spark: SparkSession, mixture: GaussianMixture) -> DataFrame:
    rows = [
        (component, weight, *mean, mixture.log_likelihood, mixture.converged)
        for component, (weight, mean) in enumerate(zip(mixture.weights, mixture.means))
    ]
    metric_fields = dict.fromkeys(
        ["weight", *BASKET_SPACE.names, "mean_log_likelihood"], "double"
    )
    return create_local_df(
        spark,
        rows,
        to_ddl({"component": "int", **metric_fields, "converged": "boolean"}),
    )
