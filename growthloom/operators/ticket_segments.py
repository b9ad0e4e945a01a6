"""Customer segmentation for a restaurant chain by items ordered, order hour and store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.columns import (
    explode_rows,
    explode_literals,
    group_total,
    alias_columns,
    sum_if,
)
from growthloom.models.encoding import FeatureSpace
from growthloom.operators.baskets import (
    MENU,
    build_baskets_and_positions,
    position_sort_key,
)

BASKET_SPACE = FeatureSpace((*MENU, "order_hour"))
# Adds a one-hot feature for each store in the training baskets.
BASKET_AND_STORE_SPACE = FeatureSpace(BASKET_SPACE.measures, {"location_id": None})

# Published segment centroids as (burger, fries, salad, shake, hour): morning snacks, lunches and evening meals.
PUBLISHED_CENTRES = ((0, 1, 0, 2, 7), (1, 1, 1, 0, 13), (3, 3, 0, 2, 20))


def with_published_segment(
    baskets_df: DataFrame, centres: Sequence[Sequence[float]] = PUBLISHED_CENTRES
) -> DataFrame:
    """Add each basket's nearest published ``segment``."""
    return BASKET_SPACE.with_nearest(baskets_df, centres, "segment")


def segment_profile(
    clustered_df: DataFrame,
    segment_col: str,
    n_segments: int,
    menu: Sequence[str] = MENU,
) -> DataFrame:
    """Profile each non-empty segment in long format, as ``attribute`` and ``amount`` rows.

    The attributes are the mean quantity of each item, the mean 'hour' and the ticket count per 'store_<id>'.
    """
    measures = {**{item: item for item in menu}, "hour": "order_hour"}
    segment_size = group_total("at_store", segment_col)
    first_store = F.min("location_id").over(Window.partitionBy(segment_col))
    stores_df = _store_totals(
        clustered_df, segment_col, n_segments, list(measures.values())
    ).withColumns(
        {
            "n_tickets": segment_size,
            "is_first": F.col("location_id") == first_store,
            **{
                name: F.try_divide(group_total(name, segment_col), segment_size)
                for name in measures.values()
            },
        }
    )
    # Each store row emits its ticket count. Only the first store's row also emits the segment means.
    attributes = [
        {
            "attribute": F.expr("'store_' || location_id"),
            "amount": F.expr("double(at_store)"),
        }
    ]
    for attribute, name in measures.items():
        attributes.append(
            {
                "attribute": F.lit(attribute),
                "amount": F.when(F.col("is_first"), F.col(name)),
            }
        )
    return (
        stores_df.select(segment_col, explode_rows(attributes), "n_tickets")
        .filter("n_tickets > 0")
        .dropna()
    )


def store_map(
    clustered_df: DataFrame, segment_col: str, coordinates_df: DataFrame
) -> DataFrame:
    """Return each store's most common segment, including ties, with the store's coordinates."""
    counts_df = clustered_df.groupBy("location_id", segment_col).agg(
        F.count("*").alias("n_tickets")
    )
    return _filter_top_segments(counts_df).join(coordinates_df, "location_id", "left")


def top_published_segments_by_store(
    line_items_df: DataFrame, centres: Sequence[Sequence[float]] = PUBLISHED_CENTRES
) -> DataFrame:
    """Compute ``store_map`` for the published segments in a single scan of the line items."""
    counts_df = (
        with_published_segment(build_baskets_and_positions(line_items_df), centres)
        .groupBy("location_id", "segment")
        .agg(
            *alias_columns(
                n_tickets=F.count_if("is_basket"), usual=F.min(position_sort_key())
            )
        )
        .withColumn("usual", F.min("usual").over(Window.partitionBy("location_id")))
    )
    return (
        _filter_top_segments(counts_df)
        .select("*", "usual.lat", "usual.lon")
        .drop("usual")
    )


def cluster_hours(
    clustered_df: DataFrame, n_clusters: int, menu: Sequence[str] = MENU
) -> DataFrame:
    """Compute the ticket count, share of the cluster and ``inertia`` per ``cluster`` and observed hour.

    Inertia is the sum of squared distances to the overall cluster mean, including the one-hot store features.
    """
    n_tickets = F.col("n_tickets")
    cluster_size = group_total("n_tickets", "cluster")

    def cluster_mean(name: str) -> Column:
        return (
            F.sum(n_tickets * F.col(name)).over(Window.partitionBy("cluster"))
            / cluster_size
        )

    numeric_sq_dist = sum(
        (F.col(name) - cluster_mean(name)) ** 2 for name in (*menu, "order_hour")
    )
    store_sq_dist = cluster_mean("store_share") + 1 - 2 * F.col("store_share")
    stats_df = (
        clustered_df.groupBy("cluster", "order_hour", "location_id")
        .agg(
            *alias_columns(n_tickets=F.count("*"), variance=sum(map(F.var_pop, menu))),
            *(F.avg(item).alias(item) for item in menu),
        )
        .withColumn(
            "store_share",
            group_total("n_tickets", "cluster", "location_id") / cluster_size,
        )
        .withColumn(
            "inertia", n_tickets * (F.col("variance") + numeric_sq_dist + store_sq_dist)
        )
    )
    in_cluster = F.expr("tagged_as = cluster")
    return (
        stats_df.withColumnRenamed("cluster", "tagged_as")
        .withColumn("cluster", explode_literals(range(n_clusters)))
        .groupBy("cluster", "order_hour")
        .agg(
            F.sum(n_tickets).alias("hour_tickets"),
            *(sum_if(in_cluster, x).alias(x) for x in ("n_tickets", "inertia")),
        )
        .withColumn("hour_share", F.try_divide(n_tickets, cluster_size))
        .select(
            "cluster",
            "order_hour",
            "hour_tickets",
            "n_tickets",
            "hour_share",
            "inertia",
        )
    )


def _filter_top_segments(counts_df: DataFrame) -> DataFrame:
    """Keep the rows with each store's highest nonzero ``n_tickets`` and add the ``store_tickets`` total."""
    max_tickets = F.max("n_tickets").over(Window.partitionBy("location_id"))
    totals_df = counts_df.withColumns(
        {"store_tickets": group_total("n_tickets", "location_id"), "most": max_tickets}
    )
    return totals_df.filter("n_tickets = most AND most > 0").drop("most")


def _store_totals(
    clustered_df: DataFrame, segment_col: str, n_segments: int, measures: list[str]
) -> DataFrame:
    """Count tickets (``at_store``) and sum ``measures`` per segment and store, zero-filling missing pairs."""
    in_segment = F.col("tagged_as") == F.col(segment_col)
    return (
        clustered_df.groupBy(F.col(segment_col).alias("tagged_as"), "location_id")
        .agg(
            F.count("*").alias("at_store"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumn(segment_col, explode_literals(range(n_segments)))
        .repartition(segment_col)
        .groupBy(segment_col, "location_id")
        .agg(
            *(sum_if(in_segment, name).alias(name) for name in ("at_store", *measures))
        )
    )
