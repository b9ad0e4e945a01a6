"""Aggregate point-of-sale line items into one basket per ticket and extract store locations.

Every per-ticket metric is a sum, a minimum or a distinct count, which Spark can partially aggregate before the
shuffle, so a ticket may have any number of lines. The same code builds baskets and demand on a stream.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import alias_columns, sum_if
from growthloom.functions.dates import parse_and_filter, parse_timestamp_strict
from growthloom.functions.indicators import (
    collect_bitmask,
    decode_level,
    encode_level,
    multi_hot,
    one_hot,
)
from growthloom.functions.numeric import all_finite
from growthloom.operators.levels import collect_distinct_levels
from growthloom.sources.workspace import checkpoint_df

MENU = ("burger", "fries", "salad", "shake")
MAX_LINES_PER_TASK = 500_000

_TICKET_BUCKETS = 4096
# Tags for the line item attribute that a pre-aggregated row is grouped by.
_TIME, _STORE, _NAME = range(3)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a store and a parseable timestamp, added as ``ordered_at``. Null item counts become 0."""
    lines_with_store = lines.filter("location_id IS NOT NULL").fillna(0, ["item_count"])
    return parse_and_filter(
        lines_with_store, "ordered_at", parse_timestamp_strict("order_timestamp")
    )


def build_baskets(lines: DataFrame, menu: Sequence[str] = MENU) -> DataFrame:
    """Return each ticket's minimum store ID, the hour of its earliest line and its units per menu item.

    Repeated items and voids are included in the sums.
    """
    return filter_valid_lines(lines).groupBy("ticket_id").agg(*_basket_agg_exprs(menu))


def build_baskets_and_positions(
    lines: DataFrame, menu: Sequence[str] = MENU
) -> DataFrame:
    """Compute baskets (flagged by ``is_basket``) and ``n_lines`` per store position in a single scan."""
    position_keys = ["store", "lat", "lon"]
    return (
        filter_valid_lines(lines)
        .withColumn("store", F.col("location_id"))
        .groupingSets([["ticket_id"], position_keys], "ticket_id", *position_keys)
        .agg(
            *_basket_agg_exprs(menu),
            *alias_columns(
                n_lines=F.count("*"), is_basket=F.grouping("ticket_id") == 0
            ),
        )
        .drop("store")
    )


def hourly_demand(lines: DataFrame, menu: Sequence[str] = MENU) -> DataFrame:
    """Count lines and sum the units of each menu item per store and clock hour."""
    hour_start = "CAST(concat(left(order_timestamp, 13), ':00:00') AS timestamp_ntz) AS hour_start"
    return (
        filter_valid_lines(lines)
        .groupBy("location_id", F.expr(hour_start))
        .agg(F.count("*").alias("n_lines"), *_item_unit_exprs(menu))
    )


def with_store_flags(baskets: DataFrame) -> DataFrame:
    """Add ``store_flags``, a one-hot encoding over all stores in ``baskets`` in ascending order."""
    baskets = checkpoint_df(baskets)
    stores = collect_distinct_levels(baskets, "location_id")
    return baskets.withColumn(
        "store_flags", one_hot(encode_level("location_id", stores), len(stores))
    )


def store_indicators(lines: DataFrame) -> DataFrame:
    """Multi-hot encode each ticket's stores over all observed stores, and decode the last set indicator."""
    stores = collect_distinct_levels(lines, "location_id")
    code = F.col("code")
    code_aggs = alias_columns(
        lowest=F.min(F.nullifzero(code)),
        highest=F.max(code),
        codes=collect_bitmask(code, len(stores)),
    )
    multi_hot_flags = multi_hot(F.col("codes"), len(stores))
    one_hot_flags = one_hot(F.col("highest"), len(stores))
    indicators = F.when(F.expr("lowest < highest"), multi_hot_flags).otherwise(
        one_hot_flags
    )
    return (
        lines.withColumn("code", encode_level("location_id", stores))
        .groupBy("ticket_id")
        .agg(*code_aggs)
        .select("ticket_id", indicators.alias("indicators"))
        .withColumn(
            "decoded_store", decode_level(F.col("indicators"), stores).cast("bigint")
        )
    )


def audit_tickets(
    lines: DataFrame,
    menu: Sequence[str] = MENU,
    lines_per_task: int = MAX_LINES_PER_TASK,
) -> DataFrame:
    """Return defect counts for tickets with duplicate or off-menu items, or invalid or conflicting times or stores.

    The distinct counts keep nearly one group per line in memory, far more than the compressed size Spark uses
    to plan tasks. Tasks are therefore sized by ``lines_per_task``, which does not affect the result.
    """
    is_time_row, is_store_row, is_name_row = (
        F.col("aspect") == aspect for aspect in (_TIME, _STORE, _NAME)
    )
    n_lines = sum_if(is_time_row, "lines")
    item_line_counts = [sum_if(is_time_row, item) for item in menu]
    off_menu_duplicates = sum_if(is_name_row, "lines") - F.count("other_name")
    defects = {
        "repeated_items": sum(
            map(_excess_count, item_line_counts), off_menu_duplicates
        ),
        "off_menu_lines": n_lines - sum(item_line_counts),
        "bad_time_lines": sum_if(is_time_row & F.isnull("ordered_at"), "lines"),
        "no_store_lines": sum_if(is_store_row & F.isnull("store"), "lines"),
        "extra_times": _excess_count(F.count("ordered_at")),
        "extra_stores": _excess_count(F.count("store")),
    }
    ordered_at = parse_timestamp_strict("order_timestamp").alias("ordered_at")
    parsed_lines = lines.select("ticket_id", "location_id", "item_name", ordered_at)
    balanced_audit, skewed_audit = (
        _preaggregate_ticket_lines(subset, menu)
        .groupBy("ticket_id")
        .agg(*alias_columns(n_lines=n_lines, **defects))
        for subset in partition_tickets(parsed_lines, lines_per_task)
    )
    return balanced_audit.unionByName(skewed_audit).filter(F.greatest(*defects) > 0)


def partition_tickets(
    lines: DataFrame, lines_per_task: int = MAX_LINES_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Split lines into non-skewed rows, evenly repartitioned by ticket, and skewed rows.

    Lines are counted per ticket hash bucket to detect tickets too large for one task. Skewed buckets are
    not repartitioned, so their lines can be partially aggregated before the shuffle.
    """
    bucket = F.pmod(F.xxhash64("ticket_id"), F.lit(_TICKET_BUCKETS))
    bucket_sizes = dict(lines.groupBy(bucket).count().collect())
    total_lines = sum(bucket_sizes.values())
    skew_threshold = total_lines / _TICKET_BUCKETS + lines_per_task
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    n_partitions = max(
        math.ceil(total_lines / lines_per_task),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    return lines.filter(~is_skewed).repartition(
        n_partitions, "ticket_id"
    ), lines.filter(is_skewed)


def store_directory(lines: DataFrame) -> DataFrame:
    """Count lines and distinct tickets for each store and reported position."""
    return (
        _filter_valid_positions(lines)
        .groupBy("location_id", "lat", "lon")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("ticket_id").alias("n_tickets"),
        )
    )


def store_positions(lines: DataFrame) -> DataFrame:
    """Return each store's most frequent position among valid lines, breaking ties by smallest coordinates."""
    return (
        _filter_valid_positions(filter_valid_lines(lines))
        .groupBy("location_id", "lat", "lon")
        .agg(F.count("*").alias("n_lines"))
        .groupBy("location_id")
        .agg(F.min(position_sort_key()).alias("usual"))
        .select("location_id", "usual.lat", "usual.lon")
    )


def position_sort_key() -> Column:
    """Build a struct that sorts by ``n_lines`` descending, then ``lat`` and ``lon``; null unless both are finite."""
    return F.when(all_finite("lat", "lon"), F.struct(-F.col("n_lines"), "lat", "lon"))


def _filter_valid_positions(lines: DataFrame) -> DataFrame:
    return lines.filter("location_id IS NOT NULL").filter(all_finite("lat", "lon"))


def _basket_agg_exprs(menu: Sequence[str]) -> list[Column]:
    return [
        *alias_columns(
            location_id=F.min("location_id"), order_hour=F.hour(F.min("ordered_at"))
        ),
        *_item_unit_exprs(menu),
    ]


def _item_unit_exprs(menu: Sequence[str]) -> list[Column]:
    item_name = F.col("item_name")
    return [sum_if(item_name == item, "item_count").alias(item) for item in menu]


def _preaggregate_ticket_lines(lines: DataFrame, menu: Sequence[str]) -> DataFrame:
    """Count lines, in total and per menu item, for each ticket's distinct times, stores and off-menu names.

    A single grouping yields three distinct counts from half the rows that separate ``count(DISTINCT)``
    columns expand to, since off-menu items are rare.
    """
    item_name = F.col("item_name")
    aspect = F.col("aspect")
    aspects = F.when(~item_name.isin(*menu), F.lit([_TIME, _STORE, _NAME])).otherwise(
        F.lit([_TIME, _STORE])
    )
    aspect_keys = alias_columns(
        ordered_at=F.when(aspect == _TIME, F.col("ordered_at")),
        store=F.when(aspect == _STORE, F.col("location_id")),
        other_name=F.when(aspect == _NAME, item_name),
    )
    return (
        lines.withColumn("aspect", F.explode(aspects))
        .groupBy("ticket_id", "aspect", *aspect_keys)
        .agg(
            F.count("*").alias("lines"),
            *(F.count_if(item_name == item).alias(item) for item in menu),
        )
    )


def _excess_count(count: Column) -> Column:
    return F.greatest(count - 1, F.lit(0))
