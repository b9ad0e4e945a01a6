"""Multi-touch attribution: assign conversion credit to advertising channels.

A journey's path is its non-null ``touch<N>`` columns in numeric order. Credit for every model is computed
row by row, so one scan serves all models and only per-channel totals are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.columns import (
    explode_literals,
    group_share,
    alias_columns,
    sum_if,
)
from growthloom.operators.levels import collect_distinct_levels
from growthloom.sources.schemas import TOUCH_COLUMN
from growthloom.sources.workspace import checkpoint_df

SINGLE_TOUCH_MODELS = (
    "first_touch_point",
    "last_touch_point",
    "last_nondirect_touch_point",
)
MODELS = (*SINGLE_TOUCH_MODELS, "linear", "position")

BALANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CreditRules:
    """Attribution settings: the models to apply, the direct channel's name and the position model's weights.

    The position model assigns ``first_weight`` and ``last_weight`` to the first and last touches and splits the
    rest evenly among the middle ones; two-touch paths split credit in the ratio of the weights. A journey without
    touches counts as one ``direct`` touch, so every model assigns exactly one credit per conversion.
    """

    models: tuple[str, ...] = MODELS
    direct: str = "direct"
    first_weight: float = 0.4
    last_weight: float = 0.4

    def __post_init__(self) -> None:
        if not self.models or not set(self.models) <= set(MODELS):
            raise ValueError(f"models must be among {MODELS}, not {self.models}")
        if (
            min(self.first_weight, self.last_weight) < 0
            or not 0 < self.first_weight + self.last_weight <= 1
        ):
            raise ValueError(
                "the end weights must not be negative, and their sum must lie in (0, 1]"
            )


def get_touch_columns(columns: Sequence[str]) -> list[str]:
    """Return the numbered touch columns in ``columns``, sorted numerically."""
    matches = [match for name in columns if (match := re.fullmatch(TOUCH_COLUMN, name))]
    if not matches:
        raise ValueError(f"no numbered touch columns among {list(columns)}")
    return [match[0] for match in sorted(matches, key=lambda match: int(match[1]))]


def with_path(journeys: DataFrame, default_channel: str | None = None) -> DataFrame:
    """Add ``path`` and ``n_touches``. Empty paths become ``[default_channel]`` if a default is given."""
    # array_compact is equivalent, but it disables whole-stage code generation.
    touch_columns = get_touch_columns(journeys.columns)
    touch_arrays = [
        F.expr(f"IF({name} IS NULL, array(), array({name}))") for name in touch_columns
    ]
    paths = journeys.withColumn("path", F.concat(*touch_arrays)).withColumn(
        "n_touches", F.size("path")
    )
    if default_channel is None:
        return paths
    path = F.when(F.col("n_touches") > 0, F.col("path")).otherwise(
        F.lit([default_channel])
    )
    return paths.withColumn("path", path)


def key_touchpoints(
    journeys: DataFrame, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Return each journey's path with its first, last and last non-direct channel (null if absent)."""
    return with_path(journeys).select(
        "journey_id",
        "path",
        "n_touches",
        *alias_columns(**_key_touchpoint_exprs(rules)),
    )


def channel_reach(journeys: DataFrame) -> DataFrame:
    """Count touches, journeys and converted journeys for each observed channel."""
    return (
        _explode_channels(with_path(journeys))
        .groupBy("channel")
        .agg(
            F.sum("visits").alias("n_touches"),
            F.count("*").alias("n_journeys"),
            F.count_if("convert_tf").alias("n_converted"),
        )
    )


def channel_credits(
    journeys: DataFrame, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Return one row per journey and distinct ``channel``, with a credit column named after each model.

    Journeys that did not convert are kept with zero credit.
    """
    channel = F.col("channel")
    visits = F.col("visits")
    path_length = F.size("path")
    is_first = (channel == F.col("first_touch")).cast("double")
    is_last = (channel == F.col("last_touch")).cast("double")
    last_nondirect = F.coalesce("last_nondirect_touch", F.lit(rules.direct))

    endpoint_weight = rules.first_weight + rules.last_weight
    endpoint_credit = rules.first_weight * is_first + rules.last_weight * is_last
    middle_credit = (
        (visits - is_first - is_last) * (1 - endpoint_weight) / (path_length - 2)
    )
    credit_by_model = {
        "first_touch_point": is_first,
        "last_touch_point": is_last,
        "last_nondirect_touch_point": (channel == last_nondirect).cast("double"),
        "linear": visits / path_length,
        "position": F.when(
            path_length < 3, endpoint_credit / endpoint_weight
        ).otherwise(endpoint_credit + middle_credit),
    }
    is_converted = F.col("convert_tf")
    credit_columns = {
        model: F.when(is_converted, credit_by_model[model]).otherwise(0.0)
        for model in rules.models
    }
    paths = with_path(journeys, rules.direct).withColumns(_key_touchpoint_exprs(rules))
    return _explode_channels(paths).withColumns(credit_columns)


def journey_credits(
    journeys: DataFrame, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Return positive credits as ``(journey_id, model, channel, tier, credit)``, without a shuffle."""
    return (
        channel_credits(journeys.filter("convert_tf"), rules)
        .unpivot(
            ["journey_id", "channel", "tier"], list(rules.models), "model", "credit"
        )
        .filter("credit > 0")
        .select("journey_id", "model", "channel", "tier", "credit")
    )


def credit_totals(
    journeys: DataFrame,
    rules: CreditRules = CreditRules(),
    by: Sequence[str] = ("tier",),
) -> DataFrame:
    """Sum attributed ``conversions`` per ``by``, channel and model; channels that never convert get 0."""
    return _sum_credits(channel_credits(journeys, rules), [*by, "channel"], rules)


def channel_attribution(
    journeys: DataFrame, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Compute conversions and credit share per model and channel, for each tier and for ``all`` journeys."""
    totals = checkpoint_df(credit_totals(journeys, rules))
    scopes = [
        "all",
        *(f"tier{tier}" for tier in collect_distinct_levels(totals, "tier")),
    ]
    in_scope = F.expr("scope IN ('all', concat('tier', tier))")
    return (
        totals.withColumn("scope", explode_literals(scopes))
        .groupBy("model", "channel", "scope")
        .agg(sum_if(in_scope, "conversions").alias("conversions"))
        .withColumn("credit_share", group_share("conversions", "model", "scope"))
    )


def reconcile_credits(
    totals: DataFrame,
    journeys: DataFrame,
    rules: CreditRules = CreditRules(),
    conversion_col: str = "convert_tf",
) -> DataFrame:
    """Reconcile each model's ``total_credit`` with an independent count of converted journeys.

    ``conversion_col`` names the conversion flag, or the conversion count if ``journeys`` is pre-aggregated.
    """
    conversion_count = journeys.agg(
        F.sum(F.col(conversion_col).cast("bigint")).alias("conversions")
    )
    expected = conversion_count.select(
        explode_literals(rules.models).alias("model"), "conversions"
    )
    is_balanced = F.expr(
        "abs(total_credit - conversions)"
    ) <= BALANCE_TOLERANCE * F.col("conversions")
    return (
        expected.join(totals, "model", "left")
        .fillna(0)
        .withColumn("balanced", is_balanced)
    )


def audit_credits(
    journeys: DataFrame, spend: DataFrame, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Reconcile each model's credit and report how much of it has no touch, no tier or no spend entry."""
    flagged_credits = channel_credits(journeys.filter("convert_tf"), rules).selectExpr(
        "*", "n_touches = 0 AS untouched", "tier IS NULL AS untiered"
    )
    spend_channels = spend.selectExpr("channel", "TRUE AS priced").distinct()
    credit_aggs = alias_columns(
        total_credit=F.sum("conversions"),
        untouched_credit=sum_if(F.col("untouched"), "conversions"),
        untiered_credit=sum_if(F.col("untiered"), "conversions"),
        unpriced_credit=sum_if(F.isnull("priced"), "conversions"),
    )
    channel_totals = _sum_credits(
        flagged_credits, ["channel", "untouched", "untiered"], rules
    )
    totals = (
        channel_totals.join(spend_channels, "channel", "left")
        .groupBy("model")
        .agg(*credit_aggs)
    )
    return reconcile_credits(totals, journeys, rules)


def top_paths(
    journeys: DataFrame, top_n: int = 20, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Return the top paths by conversions in each tier, breaking ties by fewest journeys, then by path.

    Spark limits each task's paths to ``top_n`` before the window's shuffle, so no task receives a whole tier.
    """
    rank_window = Window.partitionBy("tier").orderBy(
        F.desc("conversions"), "n_journeys", "path"
    )
    return (
        _count_journeys(
            with_path(journeys.filter("tier IS NOT NULL"), rules.direct),
            ["tier", "path"],
        )
        .filter("conversions > 0")
        .select(
            "tier",
            F.row_number().over(rank_window).alias("place"),
            "path",
            "n_journeys",
            "conversions",
        )
        .filter(F.col("place") <= top_n)
        .selectExpr("*", "conversions / n_journeys AS conversion_rate")
    )


def first_last_matrix(
    journeys: DataFrame, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Count journeys and conversions per pair of first-touch and last-touch channels."""
    touchpoints = with_path(journeys, rules.direct).withColumns(
        _key_touchpoint_exprs(rules)
    )
    pair_counts = _count_journeys(touchpoints, ["first_touch", "last_touch"])
    return pair_counts.withColumn(
        "share_of_first", group_share("conversions", "first_touch")
    )


def _key_touchpoint_exprs(rules: CreditRules) -> dict[str, Column]:
    first_index, last_index = F.lit(1), F.lit(-1)
    return {
        "first_touch": F.try_element_at("path", first_index),
        "last_touch": F.try_element_at("path", last_index),
        "last_nondirect_touch": F.try_element_at(
            F.array_remove("path", rules.direct), last_index
        ),
    }


def _explode_channels(paths: DataFrame) -> DataFrame:
    """Explode paths into one row per journey and distinct channel, with its number of ``visits``.

    Uses an outer explode because Spark adds a filter before an inner one, which would recompute each path.
    """
    return (
        paths.selectExpr("*", "posexplode_outer(path) AS (step, channel)")
        .filter("step + 1 = array_position(path, channel)")
        .selectExpr("*", "size(path) - size(array_remove(path, channel)) AS visits")
    )


def _sum_credits(credits: DataFrame, keys: list[str], rules: CreditRules) -> DataFrame:
    totals = credits.groupBy(*keys).agg(
        *(F.sum(model).alias(model) for model in rules.models)
    )
    return totals.unpivot(keys, list(rules.models), "model", "conversions")


def _count_journeys(journeys: DataFrame, keys: list[str]) -> DataFrame:
    return journeys.groupBy(*keys).agg(
        F.count("*").alias("n_journeys"), F.count_if("convert_tf").alias("conversions")
    )
