"""Budget allocation based on measured spend response, and evaluation of proposed spend plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.columns import explode_literals, alias_columns, sum_if
from growthloom.functions.numeric import finite
from growthloom.operators.spend import channel_spend_increments


def allocate_budget(
    credit: DataFrame, spend: DataFrame, models: Sequence[str], budget: float
) -> DataFrame:
    """Choose a spend tier for every model and listed channel; tier 0 means no spend.

    Each step moves a channel up one tier. Steps are selected greedily in ascending order of marginal CAC
    (added spend per added conversion) until the next would exceed the budget. The ordering uses the running
    maximum of marginal CAC within each channel, so lower tiers come first. A step that does not increase both
    spend and conversions is ineligible, as are all higher tiers of that channel.
    """
    tier_window = Window.partitionBy("model", "channel").orderBy("tier")
    price_window = Window.partitionBy("model").orderBy("price", "tier", "channel")
    is_valid_step = F.expr("tier = step_number AND gain > 0 AND spend_rise > 0")
    steps = (
        channel_spend_increments(spend)
        .withColumn("model", explode_literals(models))
        .join(credit, ["model", "channel", "tier"], "left")
        .fillna(0)
        # The data is small, so partition by model to share one shuffle across both windows and the groupBy.
        .repartition("model")
        .withColumns(
            {
                "step_number": F.row_number().over(tier_window),
                "gain": F.col("conversions")
                - F.lag("conversions", default=0).over(tier_window),
            }
        )
        .withColumns(
            {
                "on_sale": F.bool_and(is_valid_step).over(tier_window),
                "price": F.max(F.try_divide("spend_rise", "gain")).over(tier_window),
            }
        )
        .withColumn("outlay", sum_if(F.col("on_sale"), "spend_rise").over(price_window))
        .withColumn("bought", F.col("on_sale") & (F.round("outlay", 8) <= budget))
    )
    return steps.groupBy("model", "channel").agg(
        F.expr("max(IF(bought, tier, 0)) AS tier"),
        F.expr("max(IF(bought, spend, 0)) AS spend"),
        F.expr(
            "bigint(round(max(IF(bought, conversions, 0)))) AS expected_conversions"
        ),
    )


def planned_spend(plan: DataFrame, models: Sequence[str]) -> DataFrame:
    """Sum a manual plan's spend by model and channel, treating non-finite amounts as zero."""
    return (
        plan.filter(F.isnotnull("channel") & F.col("model").isin(*models))
        .groupBy("model", "channel")
        .agg(F.sum(finite("spend", otherwise=0.0)).alias("planned_spend"))
    )


def compare_plans(plan: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot planned spend to one row per channel and one column per model, adding their range as ``spread``."""
    model_cols = [
        sum_if(F.col("model") == model, "planned_spend").alias(model)
        for model in models
    ]
    amounts = F.array(*models)
    return (
        planned_spend(plan, models)
        .groupBy("channel")
        .agg(*model_cols)
        .withColumn("spread", F.array_max(amounts) - F.array_min(amounts))
    )


def evaluate_plan(
    plan: DataFrame, credit: DataFrame, spend: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return the highest tested tier each planned amount covers, its expected conversions and the surplus."""
    affordable_tier = F.expr("IF(spend > 0 AND spend <= planned_spend, tier, NULL)")
    return (
        planned_spend(plan, models)
        .join(spend, "channel", "left")
        .groupBy("model", "channel", "planned_spend")
        .agg(
            *alias_columns(
                tier=F.max(affordable_tier), spend=F.max_by("spend", affordable_tier)
            )
        )
        .join(credit, ["model", "channel", "tier"], "left")
        .fillna(0)
        .selectExpr(
            "model",
            "channel",
            "planned_spend",
            "tier",
            "bigint(round(conversions)) AS expected_conversions",
            "planned_spend - spend AS surplus",
        )
    )
