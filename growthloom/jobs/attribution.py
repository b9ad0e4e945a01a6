"""Jobs that compute acquisition costs and budget allocations from visitor journeys and campaign spend."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthloom.functions.columns import explode_literals
from growthloom.operators import acquisition, allocation, attribution
from growthloom.operators.attribution import MODELS, SINGLE_TOUCH_MODELS, CreditRules
from growthloom.operators.levels import collect_distinct_levels
from growthloom.operators.spend import parse_spend
from growthloom.sources.csv_files import write_csv
from growthloom.sources.folders import create_overwrite_writer
from growthloom.sources.reports import save_report, save_reports
from growthloom.sources.schemas import CAMPAIGN_SPEND, JOURNEYS
from growthloom.sources.tables import read_input, create_local_df
from growthloom.sources.workspace import build_once, checkpoint_df

WEEKLY_BUDGET = 11_000.0

_CREDIT_SCHEMA = (
    "journey_id bigint, channel string, tier int, credit double, model string"
)

log = logging.getLogger(__name__)


def store_credits(
    spark: SparkSession,
    journeys_path: str,
    output_dir: str,
    rules: CreditRules = CreditRules(),
) -> DataFrame:
    """Write each conversion's credit per channel to ``credits`` as Parquet, partitioned by model.

    Running a subset of the models overwrites only their partitions. Returns those models' stored credits.
    """
    _write_credits(read_input(spark, journeys_path, JOURNEYS), output_dir, rules)
    return read_credits(spark, output_dir, rules)


def read_credits(
    spark: SparkSession, output_dir: str, rules: CreditRules = CreditRules()
) -> DataFrame:
    """Read the credits written by ``store_credits`` for the models in ``rules``."""
    credits_df = spark.read.schema(_CREDIT_SCHEMA).parquet(f"{output_dir}/credits")
    filtered_df = credits_df.filter(F.col("model").isin(*rules.models))
    return filtered_df.select("journey_id", "model", "channel", "tier", "credit")


def report_acquisition_costs(
    spark: SparkSession,
    journeys_path: str,
    spend_path: str,
    output_dir: str,
    rules: CreditRules = CreditRules(),
) -> DataFrame:
    """Compute marginal customer acquisition cost (CAC) per channel, spend tier and attribution model.

    Writes ``credits`` (reused on restart if the input is unchanged), ``credit_balance``, ``average_cac``,
    ``marginal_cac`` (returned) and ``cac_by_model``, which is partitioned by model and pivoted by tier.
    """
    journeys = read_input(spark, journeys_path, JOURNEYS)
    spend = parse_spend(read_input(spark, spend_path, CAMPAIGN_SPEND))
    write_fn = partial(_write_credits, journeys, output_dir, rules)
    build_once(
        spark, _get_model_paths(output_dir, rules), journeys_path, rules, write_fn
    )
    reach = checkpoint_df(_get_channel_reach(journeys, rules))
    tier_credits = checkpoint_df(
        _sum_credits_by_tier(read_credits(spark, output_dir, rules), reach, rules)
    )
    model_totals = tier_credits.groupBy("model").agg(
        F.sum("conversions").alias("total_credit")
    )
    tiers = collect_distinct_levels(reach.filter("tier > 0"), "tier")
    reports = save_reports(
        output_dir,
        marginal_cac=acquisition.marginal_cac(tier_credits, spend, tiers),
        average_cac=acquisition.average_cac(tier_credits, spend),
        credit_balance=attribution.reconcile_credits(
            model_totals, reach, rules, "opened_conversions"
        ),
    )
    write_csv(
        acquisition.cac_report(reports["marginal_cac"], tiers),
        f"{output_dir}/cac_by_model",
        ["model"],
    )
    for model, conversions, total_credit, _ in (
        reports["credit_balance"].filter("NOT balanced").collect()
    ):
        log.warning(
            "Model %s gave %s credit for %d conversions",
            model,
            total_credit,
            conversions,
        )
    return reports["marginal_cac"]


def plan_budget(
    spark: SparkSession,
    journeys_path: str,
    spend_path: str,
    output_dir: str,
    budget: float = WEEKLY_BUDGET,
) -> DataFrame:
    """Allocate a budget to the most cost-effective tested spend increments for each single-touch model.

    Writes ``plan`` (returned) and ``plan_totals``.
    """
    journeys = read_input(spark, journeys_path, JOURNEYS).filter("convert_tf")
    tier_credits = attribution.credit_totals(journeys, CreditRules(SINGLE_TOUCH_MODELS))
    spend = parse_spend(read_input(spark, spend_path, CAMPAIGN_SPEND))
    allocations = allocation.allocate_budget(
        tier_credits, spend, SINGLE_TOUCH_MODELS, budget
    )
    plan = save_report(output_dir, "plan", allocations)
    totals = [F.sum(name).alias(name) for name in ("spend", "expected_conversions")]
    save_report(output_dir, "plan_totals", plan.groupBy("model").agg(*totals))
    return plan


def _get_model_paths(output_dir: str, rules: CreditRules) -> list[str]:
    return [f"{output_dir}/credits/model={model}" for model in rules.models]


def _write_credits(journeys: DataFrame, output_dir: str, rules: CreditRules) -> None:
    path = f"{output_dir}/credits"
    writer = create_overwrite_writer(attribution.journey_credits(journeys, rules), path)
    if set(rules.models) != set(MODELS):
        writer = writer.option("partitionOverwriteMode", "dynamic")
        # Clear the partitions first: dynamic overwrite would leave stale credits for a model with no new rows.
        empty_df = create_local_df(journeys.sparkSession, [], _CREDIT_SCHEMA).drop(
            "model"
        )
        for partition_path in _get_model_paths(output_dir, rules):
            create_overwrite_writer(empty_df, path).parquet(partition_path)
    writer.partitionBy("model").parquet(path)


def _get_channel_reach(journeys: DataFrame, rules: CreditRules) -> DataFrame:
    """Count first-touch conversions for every observed channel and tier pair."""
    touches = attribution.with_path(journeys, rules.direct).selectExpr(
        "tier", "convert_tf", "posexplode_outer(path) AS (step, channel)"
    )
    first_touch_conversions = F.expr("count_if(convert_tf AND step = 0)")
    return touches.groupBy("channel", "tier").agg(
        first_touch_conversions.alias("opened_conversions")
    )


def _sum_credits_by_tier(
    credits_df: DataFrame, reach: DataFrame, rules: CreditRules
) -> DataFrame:
    """Sum stored credits per tier. Uncredited channels are not stored, so zero-fill them from ``reach``."""
    channels = reach.select("channel").distinct()
    zero_credits = channels.withColumns(
        {"model": explode_literals(rules.models), "conversions": F.lit(0.0)}
    )
    totals = credits_df.groupBy("model", "channel", "tier").agg(
        F.sum("credit").alias("conversions")
    )
    return totals.unionByName(zero_credits, allowMissingColumns=True)
