"""Churn rates by number of bills paid, and revenue forecasts for each price plan.

Subscribers are first aggregated by plan and number of bills; all later steps use those counts.
"""

from __future__ import annotations

from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.columns import alias_columns, sum_if
from growthloom.functions.numeric import finite


def churn_by_bills_paid(subscribers: DataFrame) -> DataFrame:
    """Compute ``churn`` per plan and ``bills_paid``: the share of subscribers reaching a period who lapsed in it.

    ``n_current`` counts the active subscribers in that period, and ``next_bills`` sums one bill for each of them.
    Rows with a null plan or status, or a null or negative period, are dropped. A missing price counts as 0.
    """
    is_current = F.col("current_sub_tf")
    at_risk_window = Window.partitionBy("plan_type").orderBy(F.desc("bills_paid"))
    return (
        subscribers.filter(
            "plan_type IS NOT NULL AND current_sub_tf IS NOT NULL AND payment_period >= 0"
        )
        .withColumn(
            "bill", finite("monthly_price", 0.0) * finite("months_per_bill_period", 0.0)
        )
        .groupBy(
            "plan_type", F.col("payment_period").cast("bigint").alias("bills_paid")
        )
        .agg(
            *alias_columns(
                n_lapsed=F.count_if(~is_current), n_current=F.count_if(is_current)
            ),
            sum_if(is_current, "bill").alias("next_bills"),
        )
        .withColumn(
            "n_reached",
            F.sum(F.col("n_lapsed") + F.col("n_current")).over(at_risk_window),
        )
        .withColumn("churn", F.col("n_lapsed") / F.col("n_reached"))
    )


def revenue_forecast(churn_rates: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast each plan's payers and revenue 1 to ``horizon`` bills ahead from ``churn_by_bills_paid`` output.

    Gaps in the observed billing periods have zero churn. Periods after the last observed one reuse its
    churn rate.
    """
    plan_window = Window.partitionBy("plan_type")

    def get_retention_rate(offset: int) -> Column:
        observed_churn = F.max("churn").over(
            plan_window.orderBy("bills_paid").rangeBetween(offset, offset)
        )
        is_extrapolated = F.col("bills_paid") + offset > F.max("bills_paid").over(
            plan_window
        )
        return 1 - F.coalesce(
            F.when(is_extrapolated, F.max_by("churn", "bills_paid").over(plan_window)),
            observed_churn,
            F.lit(0),
        )

    survival_probability = F.col("chance")
    return (
        churn_rates.withColumn(
            "chances",
            F.array(*accumulate(map(get_retention_rate, range(horizon)), mul)),
        )
        .select("*", F.posexplode("chances").alias("position", "chance"))
        .groupBy("plan_type", (F.col("position") + 1).alias("bills_ahead"))
        .agg(
            *alias_columns(
                n_current=F.sum("n_current"),
                expected_payers=F.sum(survival_probability * F.col("n_current")),
                expected_revenue=F.sum(survival_probability * F.col("next_bills")),
                revenue_without_churn=F.sum("next_bills"),
            )
        )
    )
