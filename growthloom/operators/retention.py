"""Backtests of a retention discount on scored customers with known churn outcomes.

Without an offer, churners pay nothing and non-churners pay the full price. Customers who receive and accept
the offer pay the reduced price. One uniform draw per customer determines acceptance across all models and
scenarios, regardless of the discount. A parameter sweep aggregates customers into buckets once and evaluates
every scenario from those counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import explode_rows, explode_literals, alias_columns
from growthloom.functions.draws import md5_uniform
from growthloom.functions.numeric import highest_percent_below, lowest_percent_above
from growthloom.operators.churn import (
    is_churned,
    count_customers_by_bucket,
    customer_count_exprs,
    get_score_columns,
)

SWEEP_PARAMS = ("threshold_pct", "acceptance_pct", "discount_pct")
SWEEP_PERCENTAGES = range(100)


@dataclass(frozen=True)
class RetentionOffer:
    """A discount for scores above a threshold, with acceptance rates for churners and non-churners."""

    threshold_pct: int = 50
    discount_pct: int = 30
    acceptance_pct: int = 30
    stayer_acceptance_pct: int = 100
    full_price: float = 10.0

    def __post_init__(self) -> None:
        percentages = {
            self.threshold_pct,
            self.discount_pct,
            self.acceptance_pct,
            self.stayer_acceptance_pct,
        }
        if not percentages <= set(range(101)):
            raise ValueError(
                "the terms of an offer must be whole percents from 0 to 100"
            )

    @property
    def reduced_price(self) -> float:
        """The price a customer pays after accepting the offer."""
        return self.full_price * (100 - self.discount_pct) / 100

    def is_made(self, score: Column) -> Column:
        """Return whether a customer with this score receives the offer."""
        return score > self.threshold_pct / 100


def offer_prices(
    scored_df: DataFrame, offer: RetentionOffer = RetentionOffer()
) -> DataFrame:
    """Return each customer's baseline price, plus the offer decision and resulting price for each model."""
    baseline_price = F.when(is_churned(), 0.0).otherwise(offer.full_price)
    offers, prices = {}, {}
    for model, score in get_score_columns(scored_df).items():
        offers[f"offer_{model}"] = is_offered = offer.is_made(score)
        is_accepted = is_offered & F.col("would_accept")
        prices[f"price_{model}_offer"] = F.when(
            is_accepted, offer.reduced_price
        ).otherwise(baseline_price)
    return _with_acceptance(scored_df, offer).select(
        "subid",
        baseline_price.alias("price_no_offer"),
        "would_accept",
        *alias_columns(**offers, **prices),
    )


def offer_impact(
    scored_df: DataFrame, offer: RetentionOffer = RetentionOffer()
) -> DataFrame:
    """Compute paying customers, revenue and relative lift for the no-offer baseline and for each model."""

    def scenario_metrics(scenario: str) -> dict[str, Column]:
        price = F.col(f"price_{scenario}")
        return {
            "scenario": F.lit(scenario),
            "payers": F.count_if(price > 0),
            "revenue": F.coalesce(F.sum(price), F.lit(0.0)),
            "lift": F.try_divide(F.sum(price), F.sum("price_no_offer")) - 1,
        }

    scenarios = [
        "no_offer",
        *(f"{model}_offer" for model in get_score_columns(scored_df)),
    ]
    return offer_prices(scored_df, offer).agg(
        explode_rows(map(scenario_metrics, scenarios))
    )


def lift_curve(
    scored_df: DataFrame, param: str, offer: RetentionOffer = RetentionOffer()
) -> DataFrame:
    """Compute each model's revenue lift as ``param``, one of ``SWEEP_PARAMS``, varies from 0 to 99."""
    discount = F.col("pct") if param == "discount_pct" else F.lit(offer.discount_pct)
    lift_df = _with_lift(
        _sweep_offer_param(scored_df, param, offer).withColumn("discount_pct", discount)
    )
    lift_exprs = [
        F.max(F.when(F.col("model") == model, F.col("lift"))).alias(f"lift_{model}")
        for model in get_score_columns(scored_df)
    ]
    return lift_df.groupBy("pct").agg(*lift_exprs).withColumnRenamed("pct", param)


def find_best_thresholds(
    scored_df: DataFrame, offer: RetentionOffer = RetentionOffer()
) -> DataFrame:
    """Find the revenue-maximizing threshold per model and discount. Ties go to the highest threshold."""
    sweep_df = _sweep_offer_param(scored_df, "threshold_pct", offer).withColumnRenamed(
        "pct", "threshold_pct"
    )
    return (
        _with_lift(
            sweep_df.withColumn("discount_pct", explode_literals(SWEEP_PERCENTAGES))
        )
        .groupBy("model", "discount_pct")
        .agg(F.max(F.struct("gain", "threshold_pct", "n_offers", "lift")).alias("best"))
        .select(
            "model", "discount_pct", "best.threshold_pct", "best.n_offers", "best.lift"
        )
    )


def _with_acceptance(scored_df: DataFrame, offer: RetentionOffer) -> DataFrame:
    rate = F.when(is_churned(), offer.acceptance_pct / 100).otherwise(
        offer.stayer_acceptance_pct / 100
    )
    draws_df = scored_df.withColumn("draw", md5_uniform("offer", "subid"))
    return draws_df.withColumn("would_accept", F.col("draw") < rate)


def _sweep_offer_param(
    scored_df: DataFrame, param: str, offer: RetentionOffer
) -> DataFrame:
    """Count offers, non-churners, retained churners and discounted non-churners per model and sweep ``pct``.

    A customer receives the offer when ``pct <= offered_to`` and accepts it when ``pct >= accepts_from``.
    A bound that does not depend on ``param`` is set to match either all sweep values or none.
    """
    if param not in SWEEP_PARAMS:
        raise ValueError(f"the term must be one of {SWEEP_PARAMS}, not {param!r}")
    score = F.col("score")
    offered_to = F.when(offer.is_made(score), 100).otherwise(-1)
    accepts_from = F.when(F.col("would_accept"), 0).otherwise(101)
    if param == "threshold_pct":
        offered_to = highest_percent_below(score)
    elif param == "acceptance_pct":
        accepts_from = F.when(
            is_churned(), lowest_percent_above(F.col("draw"))
        ).otherwise(accepts_from)

    count_exprs = customer_count_exprs(
        n_offers="pct <= offered_to",
        stayers="NOT churned",
        saved="churned AND pct BETWEEN accepts_from AND offered_to",
        discounted="NOT churned AND pct BETWEEN accepts_from AND offered_to",
    )
    buckets_df = count_customers_by_bucket(
        _with_acceptance(scored_df, offer),
        offered_to=offered_to,
        accepts_from=accepts_from,
    )
    return (
        buckets_df.withColumn("pct", explode_literals(SWEEP_PERCENTAGES))
        .groupBy("model", "pct")
        .agg(*count_exprs)
    )


def _with_lift(counts_df: DataFrame) -> DataFrame:
    """Add ``lift`` and ``gain``, the incremental revenue in hundredths of the full price.

    ``gain`` is an integer, so ties compare exactly.
    """
    gains_df = counts_df.selectExpr(
        "*", "saved * (100 - discount_pct) - discounted * discount_pct AS gain"
    )
    return gains_df.selectExpr("*", "try_divide(gain, 100 * stayers) AS lift")
