"""A/B trial analysis: conversion summaries, proportion tests and sample sizes, for many groups at once.

Every exposure is counted, including repeat visits and those without a visitor id. A null outcome is treated
as no purchase. Tests run on aggregated counts, so only a few values per group are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.columns import (
    explode_rows,
    explode_literals,
    group_share,
    group_total,
    alias_columns,
)
from growthloom.functions.dates import parse_and_filter, parse_date_strict
from growthloom.functions.distributions import (
    MIN_REPORTED_P_VALUE,
    normal_quantile,
    normal_tail,
)
from growthloom.functions.draws import (
    salted_digest,
    digest_threshold,
    fast_hash_uniform,
)
from growthloom.functions.numeric import snap_to_zero
from growthloom.operators.copies import with_row_key
from growthloom.operators.sampling import build_exact_sample_filters
from growthloom.sources.workspace import broadcast_if_small, checkpoint_df

# The per-group counts that a test needs, each mapped to its SQL predicate.
_ARM_COUNT_CONDITIONS = {
    "n_a": "NOT treated",
    "n_b": "treated",
    "purchases_a": "NOT treated AND purchase_tf",
    "purchases_b": "treated AND purchase_tf",
}
_CALENDAR_EXPRS = (
    "year(exposure_day) AS exposure_year",
    "month(exposure_day) AS exposure_month",
    "day(exposure_day) AS day_of_month",
)


@dataclass(frozen=True)
class TrialConfig:
    """Design parameters of an A/B trial. The baseline rate comes from control exposures before ``start``.

    ``min_effect`` is the minimum detectable effect at the given ``power``, as an absolute lift in that rate.
    """

    start: date = date(2020, 8, 1)
    control: str = "A"
    treatment: str = "B"
    alpha: float = 0.05
    power: float = 0.8
    min_effect: float = 0.03

    def __post_init__(self) -> None:
        if not all(
            0 < value < 1 for value in (self.alpha, self.power, self.min_effect)
        ):
            raise ValueError("alpha, power and min_effect must lie between 0 and 1")

    def critical_z(self, sides: int = 2) -> float:
        """Return the critical z-value for a one- or two-sided test."""
        return normal_quantile(1 - self.alpha / sides)

    def has_arm(self) -> Column:
        """Return a predicate matching exposures in the control or treatment arm."""
        return F.col("arm").isin(self.control, self.treatment)

    def required_size(self, p0: Column) -> Column:
        """Return the required treatment sample size at baseline ``p0``; null if ``p0 + min_effect > 1``."""
        p1 = p0 + self.min_effect
        pooled_rate = (p0 + p1) / 2
        alpha_term = self.critical_z() * F.sqrt(2 * pooled_rate * (1 - pooled_rate))
        power_term = normal_quantile(self.power) * F.sqrt(p0 * (1 - p0) + p1 * (1 - p1))
        return F.when(
            p1 <= 1, F.ceil((alpha_term + power_term) ** 2 / self.min_effect**2)
        )


def classify_exposures(
    exposures: DataFrame, trial: TrialConfig = TrialConfig()
) -> DataFrame:
    """Add ``exposure_day``, its date parts, ``in_trial`` and a ``status`` of 'bad_date', 'bad_arm' or 'ok'."""
    day = F.col("exposure_day")
    status = (
        F.when(day.isNull(), "bad_date")
        .when(trial.has_arm(), "ok")
        .otherwise("bad_arm")
    )
    return (
        exposures.withColumn("exposure_day", parse_date_strict("exposure_date"))
        .selectExpr("*", *_CALENDAR_EXPRS)
        .withColumns(
            {
                "in_trial": day >= F.lit(trial.start.isoformat()).cast("date"),
                "status": status,
            }
        )
    )


def filter_valid_exposures(
    exposures: DataFrame, trial: TrialConfig = TrialConfig()
) -> DataFrame:
    """Keep control and treatment exposures with a valid date, adding ``in_trial`` and ``treated`` flags.

    ``in_trial`` compares dates as strings, which is equivalent for valid dates and allows predicate pushdown.
    """
    flags = {
        "in_trial": F.col("exposure_date") >= trial.start.isoformat(),
        "treated": F.col("arm") == trial.treatment,
    }
    return _with_exposure_day(exposures.filter(trial.has_arm())).withColumns(flags)


def conversion_summary(
    exposures: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count exposures (non-null ids only) and purchases, and compute their ratio, per arm and ``by``.

    ``by`` may include the derived calendar columns.
    """
    counts = (
        _with_exposure_day(exposures.filter("arm IS NOT NULL"))
        .selectExpr("*", *_CALENDAR_EXPRS)
        .groupBy(*by, "arm")
        .agg(
            F.count("id").alias("exposures"),
            F.count_if("purchase_tf").alias("purchases"),
            *extra_aggs,
        )
    )
    return with_conversion_rate(counts)


def with_conversion_rate(counts: DataFrame) -> DataFrame:
    """Add ``conversion_rate`` as purchases per exposure, or null if there are no exposures."""
    return counts.withColumn("conversion_rate", F.try_divide("purchases", "exposures"))


def arm_counts(valid_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each arm's exposures and purchases per group."""
    return valid_df.groupBy(*by).agg(*_arm_count_exprs())


def z_test(
    counts: DataFrame,
    trial: TrialConfig = TrialConfig(),
    sides: int | Column = 2,
    signed: bool = False,
    smallest_p: float = MIN_REPORTED_P_VALUE,
) -> DataFrame:
    """Run a one-proportion z-test on each row of ``arm_counts``, treating the control rate as known.

    ``sides`` is 1 (treatment rate is higher) or 2 (rates differ). A ``signed`` two-sided test doubles the
    upper tail of the signed z-score, so only a higher treatment rate can be significant. The result is null
    when an arm is empty or the control rate is 0 or 1. A p-value below ``smallest_p`` is reported as 0.
    """
    sides, z_score = F.lit(sides), F.col("z_score")
    statistic = (
        z_score if signed else F.when(sides == 1, z_score).otherwise(F.abs(z_score))
    )
    return (
        counts.withColumns(
            {
                f"rate_{arm}": F.try_divide(f"purchases_{arm}", f"n_{arm}")
                for arm in "ab"
            }
        )
        .selectExpr("*", "sqrt(try_divide(rate_a * (1 - rate_a), n_b)) AS _error")
        .selectExpr("*", "try_divide(rate_b - rate_a, _error) AS z_score")
        .withColumn("_tail", sides * normal_tail(statistic))
        .withColumns(
            {
                "p_value": snap_to_zero("_tail", smallest_p),
                "reject": F.col("_tail") <= trial.alpha,
            }
        )
        .drop("purchases_a", "purchases_b", "_error", "_tail")
    )


def overall_tests(
    valid_df: DataFrame, trial: TrialConfig = TrialConfig(), by: Sequence[str] = ()
) -> DataFrame:
    """Run one- and two-sided z-tests on both the ``trial`` period and ``all`` data in a single scan."""
    scopes = explode_rows(
        {
            "scope": F.lit(scope),
            "counts": F.struct(*_arm_count_exprs(trial_only=scope == "trial")),
        }
        for scope in ("trial", "all")
    )
    counts = (
        valid_df.groupBy(*by)
        .agg(scopes)
        .select(*by, "scope", explode_literals([1, 2]).alias("sides"), "counts.*")
    )
    sides = F.col("sides")
    z_critical = F.when(sides == 1, trial.critical_z(1)).otherwise(trial.critical_z(2))
    results = z_test(counts, trial, sides).withColumn("z_critical", z_critical)
    return results.selectExpr("* EXCEPT (reject)", "reject")


def cumulative_tests(
    valid_df: DataFrame, trial: TrialConfig = TrialConfig(), by: Sequence[str] = ()
) -> DataFrame:
    """Run the z-test on cumulative counts for each trial day, with no correction for repeated testing."""
    daily_counts = arm_counts(valid_df.filter("in_trial"), [*by, "exposure_day"])
    window = Window.partitionBy(*by).orderBy("exposure_day")
    return z_test(
        daily_counts.withColumns(
            {name: F.sum(name).over(window) for name in _ARM_COUNT_CONDITIONS}
        ),
        trial,
    )


def sample_sizes(
    valid_df: DataFrame, trial: TrialConfig = TrialConfig(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute the baseline rate, trial-period ``arm_counts`` and required treatment sample size per group.

    ``required_n`` and ``too_small`` are null if there is no baseline or if ``p0 + min_effect > 1``.
    """
    baseline_exprs = alias_columns(
        baseline_n=F.expr("count_if(NOT in_trial AND NOT treated)"),
        p0=F.expr(
            "avg(IF(purchase_tf, 1, 0)) FILTER (WHERE NOT in_trial AND NOT treated)"
        ),
    )
    return (
        valid_df.groupBy(*by)
        .agg(*baseline_exprs, *_arm_count_exprs(trial_only=True))
        .withColumn("required_n", trial.required_size(F.col("p0")))
        .selectExpr("*", "required_n > n_b AS too_small")
    )


def rejection_rates(
    valid_df: DataFrame,
    by: Sequence[str],
    trial: TrialConfig = TrialConfig(),
    n_samples: int = 10,
) -> DataFrame:
    """Compute the two-sided rejection rate over subsamples of about the required size, per non-null group.

    Sampling is at the visitor level, using a hash of the sample number and visitor id. Groups without a
    required sample size are excluded.
    """
    keys = list(by)
    sizes = checkpoint_df(
        sample_sizes(valid_df, trial, keys).dropna(subset=[*keys, "required_n"])
    )
    thresholds = sizes.select(
        *keys, digest_threshold(F.try_divide("required_n", "n_b")).alias("bound")
    )
    threshold = F.col("bound")
    sample_flags = F.array(
        *(
            salted_digest(sample_number, "id") < threshold
            for sample_number in range(n_samples)
        )
    )
    sampled = (
        valid_df.filter("in_trial AND treated AND id IS NOT NULL")
        .join(broadcast_if_small(thresholds), keys)
        .select("*", F.posexplode(sample_flags).alias("sample_number", "drawn"))
        .filter("drawn")
    )
    counts = arm_counts(sampled, [*keys, "sample_number"]).select(
        *keys, "n_b", "purchases_b"
    )
    return (
        z_test(sizes.drop("n_b", "purchases_b").join(counts, keys, "left"), trial)
        .groupBy(*keys, "required_n")
        .agg(
            *alias_columns(
                n_tests=F.count("reject").cast("int"),
                n_rejects=F.count_if("reject").cast("int"),
            )
        )
        .withColumn("rejection_rate", F.try_divide("n_rejects", "n_tests"))
    )


def subsample_tests(
    valid_df: DataFrame,
    trial: TrialConfig = TrialConfig(),
    n_samples: int = 10,
    fraction: float | None = None,
) -> DataFrame:
    """Repeat the two-sided z-test on independent samples of the trial's treatment exposures.

    Each sample is drawn without replacement and has exactly the required size, or ``fraction`` of the
    exposures if given, capped at the number available. Sample statistics are null if the size is undefined.
    """
    totals = sample_sizes(valid_df, trial).first()
    target_size = (
        totals.required_n if fraction is None else round(fraction * totals.n_b)
    )
    sample_size = None if target_size is None else min(target_size, totals.n_b)

    treated_df = valid_df.filter("in_trial AND treated").select(
        "id", "exposure_day", "purchase_tf"
    )
    keyed_df = checkpoint_df(with_row_key(treated_df).select("row_key", "purchase_tf"))
    uniform_draws = [
        fast_hash_uniform(sample_number, "row_key")
        for sample_number in range(n_samples)
    ]
    sample_filters = build_exact_sample_filters(
        keyed_df, uniform_draws, "row_key", sample_size or 0, totals.n_b
    )
    purchases = F.posexplode(F.array(*map(F.count_if, sample_filters))).alias(
        "sample_number", "purchases_b"
    )

    constants = {
        "required_n": totals.required_n,
        "n_a": totals.n_a,
        "purchases_a": totals.purchases_a,
        "n_b": sample_size,
    }
    counts = (
        keyed_df.filter("purchase_tf")
        .agg(purchases)
        .withColumns(
            {name: F.lit(value).cast("bigint") for name, value in constants.items()}
        )
    )
    return z_test(counts, trial, smallest_p=0.0).select(
        "sample_number",
        "required_n",
        F.col("n_b").alias("sample_size"),
        "rate_a",
        F.try_divide(F.lit(totals.purchases_b), F.lit(totals.n_b)).alias("rate_b"),
        F.col("rate_b").alias("sample_rate"),
        "z_score",
        "p_value",
        "reject",
    )


def unique_visitors(
    valid_df: DataFrame, by: Sequence[str], precision: int = 14
) -> DataFrame:
    """Count exposures per group and estimate distinct visitors and buyers with HyperLogLog.

    The relative standard error is about ``2 ** (-precision / 2)``. Only the sketches are shuffled.
    """
    id_exprs = {"visitors": F.col("id"), "buyers": F.expr("IF(purchase_tf, id, NULL)")}
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(ids, precision)).alias(name)
        for name, ids in id_exprs.items()
    ]
    return valid_df.groupBy(*by).agg(F.count("*").alias("n_rows"), *estimates)


def trial_balance(valid_df: DataFrame) -> DataFrame:
    """Count exact distinct visitors per market, before the trial and in each arm, and measure arm balance.

    Visitors exposed to both arms during the trial, across any markets, count in ``n_mixed`` and in neither
    arm. ``balance_z`` compares the market's treatment share with the overall treatment share.
    """
    flag_conditions = {
        "before": "NOT in_trial",
        "saw_a": "in_trial AND NOT treated",
        "saw_b": "in_trial AND treated",
    }
    # The first aggregation leaves one row per visitor and market, so crawlers cannot skew this window.
    visitor_window = Window.partitionBy("id")
    count_conditions = {
        "n_before": "before",
        "n_a": "saw_a AND NOT mixed",
        "n_b": "saw_b AND NOT mixed",
        "n_mixed": "(saw_a OR saw_b) AND mixed",
    }
    return (
        valid_df.filter("id IS NOT NULL AND market IS NOT NULL")
        .groupBy("id", "market")
        .agg(
            *(
                F.bool_or(F.expr(condition)).alias(name)
                for name, condition in flag_conditions.items()
            )
        )
        .withColumn(
            "mixed",
            F.bool_or("saw_a").over(visitor_window)
            & F.bool_or("saw_b").over(visitor_window),
        )
        .groupBy("market")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("n", F.expr("n_a + n_b"))
        .withColumn("q", F.try_divide(group_total("n_b"), group_total("n")))
        .select(
            "market",
            *count_conditions,
            *alias_columns(
                before_share=group_share("n_before"), trial_share=group_share("n")
            ),
            F.expr("try_divide(n_b - q * n, sqrt(q * (1 - q) * n)) AS balance_z"),
        )
    )


def _with_exposure_day(exposures: DataFrame) -> DataFrame:
    return parse_and_filter(
        exposures, "exposure_day", parse_date_strict("exposure_date")
    )


def _arm_count_exprs(trial_only: bool = False) -> list[Column]:
    period_filter = "in_trial" if trial_only else "TRUE"
    return [
        F.expr(f"count_if({period_filter} AND {condition})").alias(name)
        for name, condition in _ARM_COUNT_CONDITIONS.items()
    ]
