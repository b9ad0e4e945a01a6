"""Fit and evaluate two churn models: a linear probability model (``lpm``) and a logistic regression.

A scored table has ``subid``, the 0/1 label ``churn_tf`` and one ``score_<model>`` column for each model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import (
    explode_rows,
    explode_literals,
    alias_columns,
    sum_if,
)
from growthloom.functions.draws import is_held_out
from growthloom.functions.numeric import (
    all_finite,
    bin_number,
    finite,
    highest_percent_below,
)
from growthloom.models.linear import RegressionDesign, RegressionFit, fit_least_squares
from growthloom.models.logistic import (
    REPORTING_TOLERANCE,
    SCORING_TOLERANCE,
    fit_logistic,
)
from growthloom.operators.distribution import collect_value_ranges
from growthloom.operators.ranking import running_totals
from growthloom.sources.tables import create_local_df
from growthloom.sources.workspace import cached, checkpoint_df

LABEL = "churn_tf"
SCORE_PREFIX = "score_"
ROC_THRESHOLDS_PCT = (0, 33, 66, 99)


@dataclass(frozen=True)
class ChurnStudy:
    """Model specification and train/test split for the churn models."""

    covariates: tuple[str, ...] = ("age", "income", "hours_used", "female")
    intercept: bool = True
    test_share: float = 0.3

    def labelled(self, customers: DataFrame) -> DataFrame:
        """Return customers with a 0/1 label and finite covariates."""
        return customers.filter(F.col(LABEL).isin(0, 1) & all_finite(*self.covariates))

    def train(self, customers: DataFrame) -> DataFrame:
        """Return the training split of the labelled customers."""
        return self.labelled(customers).filter(~is_held_out("subid", self.test_share))

    def test(self, customers: DataFrame) -> DataFrame:
        """Return the held-out test split of the labelled customers."""
        return self.labelled(customers).filter(is_held_out("subid", self.test_share))

    def design(self, df: DataFrame) -> RegressionDesign:
        """Build the design for regressing the label on the covariates in ``df``."""
        return RegressionDesign.measure(df, self.covariates, LABEL, self.intercept)

    def fit(
        self, df: DataFrame, tolerance: float = REPORTING_TOLERANCE
    ) -> dict[str, RegressionFit]:
        """Fit both models on ``df``, which must contain only labelled rows."""
        with cached(df.select(*self.covariates, LABEL)) as train_df:
            design = self.design(train_df)
            return {
                "lpm": fit_least_squares(design),
                "logit": fit_logistic(design, train_df, tolerance),
            }

    def held_out_scores(self, customers: DataFrame) -> DataFrame:
        """Fit both models on the training split and score the test split."""
        return with_scores(
            self.test(customers), self.fit(self.train(customers), SCORING_TOLERANCE)
        )


def with_scores(customers: DataFrame, fits: Mapping[str, RegressionFit]) -> DataFrame:
    """Add a score column for each fitted model."""
    return customers.withColumns(
        {SCORE_PREFIX + model: fit.predictor.score() for model, fit in fits.items()}
    )


def is_churned() -> Column:
    """Return a predicate that is true for customers labelled as churned."""
    return F.col(LABEL) == 1


def get_score_columns(scored_df: DataFrame) -> dict[str, Column]:
    """Map each model name to its score column."""
    names = [name for name in scored_df.columns if name.startswith(SCORE_PREFIX)]
    return {name.removeprefix(SCORE_PREFIX): F.col(name) for name in names}


def count_customers_by_bucket(scored_df: DataFrame, **buckets: Column) -> DataFrame:
    """Count ``customers`` per model, ``churned`` and integer ``buckets``, which may reference ``score``.

    Any grid of scenarios can then be evaluated on these aggregates instead of on individual customers. Every
    model has at least one row, even if its count is zero.
    """
    keys = alias_columns(churned=is_churned(), **buckets)
    bucket_counts = (
        _unpivot_scores(scored_df)
        .groupBy("model", *keys)
        .agg(F.count("*").alias("customers"))
    )
    zero_counts = _build_model_table(scored_df).withColumn("customers", F.lit(0))
    return bucket_counts.unionByName(zero_counts, allowMissingColumns=True)


def customer_count_exprs(**conditions: str) -> list[Column]:
    """Build aggregates that sum ``customers`` over the buckets matching each SQL condition."""
    return [
        sum_if(F.expr(condition), "customers").alias(name)
        for name, condition in conditions.items()
    ]


def roc_points(
    scored_df: DataFrame, thresholds_pct: Sequence[int] = ROC_THRESHOLDS_PCT
) -> DataFrame:
    """Compute the confusion matrix, TPR and FPR per whole-percent threshold; scores strictly above it predict churn."""
    if not set(thresholds_pct) <= set(range(101)):
        raise ValueError(
            f"thresholds must be whole percents from 0 to 100, not {thresholds_pct}"
        )
    confusion_aggs = customer_count_exprs(
        tn="NOT churned AND threshold_pct > exceeded",
        fp="NOT churned AND threshold_pct <= exceeded",
        fn="churned AND threshold_pct > exceeded",
        tp="churned AND threshold_pct <= exceeded",
    )
    return (
        count_customers_by_bucket(
            scored_df, exceeded=highest_percent_below(F.col("score"))
        )
        .withColumn("threshold_pct", explode_literals(thresholds_pct))
        .groupBy("model", "threshold_pct")
        .agg(*confusion_aggs)
        .selectExpr(
            "*", "try_divide(tp, tp + fn) AS tpr", "try_divide(fp, fp + tn) AS fpr"
        )
    )


def area_under_roc(scored_df: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC and Gini coefficient, counting tied scores as half."""
    label_aggs = alias_columns(
        churners=F.count_if(is_churned()), stayers=F.count_if(~is_churned())
    )
    counts_by_score = (
        _unpivot_scores(scored_df).groupBy("model", "score").agg(*label_aggs)
    )
    totals = (
        running_totals(checkpoint_df(counts_by_score), "model", "score", "stayers")
        .groupBy("model")
        .agg(
            F.expr("sum(churners) AS n_churners"),
            F.expr("sum(stayers) AS n_stayers"),
            F.expr("sum(churners * (before + stayers / 2)) AS wins"),
        )
    )
    return (
        _build_model_table(scored_df)
        .join(totals, "model", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (wins)", "try_divide(wins, double(n_churners) * n_stayers) AS auc"
        )
        .selectExpr("*", "2 * auc - 1 AS gini")
    )


def score_diagnostics(
    scored_df: DataFrame, factors: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the actual churn rate and each model's mean score per non-empty equal-width bin of each factor."""
    ranges = collect_value_ranges(scored_df, factors)

    def build_bin_columns(factor: str) -> dict[str, Column]:
        value = finite(factor)
        low, high = ranges.get(factor, (0, 0))
        return {
            "factor": F.lit(factor),
            "value": value,
            "bin_no": bin_number(value, low, high, bins),
        }

    return (
        scored_df.select("*", explode_rows(map(build_bin_columns, factors)))
        .groupBy("factor", "bin_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg(LABEL).alias("churn_rate"),
            *(
                F.avg(score).alias(f"mean_{model}")
                for model, score in get_score_columns(scored_df).items()
            ),
        )
    )


def _unpivot_scores(scored_df: DataFrame) -> DataFrame:
    """Return one row per customer and ``model``, with that model's ``score``."""
    scores = [
        {"model": F.lit(model), "score": score}
        for model, score in get_score_columns(scored_df).items()
    ]
    return scored_df.select("*", explode_rows(scores))


def _build_model_table(scored_df: DataFrame) -> DataFrame:
    return create_local_df(
        scored_df.sparkSession,
        [(model,) for model in get_score_columns(scored_df)],
        "model string",
    )
