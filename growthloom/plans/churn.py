"""Churn models and retention offers for ``churn_subscribers``, evaluated on a 30% holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthloom.models.linear import fit_least_squares
from growthloom.operators import churn, retention
from growthloom.operators.regression import coefficient_table, model_summary
from growthloom.sources.schemas import CHURN_CUSTOMERS
from growthloom.sources.tables import read_table

STUDY = churn.ChurnStudy()


def linear_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares churn model on the training set and return its coefficient table."""
    train = STUDY.train(read_table(spark, data_dir, CHURN_CUSTOMERS))
    return coefficient_table(spark, fit_least_squares(STUDY.design(train)))


def logit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of churn and return its coefficients and goodness of fit."""
    train = STUDY.train(read_table(spark, data_dir, CHURN_CUSTOMERS))
    return coefficient_table(spark, STUDY.fit(train)["logit"])


def churn_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's likelihood, information criteria, overall significance and convergence."""
    return model_summary(
        spark, STUDY.fit(STUDY.train(read_table(spark, data_dir, CHURN_CUSTOMERS)))
    )


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each held-out customer with both models."""
    return _score_held_out_customers(spark, data_dir).drop(*STUDY.covariates)


def score_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed churn with both models' scores, by each covariate and by the linear score."""
    return churn.score_diagnostics(
        _score_held_out_customers(spark, data_dir), [*STUDY.covariates, "score_lpm"]
    )


def churn_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and ROC point at four thresholds."""
    return churn.roc_points(_score_held_out_customers(spark, data_dir))


def churn_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and Gini coefficient from its full ROC curve."""
    return churn.area_under_roc(_score_held_out_customers(spark, data_dir))


def retention_offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out customer's eligibility for the 30% discount and resulting price, per model."""
    return retention.offer_prices(_score_held_out_customers(spark, data_dir))


def offer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paying customers, revenue and lift for the no-discount baseline and each model's offers."""
    return retention.offer_impact(_score_held_out_customers(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue lift at 100 score thresholds to guide offer targeting."""
    return retention.lift_curve(
        _score_held_out_customers(spark, data_dir), "threshold_pct"
    )


def acceptance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue lift at 100 assumed offer acceptance rates among churners."""
    return retention.lift_curve(
        _score_held_out_customers(spark, data_dir), "acceptance_pct"
    )


def discount_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue lift at 100 discount levels."""
    return retention.lift_curve(
        _score_held_out_customers(spark, data_dir), "discount_pct"
    )


def best_threshold_per_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes revenue at each discount level."""
    return retention.find_best_thresholds(_score_held_out_customers(spark, data_dir))


def _score_held_out_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return STUDY.held_out_scores(read_table(spark, data_dir, CHURN_CUSTOMERS))
