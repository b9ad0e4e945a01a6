"""Job that estimates the revenue lift of a retention offer from customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthloom.operators import churn, retention
from growthloom.operators.churn import ChurnStudy
from growthloom.operators.regression import coefficient_table, model_summary
from growthloom.operators.retention import SWEEP_PARAMS, RetentionOffer
from growthloom.sources.reports import save_reports
from growthloom.sources.schemas import CHURN_CUSTOMERS
from growthloom.sources.tables import read_input
from growthloom.sources.workspace import cached


def backtest_retention(
    spark: SparkSession,
    customers_path: str,
    output_dir: str,
    study: ChurnStudy = ChurnStudy(),
    offer: RetentionOffer = RetentionOffer(),
) -> DataFrame:
    """Fit both churn models and back-test a retention discount on the held-out customers.

    Writes ``offer_impact`` (returned), ``<model>_coefficients``, ``model_summary``, ``confusion`` and a
    ``lift_by_<param>`` curve for the threshold, the churners' acceptance rate and the discount.
    """
    customers = read_input(spark, customers_path, CHURN_CUSTOMERS)
    fits = study.fit(study.train(customers))
    coefficients = {
        f"{model}_coefficients": coefficient_table(spark, fit).withColumn(
            "converged", F.lit(fit.converged)
        )
        for model, fit in fits.items()
    }
    with cached(
        churn.with_scores(study.test(customers), fits).drop(*study.covariates)
    ) as scored_df:
        return save_reports(
            output_dir,
            offer_impact=retention.offer_impact(scored_df, offer),
            confusion=churn.roc_points(scored_df),
            model_summary=model_summary(spark, fits),
            **coefficients,
            **{
                f"lift_by_{param}": retention.lift_curve(scored_df, param, offer)
                for param in SWEEP_PARAMS
            },
        )["offer_impact"]
