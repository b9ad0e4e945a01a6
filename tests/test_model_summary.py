import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthloom.functions.distributions import f_tail
from growthloom.operators.churn import ChurnStudy
from growthloom.operators.regression import model_summary
from growthloom.plans.churn import churn_model_summary
from growthloom.sources.schemas import CHURN_CUSTOMERS
from growthloom.sources.tables import read_table
from tests import brute_force


def f_survival_four_terms(statistic: float, denominator_dof: float) -> float:
    """Evaluate the closed-form F survival function for four numerator degrees of freedom."""
    if math.isinf(denominator_dof):
        return math.exp(-2 * statistic) * (1 + 2 * statistic)
    odds = 4 * statistic / denominator_dof
    return math.exp(-denominator_dof / 2 * math.log1p(odds)) * (
        1 + denominator_dof / 2 * odds / (1 + odds)
    )


@pytest.mark.parametrize("freedom", [1, 2, 7, 300, 10**9, math.inf])
def test_f_tail_matches_closed_form(freedom):
    for statistic in (0, 0.1, 1, 3, 11):
        assert f_tail(statistic, 4, freedom) == pytest.approx(
            f_survival_four_terms(statistic, freedom), rel=1e-9
        )


def test_lpm_and_logit_summaries_match_in_memory_fits(spark, awkward_dir):
    x, y = brute_force.design(brute_force.split_labelled_customers(awkward_dir)[0])
    n = len(y)
    p = brute_force.sigmoid(x @ brute_force.logistic(x, y)[0])
    mse = np.mean((y - x @ brute_force.least_squares(x, y)) ** 2)
    normal_logliks = [
        -n / 2 * (math.log(2 * math.pi * variance) + 1) for variance in (mse, y.var())
    ]
    binomial_logliks = [
        np.log(np.where(y, prob, 1 - prob)).sum() for prob in (p, y.mean())
    ]
    f_stat = (y.var() / mse - 1) * (n - 5) / 4
    chi_square = 2 * (binomial_logliks[0] - binomial_logliks[1])
    expected = {
        "lpm": (
            normal_logliks,
            1 - mse / y.var() * (n - 1) / (n - 5),
            f_stat,
            f_survival_four_terms(f_stat, n - 5),
        ),
        "logit": (
            binomial_logliks,
            None,
            chi_square,
            f_survival_four_terms(chi_square / 4, math.inf),
        ),
    }
    for row in churn_model_summary(spark, awkward_dir).collect():
        (loglik, null_loglik), adj_r_squared, statistic, p_value = expected.pop(
            row.model
        )
        aic_bic = 10 - 2 * loglik, 5 * math.log(n) - 2 * loglik
        test_result = statistic, p_value * (p_value >= 1e-9)
        assert (
            row[1:-1]
            == pytest.approx(
                (n, loglik, null_loglik, *aic_bic, adj_r_squared, *test_result)
            )
            and row.converged
        )
    assert not expected


def test_collinear_covariates_are_reported_as_not_converged(spark, sample_dir):
    study = ChurnStudy()
    customers_df = read_table(spark, sample_dir, CHURN_CUSTOMERS).withColumn(
        "income", 3 * F.col("age") + 1
    )
    assert not any(
        row.converged
        for row in model_summary(spark, study.fit(study.train(customers_df))).collect()
    )
