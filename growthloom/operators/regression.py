"""Regression reports: coefficient tables, model summaries and cross-validation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthloom.functions.distributions import (
    MIN_REPORTED_P_VALUE,
    f_tail,
    two_sided_critical,
    two_sided_p,
)
from growthloom.functions.draws import is_held_out, md5_uniform
from growthloom.models.linear import (
    INTERCEPT,
    RegressionDesign,
    RegressionFit,
    fit_least_squares,
    safe_divide,
)
from growthloom.models.moments import Moments, compute_moments
from growthloom.sources.schemas import to_ddl
from growthloom.sources.tables import create_local_df

_TEST_FOLD_ID = -1


def coefficient_table(
    spark: SparkSession, fit: RegressionFit, alpha: float = 0.05
) -> DataFrame:
    """Return one row per term with its significance test and confidence interval.

    Uses the normal distribution for a logistic fit and Student's t otherwise.
    """
    coefficients = fit.predictor.coefficients
    dof = math.inf if fit.predictor.logistic else max(fit.n - len(coefficients), 1)
    critical_value = two_sided_critical(alpha, dof)
    rows = []
    for (term, coefficient), std_error in zip(coefficients.items(), fit.std_errors):
        statistic = safe_divide(coefficient, std_error)
        p_value = two_sided_p(statistic, dof)
        test_result = statistic, 0.0 if p_value < MIN_REPORTED_P_VALUE else p_value
        interval = (
            coefficient - critical_value * std_error,
            coefficient + critical_value * std_error,
        )
        rows.append(
            (
                term,
                coefficient,
                std_error,
                *test_result,
                *interval,
                *fit.quality.values(),
                fit.n,
            )
        )

    statistic_name = "z_value" if fit.predictor.logistic else "t_value"
    metric_cols = [
        "coefficient",
        "std_error",
        statistic_name,
        "p_value",
        "ci_low",
        "ci_high",
        *fit.quality,
    ]
    schema = {
        "term": "string",
        **dict.fromkeys(metric_cols, "double"),
        "n_train": "bigint",
    }
    return create_local_df(spark, rows, to_ddl(schema))


def model_summary(spark: SparkSession, fits: Mapping[str, RegressionFit]) -> DataFrame:
    """Return each model's log-likelihood, information criteria and test against the intercept-only model.

    Uses the likelihood-ratio test for a logistic fit and the F-test otherwise. Models without an intercept
    are not tested. ``converged`` indicates a unique, finite solution.
    """
    rows = []
    for model_name, fit in fits.items():
        n, n_terms = fit.n, len(fit.predictor.coefficients)
        model_dof = n_terms - 1 if INTERCEPT in fit.predictor.coefficients else 0
        if fit.predictor.logistic:
            adj_r_squared = math.nan
            statistic = 2 * (fit.log_likelihood - fit.null_log_likelihood)
            f_statistic = safe_divide(statistic, model_dof)
            residual_dof = math.inf
        else:
            unexplained_share = 1 - fit.quality["r_squared"]
            residual_dof = n - n_terms
            adj_r_squared = 1 - unexplained_share * safe_divide(
                n - bool(model_dof), residual_dof
            )
            statistic = f_statistic = safe_divide(
                (1 - unexplained_share) * residual_dof, unexplained_share * model_dof
            )
        p_value = (
            f_tail(f_statistic, model_dof, residual_dof)
            if model_dof and residual_dof > 0
            else math.nan
        )
        test_result = statistic if model_dof else math.nan, (
            0.0 if p_value < MIN_REPORTED_P_VALUE else p_value
        )
        info_criteria = (
            penalty * n_terms - 2 * fit.log_likelihood
            for penalty in (2, math.log(max(n, 1)))
        )
        log_likelihoods = fit.log_likelihood, fit.null_log_likelihood
        converged = (
            fit.converged
            and fit.unique
            and n > n_terms
            and all(map(math.isfinite, log_likelihoods))
        )
        rows.append(
            (
                model_name,
                n,
                *log_likelihoods,
                *info_criteria,
                adj_r_squared,
                *test_result,
                converged,
            )
        )

    metric_cols = "log_likelihood null_log_likelihood aic bic adj_r_squared test_statistic p_value".split()
    schema = {
        "model": "string",
        "n_train": "bigint",
        **dict.fromkeys(metric_cols, "double"),
    }
    return create_local_df(spark, rows, to_ddl({**schema, "converged": "boolean"}))


def cross_validate(
    df: DataFrame,
    key_col: str,
    covariates: Sequence[str],
    label_col: str,
    n_folds: int = 5,
    test_share: float = 0.33,
) -> DataFrame:
    """Cross-validate a least-squares fit, returning per-fold, mean, train and test R-squared.

    ``df`` must contain only complete cases. Moments are additive, so a single grouped scan is enough for
    every fit and score.
    """
    train_fold_id = F.floor(n_folds * md5_uniform("fold", key_col))
    fold_id = F.when(is_held_out(key_col, test_share), _TEST_FOLD_ID).otherwise(
        train_fold_id
    )
    grouped_moments = compute_moments(
        df.withColumn("_part", fold_id), [*covariates, label_col], by=["_part"]
    )
    empty_moments = Moments.empty(len(covariates) + 1)
    fold_moments = [
        grouped_moments.get((fold,), empty_moments) for fold in range(n_folds)
    ]
    train = sum(fold_moments, empty_moments)
    test = grouped_moments.get((_TEST_FOLD_ID,), empty_moments)

    def compute_r_squared(fit_moments: Moments, eval_moments: Moments) -> float:
        predictor = fit_least_squares(
            RegressionDesign(fit_moments, covariates, label_col)
        ).predictor
        return 1 - safe_divide(
            predictor.residual_squares(eval_moments), eval_moments.squares[-1]
        )

    cv_train_moments = [
        sum(fold_moments[:fold] + fold_moments[fold + 1 :], empty_moments)
        for fold in range(n_folds)
    ]
    cv_scores = [
        compute_r_squared(cv_train_moments[fold], fold_moments[fold])
        for fold in range(n_folds)
    ]
    scores = [
        *(
            (f"fold{fold}", fold_moments[fold].n, cv_scores[fold])
            for fold in range(n_folds)
        ),
        ("cv_mean", train.n, sum(cv_scores) / n_folds),
        ("train", train.n, compute_r_squared(train, train)),
        ("test", test.n, compute_r_squared(train, test)),
    ]
    return create_local_df(
        df.sparkSession, scores, "evaluation string, n_rows bigint, r_squared double"
    )
