"""Unpenalised logistic regression by Newton's method, with one native aggregate per step."""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import DataFrame

from growthloom.functions.sql import alias_expressions, array_sql, literal, quoted
from growthloom.models.linear import (
    RegressionDesign,
    RegressionFit,
    pseudo_inverse,
    safe_divide,
)
from growthloom.models.moments import from_upper_triangle, upper_triangle_sql

# Newton's method squares its error, so a step this small leaves the coefficients exact to about ten digits.
SCORING_TOLERANCE = 1e-5
# Standard errors are measured before the last step, which therefore has to be smaller still.
REPORTING_TOLERANCE = 1e-8

log = logging.getLogger(__name__)


def fit_logistic(
    design: RegressionDesign,
    rows: DataFrame,
    tolerance: float = REPORTING_TOLERANCE,
    max_steps: int = 35,
) -> RegressionFit:
    """The maximum-likelihood fit of a 0/1 label on the rows behind ``design``, which should be cached.

    A label that is constant, or that the covariates separate perfectly, has no such fit and is reported as
    not converged.
    """
    n = design.moments.n
    rate = design.moments.mean[-1]
    step = _discriminant_weights(design)
    weights = np.zeros_like(step)
    covariance = np.full((len(step), len(step)), math.nan)
    likelihood, converged = -n * math.log(2), False

    has_both_labels = design.moments.squares[-1] > 0
    for _ in range(max_steps if has_both_labels else 0):
        reached, gradient, information = _likelihood_terms(design, rows, weights + step)
        if reached < likelihood - 1e-10 * abs(likelihood):
            step = step / 2
            continue
        weights, likelihood = weights + step, reached
        covariance = pseudo_inverse(information)
        step = covariance @ gradient
        if np.abs(step).max() <= tolerance:
            converged = True
            break

    if converged:
        log.info("The logistic fit of %s converged on %d rows", design.label, n)
    else:
        log.warning("The logistic fit of %s did not converge", design.label)
    null_likelihood = (
        n * (rate * math.log(rate) + (1 - rate) * math.log1p(-rate))
        if has_both_labels
        else 0.0
    )
    quality = {
        "log_likelihood": likelihood,
        "pseudo_r_squared": 1 - safe_divide(-likelihood, -null_likelihood),
    }
    predictor = design.predictor(weights + step, logistic=True)
    errors = design.std_errors(covariance)
    return RegressionFit(
        predictor,
        errors,
        n,
        quality,
        likelihood,
        null_likelihood,
        design.has_full_rank,
        converged,
    )


def _discriminant_weights(design: RegressionDesign) -> np.ndarray:
    """Linear discriminant weights: a rescaling of least squares that starts Newton's method close by."""
    moments = design.moments
    weights, _ = design.solve_least_squares()
    residual = design.predictor(weights).residual_squares(moments)
    total = moments.squares[-1]
    rate = moments.mean[-1]
    if not (design.intercept and residual > 1e-6 * total > 0):
        return np.zeros_like(weights)
    precision = moments.n / residual
    intercept = math.log(rate / (1 - rate)) + precision * (1 - residual / total) * (
        rate - 0.5
    )
    return np.concatenate([[intercept], precision * weights[1:]])


def _likelihood_terms(
    design: RegressionDesign, rows: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """The log-likelihood at ``weights``, its gradient and the information matrix."""
    inputs = {f"x{index}": value for index, value in enumerate(design.input_sql)}
    log_odds = " + ".join(
        f"{literal(weight)} * {name}" for name, weight in zip(inputs, weights)
    )
    sums = {
        "likelihood": "sum(y * log_odds - greatest(log_odds, 0D) + ln(greatest(p, 1 - p)))",
        "gradient": array_sql(f"sum((y - p) * {name})" for name in inputs),
        "information": upper_triangle_sql("sum(p * (1 - p) * {} * {})", list(inputs)),
    }
    totals = (
        rows.selectExpr(
            f"double({quoted(design.label)}) AS y", *alias_expressions(inputs)
        )
        .selectExpr("*", f"{log_odds} AS log_odds")
        .selectExpr("*", "1 / (1 + exp(-log_odds)) AS p")
        .selectExpr(*alias_expressions(sums))
        .first()
    )
    return (
        totals.likelihood,
        np.array(totals.gradient),
        from_upper_triangle(totals.information, len(inputs)),
    )
