import math

import numpy as np
import pytest

from growthloom.functions.distributions import two_sided_critical, two_sided_p
from growthloom.models.linear import RegressionDesign, fit_least_squares
from growthloom.models.logistic import fit_logistic
from growthloom.plans import churn, profiling
from growthloom.sources.schemas import SUBSCRIBERS
from growthloom.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, hash_to_unit_interval, load_rows


def build_coefficient_rows(weights, covariance, statistic_column, dof, **shared):
    rows = []
    terms = ("const", *brute_force.COVARIATES)
    for term, weight, variance in zip(terms, weights.tolist(), np.diag(covariance)):
        std_error = math.sqrt(variance)
        p_value = two_sided_p(weight / std_error, dof)
        margin = two_sided_critical(0.05, dof) * std_error
        test_result = {
            statistic_column: weight / std_error,
            "p_value": p_value if p_value >= 1e-9 else 0.0,
        }
        interval = {"ci_low": weight - margin, "ci_high": weight + margin}
        rows.append(
            {
                "term": term,
                "coefficient": weight,
                "std_error": std_error,
                **test_result,
                **interval,
                **shared,
            }
        )
    return rows


def create_regression_df(spark, x, y):
    return create_local_df(
        spark, np.column_stack([x, y]).tolist(), "a double, b double, y double"
    )


def generate_logistic_data(n=400):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 2)) + 1
    return x, (rng.random(n) < brute_force.sigmoid(x @ [1.0, -0.5])).astype(float)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_linear_probability_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    x, y = brute_force.design(brute_force.split_labelled_customers(data_dir)[0])
    weights = brute_force.least_squares(x, y)
    residual_sum_squares = float(((y - x @ weights) ** 2).sum())
    covariance = np.linalg.inv(x.T @ x) * residual_sum_squares / (len(y) - 5)
    r_squared = 1 - residual_sum_squares / float(((y - y.mean()) ** 2).sum())
    fit_metrics = {"r_squared": r_squared, "n_train": len(y)}
    expected = build_coefficient_rows(
        weights, covariance, "t_value", len(y) - 5, **fit_metrics
    )
    assert_same_rows(churn.linear_probability_model(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_logit_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    x, y = brute_force.design(brute_force.split_labelled_customers(data_dir)[0])
    weights, covariance = brute_force.logistic(x, y)
    predictions = brute_force.sigmoid(x @ weights), y.mean()
    loglik, null_loglik = (
        float(np.log(np.where(y, p, 1 - p)).sum()) for p in predictions
    )
    fit_metrics = {
        "log_likelihood": loglik,
        "pseudo_r_squared": 1 - loglik / null_loglik,
        "n_train": len(y),
    }
    expected = build_coefficient_rows(
        weights, covariance, "z_value", math.inf, **fit_metrics
    )
    assert_same_rows(churn.logit_model(spark, data_dir), expected, tolerance=1e-7)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_cross_validation_matches_separate_fits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    subscriber_rows = load_rows(data_dir, SUBSCRIBERS)
    rows = [
        row
        for row in subscriber_rows
        if None not in (row["payment_period"], row["trial_completed"])
    ]
    indicators = [
        [row[name] == level for name, level in profiling.SCREENED_LEVELS.items()]
        for row in rows
    ]
    x = brute_force.add_intercept(
        np.hstack([brute_force.to_matrix(rows, profiling.SCREENED_COLUMNS), indicators])
    )
    y = np.array([row["current_sub_tf"] is True for row in rows], float)
    train_mask = np.array(
        [hash_to_unit_interval("split", row["subid"]) >= 0.33 for row in rows]
    )
    fold_ids = np.array(
        [int(5 * hash_to_unit_interval("fold", row["subid"])) for row in rows]
    )

    def fit_and_score(name, fit_mask, eval_mask):
        residuals = y[eval_mask] - x[eval_mask] @ brute_force.least_squares(
            x[fit_mask], y[fit_mask]
        )
        r_squared = 1 - float((residuals**2).mean() / y[eval_mask].var())
        return {
            "evaluation": name,
            "n_rows": int(eval_mask.sum()),
            "r_squared": r_squared,
        }

    expected = [
        fit_and_score(
            f"fold{fold}",
            train_mask & (fold_ids != fold),
            train_mask & (fold_ids == fold),
        )
        for fold in range(5)
    ]
    cv_mean = sum(row["r_squared"] for row in expected) / 5
    expected.append(
        {"evaluation": "cv_mean", "n_rows": int(train_mask.sum()), "r_squared": cv_mean}
    )
    expected += [
        fit_and_score("train", train_mask, train_mask),
        fit_and_score("test", train_mask, ~train_mask),
    ]
    assert_same_rows(profiling.regression_scores(spark, data_dir), expected)


def test_fits_without_intercept(spark):
    x, y = generate_logistic_data()
    df = create_regression_df(spark, x, y)
    design = RegressionDesign.measure(df, ["a", "b"], "y", intercept=False)
    linear = fit_least_squares(design).predictor
    logistic = fit_logistic(design, df).predictor
    assert list(linear.coefficients.values()) == pytest.approx(
        brute_force.least_squares(x, y)
    )
    assert logistic.coefficients == pytest.approx(
        dict(zip("ab", brute_force.logistic(x, y)[0]))
    )


def test_logistic_fit_is_invariant_to_feature_scale_and_offset(spark):
    x, y = generate_logistic_data()
    df = create_regression_df(spark, x * [1e-6, 1e3] + [0, 1e9], y)
    slopes = fit_logistic(
        RegressionDesign.measure(df, ["a", "b"], "y"), df
    ).predictor.coefficients
    expected = brute_force.logistic(brute_force.add_intercept(x), y)[0][1:]
    assert [slopes["a"] * 1e-6, slopes["b"] * 1e3] == pytest.approx(expected)


def test_predicts_with_collinear_or_constant_covariates(spark):
    x, y = generate_logistic_data()
    intercept, slope = brute_force.least_squares(brute_force.add_intercept(x[:, 0]), y)
    for redundant_covariate in (2 * x[:, 0], np.full(len(x), 0.1)):
        df = create_regression_df(
            spark, np.column_stack([x[:, 0], redundant_covariate]), y
        )
        score_expr = fit_least_squares(
            RegressionDesign.measure(df, ["a", "b"], "y")
        ).predictor.score()
        for a, predicted in df.select("a", score_expr).collect():
            assert predicted == pytest.approx(intercept + slope * a)


def test_logistic_fit_does_not_converge_under_perfect_separation(spark, caplog):
    x, _ = generate_logistic_data(40)
    df = create_regression_df(spark, x, x[:, 0] > 1)
    assert not fit_logistic(
        RegressionDesign.measure(df, ["a", "b"], "y"), df, max_steps=6
    ).converged
    assert "did not converge" in caplog.text
