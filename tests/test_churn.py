import numpy as np
import pytest

from growthloom.operators import retention
from growthloom.operators.churn import roc_points
from growthloom.operators.retention import RetentionOffer
from growthloom.plans import churn
from growthloom.sources.tables import create_local_df
from tests.brute_force import (
    COVARIATES,
    to_matrix,
    compute_payments,
    score_held_out_customers,
)
from tests.support import assert_same_rows, hash_to_unit_interval

MODELS = ("lpm", "logit")


@pytest.fixture(scope="module")
def scored(awkward_dir):
    return score_held_out_customers(awkward_dir)


def lift(scored, model, **terms):
    return (
        sum(compute_payments(scored, model, **terms))
        / (100 * sum(1 - row["churn_tf"] for row in scored))
        - 1
    )


def test_scores(spark, awkward_dir, scored):
    expected = [
        {name: value for name, value in row.items() if name not in COVARIATES}
        for row in scored
    ]
    assert_same_rows(churn.churn_scores(spark, awkward_dir), expected)


def test_roc_points(spark, awkward_dir, scored):
    expected = []
    for model in MODELS:
        for threshold_pct in (0, 33, 66, 99):
            label_pairs = [
                (row["churn_tf"], row[f"score_{model}"] > threshold_pct / 100)
                for row in scored
            ]
            tn, fp, fn, tp = (
                label_pairs.count((actual, predicted))
                for actual in (0, 1)
                for predicted in (0, 1)
            )
            metrics = {
                "tn": tn,
                "fp": fp,
                "fn": fn,
                "tp": tp,
                "tpr": tp / (tp + fn),
                "fpr": fp / (fp + tn),
            }
            expected.append({"model": model, "threshold_pct": threshold_pct, **metrics})
    assert_same_rows(churn.churn_roc_points(spark, awkward_dir), expected)


def test_auc_matches_pairwise_comparison(spark, awkward_dir, scored):
    expected = []
    for model in MODELS:
        negative_scores = [
            row[f"score_{model}"] for row in scored if row["churn_tf"] == 0
        ]
        positive_scores = [
            row[f"score_{model}"] for row in scored if row["churn_tf"] == 1
        ]
        concordance = [
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        ]
        auc = sum(concordance) / len(concordance)
        class_counts = {
            "n_churners": len(positive_scores),
            "n_stayers": len(negative_scores),
        }
        assert 0.5 in concordance
        expected.append(
            {"model": model, **class_counts, "auc": auc, "gini": 2 * auc - 1}
        )
    assert_same_rows(churn.churn_auc(spark, awkward_dir), expected)


def test_score_diagnostics(spark, awkward_dir, scored):
    outcomes = to_matrix(scored, ["churn_tf", "score_lpm", "score_logit"])
    expected = []
    for factor in (*COVARIATES, "score_lpm"):
        x = to_matrix(scored, [factor])[:, 0]
        bins = np.minimum(
            np.floor((10 * (x - x.min())) / (x.max() - x.min())), 9
        ).astype(int)
        for bin_no in set(bins.tolist()):
            in_bin = bins == bin_no
            means = zip(
                ("churn_rate", "mean_lpm", "mean_logit"),
                outcomes[in_bin].mean(axis=0).tolist(),
            )
            value_range = {
                "min_value": float(x[in_bin].min()),
                "max_value": float(x[in_bin].max()),
            }
            bin_row = {"factor": factor, "bin_no": bin_no, "n_rows": int(in_bin.sum())}
            expected.append({**bin_row, **value_range, **dict(means)})
    assert_same_rows(churn.score_diagnostics(spark, awkward_dir), expected)


def test_offer_prices(spark, awkward_dir, scored):
    payments = {model: compute_payments(scored, model) for model in MODELS}
    expected = [
        {
            "subid": row["subid"],
            "price_no_offer": 10.0 * (1 - row["churn_tf"]),
            "would_accept": row["churn_tf"] == 0
            or hash_to_unit_interval("offer", row["subid"]) < 0.3,
            **{f"offer_{model}": row[f"score_{model}"] > 0.5 for model in MODELS},
            **{f"price_{model}_offer": payments[model][index] / 10 for model in MODELS},
        }
        for index, row in enumerate(scored)
    ]
    assert_same_rows(churn.retention_offer_prices(spark, awkward_dir), expected)


def test_offer_impact(spark, awkward_dir, scored):
    payments = {f"{model}_offer": compute_payments(scored, model) for model in MODELS}
    payments["no_offer"] = [100 * (1 - row["churn_tf"]) for row in scored]
    expected = [
        {
            "scenario": scenario,
            "payers": sum(amount > 0 for amount in amounts),
            "revenue": sum(amounts) / 10,
            "lift": sum(amounts) / sum(payments["no_offer"]) - 1,
        }
        for scenario, amounts in payments.items()
    ]
    assert_same_rows(churn.offer_impact(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("sweep", "term"),
    [
        (churn.threshold_sweep, "threshold_pct"),
        (churn.acceptance_sweep, "acceptance_pct"),
        (churn.discount_sweep, "discount_pct"),
    ],
)
def test_sweep_matches_per_customer_pricing(spark, awkward_dir, scored, sweep, term):
    expected = [
        {
            term: percent,
            **{
                f"lift_{model}": lift(scored, model, **{term: percent})
                for model in MODELS
            },
        }
        for percent in range(100)
    ]
    assert_same_rows(sweep(spark, awkward_dir), expected)


def test_best_threshold_per_discount(spark, awkward_dir, scored):
    expected = []
    for model in MODELS:
        # Revenue is linear in the discount, so interpolate between the 0% and 100% endpoints.
        endpoints = [
            [sum(compute_payments(scored, model, t, discount_pct=d)) for d in (0, 100)]
            for t in range(100)
        ]
        for discount in range(100):
            revenues = [
                undiscounted * (100 - discount) + fully_discounted * discount
                for undiscounted, fully_discounted in endpoints
            ]
            _, best_threshold = max(zip(revenues, range(100)))
            terms = {"discount_pct": discount, "threshold_pct": best_threshold}
            n_offers = sum(
                row[f"score_{model}"] > best_threshold / 100 for row in scored
            )
            metrics = {"n_offers": n_offers, "lift": lift(scored, model, **terms)}
            expected.append({"model": model, **terms, **metrics})
    assert_same_rows(churn.best_threshold_per_discount(spark, awkward_dir), expected)


def test_rejects_fractional_percentages(spark):
    with pytest.raises(ValueError, match="whole percents"):
        RetentionOffer(discount_pct=0.3)
    with pytest.raises(ValueError, match="whole percents"):
        roc_points(spark.range(1), [0.5])


def test_lift_curves_match_offer_impact_for_custom_offer(spark):
    rows = [(subid, subid % 2, subid % 101 / 100) for subid in range(600)]
    customers_df = create_local_df(
        spark, rows, "subid long, churn_tf int, score_own double"
    )
    offer = RetentionOffer(
        threshold_pct=29,
        discount_pct=15,
        acceptance_pct=57,
        stayer_acceptance_pct=80,
        full_price=4.0,
    )
    lift_by_scenario = {
        row.scenario: row.lift
        for row in retention.offer_impact(customers_df, offer).collect()
    }
    for term in retention.SWEEP_PARAMS:
        curve = dict(retention.lift_curve(customers_df, term, offer).collect())
        assert curve[getattr(offer, term)] == pytest.approx(
            lift_by_scenario["own_offer"]
        )
