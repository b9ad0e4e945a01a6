"""In-memory reference implementations used to validate the distributed models."""

from __future__ import annotations

import math

import numpy as np

from growthloom.plans.tickets_sql import BASKET_FEATURES
from growthloom.sources import schemas
from tests.support import hash_to_unit_interval, load_rows, run_sql

COVARIATES = ("age", "income", "hours_used", "female")
BASKET_MEASURES = ("burger", "fries", "salad", "shake", "order_hour")


def is_finite(value: object) -> bool:
    return value is not None and math.isfinite(value)


def to_matrix(rows: list[dict], names) -> np.ndarray:
    return np.array([[row[name] for name in names] for row in rows], float).reshape(
        len(rows), len(names)
    )


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(x, y)[0]


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression and return the coefficients and their covariance matrix."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ weights)
        covariance = np.linalg.inv((x.T * p * (1 - p)) @ x)
        weights += covariance @ x.T @ (y - p)
    return weights, covariance


def split_labelled_customers(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Split the labelled customers into training and test sets."""
    rows = load_rows(data_dir, schemas.CHURN_CUSTOMERS)
    rows = [
        row
        for row in rows
        if row["churn_tf"] in (0, 1) and all(is_finite(row[c]) for c in COVARIATES)
    ]
    train = [row for row in rows if hash_to_unit_interval("split", row["subid"]) >= 0.3]
    return train, [
        row for row in rows if hash_to_unit_interval("split", row["subid"]) < 0.3
    ]


def design(customers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return (
        add_intercept(to_matrix(customers, COVARIATES)),
        to_matrix(customers, ["churn_tf"])[:, 0],
    )


def score_held_out_customers(data_dir: str) -> list[dict]:
    train, test = split_labelled_customers(data_dir)
    x = design(test)[0]
    linear = x @ least_squares(*design(train))
    logit = sigmoid(x @ logistic(*design(train))[0])
    # Identical covariates must get identical scores, which a matrix product does not guarantee.
    scores = dict(zip(map(tuple, x), zip(linear.tolist(), logit.tolist())))
    return [
        {**row, **dict(zip(("score_lpm", "score_logit"), scores[tuple(features)]))}
        for row, features in zip(test, x)
    ]


def compute_payments(
    scored: list[dict],
    model: str,
    threshold_pct: int = 50,
    acceptance_pct: int = 30,
    discount_pct: int = 30,
) -> list[int]:
    """Return each customer's payment, in tenths of a currency unit."""
    payments = []
    for row in scored:
        would_accept = (
            row["churn_tf"] == 0
            or hash_to_unit_interval("offer", row["subid"]) < acceptance_pct / 100
        )
        redeems_offer = would_accept and row[f"score_{model}"] > threshold_pct / 100
        payments.append(
            100 - discount_pct if redeems_offer else 100 * (1 - row["churn_tf"])
        )
    return payments


def load_ticket_features(data_dir: str) -> tuple[list[dict], np.ndarray]:
    """Return the baskets and a feature matrix of their five measures followed by the store indicators."""
    baskets = run_sql(data_dir, BASKET_FEATURES)
    return baskets, np.hstack(
        [to_matrix(baskets, BASKET_MEASURES), [row["store_flags"] for row in baskets]]
    )


def load_subscriber_features(data_dir: str) -> tuple[list[dict], list[str], np.ndarray]:
    """Return the subscribers with a complete profile, the feature names and the feature matrix."""
    all_rows = load_rows(data_dir, schemas.SUBSCRIBERS)
    required = (
        "age",
        "num_weekly_services_utilized",
        "weekly_consumption_hour",
        "num_ideal_streaming_services",
    )
    valid_rows = [
        row
        for row in all_rows
        if all(is_finite(row[name]) for name in required) and row["age"] < 100
    ]
    features = {
        name: [row[name] if is_finite(row[name]) else 0 for row in valid_rows]
        for name in schemas.SUBSCRIBER_NUMBERS + schemas.SUBSCRIBER_FLAGS
    }
    for name in schemas.SUBSCRIBER_CATEGORIES:
        for level in sorted({row[name] for row in all_rows} - {None}):
            features[f"{name}_{level}"] = [row[name] == level for row in valid_rows]
    return valid_rows, list(features), np.array(list(features.values()), float).T


def assign_nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.array([((x - centre) ** 2).sum(axis=1) for centre in centres]).argmin(
        axis=0
    )


def run_lloyd_kmeans(
    x: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the centres and labels."""
    labels = assign_nearest_centre(x, centres)
    while True:
        centres = np.array(
            [
                x[labels == j].mean(axis=0) if j in labels else c
                for j, c in enumerate(centres)
            ]
        )
        labels, previous_labels = assign_nearest_centre(x, centres), labels
        if (labels == previous_labels).all():
            return centres, labels


def inertia(x: np.ndarray, labels: np.ndarray) -> float:
    return float(
        sum(
            ((x[labels == j] - x[labels == j].mean(axis=0)) ** 2).sum()
            for j in set(labels)
        )
    )


def compute_best_inertia(x: np.ndarray, k: int) -> float:
    """Return the lowest inertia over ten converged runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(10):
        centres = x[[rng.integers(len(x))]]
        while len(centres) < k:
            distances = ((x - centres[assign_nearest_centre(x, centres)]) ** 2).sum(
                axis=1
            )
            centres = np.vstack(
                [centres, x[rng.choice(len(x), p=distances / distances.sum())]]
            )
        inertias.append(inertia(x, run_lloyd_kmeans(x, centres)[1]))
    return min(inertias)


def assert_valid_clusters(x: np.ndarray, labels: np.ndarray, numbered_by: int) -> None:
    """Assert there are three ordered, converged clusters with inertia close to the best of ten runs."""
    assert set(labels) == {0, 1, 2}
    means = np.array([x[labels == j].mean(axis=0) for j in range(3)])
    assert list(means[:, numbered_by]) == sorted(means[:, numbered_by])
    assert (assign_nearest_centre(x, means) == labels).mean() >= 0.99
    assert inertia(x, labels) <= 1.05 * compute_best_inertia(x, 3)


def run_em_step(
    x: np.ndarray, responsibilities: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run one Gaussian mixture EM step and return the mean log-likelihood and updated responsibilities."""
    log_probs = []
    for weights in responsibilities.T:
        centred = x - np.average(x, axis=0, weights=weights)
        covariance = (centred.T * weights) @ centred / weights.sum() + 1e-6 * np.eye(
            x.shape[1]
        )
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_probs.append(
            math.log(weights.mean())
            - (mahalanobis_sq + np.linalg.slogdet(2 * math.pi * covariance)[1]) / 2
        )
    log_likelihoods = np.logaddexp.reduce(log_probs, axis=0)
    return float(log_likelihoods.mean()), np.exp(log_probs - log_likelihoods).T
