"""Small hand-computed cases covering ties and boundary conditions in each analysis."""

import math

import pytest

from growthloom.jobs.economics import compare_budgets
from growthloom.plans import (
    attribution,
    economics,
    experiments,
    profiling,
    subscribers,
    tickets,
)
from growthloom.sources import schemas
from tests.support import hash_to_unit_interval, write_table

NOON = "2020-05-01 12:00:00"


@pytest.fixture
def given(tmp_path):
    """Return a helper that writes an input table from space-separated column names and row tuples."""

    def write(table, columns, rows):
        return write_table(
            tmp_path, table, [dict(zip(columns.split(), row)) for row in rows]
        )

    return write


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs an analysis and maps each row's first ``num_keys`` values to the rest."""
    return lambda analysis, num_keys=1: {
        row[0] if num_keys == 1 else row[:num_keys]: pytest.approx(row[num_keys:])
        for row in analysis(spark, str(tmp_path)).collect()
    }


@pytest.fixture
def spend_study(given):
    """Write subscriber, tier and spend tables where the attribution sources disagree.

    Of the four active tier 2 records (one is a duplicate), technical attribution credits
    three to 'feed' while survey attribution credits three to 'radio'.
    """
    subscriber_rows = [
        (1, True, "feed", "feed"),
        (2, True, "feed", "radio"),
        (3, True, "radio", "radio"),
    ]
    subscriber_rows += [(4, False, "feed", "feed"), (5, True, "feed", "feed")]
    spend_rows = [
        ("tier1", "{'feed': 4}"),
        ("tier2", "{'feed': 18, 'radio': 6, 'print': 0}"),
    ]
    return (
        given(
            schemas.SUBSCRIBERS,
            "subid current_sub_tf attribution_technical attribution_survey",
            subscriber_rows,
        ),
        given(
            schemas.SUBSCRIBER_TIERS,
            "subid tier",
            [(1, 2), (2, 2), (2, 2), (3, 2), (4, 2), (5, 3)],
        ),
        given(schemas.TIER_SPEND, "tier spend", spend_rows),
    )


def test_value_on_iqr_fence_is_not_an_outlier(given, result):
    given(schemas.SUBSCRIBERS, "age", zip([-2.5, -2, 4, 5, 6, 7, 8, 14, 14]))
    assert result(profiling.box_summary)["age"] == (9, 4, 6, 8, -2, 14, 1, 0)
    assert result(profiling.box_outliers) == {"age": (-2.5, "low", 1)}


def test_subscription_rates_bucket_age_by_year(given, result):
    given(
        schemas.SUBSCRIBERS,
        "age current_sub_tf",
        [(0, True), (0.9, False), (99.9, True), (100, True)],
    )
    expected = {("age", "0"): (2, 0.5, -0.48, 1.48), ("age", "99"): (1, 1, None, None)}
    assert result(profiling.mean_by_level, 2) == expected


def test_ticket_line_audit_and_store_coordinates(given, result):
    lines = [
        (1, NOON, 7, "fries", 1, 2),
        (2, NOON, 7, "Fries", 1, 2),
        (2, NOON, 7, "Fries", 1, 2),
    ]
    lines += [
        (2, "2020-02-30 12:00:00", None, None, 1, 2),
        (2, "2020-05-01 12:00:01", 8, "fries", 0, 0),
    ]
    given(
        schemas.TICKET_LINES,
        "ticket_id order_timestamp location_id item_name lat lon",
        lines,
    )
    assert result(tickets.ticket_line_audit) == {2: (4, 1, 3, 1, 1, 1, 1)}
    assert result(tickets.store_directory) == {7: (1, 2, 3, 2), 8: (0, 0, 1, 1)}


def test_top_paths_break_ties_by_fewest_journeys_then_name(spark, given, tmp_path):
    journeys = [
        (1, True, "a", None),
        (1, False, None, "a"),
        (1, True, "b", "a"),
        (1, True, "b", None),
    ]
    given(
        schemas.JOURNEYS,
        "tier convert_tf touch1 touch2",
        [*journeys, (1, True), (1, False, "c")],
    )
    ranked = sorted(attribution.top_converting_paths(spark, str(tmp_path)).collect())
    assert [row.path for row in ranked] == [["b"], ["b", "a"], ["direct"], ["a"]]


def test_allocation_plan_uses_highest_fully_funded_tier(given, result):
    given(
        schemas.JOURNEYS,
        "tier convert_tf touch1",
        [(1, True, "a"), (2, True, "a"), (2, True, "a")],
    )
    given(
        schemas.CAMPAIGN_SPEND,
        "tier spend",
        [("tier1", "{'a': 10}"), ("tier2", "{'a': 20}")],
    )
    first = "first_touch_point"
    last = "last_touch_point"
    nondirect = "last_nondirect_touch_point"
    allocations = [
        (first, "a", 10),
        (first, "a", 10),
        (last, "a", 19.5),
        (nondirect, "a", 9),
    ]
    given(schemas.ALLOCATION_PLAN, "model channel spend", allocations)
    expected = {
        first: ("a", 20, 2, 2, 0),
        last: ("a", 19.5, 1, 1, 9.5),
        nondirect: ("a", 9, 0, 0, 9),
    }
    assert result(attribution.plan_expected_conversions) == expected


def test_cac_decomposition_and_tied_cac_ranks(spend_study, result):
    expected = {(2, "feed"): (3, 4, 5, 3.75), (2, "radio"): (1, 4, 5, 1.25)}
    assert result(economics.cac_decomposition, 2) == expected
    assert result(economics.attribution_source_cac) == {
        "feed": (18, 3, 1, 6, 18, 1, 2),
        "radio": (6, 1, 3, 6, 2, 1, 1),
        "print": (0, 0, 0, None, None, None, None),
    }


def test_budget_shifts_to_survey_attributed_channel(spark, spend_study, tmp_path):
    # Expected budget: floor(0.1 * (4 * 4.7343 * 4 * 2 - 24)) = 12.
    comparison_df = compare_budgets(spark, *spend_study, str(tmp_path / "out"))
    assert {row[0]: pytest.approx(row[1:]) for row in comparison_df.collect()} == {
        "feed": (12, 6, 18, 6, 1.2, -4.8, 1, 1.2 / 18),
        "radio": (12, 6, 2, 6, 10.8, 4.8, 1, 5.4),
        "print": (12, None, None, 0, 0, 0, 0, 0),
    }
    shift = spark.read.csv(
        str(tmp_path / "out" / "budget_shift"), header=True, inferSchema=True
    ).first()
    assert tuple(shift) == pytest.approx((0.4, 2, 5.4 + 1.2 / 18))


def test_small_market_subsamples_include_all_exposures_with_non_null_ids(given, result):
    def make_market_rows(market, treatment_ids, control_purchases=(True, False)):
        rows = [
            (1, "2020-07-31", "A", False),
            *((1, "2020-08-01", "A", purchased) for purchased in control_purchases),
        ]
        return [
            (*row, market)
            for row in rows
            + [(visitor, "2020-08-01", "B", True) for visitor in treatment_ids]
        ]

    # With a control conversion rate of 0.5, n purchases in n exposures give z = sqrt(n).
    rows = (
        make_market_rows("four", [1, 2, 3, 4])
        + make_market_rows("three", [1, 2, 3, None])
        + make_market_rows("flat", [1], [True])
    )
    given(
        schemas.EXPOSURES,
        "id exposure_date arm purchase_tf market",
        rows + make_market_rows("one id", [9] * 514),
    )
    times_sampled = sum(hash_to_unit_interval(sample, 9) < 0.5 for sample in range(10))
    assert result(experiments.subsample_rejection_rate) == {
        "four": (257, 10, 10, 1),
        "three": (257, 10, 0, 0),
        "flat": (257, 0, 0, None),
        "one id": (257, times_sampled, times_sampled, 1),
    }


def test_balance_audit_separates_visitors_exposed_to_both_arms_across_markets(
    given, result
):
    exposures = [
        (1, "A", "x"),
        (1, "B", "y"),
        (2, "B", "x"),
        (2, "B", "x"),
        (3, "A", "y"),
        (None, "A", "z"),
    ]
    rows = [(*row, "2020-08-01") for row in exposures]
    rows += [(2, "A", "x", "2020-07-31"), (4, "B", "w", "2020-01-01")]
    given(schemas.EXPOSURES, "id arm market exposure_date", rows)
    assert result(experiments.trial_balance_audit) == {
        "x": (1, 0, 1, 1, 0.5, 0.5, 1),
        "y": (0, 1, 0, 1, 0, 0.5, -1),
        "w": (1, 0, 0, 0, 0.5, 0, None),
    }


def test_churn_rate_is_zero_for_missing_periods_and_carried_forward_after_last_period(
    given, result
):
    # The churn rate is 1/4 in payment period 0, zero in period 1, and 1/2 from period 2 onward.
    rows = [
        ("", True, 0, 5, 2),
        ("", False, 0, 5, 2),
        ("", True, 2, math.nan, 2),
        ("", False, 2, 5, 2),
    ]
    rows += [
        ("gone", False, 2**31 - 1, 5, 2),
        ("", None, 1),
        ("", True, -1),
        (None, True, 1),
    ]
    columns = (
        "plan_type current_sub_tf payment_period monthly_price months_per_bill_period"
    )
    given(schemas.SUBSCRIBERS, columns, rows)
    assert result(subscribers.churn_revenue_forecast_job, 2) == {
        ("", 1): (2, 0.75 + 0.5, 7.5, 10),
        ("", 2): (2, 0.75 + 0.25, 7.5, 10),
        ("", 3): (2, 0.375 + 0.125, 3.75, 10),
        **{("gone", horizon): (0, 0, 0, 0) for horizon in (1, 2, 3)},
    }


def test_tied_correlations_share_rank_and_nulls_rank_last(given, result):
    given(
        schemas.SUBSCRIBERS,
        "current_sub_tf age op_sys",
        [(True, 3, "x"), (False, 1, "y"), (None, 2, "y")],
    )
    ranking = result(profiling.target_correlation_ranking)
    assert ranking["current_sub_tf_true"] == (3, 1, 1) == ranking["op_sys_x"]
    assert ranking["current_sub_tf"] == (2, 1, 1) and ranking["age"] == (
        3,
        math.sqrt(0.75),
        4,
    )
    assert ranking["current_sub_tf_false"] == (3, -0.5, 5) and ranking["op_sys_y"] == (
        3,
        -1,
        6,
    )
    assert ranking["male_tf_true"] == (3, None, 7) and ranking["join_fee"] == (
        0,
        None,
        7,
    )
    assert len(ranking) == 19
