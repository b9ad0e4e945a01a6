import pytest

from growthloom.operators import economics, reinvestment
from growthloom.plans import economics as plans
from growthloom.plans.economics_sql import TIER_ECONOMICS
from growthloom.sources.tables import create_local_df
from tests.support import run_sql

HISTORY_SCHEMA = (
    "channel string, tier int, spend double, spend_rise double, subscribed long"
)


def run_budget_allocation(spark, budget, radio_subscribers=20):
    """Allocate ``budget`` over a history where marginal CAC is 2 then 10 for feed and, by default, 5 for radio."""
    history = [
        ("feed", 1, 100.0, 100.0, 50),
        ("feed", 2, 300.0, 200.0, 20),
        ("futile", 1, 70.0, 70.0, 0),
    ]
    history += [
        ("radio", 1, 100.0, 100.0, radio_subscribers),
        ("radio", 2, 100.0, 0.0, 9),
    ]
    plan = reinvestment.allocate_to_cheapest_steps(
        create_local_df(spark, history, HISTORY_SCHEMA), budget
    ).collect()
    return [
        (row.tested_spend, row.tested_subscribers, round(row.untested_spend, 9))
        for row in sorted(plan)
    ]


def test_tier_economics_matches_worked_example(spark):
    subscriber_counts_df = create_local_df(
        spark,
        [(1, "feed", True, 1200), (2, "feed", True, 4093), (3, "feed", True, 5268)],
        "tier int, attribution_technical string, current_sub_tf boolean, entries long",
    )
    spend_rows = [
        (1, "feed", 22_402.0),
        (2, "feed", 29_513.0),
        (3, "feed", 31_049.0),
        (4, "feed", 38_209.0),
    ]
    spend_df = create_local_df(
        spark, spend_rows, "tier int, channel string, spend double"
    )
    tiers = sorted(economics.tier_economics(subscriber_counts_df, spend_df).collect())
    assert [row.blended_cac for row in tiers] == pytest.approx(
        [18.67, 1.74, 0.29, None], abs=0.005
    )
    assert [row.clv for row in tiers] == pytest.approx(
        [0.27, 30.66, 50.92, None], abs=0.005
    )
    assert [row.budget for row in tiers] == [32, 12_550, 26_823, -3820]

    incremental_pricing = economics.Pricing(cumulative=False)
    for analysis in (economics.tier_economics, economics.clv_vs_cac):
        second_tier = (
            analysis(subscriber_counts_df, spend_df, incremental_pricing)
            .filter("tier = 2")
            .first()
        )
        assert second_tier.clv == pytest.approx(4.7343 * 8 - 7111 / 4093)


def test_allocates_to_lowest_marginal_cac_first(spark):
    assert run_budget_allocation(spark, 150) == [(100, 50, 0), (0, 0, 0), (50, 10, 0)]
    assert run_budget_allocation(spark, 150, radio_subscribers=5) == [
        (150, 55, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_excess_budget_is_reported_as_untested_spend(spark):
    assert run_budget_allocation(spark, 700) == [
        (300, 70, 100),
        (0, 0, 0),
        (100, 20, 200),
    ]


def test_reinvestment_budget_is_zero_after_a_loss(spark):
    schema = (
        "tier int, attribution_technical string, current_sub_tf boolean, entries long"
    )
    subscriber_counts_df = create_local_df(spark, [(1, "feed", True, 1)], schema)
    spend_df = create_local_df(
        spark, [(1, "feed", 500.0)], "tier int, channel string, spend double"
    )
    assert reinvestment.reinvestment_budget(subscriber_counts_df, spend_df) == 0
    assert run_budget_allocation(spark, 0) == [(0, 0, 0)] * 3


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_reinvestment_plan_allocates_ten_percent_of_profit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tiers = sorted(run_sql(data_dir, TIER_ECONOMICS), key=lambda row: row["tier"])
    budget = (sum(row["revenue"] for row in tiers) - tiers[-1]["cumulative_spend"]) / 10
    plan = plans.profit_reinvestment_plan(spark, data_dir).collect()
    assert {row.budget for row in plan} == {int(budget)}
    for source in economics.CHANNEL_SOURCES:
        rows = [row for row in plan if row.channel_source == source]
        assert sum(
            row.tested_spend + row.untested_spend for row in rows
        ) == pytest.approx(int(budget))
        assert sum(row.tested_subscribers for row in rows) > 0
