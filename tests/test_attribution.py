from itertools import accumulate

import pytest

from growthloom.operators import acquisition, allocation, attribution
from growthloom.operators.attribution import MODELS, CreditRules
from growthloom.operators.spend import parse_spend
from growthloom.sources.schemas import JOURNEYS
from growthloom.sources.tables import create_local_df
from tests.support import to_dataframe

# Example experiment: incremental conversions per tier. Each tier adds 1,000 of spend per paid channel.
ADDED_CONVERSIONS = {
    "referral": (1211, 896, 589),
    "social": (625, 435, 215),
    "display": (528, 290, 128),
    "email": (281, 274, 100),
    "paid_search": (176, 171, 134),
    "organic_search": (2, 2, 1),
    "direct": (1, 0, 4),
}
UNPAID_CHANNELS = ("organic_search", "direct")


def compute_channel_credits(spark, touches, rules=CreditRules()):
    journey = {
        "journey_id": 1,
        "convert_tf": True,
        **{f"touch{n}": channel for n, channel in enumerate(touches, 1)},
    }
    rows = attribution.journey_credits(
        to_dataframe(spark, JOURNEYS, [journey]), rules
    ).collect()
    return [
        {r.channel: pytest.approx(r.credit) for r in rows if r.model == model}
        for model in rules.models
    ]


@pytest.fixture(scope="module")
def experiment(spark):
    credit_rows = [
        ("last", channel, tier, float(total))
        for channel, increments in ADDED_CONVERSIONS.items()
        for tier, total in enumerate(accumulate(increments), 1)
    ]
    spend_rows = [
        (tier, channel, 0.0 if channel in UNPAID_CHANNELS else 1000.0 * tier)
        for _, channel, tier, _ in credit_rows
    ]
    return (
        create_local_df(
            spark,
            credit_rows,
            "model string, channel string, tier int, conversions double",
        ),
        create_local_df(spark, spend_rows, "tier int, channel string, spend double"),
    )


@pytest.mark.parametrize(
    ("touches", "expected"),
    [
        (["a"], [{"a": 1}] * 5),
        ([], [{"direct": 1}] * 5),
        (["direct", "direct"], [{"direct": 1}] * 5),
        (
            ["a", None, "b"],
            [{"a": 1}, {"b": 1}, {"b": 1}, {"a": 0.5, "b": 0.5}, {"a": 0.5, "b": 0.5}],
        ),
        (
            ["a", "b", "a", "direct"],
            [
                {"a": 1},
                {"direct": 1},
                {"a": 1},
                {"a": 0.5, "b": 0.25, "direct": 0.25},
                {"a": 0.5, "b": 0.1, "direct": 0.4},
            ],
        ),
    ],
)
def test_credit_under_each_model(spark, touches, expected):
    assert compute_channel_credits(spark, touches) == expected


def test_position_model_with_unequal_first_and_last_weights(spark):
    rules = CreditRules(("position",), first_weight=0.2, last_weight=0.6)
    assert compute_channel_credits(spark, ["a", "b"], rules) == [{"a": 0.25, "b": 0.75}]
    assert compute_channel_credits(spark, ["a", "b", "c", "d"], rules) == [
        {"a": 0.2, "b": 0.1, "c": 0.1, "d": 0.6}
    ]


@pytest.mark.parametrize(
    "settings", [{"models": ("decay",)}, {"first_weight": 0.7}, {"last_weight": -0.1}]
)
def test_rejects_invalid_credit_rules(settings):
    with pytest.raises(ValueError):
        CreditRules(**settings)


def test_touch_columns_are_sorted_numerically():
    assert attribution.get_touch_columns(
        ["touch10", "touchy", "touch2", "first_touch1"]
    ) == ["touch2", "touch10"]


def test_reconciliation_flags_missing_credit(spark):
    journeys_df = to_dataframe(
        spark,
        JOURNEYS,
        [{"journey_id": journey_id, "convert_tf": True} for journey_id in range(3)],
    )
    totals_df = create_local_df(
        spark, [("linear", 3.0), ("position", 2.9)], "model string, total_credit double"
    )
    balanced_by_model = {
        row.model: row.balanced
        for row in attribution.reconcile_credits(totals_df, journeys_df).collect()
    }
    assert balanced_by_model == {model: model == "linear" for model in MODELS}


def test_marginal_cac_matches_example_experiment(experiment):
    rows = acquisition.marginal_cac(*experiment, [1, 2, 3]).orderBy("tier").collect()
    cac_by_channel = {
        channel: [r.marginal_cac for r in rows if r.channel == channel]
        for channel in ADDED_CONVERSIONS
    }
    assert cac_by_channel["referral"] == pytest.approx(
        [0.8258, 1.1161, 1.6978], abs=5e-5
    )
    assert cac_by_channel["email"] == pytest.approx([3.5587, 3.6496, 10], abs=5e-5)
    assert cac_by_channel["direct"] == [0, None, 0]


def test_allocates_budget_to_tiers_with_lowest_marginal_cac(experiment):
    plan = allocation.allocate_budget(*experiment, ["last"], 11_000).collect()
    spend_by_channel = {row.channel: row.spend for row in plan if row.tier}
    assert spend_by_channel == {
        "referral": 3000,
        "social": 3000,
        "display": 2000,
        "email": 2000,
        "paid_search": 1000,
    }
    assert sum(row.expected_conversions for row in plan) == 5520


def test_parse_spend_accepts_only_numeric_dicts_with_valid_tiers(spark):
    # Synthetic malformed spend values.
    malformed = [
        "",
        "{'a': None}",
        "{'a': '1'}",
        '{"a": 1}',
        "{'a': nan}",
        "{'a': 1} x",
        "{'a': 1",
        "[1]",
    ]
    large_dict_entries = ", ".join(f"'c{i}': 0" for i in range(3000))
    spend_strings = [
        "{'a': 1, 'b, c': -2.5, 'a': 1e+03}",
        "{}",
        f"{{{large_dict_entries}}}",
        *malformed,
    ]
    rows = [(f"tier{tier}", text) for tier, text in enumerate(spend_strings, 1)]
    rows += [
        (label, "{'a': 1}")
        for label in ("tier0", "tier01", "tier1 ", "tier99999999999", "1")
    ]
    parsed_rows = parse_spend(
        create_local_df(spark, rows, "tier string, spend string")
    ).collect()
    small_dict_rows = {tuple(row) for row in parsed_rows if row.tier != 3}
    assert small_dict_rows == {(1, "a", 1000), (1, "b, c", -2.5), (2, None, None)}
    assert len(parsed_rows) == 3003
