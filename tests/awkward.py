"""Generators for a small test dataset with frequent edge-case values. All rows are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

from growthloom.sources import schemas
from tests.support import write_table

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

# Deliberately malformed synthetic strings.
BAD_DATES = [
    None,
    "",
    "2020-02-30",
    "2020-8-1",
    "2020-08-01 ",
    "2020-08-01\n",
    "2020-08-01T00",
    "01/08/2020",
]
BAD_TIMES = [
    None,
    "",
    "2020-02-30 10:00:00",
    "2020-06-01 24:00:00",
    "2020-06-01T10:00:00",
    "2020-06-01 9:00:00",
]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "Direct",
    'a, "b"',
    "two\nlines",
    "dos\r\nend",
    "back\\slash",
    "it's ${x}",
    "é",
]


def write_edge_case_tables(data_dir: Path) -> str:
    generators = [
        (schemas.EXPOSURES, _generate_exposures),
        (schemas.JOURNEYS, _generate_journeys),
        (schemas.CAMPAIGN_SPEND, _generate_campaign_spend),
        (schemas.ALLOCATION_PLAN, _generate_allocation_plan),
        (schemas.SUBSCRIBERS, _generate_subscribers),
        (schemas.SUBSCRIBER_TIERS, _generate_subscriber_tiers),
        (schemas.TIER_SPEND, _generate_tier_spend),
        (schemas.CHURN_CUSTOMERS, _generate_churn_customers),
        (schemas.TICKET_LINES, _generate_ticket_lines),
    ]
    for table, generate_rows in generators:
        write_table(data_dir, table, generate_rows(random.Random(table.name)))
    return str(data_dir)


def _maybe_replace(
    rng: random.Random, value: object, replacements: list, probability: float = 0.12
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _random_text(rng: random.Random, choices: list[str]) -> str | None:
    return _maybe_replace(rng, rng.choice(choices), [None, *EDGE_CASE_STRINGS])


def _generate_exposures(rng: random.Random) -> list[dict]:
    rates = {
        "north": 0.2,
        "North": 0.5,
        "": 0.01,
        "always": 1.0,
        "never": 0.0,
        None: 0.3,
    }
    days = [
        "2019-12-31",
        "2020-02-29",
        "2020-07-31",
        "2020-08-01",
        "2020-08-02",
        "2020-09-15",
    ]
    rows = []
    for _ in range(3000):
        market = rng.choices(list(rates), weights=[1, 1, 8, 1, 1, 1])[0]
        rows.append(
            {
                "id": _maybe_replace(rng, rng.randrange(900), [None, 7]),
                "exposure_date": _maybe_replace(rng, rng.choice(days), BAD_DATES),
                "arm": _maybe_replace(rng, rng.choice("ABB"), [None, "b", "A ", ""]),
                "purchase_tf": _maybe_replace(
                    rng, rng.random() < rates[market], [None], 0.02
                ),
                "market": market,
                "loaded_at": datetime(
                    2020, rng.randint(8, 10), rng.randint(1, 3), 2, 30
                ),
            }
        )
    late_row = {
        "id": 1,
        "exposure_date": "2020-08-03",
        "purchase_tf": True,
        "loaded_at": datetime(2020, 11, 1),
    }
    single_arm_rows = [
        {**late_row, "arm": "B", "market": "only b"},
        {**late_row, "arm": "A", "market": "only a"},
    ]
    return (
        rows + rows[:40] + single_arm_rows + [{**late_row, "id": None, "arm": "ghost"}]
    )


def _generate_journeys(rng: random.Random) -> list[dict]:
    channels = ["banner", "social", "mail", "direct", "organic"]
    rows = []
    for journey_id in range(705):
        tier = _maybe_replace(rng, rng.choice([1, 2, 2, 3, 3, 3, 6]), [None, 0, -1])
        touches = {
            f"touch{number}": _maybe_replace(
                rng, rng.choice(channels), [None, None, None, *EDGE_CASE_STRINGS]
            )
            for number in range(1, 1 + rng.choice([0, 1, 1, 2, 2, 3, 4, 10]))
        }
        converted = _maybe_replace(rng, rng.random() < 0.6, [None])
        rows.append(
            {
                "journey_id": journey_id - 5,
                "convert_tf": converted,
                "tier": tier,
                **touches,
            }
        )
    rows[0] = {
        "journey_id": -5,
        "convert_tf": False,
        "tier": None,
        "touch10": "never converts",
    }
    return rows


def _generate_campaign_spend(_: random.Random) -> list[dict]:
    spend_by_tier = {
        "tier1": "{'banner': 1000, 'social': 2500.5, 'mail': 1500, 'direct': 0.0, 'unmet': 10}",
        "tier2": "{'mail': 1500, 'banner': 3000.25,'social':6000, 'direct': 0.0}",
        "tier3": "{'banner': 7000, 'social': 6500, 'mail': 2000, '': 5}",
        "tier4": "{'banner': None}",
        "tier5": "{'banner': 8000, 'organic': -20}",
        "tier6": '{"banner": 9000}',
        "tier0": "{'banner': 1}",
        "Tier7": "{'banner': 1}",
    }
    return [{"tier": tier, "spend": spend} for tier, spend in spend_by_tier.items()]


def _generate_allocation_plan(rng: random.Random) -> list[dict]:
    models = [
        "first_touch_point",
        "last_touch_point",
        "last_nondirect_touch_point",
        "linear",
        None,
    ]
    channels = ["banner", "Banner", "social", "mail", "direct", "unmet", None]
    return [
        {
            "model": rng.choice(models),
            "channel": rng.choice(channels),
            "spend": _maybe_replace(
                rng,
                rng.choice([-50.0, 0.0, 1000.0, 1500.0, 3500.0, 8000.0]),
                NON_FINITE_VALUES,
                0.25,
            ),
        }
        for _ in range(50)
    ]


def _generate_subscribers(rng: random.Random) -> list[dict]:
    rows = []
    for subid in range(403):
        is_active = rng.random() < 0.5
        age = rng.choice([25, 45, 65]) + round(rng.gauss(0, 3))
        age = _maybe_replace(
            rng,
            float(age),
            [*NON_FINITE_VALUES, 37.5, 52.5, 99.9, 100.0, 1985.0, 1e7, 0.0, -0.0, -3.0],
        )
        usage = {
            "num_weekly_services_utilized": float(rng.randint(1, 5)),
            "weekly_consumption_hour": round(rng.gauss(25, 4), 1),
            "num_ideal_streaming_services": float(rng.randint(1, 3)),
        }
        text_choices = {
            "package_type": ["base", "plus"],
            "preferred_genre": ["comedy", "Comedy", "drama"],
            "intended_use": ["exclusive content"] * (1 + 3 * is_active) + ["other"],
            "attribution_technical": ["feed", "query", "referral"],
            "attribution_survey": ["feed", "referral", "radio"],
            "op_sys": ["x", "y"],
            "cancel_date": ["2020-01-01", f"2020-03-{subid % 28 + 1:02d}"],
        }
        rows.append(
            {
                "subid": subid,
                "age": age,
                **{
                    name: _maybe_replace(rng, value, NON_FINITE_VALUES, 0.05)
                    for name, value in usage.items()
                },
                **{
                    name: _random_text(rng, choices)
                    for name, choices in text_choices.items()
                },
                "country": "one",
                "language_code": "one",
                "months_per_bill_period": 4,
                "monthly_price": 4.7 if subid % 3 else rng.choice([4.0, 0.1, 6.3]),
                "discount_price": 0.1,
                "join_fee": rng.choice([0.0, -0.0, 0.3, -0.1]) if subid % 3 else None,
                "num_trial_days": rng.choice([0, 14]),
                "payment_period": _maybe_replace(
                    rng, rng.randint(0, 2) + 2 * is_active, [None]
                ),
                "current_sub_tf": _maybe_replace(rng, is_active, [None], 0.05),
                "male_tf": rng.choice([True, False, None]),
                "trial_completed": _maybe_replace(
                    rng, is_active or rng.random() < 0.3, [None]
                ),
                "initial_credit_card_declined": _maybe_replace(
                    rng, not is_active and rng.random() < 0.4, [None]
                ),
            }
        )
    return rows


def _generate_subscriber_tiers(rng: random.Random) -> list[dict]:
    tiers = [1, 2, 3, 4, 5, 0, None]
    rows = [
        {"subid": rng.randrange(100, 450), "tier": rng.choice(tiers)}
        for _ in range(400)
    ]
    return rows + [{"subid": 101, "tier": 2}] * 200


def _generate_tier_spend(_: random.Random) -> list[dict]:
    spend_by_tier = {
        "tier1": "{'feed': 900, 'query': 300}",
        "tier2": "{'query': 300, 'feed': 1500, 'radio': 40}",
        "tier3": "{'feed': 'many'}",
        "tier4": "{}",
        "tier5": "{'feed': 2500, 'query': 200, 'gone': 5}",
        "tier8": "{'feed': 2600, 'query': 0, 'referral': 0, 'radio': 90, 'nobody': 10}",
        "total": "{'feed': 1}",
    }
    return [{"tier": tier, "spend": spend} for tier, spend in spend_by_tier.items()]


def _generate_churn_customers(rng: random.Random) -> list[dict]:
    rows = []
    for subid in range(900):
        age = 40.0
        income = 50_000.0
        hours = 10.0
        female = 1
        if subid % 3:
            age = float(rng.randint(18, 70))
            income = round(rng.lognormvariate(10.8, 0.5), -2)
            hours = float(rng.randint(0, 60))
            female = rng.randint(0, 1)
        log_odds = 3 - 0.03 * age - 0.08 * hours - 1e-5 * income + 0.4 * female
        rows.append(
            {
                "subid": subid - 10,
                "churn_tf": _maybe_replace(
                    rng,
                    int(rng.random() < 1 / (1 + math.exp(-log_odds))),
                    [None, -1, 2],
                    0.05,
                ),
                "age": _maybe_replace(rng, age, NON_FINITE_VALUES, 0.03),
                "income": _maybe_replace(rng, income, NON_FINITE_VALUES, 0.03),
                "hours_used": _maybe_replace(rng, hours, NON_FINITE_VALUES, 0.03),
                "female": _maybe_replace(rng, female, [None], 0.03),
            }
        )
    return rows


def _generate_ticket_lines(rng: random.Random) -> list[dict]:
    rows = []
    for ticket_id in range(320):
        store = rng.choice([2, 10, 11, 300])
        hour = rng.choice([0, 2, 7, 8, 10, 12, 13, 16, 17, 19, 20, 23])
        timestamp = f"2020-03-08 {hour:02d}:{rng.randrange(60):02d}:00"
        for _ in range(rng.randint(1, 4)):
            rows.append(
                {
                    "ticket_id": ticket_id,
                    "order_timestamp": _maybe_replace(
                        rng, timestamp, [*BAD_TIMES, "2020-03-07 23:59:59"]
                    ),
                    "location_id": _maybe_replace(rng, store, [None, -1, 10]),
                    "item_name": _random_text(
                        rng, ["burger", "fries", "salad", "shake"]
                    ),
                    "item_count": _maybe_replace(
                        rng, rng.randint(1, 4), [None, 0, -1, 12]
                    ),
                    "lat": _maybe_replace(
                        rng, store / 7, [*NON_FINITE_VALUES, 0.0, -0.0]
                    ),
                    "lon": _maybe_replace(rng, -store / 3, [*NON_FINITE_VALUES, 0.0]),
                }
            )
    tied_fields = {"location_id": 5, "item_name": "fries", "item_count": 1, "lon": 1.0}
    return [
        *rows,
        *rows[:20],
        {
            "ticket_id": 900,
            "order_timestamp": "2020-05-01 07:00:00",
            "lat": 2.0,
            **tied_fields,
        },
        {
            "ticket_id": 901,
            "order_timestamp": "2020-05-01 21:00:00",
            "lat": 1.0,
            **tied_fields,
        },
        {"ticket_id": 902, "order_timestamp": "2020-05-01 12:00:00", "location_id": 6},
        {"ticket_id": 903, "order_timestamp": "", "location_id": 999},
        {"ticket_id": 904},
    ]
