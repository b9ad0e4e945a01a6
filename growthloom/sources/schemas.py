"""Input table schemas and column groups."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from growthloom.functions.sql import quoted

# Spark's default name for a first column with no header, which is how notebooks export their row index.
SAVED_INDEX = "_c0"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert column names and types to a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


@dataclass(frozen=True)
class Table:
    """Declared schema of an input table.

    ``aliases`` maps common alternative headers to the declared column names. ``series`` is a regex for
    numbered string columns, of which a file may contain any number.
    """

    name: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    series: str | None = None

    def of_type(self, *data_types: str) -> tuple[str, ...]:
        """Return the names of the columns that have one of the given types."""
        return tuple(
            name for name, data_type in self.columns.items() if data_type in data_types
        )

    def type_of(self, name: str | None) -> str:
        """Return a column's declared type, defaulting to string."""
        return self.columns.get(name, "string")

    def match(
        self, headers: Sequence[str], index_as_key: bool = False
    ) -> dict[str, str]:
        """Map each known header to its declared name. The key (the first declared column) is required.

        A saved row index replaces a missing key only with ``index_as_key``, since joining on row numbers
        would match unrelated records.
        """
        names = {
            header: self.aliases.get(header.lower(), header.lower())
            for header in headers
        }
        key = next(iter(self.columns))
        if index_as_key and SAVED_INDEX in names and key not in names.values():
            names[SAVED_INDEX] = key
        if key not in names.values():
            raise ValueError(
                f"the column {key} of the table {self.name} is not among {list(headers)}"
            )
        return {
            header: name
            for header, name in names.items()
            if name in self.columns or (self.series and re.fullmatch(self.series, name))
        }


EXPOSURES = Table(
    "ab_trial",
    {
        "id": "bigint",
        "exposure_date": "string",
        "arm": "string",
        "purchase_tf": "boolean",
        "market": "string",
        "loaded_at": "timestamp_ntz",
    },
    aliases={"date": "exposure_date", "variant": "arm"},
)

TOUCH_COLUMN = r"touch([0-9]+)"

JOURNEYS = Table(
    "journeys",
    {
        "journey_id": "bigint",
        "convert_tf": "boolean",
        **{f"touch{number}": "string" for number in range(1, 11)},
        "tier": "int",
    },
    series=TOUCH_COLUMN,
)

CAMPAIGN_SPEND = Table(
    "campaign_spend", {"tier": "string", "spend": "string"}, aliases={"0": "spend"}
)

TIER_SPEND = Table("tier_spend", {"tier": "string", "spend": "string"})

ALLOCATION_PLAN = Table(
    "allocation_plan", {"model": "string", "channel": "string", "spend": "double"}
)

SUBSCRIBER_TIERS = Table("subscriber_tiers", {"subid": "bigint", "tier": "int"})

CHURN_CUSTOMERS = Table(
    "churn_subscribers",
    {
        "subid": "bigint",
        "churn_tf": "int",
        "age": "double",
        "income": "double",
        "hours_used": "double",
        "female": "int",
    },
    aliases={"hours": "hours_used"},
)

TICKET_LINES = Table(
    "ticket_lines",
    {
        "ticket_id": "bigint",
        "order_timestamp": "string",
        "location_id": "bigint",
        "item_name": "string",
        "item_count": "int",
        "lat": "double",
        "lon": "double",
    },
    aliases={"location": "location_id", "long": "lon"},
)

SUBSCRIBERS = Table(
    "subscribers",
    {
        "subid": "bigint",
        "package_type": "string",
        "num_weekly_services_utilized": "double",
        "preferred_genre": "string",
        "intended_use": "string",
        "weekly_consumption_hour": "double",
        "num_ideal_streaming_services": "double",
        "age": "double",
        "male_tf": "boolean",
        "country": "string",
        "attribution_technical": "string",
        "attribution_survey": "string",
        "op_sys": "string",
        "months_per_bill_period": "int",
        "plan_type": "string",
        "monthly_price": "double",
        "discount_price": "double",
        "account_creation_date": "string",
        "trial_end_date": "string",
        "initial_credit_card_declined": "boolean",
        "join_fee": "double",
        "language_code": "string",
        "payment_type": "string",
        "num_trial_days": "int",
        "current_sub_tf": "boolean",
        "payment_period": "int",
        "last_payment": "string",
        "next_payment": "string",
        "cancel_date": "string",
        "trial_completed": "boolean",
    },
    aliases={"language": "language_code"},
)

SUBSCRIBER_DATES = (
    "account_creation_date",
    "trial_end_date",
    "last_payment",
    "next_payment",
    "cancel_date",
)
SUBSCRIBER_NUMBERS = SUBSCRIBERS.of_type("double", "int")
SUBSCRIBER_FLAGS = SUBSCRIBERS.of_type("boolean")
SUBSCRIBER_CATEGORIES = tuple(
    name for name in SUBSCRIBERS.of_type("string") if name not in SUBSCRIBER_DATES
)
