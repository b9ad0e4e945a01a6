"""Shared DuckDB SQL fragments for the reference queries.

The queries are written for clarity on small data, as an independent check of the Spark plans.
"""

SPEND_ENTRY_PATTERN = r"''([^'']*)''\s*:\s*(-?[0-9]+(?:\.[0-9]+)?)"


def draw(salt: str, key: str) -> str:
    """Build SQL that hashes ``key`` to a deterministic value in [0, 1); ``salt`` is a SQL expression."""
    return f"(('0x' || md5({salt} || ':' || {key})[:8])::BIGINT / 4294967296)"


def spend_ctes(table: str) -> str:
    """Build CTEs that parse ``table`` into ``priced_tiers(tier)`` and ``amounts(tier, channel, spend)``."""
    return rf"""
    priced_tiers AS (
        SELECT tier[5:]::INT AS tier, spend AS text FROM {table}
        WHERE regexp_full_match(tier, 'tier[1-9][0-9]*')
          AND regexp_full_match(spend, '\{{\s*({SPEND_ENTRY_PATTERN}(\s*,\s*{SPEND_ENTRY_PATTERN})*)?\s*\}}')
    ),
    amounts AS (
        SELECT tier, unnest(regexp_extract_all(text, '{SPEND_ENTRY_PATTERN}', 1)) AS channel,
               unnest(regexp_extract_all(text, '{SPEND_ENTRY_PATTERN}', 2))::DOUBLE AS spend
        FROM priced_tiers
    )"""


def union_per_column(template: str, columns) -> str:
    """Build a UNION ALL of one query per column, substituting the column name for ``{0}``."""
    return " UNION ALL ".join(template.format(column) for column in columns)
