"""DuckDB SQL equivalents of the streaming query results after all input has been processed."""

from growthloom.plans.attribution_sql import CREDIT_TABLES
from growthloom.plans.experiments_sql import ARM_RATES, EXPOSURE_TABLES, z_test_sql
from growthloom.plans.tickets_sql import TICKET_TABLES, UNITS

STREAM_AB_MONITOR = f"""
    WITH {EXPOSURE_TABLES},
    sent AS (SELECT * EXCLUDE (loaded_at) FROM usable WHERE in_trial AND market IS NOT NULL),
    once AS (SELECT DISTINCT * FROM sent WHERE id IS NOT NULL UNION ALL SELECT * FROM sent WHERE id IS NULL),
    rates AS (SELECT market, {ARM_RATES} FROM once GROUP BY market),
    {z_test_sql()}"""

STREAM_CHANNEL_ATTRIBUTION = f"""
    WITH {CREDIT_TABLES}
    SELECT model, tier, channel, sum(credit) AS conversions, count(DISTINCT journey_id) AS n_journeys
    FROM credits WHERE tier IS NOT NULL GROUP BY ALL"""

STREAM_TICKET_SEGMENTS = f"WITH {TICKET_TABLES} SELECT * FROM tagged"

STREAM_STORE_HOURLY_DEMAND = f"""
    WITH {TICKET_TABLES}
    SELECT location_id, date_trunc('hour', ordered_at) AS hour_start, count(*) AS n_lines, {UNITS}
    FROM usable GROUP BY 1, 2"""
