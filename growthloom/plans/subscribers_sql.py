"""DuckDB SQL equivalents of the subscriber feature and age group queries."""

from growthloom.plans.common_sql import union_per_column
from growthloom.sources.schemas import (
    SUBSCRIBER_CATEGORIES,
    SUBSCRIBER_FLAGS,
    SUBSCRIBER_NUMBERS,
)

_MEASURE = "SELECT subid, '{0}' AS feature, {0}::DOUBLE AS feature_value FROM kept"
_INDICATOR = "SELECT subid, '{0}_' || {0}, 1 FROM kept WHERE {0} IS NOT NULL"

SUBSCRIBER_FEATURES = f"""
    WITH kept AS (
        SELECT * FROM subscribers
        WHERE isfinite(age) AND age < 100 AND isfinite(num_weekly_services_utilized)
          AND isfinite(weekly_consumption_hour) AND isfinite(num_ideal_streaming_services)
    ),
    cells AS (
        {union_per_column(_MEASURE, SUBSCRIBER_NUMBERS + SUBSCRIBER_FLAGS)}
        UNION ALL {union_per_column(_INDICATOR, SUBSCRIBER_CATEGORIES)}
    )
    SELECT * FROM cells WHERE isfinite(feature_value) AND feature_value <> 0"""

AGE_GROUP_CHANNEL_MIX = """
    WITH counted AS (
        SELECT attribution_technical AS channel,
               CASE WHEN age <= 37.5 THEN 30 WHEN age <= 52.5 THEN 45 ELSE 60 END AS age_group,
               count(*) AS n_subscribers, count(*) FILTER (current_sub_tf) AS n_current
        FROM subscribers WHERE isfinite(age) AND age < 100 AND attribution_technical IS NOT NULL GROUP BY ALL
    )
    SELECT *, n_subscribers / sum(n_subscribers) OVER (PARTITION BY channel) AS group_share,
           group_share * sum(n_subscribers) OVER () / sum(n_subscribers) OVER (PARTITION BY age_group)
               AS affinity
    FROM counted"""
