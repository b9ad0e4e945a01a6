"""The attribution and budget analyses in plain DuckDB SQL."""

from growthloom.plans.common_sql import draw, spend_ctes

_TOUCHES = ", ".join(f"touch{number}" for number in range(1, 11))
_SINGLE_TOUCH = (
    "('first_touch_point', 'last_touch_point', 'last_nondirect_touch_point')"
)

CREDIT_TABLES = f"""
    touched AS (
        SELECT journey_id, convert_tf, tier, [t FOR t IN [{_TOUCHES}] IF t IS NOT NULL] AS touches
        FROM journeys
    ),
    paths AS (SELECT *, if(len(touches) = 0, ['direct'], touches) AS path FROM touched),
    steps AS (
        SELECT *, len(path) AS n, unnest(path) AS channel, generate_subscripts(path, 1) AS i FROM paths
    ),
    shares AS (
        SELECT journey_id, 'first_touch_point' AS model, path[1] AS channel, 1::DOUBLE AS credit FROM paths
        UNION ALL SELECT journey_id, 'last_touch_point', path[-1], 1 FROM paths
        UNION ALL SELECT journey_id, 'last_nondirect_touch_point',
                         coalesce([t FOR t IN path IF t <> 'direct'][-1], 'direct'), 1 FROM paths
        UNION ALL SELECT journey_id, 'linear', channel, 1 / n FROM steps
        UNION ALL SELECT journey_id, 'position', channel,
                         CASE WHEN n < 3 THEN 1 / n WHEN i IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END
                  FROM steps
    ),
    credits AS (SELECT * FROM shares JOIN touched USING (journey_id) WHERE convert_tf),
    pairs AS (
        SELECT channel, unnest(['first_touch_point', 'last_touch_point', 'last_nondirect_touch_point',
                                'linear', 'position']) AS model
        FROM (SELECT DISTINCT channel FROM steps)
    ),
    earned AS (SELECT model, channel, tier, fsum(credit) AS conversions FROM credits GROUP BY ALL)"""

_WITH_SPEND = f"{CREDIT_TABLES}, {spend_ctes('campaign_spend')}"
_SEEN_TIERS = "(SELECT list(DISTINCT tier) FROM journeys WHERE tier > 0)"
_PLANNED = f"""
    planned AS (
        SELECT model, channel, coalesce(sum(spend) FILTER (isfinite(spend)), 0) AS planned_spend
        FROM allocation_plan WHERE channel IS NOT NULL AND model IN {_SINGLE_TOUCH} GROUP BY ALL
    )"""


def _tier_increments_sql(pairs: str, tiers: str) -> str:
    """Build CTEs ending in ``rises``: cumulative and marginal spend and conversions by model, channel and tier."""
    return f"""
    grid AS (SELECT model, channel, unnest({tiers})::INT AS tier FROM {pairs}),
    levels AS (
        SELECT g.*, coalesce(s.spend, 0) AS spent, coalesce(c.conversions, 0) AS won,
               spent - coalesce(s0.spend, 0) AS more_spent, won - coalesce(c0.conversions, 0) AS more_won
        FROM grid g
        LEFT JOIN amounts s ON s.channel = g.channel AND s.tier = g.tier
        LEFT JOIN amounts s0 ON s0.channel = g.channel AND s0.tier = g.tier - 1
        LEFT JOIN earned c ON c.model = g.model AND c.channel = g.channel AND c.tier = g.tier
        LEFT JOIN earned c0
            ON c0.model = g.model AND c0.channel = g.channel AND c0.tier = g.tier - 1 AND c0.tier > 0
    ),
    rises AS (
        SELECT *, if(abs(more_won) <= 1e-6, 0, more_won) AS marginal_conversions,
               if(abs(more_spent) <= 1e-6, 0, more_spent) AS marginal_spend,
               marginal_spend / nullif(marginal_conversions, 0) AS marginal_cac
        FROM levels
    )"""


KEY_TOUCHPOINTS = f"""
    WITH {CREDIT_TABLES}
    SELECT journey_id, touches AS path, len(touches)::INT AS n_touches, touches[1] AS first_touch,
           touches[-1] AS last_touch, [t FOR t IN touches IF t <> 'direct'][-1] AS last_nondirect_touch
    FROM touched"""

CHANNEL_VOCABULARY = f"""
    WITH {CREDIT_TABLES}
    SELECT channel, count(*) AS n_touches, count(DISTINCT journey_id) AS n_journeys,
           count(DISTINCT journey_id) FILTER (convert_tf) AS n_converted
    FROM steps WHERE len(touches) > 0 GROUP BY channel"""

TOP_CONVERTING_PATHS = f"""
    WITH {CREDIT_TABLES},
    counted AS (
        SELECT tier, path, count(*) AS n_journeys, count(*) FILTER (convert_tf) AS conversions
        FROM paths WHERE tier IS NOT NULL GROUP BY ALL
    )
    SELECT *, conversions / n_journeys AS conversion_rate,
           (row_number() OVER (PARTITION BY tier ORDER BY conversions DESC, n_journeys, path))::INT AS place
    FROM counted WHERE conversions > 0 QUALIFY place <= 20"""

FIRST_LAST_TOUCH_MATRIX = f"""
    WITH {CREDIT_TABLES},
    counted AS (
        SELECT path[1] AS first_touch, path[-1] AS last_touch, count(*) AS n_journeys,
               count(*) FILTER (convert_tf) AS conversions
        FROM paths GROUP BY ALL
    )
    SELECT *, conversions / nullif(sum(conversions) OVER (PARTITION BY first_touch), 0) AS share_of_first
    FROM counted"""

SAMPLE_FRACTION = f"""
    SELECT journey_id, {draw("'sample'", "journey_id")} AS draw, convert_tf, tier FROM journeys
    WHERE draw < 0.1"""

EXACT_FRACTION_SAMPLE = f"""
    SELECT journey_id, {draw("'sample'", "journey_id")} AS draw, convert_tf, tier FROM journeys
    QUALIFY row_number() OVER (ORDER BY draw, journey_id) <= round_even(count(*) OVER () / 10, 0)"""

JOURNEY_CREDITS = f"""
    WITH {CREDIT_TABLES}
    SELECT journey_id, model, channel, tier, sum(credit) AS credit FROM credits GROUP BY ALL"""

CHANNEL_ATTRIBUTION = f"""
    WITH {CREDIT_TABLES},
    scopes AS (SELECT 'all' AS scope UNION SELECT 'tier' || tier FROM journeys WHERE tier IS NOT NULL),
    grid AS (SELECT *, unnest((SELECT list(scope) FROM scopes)) AS scope FROM pairs),
    summed AS (
        SELECT model, channel, scope,
               coalesce(sum(conversions) FILTER (scope = 'all' OR scope = 'tier' || tier), 0) AS conversions
        FROM grid LEFT JOIN earned USING (model, channel) GROUP BY ALL
    )
    SELECT *, conversions / nullif(sum(conversions) OVER (PARTITION BY model, scope), 0) AS credit_share
    FROM summed"""

CREDIT_AUDIT = f"""
    WITH {_WITH_SPEND},
    models AS (
        SELECT unnest(['first_touch_point', 'last_touch_point', 'last_nondirect_touch_point',
                       'linear', 'position']) AS model
    ),
    flagged AS (SELECT *, channel NOT IN (SELECT channel FROM amounts) AS unpriced FROM credits),
    totals AS (
        SELECT model, (SELECT count(*) FROM journeys WHERE convert_tf) AS conversions,
               coalesce(sum(credit), 0) AS total_credit,
               coalesce(sum(credit) FILTER (len(touches) = 0), 0) AS untouched_credit,
               coalesce(sum(credit) FILTER (tier IS NULL), 0) AS untiered_credit,
               coalesce(sum(credit) FILTER (unpriced), 0) AS unpriced_credit
        FROM models LEFT JOIN flagged USING (model) GROUP BY model
    )
    SELECT *, abs(total_credit - conversions) <= conversions / 1e6 AS balanced FROM totals"""

AVERAGE_CAC = f"""
    WITH {_WITH_SPEND},
    totals AS (
        SELECT model, channel,
               coalesce((SELECT sum(conversions) FROM earned e
                         WHERE e.model = p.model AND e.channel = p.channel), 0) AS conversions,
               coalesce((SELECT sum(spend) FROM amounts a WHERE a.channel = p.channel), 0) AS spend
        FROM pairs p
    )
    SELECT *, if(conversions > 0, spend / conversions, if(spend = 0, NULL, 0)) AS average_cac FROM totals"""

MARGINAL_CAC = f"""
    WITH {_WITH_SPEND}, {_tier_increments_sql("pairs", _SEEN_TIERS)}
    SELECT model, channel, tier, marginal_conversions, marginal_spend, marginal_cac FROM rises"""

CUMULATIVE_CAC_CURVE = f"""
    WITH {_WITH_SPEND}, {_tier_increments_sql("pairs", _SEEN_TIERS)}
    SELECT model, channel, tier, spent AS cumulative_spend, won AS cumulative_conversions,
           spent / nullif(won, 0) AS average_cac, marginal_cac
    FROM rises"""

_REPORT_CELLS = ", ".join(
    f"any_value({measure}) FILTER (tier = {tier}) AS {measure}_t{tier}"
    for tier in (1, 2, 3)
    for measure in ("marginal_conversions", "marginal_spend", "marginal_cac")
)

CAC_REPORT = f"""
    WITH {_WITH_SPEND}, {_tier_increments_sql("pairs", "[1, 2, 3]")}
    SELECT model, channel, {_REPORT_CELLS} FROM rises GROUP BY ALL"""

BUDGET_ALLOCATION = f"""
    WITH {_WITH_SPEND},
    listed AS (
        SELECT channel, unnest(list_value{_SINGLE_TOUCH}) AS model FROM (SELECT DISTINCT channel FROM amounts)
    ),
    {_tier_increments_sql("listed", "range(1, (SELECT max(tier) + 1 FROM priced_tiers))")},
    offered AS (
        SELECT *, max(more_spent / more_won) OVER climb AS price FROM rises
        WINDOW climb AS (PARTITION BY model, channel ORDER BY tier)
        QUALIFY bool_and(more_spent > 0 AND more_won > 0) OVER climb
    ),
    bought AS (
        SELECT * FROM offered
        QUALIFY sum(more_spent) OVER (PARTITION BY model ORDER BY price, tier, channel) <= 11000
    )
    SELECT model, channel, coalesce(max(tier), 0) AS tier, coalesce(arg_max(spent, tier), 0) AS spend,
           coalesce(arg_max(won, tier), 0)::BIGINT AS expected_conversions
    FROM listed LEFT JOIN bought USING (model, channel) GROUP BY model, channel"""

COMPARE_ALLOCATIONS = f"""
    WITH {_PLANNED}
    SELECT channel,
           sum(if(model = 'first_touch_point', planned_spend, 0)) AS first_touch_point,
           sum(if(model = 'last_touch_point', planned_spend, 0)) AS last_touch_point,
           sum(if(model = 'last_nondirect_touch_point', planned_spend, 0)) AS last_nondirect_touch_point,
           greatest(first_touch_point, last_touch_point, last_nondirect_touch_point)
           - least(first_touch_point, last_touch_point, last_nondirect_touch_point) AS spread
    FROM planned GROUP BY channel"""

PLAN_EXPECTED_CONVERSIONS = f"""
    WITH {_WITH_SPEND}, {_PLANNED},
    reached AS (
        SELECT p.*, a.tier, a.spend FROM planned p
        LEFT JOIN amounts a ON a.channel = p.channel AND a.spend > 0 AND a.spend <= p.planned_spend
        QUALIFY row_number() OVER (PARTITION BY p.model, p.channel ORDER BY a.tier DESC) = 1
    )
    SELECT model, channel, planned_spend, coalesce(tier, 0) AS tier,
           coalesce(conversions, 0)::BIGINT AS expected_conversions,
           planned_spend - coalesce(spend, 0) AS surplus
    FROM reached LEFT JOIN earned USING (model, channel, tier)"""
