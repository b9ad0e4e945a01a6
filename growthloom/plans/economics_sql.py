"""The spend tier analyses in plain DuckDB SQL."""

from growthloom.plans.common_sql import spend_ctes

_STEPS = """
    cells AS (
        SELECT channel, unnest((SELECT list(tier) FROM priced_tiers)) AS tier
        FROM (SELECT DISTINCT channel FROM amounts)
    ),
    steps AS (
        SELECT c.tier, c.channel, coalesce(own.spend, 0) AS spend,
               coalesce(own.spend, 0) - coalesce(below.spend, 0) AS incremental_spend
        FROM cells c
        LEFT JOIN amounts own ON own.channel = c.channel AND own.tier = c.tier
        LEFT JOIN amounts below ON below.channel = c.channel AND below.tier = c.tier - 1
    )"""

_STATUS = "count(*) FILTER (current_sub_tf) AS subscribed, count(*) FILTER (NOT current_sub_tf) AS lapsed"

_TABLES = f"""
    {spend_ctes("tier_spend")}, {_STEPS},
    members AS (SELECT * FROM subscribers JOIN subscriber_tiers USING (subid)),
    sums AS (
        SELECT tier, coalesce(sum(spend), 0) AS total
        FROM priced_tiers LEFT JOIN amounts USING (tier) GROUP BY tier
    ),
    costs AS (
        SELECT own.tier, own.total AS cumulative_spend,
               own.total - coalesce(below.total, 0) AS incremental_spend
        FROM sums own LEFT JOIN sums below ON below.tier = own.tier - 1
    ),
    tiers AS (
        SELECT costs.*, {_STATUS}
        FROM costs LEFT JOIN members ON members.tier = costs.tier AND attribution_technical <> '' GROUP BY ALL
    )"""


def _incremental_spend_sql(study: str, table: str) -> str:
    return f"""(
    WITH {spend_ctes(table)}, {_STEPS}
    SELECT '{study}' AS study, *,
           incremental_spend / nullif(sum(incremental_spend) OVER (PARTITION BY channel), 0)
               AS increment_share
    FROM steps)"""


SPEND_LADDER = f"{_incremental_spend_sql('campaign', 'campaign_spend')} UNION ALL {_incremental_spend_sql('subscriber', 'tier_spend')}"

SUBSCRIBER_TIER_JOIN = """
    SELECT coalesce(s.subid, t.subid) AS subid, current_sub_tf, attribution_technical, attribution_survey,
           tier, CASE WHEN t.subid IS NULL THEN 'subscribers_only' WHEN s.subid IS NULL THEN 'tiers_only'
                      ELSE 'both' END AS found_in
    FROM subscribers s FULL JOIN subscriber_tiers t ON s.subid = t.subid"""

TIER_CONVERSION = f"""
    WITH {_TABLES}
    SELECT tier, {_STATUS}, subscribed / count(*) AS subscribed_share, lapsed / count(*) AS lapsed_share
    FROM members WHERE tier IS NOT NULL AND current_sub_tf IS NOT NULL AND attribution_technical <> ''
    GROUP BY tier"""

TIER_CHANNEL_CONVERSION = f"""
    WITH {_TABLES},
    sourced AS (
        SELECT *, unnest(['technical', 'survey']) AS channel_source,
               unnest([attribution_technical, attribution_survey]) AS channel
        FROM members WHERE tier IS NOT NULL AND current_sub_tf IS NOT NULL
    ),
    counted AS (
        SELECT channel_source, tier, channel, {_STATUS} FROM sourced WHERE channel IS NOT NULL GROUP BY ALL
    )
    SELECT *, subscribed / (subscribed + lapsed) AS subscribed_share,
           subscribed / nullif(sum(subscribed) OVER (PARTITION BY channel_source, tier), 0) AS share_of_tier
    FROM counted"""

CHANNEL_TIER_CAC = f"""
    WITH {_TABLES}
    SELECT steps.tier, channel, incremental_spend, {_STATUS},
           incremental_spend / nullif(subscribed, 0) AS cac,
           incremental_spend / nullif(lapsed, 0) AS lapsed_cac
    FROM steps LEFT JOIN members ON members.tier = steps.tier AND attribution_technical = channel
    GROUP BY 1, 2, 3"""

CAC_DECOMPOSITION = f"""
    WITH {_TABLES},
    counted AS (
        SELECT tier, attribution_technical AS channel, count(*) AS subscribed,
               (sum(count(*)) OVER (PARTITION BY tier))::BIGINT AS tier_subscribed
        FROM members WHERE current_sub_tf AND attribution_technical IS NOT NULL GROUP BY 1, 2
    )
    SELECT counted.*, incremental_spend / tier_subscribed AS blended_cac,
           blended_cac * subscribed / tier_subscribed AS cac_part
    FROM counted JOIN costs USING (tier)"""

TIER_ECONOMICS = f"""
    WITH {_TABLES}
    SELECT *, incremental_spend / nullif(subscribed, 0) AS blended_cac,
           incremental_spend / nullif(lapsed, 0) AS lapsed_cac,
           (4.7343 * 4 * tier * subscribed)::DOUBLE AS revenue, revenue - cumulative_spend AS profit,
           profit / nullif(subscribed, 0) AS clv, trunc(profit / 10)::BIGINT AS budget
    FROM tiers"""

CLV_VS_CAC = f"""
    WITH {_TABLES}
    SELECT tier, subscribed, lapsed, (4.7343 * 4 * tier)::DOUBLE AS gross_value,
           cumulative_spend / nullif(subscribed, 0) AS cac, gross_value - cac AS clv,
           clv - cac AS clv_minus_cac, clv / nullif(cac, 0) AS clv_to_cac,
           -cumulative_spend / nullif(lapsed, 0) AS lapsed_clv
    FROM tiers"""

ATTRIBUTION_SOURCE_CAC = f"""
    WITH {_TABLES},
    kept AS (SELECT * FROM members WHERE current_sub_tf AND tier IN (SELECT tier FROM priced_tiers)),
    counted AS (
        SELECT channel, spend,
               (SELECT count(*) FROM kept WHERE attribution_technical = channel) AS technical_subscribers,
               (SELECT count(*) FROM kept WHERE attribution_survey = channel) AS survey_subscribers
        FROM amounts WHERE tier = (SELECT max(tier) FROM priced_tiers)
    ),
    priced AS (
        SELECT *, spend / nullif(technical_subscribers, 0) AS technical_cac,
               spend / nullif(survey_subscribers, 0) AS survey_cac
        FROM counted
    )
    SELECT *, if(technical_cac IS NULL, NULL, rank() OVER (ORDER BY technical_cac))::INT AS technical_rank,
           if(survey_cac IS NULL, NULL, rank() OVER (ORDER BY survey_cac))::INT AS survey_rank
    FROM priced"""

ATTRIBUTION_SOURCE_AGREEMENT = """
    SELECT attribution_technical, attribution_survey, count(*) AS n_subscribers,
           count(*) FILTER (current_sub_tf) AS n_current,
           count(*) / sum(count(*)) OVER (PARTITION BY attribution_technical) AS share_of_technical,
           count(*) / sum(count(*)) OVER (PARTITION BY attribution_survey) AS share_of_survey,
           attribution_technical = attribution_survey AS agree
    FROM subscribers WHERE attribution_technical IS NOT NULL AND attribution_survey IS NOT NULL
    GROUP BY 1, 2"""
