"""The A/B test analyses in plain DuckDB SQL."""

from growthloom.plans.common_sql import draw

_Z_975 = 1.959963984540054
_Z_95 = 1.6448536269514722
_Z_80 = 0.8416212335729143

EXPOSURE_TABLES = """
    dated AS (
        SELECT *, CASE WHEN regexp_full_match(exposure_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_cast(exposure_date AS DATE) END AS exposure_day
        FROM ab_trial
    ),
    usable AS (
        SELECT *, exposure_day >= DATE '2020-08-01' AS in_trial, coalesce(purchase_tf, false)::INT AS bought
        FROM dated WHERE arm IN ('A', 'B') AND exposure_day IS NOT NULL
    )"""

ARM_RATES = """
    count(*) FILTER (arm = 'A') AS n_a, count(*) FILTER (arm = 'B') AS n_b,
    avg(bought) FILTER (arm = 'A') AS rate_a, avg(bought) FILTER (arm = 'B') AS rate_b"""

# Standard normal tail probability beyond |z|, approximated by Simpson's rule over [|z|, |z| + 10].
_TAIL = """list_sum([CASE WHEN i IN (0, 4000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
    * exp(-pow(abs(z_score) + i / 400, 2) / 2) FOR i IN range(4001)]) / 1200 / sqrt(2 * pi())"""


def z_test_sql(sides: str = "2") -> str:
    """Build the trailing CTEs and final SELECT that add z-test results to an existing ``rates`` CTE."""
    return f"""
    scored AS (
        SELECT *, (rate_b - rate_a) / nullif(sqrt(rate_a * (1 - rate_a) / nullif(n_b, 0)), 0) AS z_score
        FROM rates
    ),
    tails AS (SELECT *, {_TAIL} AS tail FROM scored),
    chances AS (SELECT *, if({sides} = 2, 2 * tail, if(z_score < 0, 1 - tail, tail)) AS p FROM tails)
    SELECT * EXCLUDE (tail, p), if(p < 1e-9, 0, p) AS p_value, p <= 0.05 AS reject FROM chances"""


_SIZES = f"""
    baselines AS (
        SELECT market, count(*) FILTER (arm = 'A' AND NOT in_trial) AS baseline_n,
               avg(bought) FILTER (arm = 'A' AND NOT in_trial) AS p0,
               avg(bought) FILTER (arm = 'A' AND in_trial) AS rate_a,
               count(*) FILTER (arm = 'B' AND in_trial) AS n_b
        FROM usable WHERE market IS NOT NULL GROUP BY market
    ),
    sizes AS (
        SELECT *, if(p0 <= 0.97, p0 + 0.03, NULL) AS p1, (p0 + p1) / 2 AS m,
               ceil(pow({_Z_975} * sqrt(2 * m * (1 - m)) + {_Z_80} * sqrt(p0 * (1 - p0) + p1 * (1 - p1)), 2)
                    / 0.0009)::BIGINT AS required_n
        FROM baselines
    )"""

_CONVERSION = """count(id) AS exposures, count(*) FILTER (purchase_tf) AS purchases,
    purchases / nullif(exposures, 0) AS conversion_rate"""

EXPOSURE_INGEST = f"""
    WITH {EXPOSURE_TABLES}
    SELECT id, exposure_date, arm, purchase_tf, exposure_day, year(exposure_day)::INT AS exposure_year,
           month(exposure_day)::INT AS exposure_month, day(exposure_day)::INT AS day_of_month,
           exposure_day >= DATE '2020-08-01' AS in_trial,
           CASE WHEN exposure_day IS NULL THEN 'bad_date' WHEN arm IN ('A', 'B') THEN 'ok'
                ELSE 'bad_arm' END AS status
    FROM dated"""

CONVERSION_SUMMARY = f"""
    WITH {EXPOSURE_TABLES}
    SELECT year(exposure_day)::INT AS exposure_year, month(exposure_day)::INT AS exposure_month, arm,
           {_CONVERSION}
    FROM dated WHERE arm IS NOT NULL AND exposure_day IS NOT NULL GROUP BY 1, 2, 3"""

CONVERSION_SUMMARY_UPSERT = f"""
    WITH {EXPOSURE_TABLES}
    SELECT exposure_day, arm, {_CONVERSION}, max(loaded_at) AS last_loaded_at
    FROM dated WHERE arm IS NOT NULL AND exposure_day IS NOT NULL GROUP BY 1, 2"""

PROPORTION_ZTEST = f"""
    WITH {EXPOSURE_TABLES},
    scopes AS (
        SELECT 'trial' AS scope, {ARM_RATES} FROM usable WHERE in_trial
        UNION ALL SELECT 'all', {ARM_RATES} FROM usable
    ),
    rates AS (
        SELECT *, unnest([1, 2]) AS sides, unnest([{_Z_95}, {_Z_975}])::DOUBLE AS z_critical FROM scopes
    ),
    {z_test_sql("sides")}"""

MARKET_ZTESTS = f"""
    WITH {EXPOSURE_TABLES},
    rates AS (SELECT market, {ARM_RATES} FROM usable WHERE in_trial AND market IS NOT NULL GROUP BY market),
    {z_test_sql()}"""

DAILY_CUMULATIVE_ZTEST = f"""
    WITH {EXPOSURE_TABLES},
    days AS (SELECT DISTINCT exposure_day AS last_day FROM usable WHERE in_trial),
    rates AS (
        SELECT last_day AS exposure_day, {ARM_RATES}
        FROM days JOIN usable ON in_trial AND usable.exposure_day <= last_day GROUP BY last_day
    ),
    {z_test_sql()}"""

REQUIRED_SAMPLE_SIZE = f"""
    WITH {EXPOSURE_TABLES}, {_SIZES}
    SELECT market, baseline_n, p0, required_n, n_b, required_n > n_b AS too_small FROM sizes"""

SUBSAMPLE_REJECTION_RATE = f"""
    WITH {EXPOSURE_TABLES}, {_SIZES},
    treated AS (SELECT *, unnest(range(10)) AS number FROM usable WHERE arm = 'B' AND in_trial),
    scores AS (
        SELECT market, (avg(bought) - rate_a) / nullif(sqrt(rate_a * (1 - rate_a) / count(*)), 0) AS z
        FROM treated JOIN sizes USING (market)
        WHERE {draw("number", "id")} < required_n / n_b GROUP BY market, number, rate_a
    )
    SELECT market, required_n, count(z)::INT AS n_tests,
           (count(*) FILTER (abs(z) >= {_Z_975}))::INT AS n_rejects,
           n_rejects / nullif(n_tests, 0) AS rejection_rate
    FROM sizes LEFT JOIN scores USING (market) WHERE required_n IS NOT NULL GROUP BY market, required_n"""
