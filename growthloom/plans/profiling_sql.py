"""DuckDB SQL equivalents of the subscriber profiling queries."""

from growthloom.plans.common_sql import union_per_column
from growthloom.sources.schemas import (
    SUBSCRIBER_CATEGORIES,
    SUBSCRIBER_NUMBERS,
    SUBSCRIBERS,
)

_OTHER_FLAGS = ("male_tf", "trial_completed", "initial_credit_card_declined")

_NUMBER = """SELECT current_sub_tf, '{0}' AS column_name, {0}::DOUBLE AS x
    FROM subscribers WHERE isfinite({0}::DOUBLE)"""
_TEXT = """SELECT current_sub_tf, '{0}' AS column_name, {0}::VARCHAR AS value_text
    FROM subscribers WHERE {0} IS NOT NULL"""
_QUARTILES = ", ".join(
    f"quantile_cont(x, 0.{percentile}) AS q{percentile}" for percentile in (25, 50, 75)
)

_NUMBERS = f"numbers AS ({union_per_column(_NUMBER, SUBSCRIBER_NUMBERS)})"

_BOXES = f"""
    {_NUMBERS},
    names AS (
        SELECT unnest(['age', 'monthly_price', 'discount_price', 'join_fee', 'payment_period']) AS column_name
    ),
    boxes AS (
        SELECT column_name, count(x) AS n_values, {_QUARTILES},
               q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
        FROM names LEFT JOIN numbers USING (column_name) GROUP BY column_name
    )"""

_MEASURE = "SELECT subid, '{0}' AS feature, {0}::DOUBLE AS x FROM subscribers WHERE isfinite({0}::DOUBLE)"
_INDICATORS = """SELECT subid, '{0}_' || level, coalesce({0} = level, false)::DOUBLE
    FROM (SELECT subid, {0}, unnest(LEVELS) AS level FROM subscribers) WHERE level IS NOT NULL"""
_SEEN_LEVELS = "(SELECT list(DISTINCT {0}) FROM subscribers)"
_MEASURES = [
    *SUBSCRIBER_NUMBERS,
    "current_sub_tf",
    "trial_completed",
    "initial_credit_card_declined",
]
_ALWAYS_LISTED = [
    *_MEASURES,
    "male_tf_true",
    "male_tf_false",
    "current_sub_tf_true",
    "current_sub_tf_false",
]
_VARIABLES = f"""
    variables AS (
        {union_per_column(_MEASURE, _MEASURES)}
        UNION ALL {union_per_column(_INDICATORS.replace("LEVELS", "[true, false]"), ("male_tf", "current_sub_tf"))}
        UNION ALL {union_per_column(_INDICATORS.replace("LEVELS", _SEEN_LEVELS), SUBSCRIBER_CATEGORIES)}
    )"""
_PEARSON = "if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL)"


def _column_profile_sql(kind: str, value_expr: str, *data_types: str) -> str:
    return union_per_column(
        f"""SELECT '{{0}}' AS column_name, '{kind}' AS kind, count(*) AS n_rows,
                   count(*) - count({value_expr}) AS n_missing, count(DISTINCT {value_expr}) AS n_distinct
            FROM subscribers""",
        SUBSCRIBERS.of_type(*data_types),
    )


# Detect NaN by casting to a string: Parquet statistics exclude NaN, so DuckDB may optimise away a numeric check.
_PRESENT = {
    "string": "nullif({0}, '')",
    "double": "if(contains({0}::VARCHAR, 'nan'), NULL, {0})",
}
_BLANKED = ", ".join(
    f"{value_expr.format(name)} AS {name}"
    for data_type, value_expr in _PRESENT.items()
    for name in SUBSCRIBERS.of_type(data_type)
)

SUBSCRIBERS_CSV_ROUND_TRIP = f"SELECT * REPLACE ({_BLANKED}) FROM subscribers"

COLUMN_PROFILE = f"""
    SELECT *, n_missing / nullif(n_rows, 0) AS missing_share, n_distinct = 1 AS is_constant
    FROM ({_column_profile_sql("integer", "{0}", "int", "bigint")}
          UNION ALL {_column_profile_sql("float", _PRESENT["double"], "double")}
          UNION ALL {_column_profile_sql("boolean", "{0}", "boolean")}
          UNION ALL {_column_profile_sql("text", _PRESENT["string"], "string")})"""

DESCRIBE_NUMERIC = f"""
    WITH {_NUMBERS}
    SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
           {_QUARTILES}, max(x) AS max_value
    FROM (SELECT unnest({list(SUBSCRIBER_NUMBERS)}) AS column_name) LEFT JOIN numbers USING (column_name)
    GROUP BY column_name"""

BOX_SUMMARY = f"""
    WITH {_BOXES}
    SELECT column_name, n_values, q25, q50, q75, min(x) FILTER (x BETWEEN low AND high) AS whisker_low,
           max(x) FILTER (x BETWEEN low AND high) AS whisker_high,
           count(*) FILTER (x < low) AS n_low, count(*) FILTER (x > high) AS n_high
    FROM boxes LEFT JOIN numbers USING (column_name) GROUP BY ALL"""

BOX_OUTLIERS = f"""
    WITH {_BOXES}
    SELECT column_name, x AS value, if(x < low, 'low', 'high') AS side, count(*) AS n_rows
    FROM boxes JOIN numbers USING (column_name) WHERE x NOT BETWEEN low AND high GROUP BY ALL"""

HISTOGRAM = f"""
    WITH {_NUMBERS},
    used AS (
        SELECT * FROM numbers
        WHERE column_name IN ('weekly_consumption_hour', 'num_ideal_streaming_services')
           OR column_name = 'age' AND x < 100
    ),
    bins AS (
        SELECT *, unnest(range(30))::INT AS bin_no
        FROM (SELECT column_name, min(x) AS lo, max(x) AS hi FROM used GROUP BY ALL)
    )
    SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
           lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high,
           count(*) FILTER (bin_no = if(hi = lo, 0, least(floor((30 * (x - lo)) / (hi - lo)), 29)))
               AS n_values
    FROM bins JOIN used USING (column_name) GROUP BY ALL"""

KERNEL_DENSITY = """
    WITH hours AS (
        SELECT weekly_consumption_hour AS v FROM subscribers WHERE isfinite(weekly_consumption_hour)
    ),
    shape AS (
        SELECT min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(greatest(count(*), 1), -0.2) AS bandwidth
        FROM hours HAVING lo < hi
    ),
    grid AS (
        SELECT point_no, lo + point_no * (hi - lo) / 199 AS x, bandwidth
        FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shape)
    ),
    summed AS (
        SELECT *, (SELECT avg(exp(-pow((x - v) / bandwidth, 2) / 2)) FROM hours) / bandwidth / sqrt(2 * pi())
                  AS height
        FROM grid
    )
    SELECT point_no, x, if(height < 1e-12, 0, height) AS density, bandwidth FROM summed"""

HEAVIEST_VIEWERS = f"""
    SELECT (row_number() OVER (ORDER BY weekly_consumption_hour DESC NULLS LAST, subid))::INT AS place, *
    FROM (SELECT subid, {_PRESENT["double"].format("weekly_consumption_hour")} AS weekly_consumption_hour,
                 preferred_genre, current_sub_tf
          FROM subscribers)
    QUALIFY place <= 100"""

VALUE_COUNTS = f"""
    SELECT column_name, value_text, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share, ln(count(*)) AS log_n_rows
    FROM ({union_per_column(_TEXT, SUBSCRIBERS.of_type("string", "boolean"))}) GROUP BY 1, 2"""

VALUE_COUNTS_BY_STATUS = f"""
    SELECT current_sub_tf, column_name, value_text, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY current_sub_tf, column_name) AS row_share,
           ln(count(*)) AS log_n_rows
    FROM ({union_per_column(_TEXT, SUBSCRIBER_CATEGORIES + _OTHER_FLAGS)})
    WHERE current_sub_tf IS NOT NULL GROUP BY 1, 2, 3"""

THRESHOLD_SHARE = f"""
    WITH {_NUMBERS},
    names AS (SELECT unnest(['age', 'monthly_price', 'discount_price', 'join_fee']) AS column_name),
    sided AS (
        SELECT column_name, (SELECT count(*) FROM subscribers) AS n,
               CASE column_name WHEN 'age' THEN x < 100 WHEN 'join_fee' THEN x > 0 ELSE x > 4 END AS met
        FROM names LEFT JOIN numbers USING (column_name)
    )
    SELECT column_name, count(*) FILTER (met) AS n_true, count(*) FILTER (NOT met) AS n_false,
           n - count(met) AS n_missing, n_true / nullif(count(met), 0) AS share_of_known,
           n_true / nullif(n, 0) AS share_of_all
    FROM sided GROUP BY column_name, n"""

_RATE = "avg(current_sub_tf::INT)"
_MARGIN = "1.96 * stddev_samp(current_sub_tf::INT) / sqrt(count(*))"
_RATES = f"""count(*) AS n_subscribers, {_RATE} AS subscription_rate,
    {_RATE} - {_MARGIN} AS ci_low, {_RATE} + {_MARGIN} AS ci_high"""

MEAN_BY_LEVEL = f"""
    WITH levels AS (
        {union_per_column(_TEXT, SUBSCRIBER_CATEGORIES + _OTHER_FLAGS)}
        UNION ALL
        SELECT current_sub_tf, 'age', floor(age)::INT::VARCHAR FROM subscribers WHERE age >= 0 AND age < 100
    )
    SELECT column_name AS feature, value_text AS level_text, {_RATES}
    FROM levels WHERE current_sub_tf IS NOT NULL GROUP BY 1, 2"""

MEAN_BY_VALUE = f"""
    WITH {_NUMBERS}
    SELECT column_name AS feature, x AS value, {_RATES}
    FROM numbers WHERE current_sub_tf IS NOT NULL GROUP BY 1, 2"""

CORRELATION_MATRIX = f"""
    WITH {_VARIABLES},
    features AS (SELECT feature FROM variables UNION SELECT unnest({_ALWAYS_LISTED})),
    pairs AS (
        SELECT feature AS feature_x, unnest((SELECT list(feature) FROM features)) AS feature_y FROM features
    ),
    measured AS (
        SELECT a.feature AS feature_x, b.feature AS feature_y, count(*) AS n, {_PEARSON} AS r
        FROM variables a JOIN variables b USING (subid) GROUP BY 1, 2
    )
    SELECT feature_x, feature_y, coalesce(n, 0) AS n_pairs, r
    FROM pairs LEFT JOIN measured USING (feature_x, feature_y)"""

SCREEN_FEATURES = f"""
    WITH {_VARIABLES}
    SELECT a.feature, count(*) AS n_pairs, {_PEARSON} AS r, if(r > 0, 'positive', 'negative') AS direction
    FROM variables a JOIN variables b USING (subid)
    WHERE b.feature = 'current_sub_tf_true' AND NOT starts_with(a.feature, 'current_sub_tf')
    GROUP BY 1 HAVING abs(r) > 0.2"""
