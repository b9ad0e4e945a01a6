import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from growthloom.functions import dates, distributions, draws, indicators, numeric
from growthloom.functions.sql import literal, quoted
from tests.awkward import BAD_DATES, BAD_TIMES, EDGE_CASE_STRINGS
from tests.support import hash_to_unit_interval


def create_single_column_df(spark, values):
    return spark.range(1).selectExpr(f"explode({literal(values)}) AS x")


def evaluate(spark, values, expression):
    return [
        row[0]
        for row in create_single_column_df(spark, values).select(expression).collect()
    ]


def test_sql_literals_round_trip(spark):
    temporal_values = [date(2020, 2, 29), datetime(2020, 3, 8, 2, 30, 0, 5)]
    values = [
        *EDGE_CASE_STRINGS,
        "${env:HOME}",
        True,
        -(2**63),
        0.1,
        -1e-300,
        math.inf,
        None,
        *temporal_values,
        [1, 2],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_identifiers_support_special_characters(spark):
    name = "a.b `c`"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_parse_date_strict_returns_null_for_invalid_dates(spark):
    invalid_dates = [*BAD_DATES, "2019-02-29", "0000-01-01", "+2020-08-01", "2020-08"]
    parsed = evaluate(
        spark, ["2020-02-29", *invalid_dates], dates.parse_date_strict("x")
    )
    assert parsed == [date(2020, 2, 29)] + [None] * len(invalid_dates)


def test_timestamp_parsing_is_strict_and_timezone_independent(spark):
    invalid_timestamps = [
        *BAD_TIMES,
        "2020-06-01 23:59:60",
        "2020-06-01 10:00:00Z",
        "2020-06-01 10:00:00.5",
    ]
    parsed = evaluate(
        spark,
        ["2020-03-08 02:30:00", *invalid_timestamps],
        dates.parse_timestamp_strict("x"),
    )
    assert parsed == [datetime(2020, 3, 8, 2, 30)] + [None] * len(invalid_timestamps)


def test_normal_tail_has_full_relative_precision(spark):
    z_scores = [
        0.0,
        1e-9,
        1.4e-3,
        1.5e-3,
        8.88,
        8.89,
        *(step / 7 for step in range(-70, 250)),
    ]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores]
    tail_probabilities = evaluate(
        spark, [*z_scores, 1e6, None], distributions.normal_tail(F.col("x"))
    )
    assert tail_probabilities[:-2] == pytest.approx(expected, rel=1e-12, abs=0)
    assert tail_probabilities[-2:] == [0.0, None]


@pytest.mark.parametrize("t", [0.0, 0.3, -2.0, 40.0])
def test_student_t_p_values_match_closed_forms(t):
    assert distributions.two_sided_p(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-10
    )
    assert distributions.two_sided_p(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), rel=1e-10
    )
    assert distributions.two_sided_p(t, 10**14) == pytest.approx(
        distributions.two_sided_p(t, math.inf)
    )


@pytest.mark.parametrize(
    ("freedom", "critical"),
    [
        (1, 12.706205),
        (5, 2.570582),
        (30, 2.042272),
        (1000, 1.962339),
        (math.inf, 1.959964),
    ],
)
def test_student_t_critical_values(freedom, critical):
    assert distributions.two_sided_critical(0.05, freedom) == pytest.approx(
        critical, abs=1e-6
    )


def test_percent_buckets_match_direct_comparison_at_boundaries(spark):
    boundaries = [percent / 100 for percent in range(101)]
    values = [
        -3.0,
        7.0,
        *boundaries,
        *(math.nextafter(x, direction) for x in boundaries for direction in (-1, 2)),
    ]
    expected_below = [
        max((p for p in range(101) if x > p / 100), default=-1) for x in values
    ]
    expected_above = [
        min((p for p in range(101) if x < p / 100), default=101) for x in values
    ]
    assert (
        evaluate(spark, values, numeric.highest_percent_below(F.col("x")))
        == expected_below
    )
    assert (
        evaluate(spark, values, numeric.lowest_percent_above(F.col("x")))
        == expected_above
    )


def test_nulls_out_of_range_values_without_dropping_rows(spark):
    masked = evaluate(
        spark,
        [-1.0, 0.0, 99.9, 100.0, math.nan, None],
        numeric.null_outside_range("x", 100, at_least=0),
    )
    assert masked == [None, 0.0, 99.9, None, None, None]


def test_md5_uniform_matches_python_reference(spark):
    actual = evaluate(spark, [7, -1, None], draws.md5_uniform(42, "x"))
    assert actual == [hash_to_unit_interval(42, 7), hash_to_unit_interval(42, -1), None]


def test_is_sampled_matches_uniform_hash_comparison(spark):
    hash_value = hash_to_unit_interval("s", 7)
    fractions = [
        -1,
        0,
        math.nextafter(hash_value, 0),
        hash_value,
        math.nextafter(hash_value, 1),
        1 - 1e-12,
        1,
        2,
    ]
    sampled_flags = (
        create_single_column_df(spark, [7])
        .select(*(draws.is_sampled("s", "x", fraction) for fraction in fractions))
        .first()
    )
    assert list(sampled_flags) == [hash_value < fraction for fraction in fractions]


def test_fast_hash_is_uniform_and_uncorrelated_across_salts(spark):
    hashes_df = spark.range(100_000).select(
        *(draws.fast_hash_uniform(salt, "id").alias(salt) for salt in "ab")
    )
    min_value, max_value, mean, correlation = hashes_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 <= min_value and max_value < 1
    assert abs(mean - 0.5) < 0.005 and abs(correlation) < 0.015


def test_one_hot_encoding_and_decoding(spark):
    levels = ["a", "b", "c"]
    encoded = indicators.one_hot(indicators.encode_level("x", levels), len(levels))
    one_hot = evaluate(spark, ["a", "c", "unseen", None], encoded)
    assert one_hot == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]
    decoded = evaluate(
        spark, [*one_hot[:3], [1, 1, 0]], indicators.decode_level(F.col("x"), levels)
    )
    assert decoded == ["a", "c", None, "b"]


def test_multi_hot_supports_bitmasks_wider_than_64_bits(spark):
    codes = [0, 1, 63, 64, 64, 128]
    bitmask_df = create_single_column_df(spark, codes).select(
        indicators.collect_bitmask(F.col("x"), 128).alias("bits")
    )
    [flags] = bitmask_df.select(indicators.multi_hot(F.col("bits"), 128)).first()
    assert flags == [int(code in codes) for code in range(1, 129)]
