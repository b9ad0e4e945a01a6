"""Tests for the subscriber profile, whose four reports share a single value-count aggregation."""

import math

import pytest

from growthloom.jobs import subscribers as jobs
from growthloom.jobs.subscribers import STATUS
from growthloom.operators import distribution, profiling
from growthloom.operators.tally import count_column_values
from growthloom.plans.profiling import OTHER_FLAGS
from growthloom.plans.profiling_sql import COLUMN_PROFILE
from growthloom.sources.csv_files import read_csv, write_csv
from growthloom.sources.schemas import (
    SUBSCRIBER_CATEGORIES,
    SUBSCRIBER_NUMBERS,
    SUBSCRIBERS,
)
from growthloom.sources.tables import read_table, create_local_df
from growthloom.sources.workspace import cached_aggregate
from tests.support import assert_same_rows, collect_rows, run_sql, write_table

CATEGORIES = [*SUBSCRIBER_CATEGORIES, *OTHER_FLAGS]


@pytest.fixture(scope="module")
def repeated_dir(tmp_path_factory):
    """Write synthetic subscribers with duplicate and null IDs, and values a string round trip could alter."""
    ages = [
        0.1 + 0.2,
        0.3,
        5e-324,
        1e23,
        0.0,
        -0.0,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    os_names = ["", " ", "null", "NaN", "true", "x", "X", 'a,"b"\nc', "1.0", None]
    rows = [
        {
            "subid": subid,
            "age": age,
            "op_sys": os_name,
            "payment_period": 2**31 - 1 - subid,
            STATUS: status,
        }
        for subid, (age, os_name) in enumerate(zip(ages, os_names))
        for status in (True, True, False, None)
    ]
    rows += [{}, {"plan_type": "status unknown"}, {"plan_type": "once", STATUS: False}]
    rows += [{"plan_type": "all current", STATUS: True}] * 3
    data_dir = tmp_path_factory.mktemp("repeated")
    write_table(data_dir, SUBSCRIBERS, rows)
    return str(data_dir)


@pytest.mark.parametrize("folder", ["awkward_dir", "repeated_dir", "empty_dir"])
def test_reports_match_those_computed_from_raw_rows(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    subscribers_df = read_table(spark, data_dir, SUBSCRIBERS)
    write_csv(subscribers_df.repartition(3), f"{tmp_path}/input")
    profile_df = jobs.profile_subscribers(
        spark, f"{tmp_path}/input", f"{tmp_path}/output"
    )
    assert_same_rows(profile_df, run_sql(data_dir, COLUMN_PROFILE))
    expected = {
        "numeric_summary": distribution.describe(subscribers_df, SUBSCRIBER_NUMBERS),
        "value_counts": profiling.value_counts(subscribers_df, [*CATEGORIES, STATUS]),
        "subscription_rates": profiling.mean_by_level(
            subscribers_df, CATEGORIES, STATUS
        ),
    }
    for name, expected_df in expected.items():
        actual_df = read_csv(
            spark, f"{tmp_path}/output/{name}", dict(expected_df.dtypes)
        )
        assert_same_rows(actual_df, collect_rows(expected_df), tolerance=1e-12)


def test_reports_scan_subscribers_only_once(spark, sample_dir, tmp_path, monkeypatch):
    subscribers_df = read_table(spark, sample_dir, SUBSCRIBERS)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = subscribers_df.mapInArrow(count_rows, subscribers_df.schema)
    # Disable caching, which would hide repeated scans from the accumulator.
    monkeypatch.setattr(instrumented_df, "persist", lambda: instrumented_df)
    monkeypatch.setattr(jobs, "read_input", lambda *_: instrumented_df)
    jobs.profile_subscribers(spark, "subscribers", str(tmp_path)).collect()
    assert rows_read.value == subscribers_df.count()


def test_count_column_values_splits_only_categorical_columns_by_flag(spark):
    df = spark.range(30).selectExpr(
        "'base' AS plan", "IF(id < 10, NULL, id < 15) AS paid"
    )
    assert set(count_column_values(df, "paid", ["plan"]).collect()) == {
        ("plan", "base", 30, 5, 15),
        ("paid", None, 10, 0, 0),
        ("paid", "true", 5, 0, 0),
        ("paid", "false", 15, 0, 0),
    }


def test_weighted_confidence_intervals_match_exploded_rows_for_large_values(spark):
    rows = [
        ("a", 1e9, 3),
        ("a", 1e9 + 1, 2),
        ("a", None, 4),
        ("b", 2.0, 1),
        ("c", None, 2),
    ]
    weighted_df = create_local_df(spark, rows, "g string, x double, n bigint")
    exploded_df = weighted_df.selectExpr("g", "x", "explode(sequence(1, n))")
    expected = collect_rows(
        profiling.mean_confidence_intervals(exploded_df, ["g"], "x")
    )
    assert_same_rows(
        profiling.mean_confidence_intervals(weighted_df, ["g"], "x", "n"),
        expected,
        tolerance=1e-14,
    )


def test_cached_aggregate_coalesces_small_result_and_restores_session_state(spark):
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    original_value = spark.conf.get(conf_key)
    with cached_aggregate(
        spark.range(100).selectExpr("id % 10 AS digit").groupBy("digit").count()
    ) as counts_df:
        assert counts_df.is_cached and counts_df.rdd.getNumPartitions() == 1
    assert not counts_df.is_cached and spark.conf.get(conf_key) == original_value
