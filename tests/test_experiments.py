import math

import pytest

from growthloom.operators import experiments
from growthloom.plans import experiments as plans
from growthloom.plans.experiments_sql import EXPOSURE_TABLES
from growthloom.sources.tables import create_local_df
from tests.support import run_sql


def make_trial_rows(spark, baseline_pct, n_b, rate_b_pct=13):
    """Build 1000 baseline and 1000 trial exposures for arm A at the same rate and ``n_b`` for B, with duplicate IDs."""
    exposures_df = spark.range(2000 + n_b).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS id",
        "IF(id < 1000, '2020-07-01', '2020-08-01') AS exposure_date",
        "IF(id < 2000, 'A', 'B') AS arm",
        f"id % 100 < IF(id < 2000, {baseline_pct}, {rate_b_pct}) AS purchase_tf",
    )
    return experiments.filter_valid_exposures(exposures_df)


@pytest.mark.parametrize(
    ("baseline_pct", "required"), [(10, 1774), (15, 2402), (97, 257), (98, None)]
)
def test_required_sample_sizes(spark, baseline_pct, required):
    assert (
        experiments.sample_sizes(make_trial_rows(spark, baseline_pct, 0))
        .first()
        .required_n
        == required
    )


def test_negative_effect_is_significant_only_in_two_sided_test(spark):
    schema = "n_a long, n_b long, purchases_a long, purchases_b long"
    counts_df = create_local_df(spark, [(100, 400, 50, 170)], schema)
    one_sided, two_sided = (
        experiments.z_test(counts_df, sides=sides).first() for sides in (1, 2)
    )
    assert (two_sided.z_score, two_sided.p_value, two_sided.reject) == (
        pytest.approx(-3),
        pytest.approx(0.002699796063),
        True,
    )
    assert (one_sided.p_value, one_sided.reject) == (
        pytest.approx(0.998650101968),
        False,
    )
    assert (
        experiments.z_test(counts_df, signed=True).first().p_value
        == 2 * one_sided.p_value
    )


def test_subsamples_have_required_size_with_duplicate_rows(spark):
    exposures_df = make_trial_rows(spark, 10, 30_000)
    samples = sorted(experiments.subsample_tests(exposures_df).collect())
    assert [row.sample_number for row in samples] == list(range(10))
    assert len({row.sample_rate for row in samples}) > 5
    for row in samples:
        assert (row.required_n, row.sample_size, row.rate_a, row.rate_b) == (
            1774,
            1774,
            0.1,
            0.13,
        )
        assert abs(row.sample_rate - 0.13) < 5 * math.sqrt(0.13 * 0.87 / 1774)
        assert row.z_score == pytest.approx(
            (row.sample_rate - 0.1) / math.sqrt(0.09 / 1774)
        )
        assert row.p_value == pytest.approx(
            math.erfc(abs(row.z_score) / math.sqrt(2)), rel=1e-9, abs=0
        )
        assert row.reject == (row.p_value <= 0.05)
    assert (
        sorted(experiments.subsample_tests(exposures_df.repartition(3)).collect())
        == samples
    )


def test_subsample_sizes_are_exact(spark):
    samples = experiments.subsample_tests(
        make_trial_rows(spark, 10, 5000, rate_b_pct=100), fraction=0.1
    ).collect()
    assert {(row.sample_size, row.sample_rate) for row in samples} == {(500, 1.0)}


def test_subsamples_use_all_rows_when_trial_is_below_required_size(spark):
    samples = experiments.subsample_tests(make_trial_rows(spark, 10, 300)).collect()
    assert {(row.sample_size, row.sample_rate) for row in samples} == {(300, 0.13)}


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_approx_unique_visitors_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_sql(
        data_dir,
        f"""WITH {EXPOSURE_TABLES}
        SELECT market, arm, count(*) AS n_rows, count(DISTINCT id) AS visitors,
               count(DISTINCT id) FILTER (purchase_tf) AS buyers
        FROM usable WHERE in_trial AND market IS NOT NULL GROUP BY ALL""",
    )
    rows = plans.approx_unique_visitors(spark, data_dir).collect()
    estimates = {(row.market, row.arm): row for row in rows}
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["market"], expected["arm"]]
        assert estimate.n_rows == expected["n_rows"]
        for name in ("visitors", "buyers"):
            assert abs(estimate[name] - expected[name]) <= (
                max(0.05 * expected[name], 2) if expected[name] else 0
            )
