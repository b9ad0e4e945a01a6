import math

import numpy as np
import pandas as pd
import pytest

from growthloom.models.blocks import aggregate_blocks
from growthloom.models.encoding import FeatureSpace
from growthloom.operators import correlation, distribution
from growthloom.operators.levels import build_vocabulary
from growthloom.operators.profiling import profile_columns
from growthloom.plans import profiling, subscribers
from growthloom.settings import MAX_MODEL_BYTES_SETTING
from growthloom.sources.schemas import SUBSCRIBER_NUMBERS, SUBSCRIBERS
from growthloom.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, load_rows, collect_rows, setting


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_pca_explained_variance_matches_svd(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    x = brute_force.load_subscriber_features(data_dir)[2]
    has_variance = x.min(axis=0) < x.max(axis=0)
    scaled = np.divide(
        x - x.mean(axis=0), x.std(axis=0), out=np.zeros_like(x), where=has_variance
    )
    variances = np.linalg.svd(scaled, compute_uv=False) ** 2 / (len(x) - 1)
    variances = np.where(variances < 1e-8, 0, variances).tolist()
    expected = [
        {
            "component": rank,
            "explained_variance": value,
            "variance_share": value / sum(variances),
        }
        for rank, value in enumerate(variances, 1)
    ]
    assert_same_rows(subscribers.pca_variance(spark, data_dir), expected)


def test_correlations_across_partitions_with_outliers_and_pairwise_constant_columns(
    spark,
):
    rng = np.random.default_rng(0)
    pandas_df = pd.DataFrame(rng.normal(size=(3000, 4)), columns=list("abcd"))
    pandas_df["b"] += pandas_df["a"] + 1e6
    pandas_df.loc[::3, "c"] = math.nan
    pandas_df.loc[0, "a"] = 1e12
    # Make d constant only where c is present, so their pairwise correlation is undefined.
    pandas_df.loc[pandas_df["c"].notna(), "d"] = 0.1
    df = create_local_df(
        spark, pandas_df.values.tolist(), "a double, b double, c double, d double"
    ).repartition(7)
    for row in correlation.correlation_matrix(
        df, FeatureSpace(list("abcd"), missing=None)
    ).collect():
        complete_pairs = pandas_df[[row.feature_x, row.feature_y]].dropna().values
        assert row.n_pairs == len(complete_pairs)
        if {row.feature_x, row.feature_y} == {"c", "d"}:
            assert row.r is None
        else:
            assert row.r == pytest.approx(np.corrcoef(complete_pairs.T)[0, 1], abs=1e-9)


def test_correlation_and_pca_with_high_cardinality_column(spark):
    rng = np.random.default_rng(0)
    answers = np.arange(3000) % 2000
    plans = rng.integers(0, 3, 3000)
    age = rng.normal(40, 10, 3000) + 5 * plans
    df = create_local_df(
        spark, zip(age, answers, plans), "age double, answer bigint, plan bigint"
    )
    feature_space = FeatureSpace(["age"], build_vocabulary(df, ["answer", "plan"]))
    expected = np.corrcoef(
        np.column_stack([age, np.eye(2000)[answers], np.eye(3)[plans]]).T
    )

    actual = (
        correlation.correlation_matrix(df, feature_space)
        .toArrow()
        .to_pandas(strings_to_categorical=True)
    )
    x, y = (
        actual[column].cat.set_categories(feature_space.names).cat.codes
        for column in ("feature_x", "feature_y")
    )
    assert len(actual) == expected.size and np.allclose(
        actual.r, expected[x, y], atol=1e-12
    )
    variances = [
        row[1]
        for row in sorted(correlation.principal_variances(df, feature_space).collect())
    ]
    assert variances == pytest.approx(
        np.linalg.eigvalsh(expected)[::-1] * 3000 / 2999, abs=1e-8
    )
    with setting(spark, MAX_MODEL_BYTES_SETTING, 10**6), pytest.raises(
        MemoryError, match=MAX_MODEL_BYTES_SETTING
    ):
        correlation.principal_variances(df, feature_space)


def test_target_correlation_ranking_matches_matrix_column(spark, awkward_dir):
    target_corr_df = profiling.correlation_matrix_job(spark, awkward_dir).where(
        "feature_y = 'current_sub_tf_true'"
    )
    expected = collect_rows(
        target_corr_df.selectExpr("feature_x AS feature", "n_pairs", "r")
    )
    non_null_corrs = np.array([row["r"] for row in expected if row["r"] is not None])
    for row in expected:
        row["r_rank"] = 1 + int(
            len(non_null_corrs)
            if row["r"] is None
            else (non_null_corrs > row["r"] + 1e-9).sum()
        )
    assert_same_rows(profiling.target_correlation_ranking(spark, awkward_dir), expected)


def test_tree_aggregation_merges_partial_results(spark):
    df = spark.range(1000, numPartitions=11).selectExpr("double(id) AS x")
    assert aggregate_blocks(df, lambda block: block.sum(axis=0), fan_in=3) == [499_500]


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    subscriber_rows = load_rows(data_dir, SUBSCRIBERS)
    quartile_rows = profiling.approx_quartiles(spark, data_dir).collect()
    assert len(quartile_rows) == 2 * len(SUBSCRIBER_NUMBERS)
    for row in quartile_rows:
        group = [
            record[row.column_name]
            for record in subscriber_rows
            if record["current_sub_tf"] is row.current_sub_tf
        ]
        values = sorted(filter(brute_force.is_finite, group))
        n = len(values)
        assert (row.n_values, row.min_value, row.max_value) == (
            n,
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            min_rank = max(math.floor((quantile - 0.001) * n), 1)
            max_rank = min(math.ceil((quantile + 0.001) * n + 1), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_supports_special_characters_in_column_names(spark):
    df = spark.range(4).selectExpr("double(id) AS `price.net`", "'x' AS `it's`")
    distinct_counts = {
        row.column_name: row.n_distinct for row in profile_columns(df).collect()
    }
    assert distinct_counts == {"price.net": 4, "it's": 1}
    assert distribution.describe(df, ["price.net"]).first().q50 == 1.5


def test_constant_and_single_value_columns(spark):
    df = spark.range(49, numPartitions=3).selectExpr(
        "0.1D AS same", "IF(id = 0, 3D, NULL) AS once"
    )
    summary = {
        row.column_name: row
        for row in distribution.describe(df, ["same", "once"]).collect()
    }
    assert (summary["same"].std_dev, summary["once"].std_dev, summary["once"].q75) == (
        0,
        None,
        3,
    )
    bins = sorted(distribution.histogram(df, ["same"], bins=3).collect())
    assert [row.n_values for row in bins] == [49, 0, 0]
    assert distribution.kernel_density(df, "same").collect() == []


def test_kernel_density_with_small_bandwidth_matches_full_grid_evaluation(spark):
    values = np.concatenate(
        [np.zeros(20_000), np.random.default_rng(0).uniform(0, 100, 30)]
    )
    density_rows = sorted(
        distribution.kernel_density(
            create_local_df(spark, zip(values), "v double"), "v"
        ).collect()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    expected_density = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    )
    expected_density /= bandwidth * math.sqrt(2 * math.pi)
    expected_density[expected_density < 1e-12] = 0
    assert [row.density for row in density_rows] == pytest.approx(
        expected_density, rel=1e-8, abs=0
    )
