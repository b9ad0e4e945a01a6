import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from growthloom.functions import draws
from growthloom.operators import copies, sampling
from growthloom.operators.ranking import running_totals
from growthloom.plans import profiling
from growthloom.sources.schemas import SUBSCRIBERS
from growthloom.sources.tables import read_table
from tests.support import hash_to_unit_interval


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def get_expected_sample_ids(n_rows, sample_size):
    return sorted(
        sorted(
            range(n_rows), key=lambda key: (hash_to_unit_interval("sample", key), key)
        )[:sample_size]
    )


@pytest.mark.parametrize(
    ("total", "size"), [(4, 0), (5, 0), (15, 2), (25, 2), (20_006, 2001)]
)
def test_exact_sample_selects_lowest_hashes_and_rounds_size_half_to_even(
    spark, total, size
):
    assert collect_sorted_ids(
        sampling.exact_sample(spark.range(total), "id", 0.1)
    ) == get_expected_sample_ids(total, size)


def test_exact_sample_finds_cutoff_outside_initial_search_range(spark):
    hash_expr = draws.md5_uniform("sample", "id")
    [sample_filter] = sampling.build_exact_sample_filters(
        spark.range(5000), [hash_expr], "id", 1000, 5000, deviations=0.02
    )
    assert collect_sorted_ids(
        spark.range(5000).filter(sample_filter)
    ) == get_expected_sample_ids(5000, 1000)


def test_exact_sample_breaks_ties_by_smallest_key(spark):
    [sample_filter] = sampling.build_exact_sample_filters(
        spark.range(10), [F.lit(0.5)], "id", 3, 10
    )
    assert collect_sorted_ids(spark.range(10).filter(sample_filter)) == [0, 1, 2]


def test_exact_sample_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique"):
        sampling.exact_sample(spark.range(10).selectExpr("1 AS id"), "id", 0.5)


def test_sample_fraction_selects_rows_with_hash_below_fraction(spark):
    expected = [key for key in range(500) if hash_to_unit_interval("sample", key) < 0.2]
    assert (
        collect_sorted_ids(sampling.sample_fraction(spark.range(500), "id", 0.2))
        == expected
    )


def test_split_is_exact_uniform_and_independent_of_partitioning(spark, larger_dir):
    rows = sorted(profiling.train_test_split(spark, larger_dir).collect())
    assert Counter(row.side for row in rows)["test"] == -(-33 * len(rows) // 100)
    deciles = [rows[len(rows) * i // 10 : len(rows) * (i + 1) // 10] for i in range(10)]
    status_groups = [
        [row for row in rows if row.current_sub_tf is status]
        for status in (True, False, None)
    ]
    for group in deciles + status_groups:
        n_test = sum(row.side == "test" for row in group)
        assert abs(n_test - 0.33 * len(group)) <= 5 * math.sqrt(
            0.33 * 0.67 * len(group)
        )

    shuffled_df = (
        read_table(spark, larger_dir, SUBSCRIBERS)
        .select("subid", "current_sub_tf")
        .repartition(5)
    )
    assert sorted(sampling.exact_split(shuffled_df, "subid", 0.33).collect()) == rows


@pytest.mark.parametrize("copies_per_chunk", [1, 7, 1000])
def test_expand_duplicates_numbers_rows_regardless_of_chunk_size(
    spark, copies_per_chunk
):
    counts_df = spark.range(1, 16).selectExpr("id", "id AS copies")
    expected = [
        (key, copy_number) for key in range(1, 16) for copy_number in range(1, key + 1)
    ]
    assert (
        sorted(copies.expand_duplicates(counts_df, copies_per_chunk).collect())
        == expected
    )


def test_row_keys_are_unique_for_duplicates_and_independent_of_row_order(spark):
    input_df = spark.range(90).selectExpr(
        "IF(id < 30, NULL, id DIV 2) AS a", "IF(id < 30, 15, NULL) AS b"
    )
    baseline_rows, shuffled_rows = (
        copies.with_row_key(df).collect() for df in (input_df, input_df.repartition(3))
    )
    assert len({row.row_key for row in baseline_rows}) == 90
    assert Counter(baseline_rows) == Counter(shuffled_rows)
    assert Counter(row[:2] for row in baseline_rows) == Counter(
        map(tuple, input_df.collect())
    )


@pytest.mark.parametrize("rows_per_range", [10_000, 40])
def test_running_totals_are_independent_of_range_size(spark, rows_per_range):
    df = spark.range(600).selectExpr(
        "id % 3 AS g", "pow(id DIV 3 - 50, 3) AS x", "IF(id = 9, 999, id % 5) AS n"
    )
    rows = df.collect()
    for row in (result := running_totals(df, "g", "x", "n", rows_per_range).collect()):
        assert row.before == sum(
            other.n for other in rows if other.g == row.g and other.x < row.x
        )
        assert row.total == sum(other.n for other in rows if other.g == row.g)
    assert len(result) == len(rows)
