from __future__ import annotations

import math

import numpy as np
import pytest

from growthloom.llm.neighbours import Quantizer, build_index
from growthloom.sources.tables import create_local_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_quantizer_estimates_are_unbiased_with_calibrated_standard_errors():
    rng = np.random.default_rng(0)
    vectors = 3 + rng.normal(size=(2000, 48)) * rng.uniform(0.1, 5, (2000, 1))
    queries = rng.normal(size=(50, 48))
    quantizer = Quantizer.around(vectors.mean(axis=0), 128, seed=0)
    codes, scales, std_devs = quantizer.encode(vectors)
    errors = (
        np.array(list(quantizer.estimates(queries, codes, scales)))
        - queries @ vectors.T
    )
    z_scores = errors / np.outer(np.linalg.norm(queries, axis=1), std_devs)
    assert codes.shape == (2000, 16)
    assert z_scores.mean() == pytest.approx(0, abs=0.02)
    assert z_scores.std() == pytest.approx(1, abs=0.05)


@pytest.fixture
def small_batches(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 64)
    yield
    spark.conf.unset(config_key)


def test_recall_and_scores_against_brute_force(spark, small_batches):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0] + 0.01 * rng.normal(size=(1000, 32))
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    results = (
        build_index(vectors_df)
        .search(queries_df, k=10, query_block_bytes=2**17, shard_rows=1000)
        .collect()
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    exact_top_k = np.argsort(-dot_products, axis=1)[:, :10]
    assert len(results) == 750 * 10
    assert [row.score for row in results] == pytest.approx(
        [dot_products[row[::2]] for row in results], rel=1e-12
    )
    assert np.mean([row.vec_id in exact_top_k[row.query_id] for row in results]) > 0.99


@pytest.mark.parametrize("n_others", [0, 600])
def test_search_breaks_ties_by_lowest_id_and_scores_float32_in_float64(spark, n_others):
    duplicate = np.float32([3.1, 0.7, -2.3]).tolist()
    others = np.random.default_rng(2).uniform(-1, 1, (n_others, 3)).tolist()
    vectors_df = create_local_df(
        spark,
        enumerate([duplicate] * 300 + others),
        "vec_id bigint, embedding array<float>",
    )
    index = build_index(vectors_df)
    results = sorted(
        index.search(vectors_df.filter("vec_id IN (1, 299)"), k=3).collect()
    )
    assert [row.vec_id for row in results] == [0, 2, 3, 0, 1, 2]
    assert {row.score for row in results} == {np.square(duplicate).sum()}
    assert dict(index.rows.dtypes)["vector"] == "array<float>"


def test_search_handles_ties_invalid_vectors_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [-1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [math.inf]),
        (10, []),
    ]
    rows = [(*row, "clash") for row in [*valid_rows, *invalid_rows, (None, [9.0, 9.0])]]
    vectors_df = spark.createDataFrame(rows, f"{VECTORS_SCHEMA}, id string")
    results_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id = 1 OR vec_id > 4"), k=20
    )
    assert sorted(results_df.collect()) == [
        (1, 1, 3, 4.0),
        (1, 2, 4, 4.0),
        (1, 3, 2, -1.0),
    ]


def test_empty_index_returns_no_results(spark):
    empty_df = create_local_df(spark, [], VECTORS_SCHEMA)
    index = build_index(empty_df)
    assert index.search(empty_df, k=3).isEmpty()
    assert index.search(
        create_local_df(spark, [(1, [1.0, 2.0])], VECTORS_SCHEMA), k=3
    ).isEmpty()
