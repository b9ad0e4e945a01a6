from itertools import product

import numpy as np
import pytest

from growthloom.jobs.tickets import report_cluster_hours
from growthloom.models.encoding import FeatureSpace
from growthloom.models.kmeans import (
    MOMENTUM,
    TOLERANCE,
    select_best_fits,
    fit_kmeans,
    initialise_runs,
    run_lloyd,
)
from growthloom.models.mixture import fit_mixture
from growthloom.models.points import distinct_points
from growthloom.operators import segments
from growthloom.operators.baskets import build_baskets
from growthloom.operators.ticket_segments import (
    BASKET_AND_STORE_SPACE,
    PUBLISHED_CENTRES,
)
from growthloom.plans import subscribers, tickets
from growthloom.sources.schemas import TICKET_LINES
from growthloom.sources.tables import read_table, create_local_df, table_path
from tests import brute_force
from tests.brute_force import BASKET_MEASURES
from tests.support import (
    assert_same_rows,
    hash_to_unit_interval,
    collect_rows,
    write_table,
)

FEATURE_SPACE_2D = FeatureSpace(("a", "b"))


def create_points_df(spark, x):
    return create_local_df(spark, np.asarray(x, float).tolist(), "a double, b double")


def assert_valid_elbow_curve(curve_df, x):
    rows = sorted(curve_df.collect())
    assert [row[:2] for row in rows] == [(k, len(x)) for k in range(1, 16)]
    assert rows[0].inertia == pytest.approx(
        ((x - x.mean(axis=0)) ** 2).sum(), rel=1e-10
    )
    for row in rows[1:]:
        assert 0.85 < row.inertia / brute_force.compute_best_inertia(x, row.k) <= 1.05


def assert_valid_subset_clusters(
    result_df, keys, x, size_column, order_column, order_index
):
    test_mask = np.array([hash_to_unit_interval("split", key) < 0.33 for key in keys])
    rows = sorted(result_df.collect())
    for subset, points in (
        ("train", x[~test_mask]),
        ("test", x[test_mask]),
        ("all", x),
    ):
        clusters = [row for row in rows if row.subset == subset]
        sizes, means = (
            [row[name] for row in clusters] for name in (size_column, order_column)
        )
        assert [(row.cluster, row.subset_size) for row in clusters] == [
            (j, len(points)) for j in range(3)
        ]
        assert sum(sizes) == len(points) and means == sorted(means)
        assert np.average(means, weights=sizes) == pytest.approx(
            points[:, order_index].mean()
        )
        assert (
            0.85
            < sum(row.inertia for row in clusters)
            / brute_force.compute_best_inertia(points, 3)
            <= 1.05
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_refreshed_centres_match_reference_lloyd_kmeans(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    x = brute_force.load_ticket_features(data_dir)[1][:, :5]
    centres, labels = brute_force.run_lloyd_kmeans(
        x, np.array(PUBLISHED_CENTRES, float)
    )
    expected = [
        {
            "segment": segment,
            "n_tickets": int((labels == segment).sum()),
            **dict(zip(BASKET_MEASURES, centre.tolist())),
            "inertia": float(((x[labels == segment] - centre) ** 2).sum()),
        }
        for segment, centre in enumerate(centres)
    ]
    assert_same_rows(tickets.ticket_centre_refresh(spark, data_dir), expected)


def test_refit_breaks_ties_by_lowest_segment_and_preserves_empty_segment_centre(spark):
    centres_df = segments.refit_centres(
        create_points_df(spark, [(1, 0), (1, 2)]), FEATURE_SPACE_2D, [(0, 1), (2, 1)]
    )
    assert sorted(centres_df.collect()) == [(0, 2, 1, 1, 2), (1, 0, 2, 1, 0)]


def test_ticket_elbow_curve(spark, awkward_dir):
    x = brute_force.load_ticket_features(awkward_dir)[1]
    assert_valid_elbow_curve(tickets.ticket_elbow_curve(spark, awkward_dir), x)


def test_subscriber_elbow_curve(spark, awkward_dir):
    x = brute_force.load_subscriber_features(awkward_dir)[2]
    assert_valid_elbow_curve(subscribers.subscriber_elbow_curve(spark, awkward_dir), x)


def test_inertia_is_zero_once_k_reaches_distinct_point_count(spark):
    x = [(0.1, 0.7)] * 3000 + [(9.1, 0.7)] * 3000 + [(4.6, 0.7)]
    curve = sorted(
        segments.elbow_curve(
            create_points_df(spark, x), FEATURE_SPACE_2D, max_clusters=5
        ).collect()
    )
    assert [row.inertia > 0 for row in curve] == [True, True, False, False, False]


def test_ticket_stability(spark, awkward_dir):
    baskets, x = brute_force.load_ticket_features(awkward_dir)
    result_df = tickets.ticket_segment_stability(spark, awkward_dir)
    assert_valid_subset_clusters(
        result_df,
        [row["ticket_id"] for row in baskets],
        x,
        "n_tickets",
        "order_hour",
        4,
    )


def test_subscriber_stability(spark, awkward_dir):
    subscriber_rows, feature_names, x = brute_force.load_subscriber_features(
        awkward_dir
    )
    result_df = subscribers.subscriber_segment_stability(spark, awkward_dir)
    keys = [row["subid"] for row in subscriber_rows]
    assert_valid_subset_clusters(
        result_df, keys, x, "n_subscribers", "mean_age", feature_names.index("age")
    )


def test_finds_small_outlier_cluster_regardless_of_partitioning(spark):
    x = np.random.default_rng(0).normal(size=(40_960, 2))
    x[: len(x) // 2, 0] += 6
    x[:3, 0] += 500
    fits = [
        segments.fit_clusters(
            create_points_df(spark, x).repartition(n), FEATURE_SPACE_2D, "a"
        )
        for n in (2, 7)
    ]
    assert fits[0].sizes.sum() == len(x) and fits[0].sizes[2] == 3
    assert fits[0].means[:, 0] == pytest.approx([0, 6, 506], abs=1)
    assert fits[0].means == pytest.approx(fits[1].means, rel=1e-9)


def test_fit_is_unchanged_after_cache_eviction(spark):
    df = spark.range(20_000).selectExpr("id % 97 AS a", "id % 89 AS b")
    with distinct_points(df, FEATURE_SPACE_2D) as points:
        before = fit_kmeans(points, [2])[0, 2]
        [cached_rdd] = spark.sparkContext._jsc.getPersistentRDDs().values()
        cached_rdd.unpersist(True)
        after = fit_kmeans(points, [2])[0, 2]
    assert (after.means == before.means).all() and after.sizes.sum() == 20_000


def test_all_elbow_search_runs_converge_on_full_large_dataset(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 60, (30, 2)).repeat(700, axis=0) + rng.normal(
        scale=0.3, size=(21_000, 2)
    )
    with distinct_points(create_points_df(spark, x), FEATURE_SPACE_2D) as points:
        runs = initialise_runs(points, range(1, 16))
        fits = run_lloyd(points, runs, TOLERANCE, MOMENTUM)
    assert len(points) == 21_000 and len(fits) == 150
    for fit in fits:
        assert fit.has_settled(TOLERANCE)
        assert (
            np.bincount(
                brute_force.assign_nearest_centre(x, fit.centres),
                minlength=len(fit.sizes),
            )
            == fit.sizes
        ).all()
    for k in (3, 9, 15):
        assert select_best_fits(runs, fits)[
            0, k
        ].inertia <= 1.05 * brute_force.compute_best_inertia(x, k)


def test_inertia_is_numerically_stable_under_large_offset(spark):
    x = np.random.default_rng(0).integers(0, 40, (300, 2)) / 4
    baseline, shifted = (
        sorted(
            segments.elbow_curve(
                create_points_df(spark, x + offset), FEATURE_SPACE_2D, 2
            ).collect()
        )
        for offset in (0, 1e9)
    )
    assert baseline[0].inertia == pytest.approx(
        ((x - x.mean(axis=0)) ** 2).sum(), rel=1e-12
    )
    assert [row.inertia for row in shifted] == pytest.approx(
        [row.inertia for row in baseline], rel=1e-3
    )
    assert shifted[0].inertia == pytest.approx(baseline[0].inertia, rel=1e-12)


def test_high_cardinality_category_clustering_matches_one_hot_encoding(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(scale=0.3, size=600)
    kinds = np.minimum(rng.geometric(0.3, 600), 99) - 1
    df = create_local_df(spark, zip(a, kinds), "a double, kind bigint")
    fit = segments.fit_clusters(
        df, FeatureSpace(["a"], {"kind": list(range(1, 300))}), "a"
    )
    x = np.column_stack([a, kinds[:, None] == np.arange(1, 300)])
    labels = brute_force.assign_nearest_centre(x, fit.centres)
    assert fit.inertia == pytest.approx(brute_force.inertia(x, labels))
    brute_force.assert_valid_clusters(x, labels, numbered_by=0)


def test_handles_high_cardinality_store_ids(spark, tmp_path):
    n_stores, data_dir = 12_000, str(tmp_path)
    lines = [
        {
            "ticket_id": i,
            "location_id": 7 * i - 70,
            "order_timestamp": f"2020-05-01 {i % 2}0:00:00",
        }
        for i in range(n_stores)
    ]
    write_table(tmp_path, TICKET_LINES, lines)
    feature_rows = (
        tickets.basket_features(spark, data_dir).filter("ticket_id % 999 = 0").collect()
    )
    assert [row.store_flags.index(1) for row in feature_rows] == [
        row.ticket_id for row in feature_rows
    ]
    decoded = (
        tickets.store_indicators(spark, data_dir).filter("ticket_id = 11999").first()
    )
    assert (len(decoded.indicators), decoded.decoded_store) == (
        n_stores,
        lines[-1]["location_id"],
    )
    baskets_df = build_baskets(read_table(spark, data_dir, TICKET_LINES))
    curve = sorted(
        segments.elbow_curve(
            baskets_df, BASKET_AND_STORE_SPACE, max_clusters=2
        ).collect()
    )
    assert [row.inertia for row in curve] == pytest.approx(
        [25 * n_stores + n_stores - 1, n_stores - 2]
    )


def test_cluster_hours_match_saved_cluster_assignments(spark, awkward_dir, tmp_path):
    cluster_hours = report_cluster_hours(
        spark, table_path(awkward_dir, TICKET_LINES), str(tmp_path)
    )
    saved_df = spark.read.csv(
        str(tmp_path / "tagged_tickets"), header=True, inferSchema=True
    )
    cluster_by_ticket = dict(saved_df.select("ticket_id", "cluster").collect())
    baskets, x = brute_force.load_ticket_features(awkward_dir)
    labels = np.array([cluster_by_ticket[row["ticket_id"]] for row in baskets])
    expected = []
    for cluster, hour in product(range(3), set(x[:, 4])):
        cluster_points = x[labels == cluster]
        hour_points = cluster_points[cluster_points[:, 4] == hour]
        counts = {
            "hour_tickets": int((x[:, 4] == hour).sum()),
            "n_tickets": len(hour_points),
        }
        inertia = float(((hour_points - cluster_points.mean(axis=0)) ** 2).sum())
        metrics = {
            "hour_share": len(hour_points) / len(cluster_points),
            "inertia": inertia,
        }
        expected.append(
            {"cluster": cluster, "order_hour": int(hour), **counts, **metrics}
        )
    assert_same_rows(cluster_hours, expected)


def test_cluster_assignment_includes_categorical_features_in_distance(spark):
    space = FeatureSpace(["a"], {"kind": ["x", "y"]})
    df = create_local_df(
        spark,
        [(0.4, "x"), (0.4, "y"), (0.4, None), (0.6, "new")],
        "a double, kind string",
    )
    assigned_df = space.with_nearest(df, [(0, 1, 0), (1, 0, 1)], "cluster")
    assert {row.kind: row.cluster for row in assigned_df.collect()} == {
        "x": 0,
        "y": 1,
        None: 0,
        "new": 1,
    }


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_mixture_memberships_are_a_local_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_rows(tickets.ticket_gaussian_mixture(spark, data_dir))
    columns = ["ticket_id", *BASKET_MEASURES]
    baskets = brute_force.to_matrix(
        brute_force.load_ticket_features(data_dir)[0], columns
    )
    assert sorted(brute_force.to_matrix(rows, columns).tolist()) == sorted(
        baskets.tolist()
    )

    x = brute_force.to_matrix(rows, BASKET_MEASURES)
    memberships = brute_force.to_matrix(rows, ["p0", "p1", "p2"])
    assert memberships.sum(axis=1) == pytest.approx(1)
    assert [row["component"] for row in rows] == memberships.argmax(axis=1).tolist()
    mean_hours = list(memberships.T @ x[:, 4] / memberships.sum(axis=0))
    assert mean_hours == sorted(mean_hours)
    likelihood, next_memberships = brute_force.run_em_step(x, memberships)
    assert likelihood > brute_force.run_em_step(x, np.ones((len(x), 1)))[0]
    assert brute_force.run_em_step(x, next_memberships)[0] - likelihood < 0.01


def test_mixture_recovers_synthetic_components(spark):
    rng = np.random.default_rng(2)
    correlated_points = rng.multivariate_normal([5, 0], [[1, 0.8], [0.8, 1]], 3000)
    with distinct_points(
        create_points_df(
            spark, np.vstack([rng.normal(size=(9000, 2)), correlated_points])
        ),
        FEATURE_SPACE_2D,
    ) as points:
        mixture = fit_mixture(points, components=2).numbered_by(0)
    assert mixture.converged
    assert mixture.weights == pytest.approx([0.75, 0.25], abs=0.01)
    assert mixture.covariances[:, 0, 1] == pytest.approx([0, 0.8], abs=0.06)
