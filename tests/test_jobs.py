"""End-to-end tests of the jobs, from CSV input to saved reports."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from growthloom import cli
from growthloom.jobs import (
    attribution,
    churn,
    economics,
    experiments,
    subscribers,
    tickets,
)
from growthloom.operators.attribution import MODELS, CreditRules
from growthloom.plans import (
    attribution_sql,
    economics_sql,
    experiments_sql,
    profiling_sql,
)
from growthloom.sources import schemas
from growthloom.sources.csv_files import write_csv
from growthloom.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import assert_same_rows, load_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def csv_path(spark, awkward_dir, tmp_path_factory):
    """Return a function that exports an edge-case table to CSV once and returns its path."""
    csv_dir = tmp_path_factory.mktemp("csv")

    def export_table(table):
        if not (csv_dir / table.name).exists():
            write_csv(
                read_table(spark, awkward_dir, table).repartition(2),
                str(csv_dir / table.name),
            )
        return str(csv_dir / table.name)

    return export_table


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that reads the rows of a CSV report in the test's output directory."""
    options = {
        "header": True,
        "inferSchema": True,
        "multiLine": True,
        "escape": '"',
        "nullValue": "<null>",
    }
    return lambda name: collect_rows(
        spark.read.options(**options).csv(str(tmp_path / name))
    )


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_trial_evaluation(spark, csv_path, awkward_dir, tmp_path, report, caplog):
    samples = experiments.evaluate_trial(
        spark, csv_path(schemas.EXPOSURES), str(tmp_path)
    ).collect()
    assert_same_rows(
        report("monthly_summary"),
        run_sql(awkward_dir, experiments_sql.CONVERSION_SUMMARY),
    )
    ztests = run_sql(awkward_dir, experiments_sql.PROPORTION_ZTEST)
    [trial_ztest] = [
        ztest for ztest in ztests if (ztest["scope"], ztest["sides"]) == ("trial", 2)
    ]
    assert report("trial_test")[0]["p_value"] == pytest.approx(trial_ztest["p_value"])
    assert [row.sample_size for row in samples] == [trial_ztest["n_b"]] * 10
    assert [row.z_score for row in samples] == pytest.approx(
        [trial_ztest["z_score"]] * 10
    )
    assert report("rejection_rate")[0]["rejection_rate"] == trial_ztest["reject"]
    assert f"has only {trial_ztest['n_b']}" in caplog.text


def test_exposure_ingestion_is_idempotent(spark, csv_path, awkward_dir, tmp_path):
    for _ in range(2):
        ingested_df = experiments.ingest_exposures(
            spark, csv_path(schemas.EXPOSURES), str(tmp_path)
        )
    assert_same_rows(
        ingested_df.select(*schemas.EXPOSURES.columns),
        load_rows(awkward_dir, schemas.EXPOSURES),
    )
    expected = run_sql(awkward_dir, experiments_sql.EXPOSURE_INGEST)
    assert_same_rows(ingested_df.drop("market", "loaded_at"), expected)
    for destination, statuses in (
        ("usable", {"ok"}),
        ("quarantine", {"bad_date", "bad_arm"}),
    ):
        partition_df = spark.read.parquet(
            str(tmp_path / "exposures" / f"destination={destination}")
        )
        assert {row.status for row in partition_df.collect()} == statuses


def test_daily_summary_upsert_is_idempotent_and_incremental(
    spark, csv_path, awkward_dir, tmp_path
):
    august_df = read_table(spark, awkward_dir, schemas.EXPOSURES).filter(
        "month(loaded_at) = 8"
    )
    experiments.upsert_daily_summary(august_df, str(tmp_path))
    files_before = list_data_files(tmp_path)
    experiments.upsert_daily_summary(august_df, str(tmp_path))
    assert files_before and list_data_files(tmp_path) == files_before
    for _ in range(2):
        summary_df = experiments.update_daily_summary(
            spark, csv_path(schemas.EXPOSURES), str(tmp_path)
        )
        assert_same_rows(
            summary_df, run_sql(awkward_dir, experiments_sql.CONVERSION_SUMMARY_UPSERT)
        )


def test_rerunning_one_model_overwrites_only_its_partition(
    spark, csv_path, awkward_dir, tmp_path
):
    attribution.store_credits(spark, csv_path(schemas.JOURNEYS), str(tmp_path))
    files_before = list_data_files(tmp_path)
    attribution.store_credits(
        spark, csv_path(schemas.JOURNEYS), str(tmp_path), CreditRules(("linear",))
    )
    assert {file.parent.name for file in files_before ^ list_data_files(tmp_path)} == {
        "model=linear"
    }
    expected = run_sql(awkward_dir, attribution_sql.JOURNEY_CREDITS)
    assert_same_rows(attribution.read_credits(spark, str(tmp_path)), expected)


def test_cost_job_reuses_stored_credits_and_logs_missing_credits(
    spark, csv_path, awkward_dir, tmp_path, report, caplog
):
    paths = csv_path(schemas.JOURNEYS), csv_path(schemas.CAMPAIGN_SPEND), str(tmp_path)
    marginal_cac_df = attribution.report_acquisition_costs(spark, *paths)
    assert_same_rows(
        marginal_cac_df, run_sql(awkward_dir, attribution_sql.MARGINAL_CAC)
    )
    assert_same_rows(
        report("average_cac"), run_sql(awkward_dir, attribution_sql.AVERAGE_CAC)
    )
    partition_dirs = {
        file.parent.name for file in list_data_files(tmp_path / "cac_by_model")
    }
    assert partition_dirs == {f"model={model}" for model in MODELS}
    assert {"channel", "marginal_cac_t1", "marginal_spend_t6"} <= set(
        report("cac_by_model/model=linear")[0]
    )
    assert "credit for" not in caplog.text

    min(list_data_files(tmp_path / "credits" / "model=linear")).unlink()
    credit_files = list_data_files(tmp_path / "credits")
    attribution.report_acquisition_costs(spark, *paths)
    assert list_data_files(tmp_path / "credits") == credit_files
    assert "Model linear gave" in caplog.text


def test_cost_job_recomputes_credits_when_settings_or_inputs_change(
    spark, sample_dir, empty_dir, tmp_path
):
    paths = [
        table_path(sample_dir, table)
        for table in (schemas.JOURNEYS, schemas.CAMPAIGN_SPEND)
    ]
    baseline_rules = CreditRules(("position",))
    reweighted_rules = CreditRules(("position",), first_weight=0.9, last_weight=0.05)

    def run_cost_job(rules):
        return collect_rows(
            attribution.report_acquisition_costs(spark, *paths, str(tmp_path), rules)
        )

    expected = run_cost_job(baseline_rules)
    assert run_cost_job(reweighted_rules) != expected
    assert_same_rows(run_cost_job(baseline_rules), expected)
    empty_journeys_path = table_path(empty_dir, schemas.JOURNEYS)
    assert attribution.store_credits(
        spark, empty_journeys_path, str(tmp_path), baseline_rules
    ).isEmpty()
    assert_same_rows(run_cost_job(baseline_rules), expected)


def test_tier_economics(spark, csv_path, awkward_dir, tmp_path, report):
    input_paths = map(
        csv_path, (schemas.SUBSCRIBERS, schemas.SUBSCRIBER_TIERS, schemas.TIER_SPEND)
    )
    result_df = economics.report_tier_economics(spark, *input_paths, str(tmp_path))
    assert_same_rows(result_df, run_sql(awkward_dir, economics_sql.TIER_ECONOMICS))
    assert_same_rows(
        report("channel_costs"), run_sql(awkward_dir, economics_sql.CHANNEL_TIER_CAC)
    )
    tier_rows = load_rows(awkward_dir, schemas.SUBSCRIBER_TIERS)
    ids_with_tier = {row["subid"] for row in tier_rows if row["tier"] is not None}
    is_missing_tier = [
        row["subid"] not in ids_with_tier
        for row in load_rows(awkward_dir, schemas.SUBSCRIBERS)
    ]
    assert report("tier_coverage")[0]["share_without_tier"] == pytest.approx(
        np.mean(is_missing_tier)
    )


def test_retention_backtest(spark, csv_path, awkward_dir, tmp_path, report):
    impact_df = churn.backtest_retention(
        spark, csv_path(schemas.CHURN_CUSTOMERS), str(tmp_path)
    )
    [logit_row] = impact_df.filter("scenario = 'logit_offer'").collect()
    scored = brute_force.score_held_out_customers(awkward_dir)
    assert logit_row.revenue == sum(brute_force.compute_payments(scored, "logit")) / 10
    for parameter, value in (
        ("threshold_pct", 50),
        ("acceptance_pct", 30),
        ("discount_pct", 30),
    ):
        lift_curve = {
            row[parameter]: row["lift_logit"] for row in report(f"lift_by_{parameter}")
        }
        assert len(lift_curve) == 100 and lift_curve[value] == pytest.approx(
            logit_row.lift
        )
    for model in ("lpm", "logit"):
        assert [row["converged"] for row in report(f"{model}_coefficients")] == [
            True
        ] * 5
    assert [
        row["tn"] + row["fp"] + row["fn"] + row["tp"] for row in report("confusion")
    ] == [len(scored)] * 8


def test_ticket_segmentation(spark, csv_path, awkward_dir, tmp_path, report):
    assignments = collect_rows(
        tickets.segment_tickets(spark, csv_path(schemas.TICKET_LINES), str(tmp_path))
    )
    baskets, x = brute_force.load_ticket_features(awkward_dir)
    cluster_by_ticket = {row["ticket_id"]: row["cluster"] for row in assignments}
    assert len(assignments) == len(baskets)
    labels = np.array([cluster_by_ticket[row["ticket_id"]] for row in baskets])
    brute_force.assert_valid_clusters(x, labels, numbered_by=4)

    counts = Counter((row["location_id"], row["cluster"]) for row in assignments)
    top_segments = {
        key
        for key, n in counts.items()
        if n == max(counts[key[0], cluster] for cluster in range(3))
    }
    assert {
        (row["location_id"], row["cluster"]) for row in report("store_map")
    } == top_segments
    profile = {
        (row["attribute"], row["cluster"]): row["amount"]
        for row in report("cluster_profile")
    }
    assert all(
        profile[f"store_{store}", cluster] == n
        for (store, cluster), n in counts.items()
    )


def test_mixture_reports(spark, csv_path, tmp_path, report):
    assignments = tickets.fit_ticket_mixture(
        spark, csv_path(schemas.TICKET_LINES), str(tmp_path)
    ).collect()
    components = report("mixture")
    assert (
        sum(row["weight"] for row in components) == pytest.approx(1)
        and components[0]["converged"]
    )
    sizes = {row["component"]: row["n_tickets"] for row in report("component_profile")}
    assert sizes == Counter(row.component for row in assignments)


def test_subscriber_segmentation_and_explanation(
    spark, csv_path, awkward_dir, tmp_path, report
):
    segmented_df = subscribers.segment_subscribers(
        spark, csv_path(schemas.SUBSCRIBERS), str(tmp_path)
    )
    valid_rows, feature_names, x = brute_force.load_subscriber_features(awkward_dir)
    actual = np.array(sorted(segmented_df.collect()))
    assert (
        actual[:, 0].tolist() == [row["subid"] for row in valid_rows]
        and (actual[:, 1:-1] == x).all()
    )
    labels = actual[:, -1].astype(int)
    brute_force.assert_valid_clusters(x, labels, feature_names.index("age"))
    assert report("row_counts")[0]["n_kept"] == len(valid_rows)
    status = x[:, feature_names.index("current_sub_tf")]
    correlated = {
        name
        for name, v in zip(feature_names, x.T)
        if np.ptp(v) and np.corrcoef(v, status)[0, 1] > 0.1
    }
    assert {row["feature"] for row in report("status_correlates")} == correlated - {
        "current_sub_tf"
    }

    expected = []
    for cluster in range(3):
        for name, values in zip(feature_names, x.T):
            cluster_values = values[labels == cluster]
            mean = float(cluster_values.mean())
            margin = float(
                1.96 * cluster_values.std(ddof=1) / np.sqrt(len(cluster_values))
            )
            stats = {
                "cluster": cluster,
                "feature": name,
                "n_subscribers": len(cluster_values),
                "mean": mean,
            }
            interval = {"ci_low": mean - margin, "ci_high": mean + margin}
            expected.append({**stats, **interval, "overall_mean": float(values.mean())})
    assert_same_rows(subscribers.explain_segments(spark, str(tmp_path)), expected)
    assert_same_rows(
        report("cluster_means"), [dict(list(row.items())[:4]) for row in expected]
    )
    source_path = table_path(awkward_dir, schemas.SUBSCRIBERS)
    assert_same_rows(
        subscribers.report_segments(spark, source_path, str(tmp_path / "again")),
        expected,
    )


def test_tier_mix_reuses_stored_cluster_assignments(
    spark, csv_path, awkward_dir, tmp_path
):
    paths = (
        csv_path(schemas.SUBSCRIBERS),
        csv_path(schemas.SUBSCRIBER_TIERS),
        str(tmp_path),
    )
    subscribers.report_tier_mix(spark, *paths)
    files_before = list_data_files(tmp_path / "tags")
    tier_mix_df = subscribers.report_tier_mix(spark, *paths)
    assert list_data_files(tmp_path / "tags") == files_before

    cluster_by_id = dict(spark.read.parquet(str(tmp_path / "tags")).collect())
    valid_rows, feature_names, x = brute_force.load_subscriber_features(awkward_dir)
    brute_force.assert_valid_clusters(
        x,
        np.array([cluster_by_id[row["subid"]] for row in valid_rows]),
        feature_names.index("age"),
    )
    tier_rows = load_rows(awkward_dir, schemas.SUBSCRIBER_TIERS)
    tier_rows = [
        row
        for row in tier_rows
        if row["subid"] in cluster_by_id and row["tier"] is not None
    ]
    tier_cluster_pairs = [
        (row["tier"], cluster_by_id[row["subid"]]) for row in tier_rows
    ]
    expected = [
        {
            "tier": tier,
            "cluster": cluster,
            "tier_subscribers": total,
            "n_subscribers": tier_cluster_pairs.count((tier, cluster)),
            "cluster_share": tier_cluster_pairs.count((tier, cluster)) / total,
        }
        for tier, total in Counter(tier for tier, _ in tier_cluster_pairs).items()
        for cluster in range(3)
    ]
    assert_same_rows(tier_mix_df, expected)


def test_cli_runs_job(spark, csv_path, awkward_dir, tmp_path, report):
    input_args = [
        "--journeys-path",
        csv_path(schemas.JOURNEYS),
        "--spend-path",
        csv_path(schemas.CAMPAIGN_SPEND),
    ]
    cli.main(
        ["plan-budget", *input_args, "--output-dir", str(tmp_path), "--budget", "1200"]
    )
    allocation_sql = attribution_sql.BUDGET_ALLOCATION.replace("11000", "1200")
    aggregates_sql = (
        "sum(spend) AS spend, sum(expected_conversions) AS expected_conversions"
    )
    assert_same_rows(report("plan"), run_sql(awkward_dir, allocation_sql))
    expected_totals = run_sql(
        awkward_dir,
        f"SELECT model, {aggregates_sql} FROM ({allocation_sql}) GROUP BY model",
    )
    assert_same_rows(report("plan_totals"), expected_totals)


def test_cli_passes_settings_to_job(spark, csv_path, tmp_path):
    path_args = [
        "--journeys-path",
        csv_path(schemas.JOURNEYS),
        "--output-dir",
        str(tmp_path),
    ]
    cli.main(
        [
            "store-credits",
            *path_args,
            "--models",
            "linear",
            "position",
            "--first-weight",
            "0.3",
        ]
    )
    assert {file.parent.name for file in list_data_files(tmp_path)} == {
        "model=linear",
        "model=position",
    }


def test_cli_lists_and_runs_analysis(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "threshold_share" in capsys.readouterr().out
    assert "evaluate-trial" in cli.build_parser().format_help()
    cli.main(
        [
            "analyse",
            "threshold_share",
            "--data-dir",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(output_df, run_sql(sample_dir, profiling_sql.THRESHOLD_SHARE))
