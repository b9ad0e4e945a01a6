"""Tests of query plan properties that affect scalability but do not show up in results on small data."""

import pytest

from growthloom.jobs import attribution as jobs
from growthloom.operators import baskets
from growthloom.operators.attribution import credit_totals, journey_credits
from growthloom.plans import (
    attribution,
    economics,
    experiments,
    profiling,
    subscribers,
    tickets,
)
from growthloom.plans.tickets_sql import TICKET_LINE_AUDIT
from growthloom.sources.schemas import JOURNEYS, TICKET_LINES
from growthloom.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, run_sql


def get_partition_sizes(df):
    return [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS t")
        .groupBy("t")
        .count()
        .collect()
    ]


def generate_lines_without_store(spark, n_lines, ticket_id_expr="id + 1"):
    """Generate synthetic ticket lines with a null ``location_id``.

    Using a bare ``id`` as the ticket ID would let Spark treat the rows as already partitioned by ticket.
    """
    timestamp_expr = "CAST(timestamp_seconds(id) AS string) AS order_timestamp"
    return spark.range(n_lines, numPartitions=8).selectExpr(
        f"{ticket_id_expr} AS ticket_id",
        timestamp_expr,
        "CAST(NULL AS bigint) AS location_id",
        "'fries' AS item_name",
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(experiments.market_ztests(spark, sample_dir))
    assert "GreaterThanOrEqual(exposure_date,2020-08-01)" in plan
    assert (
        "ReadSchema: struct<exposure_date:string,arm:string,purchase_tf:boolean,market:string>"
        in plan
    )


@pytest.mark.parametrize(
    "analysis",
    [
        experiments.conversion_summary,
        tickets.segment_hour_mix,
        tickets.dominant_segment,
    ],
)
def test_text_is_parsed_once_per_row(spark, sample_dir, analysis):
    assert get_physical_plan(analysis(spark, sample_dir)).count("RLIKE") == 1


def test_attribution_models_share_one_scan_and_path_expression(spark, sample_dir):
    plan = get_physical_plan(credit_totals(read_table(spark, sample_dir, JOURNEYS)))
    assert plan.count("journeys.parquet") == 1 and plan.count("isnull(touch10") == 1


@pytest.mark.parametrize(
    ("analysis", "scans"),
    [
        (attribution.marginal_cac, 1),
        (attribution.channel_attribution, 1),
        (attribution.attribution_cac_job, 2),
    ],
)
def test_journeys_scan_count_including_eager_actions(
    spark, sample_dir, monkeypatch, analysis, scans
):
    journeys_df = read_table(spark, sample_dir, JOURNEYS)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_with_counter(spark, path, table):
        df = read_table(spark, sample_dir, table)
        return df.mapInArrow(count_rows, df.schema) if table is JOURNEYS else df

    monkeypatch.setattr(attribution, "read_table", read_with_counter)
    monkeypatch.setattr(jobs, "read_input", read_with_counter)
    analysis(spark, sample_dir).collect()
    assert rows_read.value == scans * journeys_df.count()


def test_narrow_transformations_do_not_shuffle(spark, sample_dir):
    result_dfs = [
        attribution.key_touchpoints(spark, sample_dir),
        attribution.exact_fraction_sample(spark, sample_dir),
        journey_credits(read_table(spark, sample_dir, JOURNEYS)),
        subscribers.subscriber_features(spark, sample_dir),
    ]
    assert not [df for df in result_dfs if "Exchange" in get_physical_plan(df)]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        attribution.top_converting_paths(spark, sample_dir)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        profiling.heaviest_viewers(spark, sample_dir)
    )


def test_high_cardinality_columns_are_profiled_without_window_functions(
    spark, sample_dir
):
    assert "Window" not in get_physical_plan(profiling.value_counts(spark, sample_dir))
    assert "Window" not in get_physical_plan(
        profiling.screen_features(spark, sample_dir)
    )


def test_skewed_join_key_is_distributed_across_tasks(spark, tmp_path):
    spark.range(1000).toDF("subid").write.parquet(str(tmp_path / "subscribers.parquet"))
    tiers_df = spark.range(1_000_000).selectExpr(
        "IF(id < 500, id, 7) AS subid", "1 AS tier"
    )
    tiers_df.write.parquet(str(tmp_path / "subscriber_tiers.parquet"))
    joined_df = economics.subscriber_tier_join(spark, str(tmp_path))
    rows_per_task = dict(
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(rows_per_task.values()) == 1_000_500
    assert max(rows_per_task.values()) < 300_000


def test_large_audit_is_distributed_regardless_of_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    sizes = get_partition_sizes(
        baskets.audit_tickets(generate_lines_without_store(session, 1_200_000))
    )
    assert sum(sizes) == 1_200_000
    assert max(sizes) < 500_000


@pytest.mark.parametrize("n_lines", [5_000, 50_000])
def test_audit_partition_size_stays_bounded_as_input_grows(spark, n_lines):
    audit_df = baskets.audit_tickets(
        generate_lines_without_store(spark, n_lines), lines_per_task=1000
    )
    assert get_physical_plan(audit_df).count("RLIKE") == 1
    sizes = get_partition_sizes(audit_df)
    assert sum(sizes) == n_lines
    assert max(sizes) < 1200


@pytest.mark.parametrize(("written", "ticket_id"), [("7", 7), ("NULL", None)])
def test_skewed_ticket_is_split_across_tasks_and_fully_audited(
    spark, written, ticket_id
):
    lines_df = generate_lines_without_store(
        spark, 16_000, f"IF(id % 2 = 0, id, {written})"
    )
    sizes = [
        size
        for df in baskets.partition_tickets(lines_df, 1000)
        for size in get_partition_sizes(df)
    ]
    assert sum(sizes) == 16_000
    assert max(sizes) < 1200
    audit_rows = baskets.audit_tickets(lines_df, lines_per_task=1000).collect()
    assert len(audit_rows) == 8001
    assert (ticket_id, 8000, 7999, 0, 0, 8000, 7999, 0) in audit_rows


def test_audit_matches_sql_for_regular_and_skewed_tickets(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, TICKET_LINES)
    assert not any(df.isEmpty() for df in baskets.partition_tickets(lines_df, 4))
    assert_same_rows(
        baskets.audit_tickets(lines_df, lines_per_task=4),
        run_sql(awkward_dir, TICKET_LINE_AUDIT),
    )
