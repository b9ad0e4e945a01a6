from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from growthloom.jobs.streams import follow
from growthloom.jobs.tickets import fit_ticket_model
from growthloom.operators.ticket_model import TicketModel
from growthloom.plans import streams, streams_sql
from growthloom.sources.csv_files import write_csv
from growthloom.sources.keyed_table import KeyedTable
from growthloom.sources.schemas import CHURN_CUSTOMERS, JOURNEYS, TICKET_LINES
from growthloom.sources.tables import read_table, stream_input, table_path
from growthloom.streaming import offers
from growthloom.streaming.monitors import MONITORS, build_cluster_monitor
from growthloom.streaming.sinks import upsert_changes
from tests import brute_force
from tests.brute_force import COVARIATES
from tests.support import to_arrow_table, assert_same_rows, load_rows, run_sql


def run_with_simulated_crash(
    spark, data_dir, table, work_dir: Path, start_query
) -> str:
    """Stream a table as three interleaved files, simulating a crash before the second micro-batch commits."""
    input_dir = work_dir / "inbox"
    output_dir = work_dir / "output"
    input_dir.mkdir()
    rows = load_rows(data_dir, table)

    def write_and_process(*parts):
        for part in parts:
            pq.write_table(
                to_arrow_table(table, rows[part::3]), input_dir / f"part-{part}.parquet"
            )
        start_query(
            stream_input(spark, str(input_dir), table, files_per_batch=1),
            str(output_dir),
        ).awaitTermination()

    write_and_process(2, 0)
    for commit_file in ("1", ".1.crc"):
        (output_dir / "checkpoint" / "commits" / commit_file).unlink(
            missing_ok=commit_file != "1"
        )
    write_and_process(1)
    return str(output_dir)


def get_expected_offers(data_dir):
    train, test = brute_force.split_labelled_customers(data_dir)
    weights = brute_force.logistic(*brute_force.design(train + test))[0]
    rows = []
    for row in load_rows(data_dir, CHURN_CUSTOMERS):
        features = [1, *(row[name] for name in COVARIATES)]
        all_finite = all(map(brute_force.is_finite, features))
        score = float(brute_force.sigmoid(weights @ features)) if all_finite else None
        rows.append(
            {"subid": row["subid"], "score": score, "make_offer": (score or 0) > 0.6}
        )
    return rows


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("trial-verdicts", streams_sql.STREAM_AB_MONITOR),
        ("channel-credit", streams_sql.STREAM_CHANNEL_ATTRIBUTION),
        ("ticket-segments", streams_sql.STREAM_TICKET_SEGMENTS),
        ("hourly-demand", streams_sql.STREAM_STORE_HOURLY_DEMAND),
    ],
    ids=list(MONITORS),
)
def test_monitor_matches_batch_sql_after_crash_recovery(
    spark, awkward_dir, tmp_path, name, statement
):
    monitor = MONITORS[name]
    output_dir = run_with_simulated_crash(
        spark, awkward_dir, monitor.source, tmp_path, monitor.start
    )
    assert_same_rows(
        monitor.current(spark, output_dir), run_sql(awkward_dir, statement)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_upsert_rejects_table_and_checkpoint_from_different_queries(
    spark, awkward_dir, tmp_path
):
    counts_df = (
        stream_input(spark, table_path(awkward_dir, JOURNEYS), JOURNEYS)
        .groupBy("tier")
        .count()
    )
    table = KeyedTable(str(tmp_path / "table"), ["tier"])
    upsert_changes(counts_df, table, str(tmp_path / "first"), None).awaitTermination()
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="does not belong to this checkpoint"
        ):
            upsert_changes(
                counts_df, table, str(tmp_path / "reset"), None
            ).awaitTermination()


def test_saved_model_assigns_clusters_to_stream_with_unseen_stores(
    spark, sample_dir, awkward_dir, tmp_path
):
    fit_ticket_model(
        spark, table_path(awkward_dir, TICKET_LINES), str(tmp_path / "model")
    )
    model = TicketModel.load(spark, str(tmp_path / "model"))
    train_features = brute_force.load_ticket_features(awkward_dir)[1]
    assert model.centres == pytest.approx(
        brute_force.run_lloyd_kmeans(train_features, model.centres)[0]
    )

    monitor = build_cluster_monitor(model)
    output_dir = run_with_simulated_crash(
        spark, sample_dir, TICKET_LINES, tmp_path, monitor.start
    )
    baskets, features = brute_force.load_ticket_features(sample_dir)
    store_one_hot = (
        brute_force.to_matrix(baskets, ["location_id"])
        == model.space.levels["location_id"]
    )
    assert not store_one_hot.any(axis=1).all()
    distances = np.linalg.norm(
        np.hstack([features[:, :5], store_one_hot])[:, None] - model.centres, axis=2
    )
    for basket, centroid_distances in zip(baskets, distances):
        del basket["store_flags"]
        basket.update(
            cluster=int(centroid_distances.argmin()),
            distance=float(centroid_distances.min()),
        )
    assert_same_rows(monitor.current(spark, output_dir), baskets)


def test_monitor_streams_csv_input(spark, awkward_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    write_csv(read_table(spark, awkward_dir, JOURNEYS).repartition(3), input_dir)
    attribution_df = follow(spark, "channel-credit", input_dir, output_dir, csv=True)
    assert_same_rows(
        attribution_df, run_sql(awkward_dir, streams_sql.STREAM_CHANNEL_ATTRIBUTION)
    )


def test_monitor_with_processing_time_trigger_picks_up_new_files(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    monitor = MONITORS["channel-credit"]
    input_dir.mkdir()
    rows = load_rows(awkward_dir, JOURNEYS)
    query = monitor.start(
        stream_input(spark, str(input_dir), JOURNEYS),
        output_dir,
        every="200 milliseconds",
    )
    try:
        for part in range(2):
            pq.write_table(
                to_arrow_table(JOURNEYS, rows[part::2]), tmp_path / "arriving"
            )
            (tmp_path / "arriving").rename(input_dir / f"part-{part}.parquet")
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(awkward_dir, streams_sql.STREAM_CHANNEL_ATTRIBUTION)
    assert_same_rows(monitor.current(spark, output_dir), expected)


def test_offers_recover_from_crash_and_reuse_original_model(
    spark, awkward_dir, sample_dir, tmp_path
):
    train_dirs = iter([awkward_dir, sample_dir])

    def start_query(customers_df, output_dir):
        offers.save_model(
            read_table(spark, next(train_dirs), CHURN_CUSTOMERS), output_dir
        )
        return offers.start(customers_df, output_dir)

    output_dir = run_with_simulated_crash(
        spark, awkward_dir, CHURN_CUSTOMERS, tmp_path, start_query
    )
    assert_same_rows(
        offers.current(spark, output_dir), get_expected_offers(awkward_dir)
    )


def test_load_model_logs_non_convergence(spark, sample_dir, tmp_path, caplog):
    offers.save_model(
        read_table(spark, sample_dir, CHURN_CUSTOMERS).filter("churn_tf = 1"),
        str(tmp_path),
    )
    caplog.clear()
    offers.load_model(spark, str(tmp_path))
    assert "did not converge" in caplog.text


def test_stream_churn_offers_matches_reference(spark, sample_dir):
    assert_same_rows(
        streams.stream_churn_offers(spark, sample_dir), get_expected_offers(sample_dir)
    )
