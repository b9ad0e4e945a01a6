"""Jobs that ingest, summarise and evaluate A/B trial exposures."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthloom.functions.sql import literal
from growthloom.operators import experiments
from growthloom.operators.experiments import TrialConfig
from growthloom.sources.folders import create_overwrite_writer
from growthloom.sources.keyed_table import KeyedTable
from growthloom.sources.reports import save_report, save_reports
from growthloom.sources.schemas import EXPOSURES
from growthloom.sources.tables import read_input

_TRIAL_COLUMNS = ("id", "exposure_date", "arm", "purchase_tf")
_SUMMARY_KEYS = ("exposure_day", "arm")
_SUMMARY_SCHEMA = (
    "exposure_day date, arm string, exposures bigint, purchases bigint, conversion_rate double, "
    "last_loaded_at timestamp_ntz"
)
_VERSION_FORMAT = "%Y%m%d%H%M%S%f"

log = logging.getLogger(__name__)


def evaluate_trial(
    spark: SparkSession,
    exposures_path: str,
    output_dir: str,
    trial: TrialConfig = TrialConfig(),
) -> DataFrame:
    """Evaluate an A/B trial and repeat the z-test on ten subsamples of the required sample size.

    Writes ``monthly_summary``, ``trial_test``, ``sample_summary`` (returned) and ``rejection_rate``.
    """
    exposures = read_input(spark, exposures_path, EXPOSURES, _TRIAL_COLUMNS)
    valid_df = experiments.filter_valid_exposures(exposures, trial)
    sample_summary = save_reports(
        output_dir,
        sample_summary=experiments.subsample_tests(valid_df, trial),
        monthly_summary=experiments.conversion_summary(
            exposures, ["exposure_year", "exposure_month"]
        ),
        trial_test=experiments.z_test(
            experiments.arm_counts(valid_df.filter("in_trial")), trial
        ),
    )["sample_summary"]
    rejection_stats = sample_summary.selectExpr(
        "max(required_n) AS required_n",
        "max(sample_size) AS sample_size",
        "avg(int(reject)) AS rejection_rate",
    )
    required_n, sample_size, rejection_rate = save_report(
        output_dir, "rejection_rate", rejection_stats
    ).first()
    if required_n is not None and required_n > sample_size:
        log.warning(
            "The design requires %d treated exposures, but the trial has only %d",
            required_n,
            sample_size,
        )
    log.info(
        "Share of the samples of %s exposures that reject: %s",
        sample_size,
        rejection_rate,
    )
    return sample_summary


def ingest_exposures(
    spark: SparkSession,
    exposures_path: str,
    output_dir: str,
    trial: TrialConfig = TrialConfig(),
) -> DataFrame:
    """Write valid exposures with their calendar fields and quarantine invalid rows with a reason.

    The partitions ``exposures/destination=usable`` and ``exposures/destination=quarantine`` are overwritten
    in a single scan and commit, so each input row appears in exactly one. Returns the rows of both.
    """
    classified_df = experiments.classify_exposures(
        read_input(spark, exposures_path, EXPOSURES), trial
    ).selectExpr("*", "IF(status = 'ok', 'usable', 'quarantine') AS destination")
    path = f"{output_dir}/exposures"
    create_overwrite_writer(classified_df, path).partitionBy("destination").parquet(
        path
    )
    return spark.read.schema(classified_df.schema).parquet(path).drop("destination")


def upsert_daily_summary(
    batch_df: DataFrame, output_dir: str, through: datetime | None = None
) -> None:
    """Upsert a batch of complete loads into the stored daily summary.

    Batches must arrive in ``loaded_at`` order. ``through`` is the batch's inclusive upper bound and defaults
    to its latest ``loaded_at``. It becomes the summary's version and watermark: only later loads are merged
    afterwards, so replays are idempotent and overlapping batches are not double-counted.
    """
    spark = batch_df.sparkSession
    table = _get_summary_table(output_dir)
    watermark = _read_watermark(spark, output_dir)
    through = through or batch_df.agg(F.max("loaded_at")).first()[0] or datetime.min
    batch_df = batch_df.filter(f"loaded_at <= {literal(through)}")
    if watermark is None:
        summary = _compute_daily_counts(batch_df)
    elif through > watermark:
        new_counts = _compute_daily_counts(
            batch_df.filter(f"loaded_at > {literal(watermark)}")
        )
        summary = _aggregate_summaries(table.read(spark).unionByName(new_counts))
    else:
        return
    table.write_snapshot(summary, int(through.strftime(_VERSION_FORMAT)))


def update_daily_summary(
    spark: SparkSession, exposures_path: str, output_dir: str, batches: int = 3
) -> DataFrame:
    """Incrementally update the daily conversion summary, applying late-arriving rows to earlier days.

    Unprocessed loads are merged in ``batches`` intervals of equal duration. Each batch is committed
    separately, and a restart resumes after the last committed batch.
    """
    pending_df = read_input(spark, exposures_path, EXPOSURES)
    if watermark := _read_watermark(spark, output_dir):
        pending_df = pending_df.filter(f"loaded_at > {literal(watermark)}")
    start, end = (
        ts or datetime.min
        for ts in pending_df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    )
    for step in range(1, batches + 1):
        upsert_daily_summary(
            pending_df, output_dir, through=start + (end - start) * step / batches
        )
    return read_daily_summary(spark, output_dir)


def read_daily_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored exposure and purchase counts, conversion rate and latest load time per day and arm."""
    return _get_summary_table(output_dir).read(spark)


def _get_summary_table(output_dir: str) -> KeyedTable:
    return KeyedTable(f"{output_dir}/daily_summary", _SUMMARY_KEYS, _SUMMARY_SCHEMA)


def _read_watermark(spark: SparkSession, output_dir: str) -> datetime | None:
    version = _get_summary_table(output_dir).latest_version(spark)
    return (
        None
        if version is None
        else datetime.strptime(f"{version:020d}", _VERSION_FORMAT)
    )


def _aggregate_summaries(summaries: DataFrame) -> DataFrame:
    totals = summaries.groupBy(*_SUMMARY_KEYS).agg(
        F.sum("exposures").alias("exposures"),
        F.sum("purchases").alias("purchases"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return experiments.with_conversion_rate(totals)


def _compute_daily_counts(exposures: DataFrame) -> DataFrame:
    last_loaded_at = F.max("loaded_at").alias("last_loaded_at")
    return experiments.conversion_summary(exposures, ["exposure_day"], last_loaded_at)
