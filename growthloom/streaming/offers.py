"""Score a stream of customers with a saved churn model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from growthloom.models.linear import Predictor
from growthloom.models.logistic import SCORING_TOLERANCE
from growthloom.operators.churn import ChurnStudy
from growthloom.sources.folders import list_committed_outputs, create_overwrite_writer
from growthloom.sources.tables import create_local_df
from growthloom.streaming.sinks import create_checkpointed_writer

OFFER_THRESHOLD = 0.6

_MODEL_SCHEMA = "position int, term string, coefficient double, converged boolean"
_OFFER_SCHEMA = "subid bigint, score double, make_offer boolean"

log = logging.getLogger(__name__)


def save_model(
    history: DataFrame, output_dir: str, study: ChurnStudy = ChurnStudy()
) -> None:
    """Fit the logistic model on all labelled customers and save it with its convergence status.

    An existing model is not overwritten, so scores stay consistent when the stream restarts.
    """
    spark = history.sparkSession
    if "model" in list_committed_outputs(spark, output_dir):
        return
    fit = study.fit(study.labelled(history), SCORING_TOLERANCE)["logit"]
    rows = [
        (index, *entry, fit.converged)
        for index, entry in enumerate(fit.predictor.coefficients.items())
    ]
    path = f"{output_dir}/model"
    create_overwrite_writer(
        create_local_df(spark, rows, _MODEL_SCHEMA).coalesce(1), path
    ).parquet(path)


def load_model(spark: SparkSession, output_dir: str) -> Predictor:
    """Load the saved model, logging a warning if it did not converge."""
    rows = spark.read.schema(_MODEL_SCHEMA).parquet(f"{output_dir}/model").collect()
    if any(row.converged is False for row in rows):
        log.warning(
            "The churn model in %s did not converge, so its scores are no probabilities",
            output_dir,
        )
    return Predictor({row.term: row.coefficient for row in sorted(rows)}, logistic=True)


def start(
    customers: DataFrame,
    output_dir: str,
    every: str | None = None,
    threshold: float = OFFER_THRESHOLD,
) -> StreamingQuery:
    """Append each customer's score (null if a covariate is missing) and whether it exceeds ``threshold``."""
    scored = customers.select(
        "subid", load_model(customers.sparkSession, output_dir).score().alias("score")
    )
    offers = scored.withColumn(
        "make_offer", F.coalesce(F.col("score") > threshold, F.lit(False))
    )
    return (
        create_checkpointed_writer(offers, output_dir, every)
        .format("parquet")
        .start(f"{output_dir}/offers")
    )


def current(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scored customers from all completed micro-batches."""
    return spark.read.schema(_OFFER_SCHEMA).parquet(f"{output_dir}/offers")
