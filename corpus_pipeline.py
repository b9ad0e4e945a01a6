"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve the ``documents`` schema. The first stage drops null and empty texts because they have no language;
the second drops rows with a duplicate id and text.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthloom.llm import language, near_duplicates, packing, personal_data, repeats
from growthloom.llm.plans import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    read_corpus_table,
)
from growthloom.llm.tokens import get_vocabulary_path
from growthloom.session import build_session
from growthloom.sources.folders import create_overwrite_writer
from growthloom.sources.workspace import build_once, stage_as_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on rows with a ``lang`` label and keep documents whose language is recognised.

    Missing ``lang`` values are filled in. If there are no labelled rows, the result is empty.
    """
    return language.filter_by_language_score(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with five-word shingle similarity >= 0.8, keeping each group's smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings and drop documents that become blank."""
    return _update_char_count(
        repeats.remove_repeats(docs).filter(F.col("text").rlike(r"\S"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text becomes an empty string."""
    return _update_char_count(docs.withColumn("text", personal_data.redact("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of at most 4,096 tokens, with its token ids and source documents."""
    chunks = packing.tokenize_into_pieces(
        docs, get_vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    # Materialise the packed chunks so that one full token shuffle is released before the next starts.
    return packing.build_sequences(
        stage_as_parquet(packing.pack_pieces(chunks), "placed-pieces")
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the cluster's shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def build(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Run all stages, write each to a subdirectory of ``output_dir`` and return the results by stage name.

    Stages already completed for the same input files are skipped, so an interrupted job can resume.
    """

    def write_stage(stage: Callable, source_path: str, target_path: str) -> None:
        result = stage(spark, spark.read.parquet(source_path), data_dir)
        create_overwrite_writer(result, target_path).parquet(
            target_path, compression="zstd"
        )

    results, source_path = {}, f"{data_dir.rstrip('/')}/documents.parquet"
    for name, stage in STAGES:
        target_path = f"{output_dir.rstrip('/')}/{name}"
        build_once(
            spark,
            [target_path],
            source_path,
            name,
            partial(write_stage, stage, source_path, target_path),
        )
        results[name], source_path = spark.read.parquet(target_path), target_path
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``build`` from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Clean documents and pack them into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="gets one folder per stage; the sequences are in 'packing'"
    )
    for name, result in build(
        **vars(parser.parse_args(argv)), spark=build_session("corpus")
    ).items():
        print(f"{name}: {result.count():,} rows")


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    main()
