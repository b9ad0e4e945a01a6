"""Predefined reports over a data directory with ``documents``, ``labels`` and ``embeddings`` tables.

Large outputs, such as texts and token IDs, are summarized by size and digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthloom.functions.columns import alias_columns
from growthloom.llm import packing, personal_data
from growthloom.llm.byte_bpe import ByteBpe
from growthloom.llm.language import fit_languages
from growthloom.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from growthloom.llm.neighbours import build_index
from growthloom.llm.repeats import split_repeated_spans
from growthloom.llm.tokens import ID_BYTES, get_vocabulary_path
from growthloom.llm.toxicity import fit_toxicity

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of four label folds from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _fold_id(4) == 2
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id", *alias_columns(held_out=is_held_out, score=model.score("text"))
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of five folds from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _fold_id(5) == 0
    model = fit_languages(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id", *alias_columns(held_out=is_held_out, found=model.identify("text"))
    )
    return predictions.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four most common types."""
    common_kinds = ("email", "ip", "card", "phone")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    annotated_docs = read_corpus_table(spark, data_dir).withColumn(
        "found", personal_data.find_spans("text")
    )
    return annotated_docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in common_kinds
        ),
        *alias_columns(
            base_sha256=F.sha2(format_spans(filter_spans(*common_kinds)), 256),
            spans=format_spans("found"),
        ),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    docs = read_corpus_table(spark, data_dir)
    chunks = packing.tokenize_into_pieces(
        docs, get_vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, reporting token count, digests and characters covered by token offsets."""
    bpe = ByteBpe.from_rank_file(get_vocabulary_path(BYTE_BPE_RANKS))
    encoded = read_corpus_table(spark, data_dir).select(
        "doc_id", bpe.round_trip("text").alias("tokens")
    )
    chars_covered = F.coalesce(
        F.try_element_at("tokens.ends", F.lit(-1)), F.lit(0)
    ).cast("bigint")
    return encoded.select(
        "doc_id",
        (F.length("tokens.ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        *alias_columns(
            ids_sha256=F.sha2("tokens.ids", 256),
            decoded_sha256=F.sha2("tokens.decoded", 256),
        ),
        chars_covered.alias("chars_covered"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using four-word shingles and a 0.85 similarity threshold."""
    config = SimilarityConfig(shingle_words=4, threshold=0.85)
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir), config)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ``vec_id`` is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and compute a digest of the remaining bytes."""
    deduplicated = split_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        *alias_columns(n_bytes=F.length("kept") + n_removed, n_removed=n_removed),
        *alias_columns(
            n_spans=F.size("removed").cast("bigint"), kept_sha256=F.sha2("kept", 256)
        ),
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
