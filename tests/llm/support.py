"""Small DataFrames and synthetic texts for the corpus tests."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from growthloom.sources.tables import create_local_df

# Synthetic edge cases for tokenizers and offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces \n\n\tand\ttabs \r\n end  ",
    "It's, isn't it... we'll see.'s 1,000.50 x.,y",
    "naïve café é ́ ΣΑΣ İstanbul ß",
    "日本語のテキスト 😀👍🏽 \U0010ffff",
    "a \xa0 b  c 　　d \x85e \x1cf ᠎ g      h",
    "nul\x00byte \x00 and <|endoftext|> marker",
    "x" * 5000,
]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def evaluate_per_text(
    spark: SparkSession, texts: Iterable[str | None], expr: Column
) -> list:
    """Evaluate an expression over the ``text`` column and return the results in input order."""
    rows = (
        create_documents_df(spark, texts).coalesce(2).select("doc_id", expr).collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]


def generate_words(seed: object, count: int) -> list[str]:
    """Generate random lowercase words that are unlikely to repeat."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    """Join the output of ``generate_words`` with spaces."""
    return " ".join(generate_words(seed, count))


def find_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
