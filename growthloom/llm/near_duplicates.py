"""Near-duplicate document detection using the exact Jaccard similarity of word shingles.

Shingles are counted across the corpus and ordered by frequency. A shingle unique to one document cannot
match, so most documents are pruned early: they share too few shingles to reach the threshold. The remaining
shingle sets are deduplicated and passed to the prefix join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growthloom.functions.columns import explode_rows, alias_columns
from growthloom.functions.sql import quoted
from growthloom.llm.batches import lengths_to_offsets, sanitize_text
from growthloom.llm.prefix_join import find_similar_components, find_similar_pairs
from growthloom.llm.shingles import shingle_sets
from growthloom.llm.text_blocks import BLOCK_BYTES, GlobalKeyCounter, TextBlocks
from growthloom.sources.workspace import checkpoint_df, stage_as_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of ``shingle_words``-word shingles reach a Jaccard ``threshold``.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words produces one shingle. Null or blank text produces none and never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction for integer arithmetic, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


class SimilarityJoin(NamedTuple):
    """All matches in a corpus. Documents with identical shingle sets form a class, identified by its smallest id.

    ``pairs`` has one row per pair of matching classes: ``a_id``, ``b_id`` (the larger) and their ``jaccard``
    similarity. ``members`` has each row's ``doc_id``, ``class_id`` and ``n_links`` (the number of other rows
    it matches).
    """

    pairs: DataFrame
    members: DataFrame


def similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarityJoin:
    """Find all matching pairs of distinct shingle sets, without expanding exact duplicates into pairs.

    Cost grows with the number of matches, about n² / 2 for a group of n near duplicates. If only the groups
    are needed, ``find_near_duplicate_groups`` is cheaper. Both handle rows the same way, and null ids sort last.
    """
    profiles, sets = _deduplicate_shingle_sets(
        docs, similarity, id_column, text_column, BLOCK_BYTES
    )
    class_sizes = profiles.groupBy("set_key").agg(F.count("*").alias("copies"))
    classes = checkpoint_df(
        sets.select("node", "set_key", "first").join(class_sizes, "set_key")
    )
    pairs = find_similar_pairs(sets, similarity.fraction)
    for side in "ab":
        side_classes = classes.select("node", "first", "copies").toDF(
            side, f"{side}_first", f"{side}_copies"
        )
        pairs = pairs.join(side_classes, side)
    pairs = stage_as_parquet(pairs, "class-links")

    endpoints = (
        {"node": F.col(src), "others": F.col(f"{dst}_copies")}
        for src, dst in ("ab", "ba")
    )
    match_counts = (
        pairs.select(explode_rows(endpoints))
        .groupBy("node")
        .agg(F.sum("others").alias("others"))
    )
    members = profiles.join(
        classes.join(match_counts, "node", "left"), "set_key"
    ).selectExpr(
        "identity.doc_id",
        "first.doc_id AS class_id",
        "copies - 1 + coalesce(others, 0) AS n_links",
    )
    singletons = profiles.filter("set_key IS NULL").selectExpr(
        "identity.doc_id", "identity.doc_id AS class_id", "0L AS n_links"
    )
    ids = alias_columns(
        a_id=F.least("a_first", "b_first").doc_id,
        b_id=F.greatest("a_first", "b_first").doc_id,
    )
    return SimilarityJoin(
        pairs.select(*ids, "jaccard"), members.unionByName(singletons)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Other columns are ignored. Every row is treated as a document, even if its id is duplicated or null.
    ``component_id`` is null only if every id in the component is null.
    """
    assignments = _assign_representatives(
        docs, similarity, id_column, text_column, block_bytes
    )
    return assignments.select(
        "identity.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Remaining ties on id are broken by a hash of the text.
    """
    duplicates = _assign_representatives(
        docs, similarity, id_column, text_column, BLOCK_BYTES
    ).filter("identity != leader")
    keyed_rows = docs.select(
        *alias_columns(identity=_row_key(id_column, text_column), row=F.struct("*"))
    )
    distinct_rows = keyed_rows.dropDuplicates(["identity"])
    return distinct_rows.join(
        duplicates.select("identity").distinct(), "identity", "left_anti"
    ).select("row.*")


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key from the id and text hash that sorts by id, nulls last."""
    doc_id = F.col(quoted(id_column))
    digest = F.xxhash64(quoted(text_column))
    return F.struct(
        *alias_columns(anonymous=doc_id.isNull(), doc_id=doc_id, digest=digest)
    )


def _deduplicate_shingle_sets(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    block_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return row profiles and distinct candidate sets, each set with a ``node`` id and smallest row key, ``first``."""
    row_key = _row_key(id_column, text_column)
    text = sanitize_text(quoted(text_column))
    blocks = TextBlocks.deal(
        docs.select(*alias_columns(identity=row_key, text=text)),
        "identity",
        block_bytes,
    )
    profiles = stage_as_parquet(
        _build_shingle_profiles(blocks, similarity), "shingle-profiles"
    )
    candidates = profiles.filter("set_key IS NOT NULL")
    sets = candidates.groupBy("set_key").agg(
        *alias_columns(
            first=F.min("identity"),
            size=F.max("n_shingles"),
            shared=F.first("shared", ignorenulls=True),
        )
    )
    return profiles, stage_as_parquet(
        sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )


def _assign_representatives(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    block_bytes: int,
) -> DataFrame:
    """Return each row's key (``identity``), ``n_shingles`` and the smallest key in its component (``leader``)."""
    profiles, sets = _deduplicate_shingle_sets(
        docs, similarity, id_column, text_column, block_bytes
    )
    components = find_similar_components(sets, similarity.fraction)
    set_components = checkpoint_df(
        sets.select("node", "set_key", "first").join(components, "node")
    )
    representatives = checkpoint_df(
        set_components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    members = profiles.filter("set_key IS NOT NULL").join(
        set_components.join(representatives, "component"), "set_key"
    )
    singletons = profiles.filter("set_key IS NULL").withColumn(
        "leader", F.col("identity")
    )
    columns = ["identity", "n_shingles", "leader"]
    return members.select(columns).unionByName(singletons.select(columns))


def _build_shingle_profiles(
    blocks: TextBlocks, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each row's ``n_shingles`` and, for match candidates, a digest of the shingle set as ``set_key``.

    Within a block, only the first row with a given set stores its ``shared`` shingles, rarest first.
    """
    counter = GlobalKeyCounter(blocks.n_blocks)
    threshold = similarity.fraction

    def extract_shingles(block: pa.Table, side_input: None) -> Sequence:
        shingles, _ = shingle_sets(block["text"], similarity.shingle_words)
        return shingles, np.ones(len(shingles))

    def profile_block(block: pa.Table, counts: pa.Table) -> Sequence:
        shingles, bounds = shingle_sets(block["text"], similarity.shingle_words)
        magnitudes = counter.magnitudes(shingles, counts)[:, 0]
        sizes = np.diff(bounds)
        n_shared = np.diff(lengths_to_offsets(magnitudes > 1)[bounds])
        is_candidate = (sizes > 0) & (
            n_shared * threshold.denominator >= sizes * threshold.numerator
        )
        keys = [None] * len(block)
        shared = [None] * len(block)
        seen = set()
        for row in np.flatnonzero(is_candidate):
            row_slice = slice(bounds[row], bounds[row + 1])
            keys[row] = xxhash.xxh3_128_digest(shingles[row_slice])
            if keys[row] not in seen:
                seen.add(keys[row])
                rarest_first = np.argsort(magnitudes[row_slice], kind="stable")
                shared[row] = shingles[row_slice][rarest_first[-n_shared[row] :]].view(
                    np.int64
                )
        return (
            block["identity"],
            sizes,
            pa.array(keys, pa.binary()),
            pa.array(shared, pa.list_(pa.int64())),
        )

    profile_fields = StructType.fromDDL(
        "n_shingles bigint, set_key binary, shared array<bigint>"
    )
    schema = StructType([blocks.rows.schema["identity"], *profile_fields])
    return blocks.each(profile_block, schema, counter.take(blocks, extract_shingles))
