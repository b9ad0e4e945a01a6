"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007), using only native Spark expressions.

A sketch is the sorted array of the ``k`` smallest 64-bit hashes of a set. Sketches of subsets merge into the
sketch of their union. Estimates are exact for sets of fewer than ``k`` shingles, and otherwise have a
standard error of about ``1 / sqrt(k)``. Always pass the same ``k`` that was used to build the sketches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.sql import quoted
from growthloom.llm.batches import sanitize_text

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_SHINGLES_PER_PART = 2048
_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text, ignoring differences in case and whitespace.

    A text with fewer than ``shingle_words`` words produces one shingle; null or blank text produces none.
    Long texts are sketched in chunks, which are then merged.
    """

    def sketch_words(words: Column) -> Column:
        n_shingles = F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + (_SHINGLES_PER_PART - 1), n_shingles)
            )
            hashes = F.transform(
                starts, lambda start: F.xxhash64(F.slice(words, start, shingle_words))
            )
            return merge_sketches(acc, hashes, k)

        chunk_starts = F.sequence(F.lit(1), n_shingles, F.lit(_SHINGLES_PER_PART))
        empty = F.array().cast("array<bigint>")
        return F.when(
            F.size(words) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return _evaluate_once(
        F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(r"\S+"), 0),
        sketch_words,
    )


def merge_sketches(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Merge two sketches into the sketch of their sets' union."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in each group, such as all documents from one source. Null keys form their own group.

    Each task emits only its ``k`` smallest hashes per group, so groups can be arbitrarily large.
    """
    group_key = F.struct(*map(quoted, keys))
    hashes = df.select(
        group_key.alias("key"), F.explode_outer(quoted(column)).alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.distinct().withColumn("place", rank).filter(F.col("place") <= k)
    merged = bottom_k.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("merged")
    )
    return merged.select("key.*", F.col("merged").alias(column))


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two sets from their sketches. Returns 1 if both are empty."""
    return _intersection_fraction(F.array_union(left, right), left, right, k)


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` contained in ``reference``. Returns 1 if ``query`` is empty.

    Returns null if ``reference`` is so much larger that its sketch's hash range covers no shingle of ``query``.
    """
    return _intersection_fraction(query, query, reference, k)


def estimate_cardinality(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct elements in the sketched set."""
    sampling_fraction = _sketch_threshold(sketch, k) / 2.0**64 + 0.5
    return F.when(F.size(sketch) < k, F.size(sketch)).otherwise(
        (k - 1) / sampling_fraction
    )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode the sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _sketch_threshold(sketch: Column | str, k: int) -> Column:
    """Return the threshold up to which the sketch retains every hash in its set."""
    return F.coalesce(F.get(sketch, k - 1), F.lit(_MAX_HASH))


def _intersection_fraction(
    hashes: Column | str, left: Column | str, right: Column | str, k: int
) -> Column:
    threshold = F.least(_sketch_threshold(left, k), _sketch_threshold(right, k))
    n_comparable = F.size(F.filter(hashes, lambda value: value <= threshold))
    fraction = F.try_divide(F.size(F.array_intersect(left, right)), n_comparable)
    return F.when(F.size(hashes) == 0, 1.0).otherwise(fraction)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), func)[0]
