from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from growthloom.llm import fingerprints
from growthloom.llm.fingerprints import compute_sketch
from growthloom.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    evaluate_per_text,
    generate_text,
    generate_words,
)


def compare_fingerprints(spark, pairs):
    pairs_df = create_local_df(spark, pairs, "first string, second string")
    sketches_df = pairs_df.select(
        compute_sketch("first").alias("a"), compute_sketch("second").alias("b")
    )
    return sketches_df.select(
        fingerprints.estimate_jaccard("a", "b").alias("resemblance"),
        fingerprints.estimate_containment("a", "b").alias("containment"),
        fingerprints.estimate_cardinality("a").alias("size"),
    )


def test_long_text_sketch_is_bottom_k_shingle_hashes(spark):
    words = generate_words(0, 7000) * 2
    rows = [(words[i : i + 5],) for i in range(len(words) - 4)]
    shingles_df = create_local_df(spark, rows, "words array<string>")
    hashes = sorted(
        {value for (value,) in shingles_df.select(F.xxhash64("words")).collect()}
    )
    text = " ".join(words)
    assert (
        evaluate_per_text(spark, [text, f" {text.upper()}\n"], compute_sketch("text"))
        == [hashes[:128]] * 2
    )
    assert evaluate_per_text(spark, [text], compute_sketch("text", k=10_000)) == [
        hashes
    ]


def test_estimates_for_small_sets_are_exact(spark):
    pairs = [
        (generate_text(0, 14), generate_text(0, 44)),
        ("a b", "a  B"),
        ("a b", "ab"),
        (None, " "),
        ("a", None),
    ]
    assert compare_fingerprints(spark, pairs).collect() == [
        (0.25, 1, 10),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_for_large_sets_are_unbiased(spark):
    word_lists = (generate_words(seed, 4004) for seed in range(40))
    pairs = [(" ".join(words[:2004]), " ".join(words[1000:])) for words in word_lists]
    jaccard, containment, cardinality = (
        compare_fingerprints(spark, pairs).groupBy().avg().first()
    )
    assert jaccard == pytest.approx(0.25, abs=0.02)
    assert containment == pytest.approx(0.5, abs=0.03)
    assert cardinality == pytest.approx(2000, rel=0.05)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_words(0, 1004)
    rows = [(None, " ".join(words[i : i + 104])) for i in range(0, 1000, 100)] * 2 + [
        ("blank", None)
    ]
    sketches_df = create_local_df(spark, rows, "hash string, text string").withColumn(
        "sketch", compute_sketch("text")
    )
    (full_sketch,) = evaluate_per_text(spark, [" ".join(words)], compute_sketch("text"))
    assert dict(fingerprints.merge_sketches_by(sketches_df, ["hash"]).collect()) == {
        None: full_sketch,
        "blank": [],
    }


def test_sketch_handles_edge_cases_and_empty_input_without_python_udfs(spark, capsys):
    actual = evaluate_per_text(
        spark, EDGE_CASE_TEXTS, fingerprints.sketch_to_hex(compute_sketch("text"))
    )
    assert (
        actual[:3] == [""] * 3
        and len(actual[3]) == 16
        and len(set(actual)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert evaluate_per_text(spark, [], compute_sketch("text")) == []
    create_documents_df(spark, ["a"]).repartition(2).select(
        compute_sketch("text")
    ).explain()
    assert "Python" not in capsys.readouterr().out
