from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthloom.llm.repeats import split_repeated_spans, remove_repeats
from growthloom.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, sorted_suffixes
from growthloom.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text

UNITS = st.sampled_from([b"a", b"\0", b"ab", b"\xffab\0"])


def brute_force_repeats(texts: list[str | None], length: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    rows = []
    for doc_id, data in enumerate(encoded):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        rows.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return rows


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None)
@given(st.lists(st.tuples(UNITS, st.integers(1, 200)), max_size=6))
def test_sorts_suffixes_with_long_common_prefixes(runs):
    text = b"".join(unit * count for unit, count in runs)
    buckets = sorted_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), bucket_suffixes=32
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@pytest.mark.parametrize("length, crowd", [(200, 2**15), (200, 8), (7, 64)])
def test_repeated_spans_match_brute_force(spark, length, crowd):
    rng = random.Random(0)
    passage = generate_text("passage", 120)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 100,
        "cd" * 101,
        "y" * 200,
        "z" * 201,
        passage,
        passage,
        "é" + "日本" * 90,
    ]
    for seed in range(80):
        start = rng.randrange(300)
        excerpt = passage[start : start + rng.choice([150, 199, 200, 201, 400])]
        texts.append(
            f"{generate_text(seed, rng.randint(0, 60))}{excerpt}{generate_text(-seed, rng.randint(0, 60))}"
        )
    split_text = generate_text("halves", 40)
    repeated_text = generate_text("twice", 40)
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        f"{repeated_text} {generate_text('long', 40_000)} {repeated_text}",
    ]
    spans_df = split_repeated_spans(
        create_documents_df(spark, texts), length, block_bytes=30_000, crowd=crowd
    )
    assert sorted(spans_df.collect()) == brute_force_repeats(texts, length)


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    shared = generate_text(0, 50)
    duplicate = generate_text(1, 50)
    # In UTF-8, é and è share their first byte, while é and © share their last byte.
    rows = [
        (f"é{shared}é", 1, 5, "a"),
        (f"©{shared}è", None, 6, "b"),
        (None, 2, None, None),
    ]
    rows += [(duplicate, 3, 7, "c")] * 2
    docs_df = create_local_df(
        spark, rows, "text string, doc_id bigint, block int, kept string"
    )
    cleaned_df = remove_repeats(docs_df)
    expected = [
        ("éé", 1, 5, "a"),
        ("©è", None, 6, "b"),
        ("", 2, None, None),
        *[("", 3, 7, "c")] * 2,
    ]
    assert cleaned_df.columns == docs_df.columns and Counter(
        map(tuple, cleaned_df.collect())
    ) == Counter(expected)


@pytest.mark.parametrize("texts", [[], [None], ["short", "short"]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    assert sorted(
        split_repeated_spans(create_documents_df(spark, texts)).collect()
    ) == brute_force_repeats(texts, 200)


def test_all_passes_reuse_single_text_shuffle(spark, sample_dir, capsys):
    cleaned_df = remove_repeats(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    cleaned_df.collect()
    cleaned_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
