from __future__ import annotations

import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from growthloom.llm.byte_bpe import ByteBpe, bytes_to_unicode
from growthloom.llm.plans import BYTE_BPE_RANKS, PACKING_TOKENIZER
from growthloom.llm.tokens import token_ids, get_vocabulary_path
from growthloom.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    evaluate_per_text,
    generate_text,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        *" \n\t\r.,'-1é́\xa0 \x85\x1c日😀",
        "  ",
        "the",
        "'s",
        "'ll",
        "Σ",
        "ing",
    ]
    fragments.append("<|endoftext|>")
    random_texts = ["".join(rng.choices(fragments, k=20)) for _ in range(2000)]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(0, 300) * 1200,
    ]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_rank_file(get_vocabulary_path(BYTE_BPE_RANKS))


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_per_word_token_ids_match_full_text_tokenization(spark, texts):
    path = get_vocabulary_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (
        list(map(unpacked, evaluate_per_text(spark, texts, token_ids("text", path))))
        == expected
    )


def test_word_cache_evicts_newer_entries_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or [[len(word)] for word in words],
        max_bytes=60,
    )
    for text in ["a bb bb", "a bb", "a ccc", "a bb"]:
        ids, offsets = cache.encode(pa.array([text, None]))
        assert ids.sum() == len(text) and offsets.tolist() == [0, len(ids), len(ids)]
    assert cache_misses == ["a", " bb", " ccc", " bb"]


def test_bytes_to_unicode_matches_byte_level_alphabet():
    assert sorted(bytes_to_unicode()) == sorted(pre_tokenizers.ByteLevel.alphabet())


def test_byte_bpe_matches_tiktoken_and_decodes_losslessly(spark, bpe, texts):
    lines = map(
        bytes.split, Path(get_vocabulary_path(BYTE_BPE_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = (
        create_documents_df(spark, texts)
        .coalesce(2)
        .withColumn("ids", bpe.encode("text").ids)
    )
    for row in encoded_df.withColumn("decoded", bpe.decode("ids")).collect():
        assert unpacked(row.ids) == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")


def test_offsets_match_reference_tokenizer(spark, bpe):
    tokenizer = Tokenizer.from_str(bpe.definition)
    for text, encoded in zip(
        EDGE_CASE_TEXTS, evaluate_per_text(spark, EDGE_CASE_TEXTS, bpe.encode("text"))
    ):
        assert (
            list(zip(encoded.starts, encoded.ends))
            == tokenizer.encode(text or "").offsets
        )


def test_round_trip_matches_encode_and_returns_original_bytes(spark, bpe):
    combined_col = F.struct(bpe.round_trip("text"), bpe.encode("text"))
    for text, (round_trip, encoded) in zip(
        EDGE_CASE_TEXTS,
        evaluate_per_text(spark, EDGE_CASE_TEXTS, combined_col),
        strict=True,
    ):
        assert tuple(round_trip) == (*encoded, (text or "").encode())


def test_decoding_handles_split_characters_unknown_ids_and_nulls(spark, bpe):
    encoded_df = create_documents_df(spark, ["a😀b"]).withColumns(
        {"starts": F.lit(0), "ids": bpe.encode("text").ids}
    )
    truncated_ids = F.substring("ids", 1, 8)
    row = encoded_df.select(
        bpe.token_texts("ids"),
        bpe.token_texts(truncated_ids),
        bpe.decode(truncated_ids),
        bpe.decode(F.lit(b"\xff" * 4)),
        bpe.decode(F.lit(None).cast("binary")),
    ).first()
    assert tuple(row) == (["a", "", "😀", "b"], ["a", "�"], "a�", "�", "")
    assert evaluate_per_text(spark, [], bpe.encode("text")) == []
