"""Check the built-in reports against Python reference implementations on sample and synthetic edge-case documents."""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growthloom.llm import plans
from growthloom.llm.near_duplicates import SimilarityConfig
from growthloom.llm.tokens import get_vocabulary_path
from growthloom.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.llm.test_near_duplicates import brute_force_duplicate_clusters
from tests.llm.test_personal_data import TEST_CARD_NUMBER, REFERENCE_RULES

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[str]:
    sample_texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    pii_text = f"😀 me@mail.test, 10.0.0.1, {TEST_CARD_NUMBER} or +1 (555) 010-0199"
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        pii_text,
        pii_text,
        generate_text("long", 6000),
        generate_text("long", 5800).upper(),
    ]
    return [text or "" for text in sample_texts + synthetic_texts]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    colliding_columns = dict.fromkeys(
        ["found", "tokens", "kept", "length", "start", "identity"], F.lit(1)
    )
    docs_df = create_documents_df(spark, [text or None for text in texts]).withColumns(
        colliding_columns
    )
    docs_df.coalesce(2).write.parquet(f"{path}/documents.parquet")
    return path


def sha256_hex(data: bytes) -> str:
    return sha256(data).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_personal_data_report(spark, folder, texts):
    for row, text in zip(
        sorted(plans.personal_data_report(spark, folder).collect()), texts, strict=True
    ):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        formatted_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        ]
        counts = Counter(kind for kind, _, _ in spans)
        assert row[1:6] == (
            *(counts[kind] for kind in REFERENCE_RULES),
            sha256_hex(",".join(formatted_spans).encode()),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_packing_layout(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(plans.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    ids_by_doc = [[*encoding.ids, plans.END_OF_DOCUMENT_ID] for encoding in encodings]
    packed_counts = [0] * len(texts)
    sequences = defaultdict(list)
    for piece in plans.packing_layout(spark, folder).orderBy("start").collect():
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[piece.start : piece.start + piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert packed_counts == list(map(len, ids_by_doc))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 4096
    assert sum(packed_counts) > 0.95 * 4096 * len(sequences)


def test_byte_bpe_round_trip(spark, folder, texts):
    lines = Path(get_vocabulary_path(plans.BYTE_BPE_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row, text in zip(
        sorted(plans.byte_bpe_round_trip(spark, folder).collect()), texts, strict=True
    ):
        ids = encoding.encode_ordinary(text)
        assert row[1:] == (
            len(ids),
            sha256_hex(pack_token_ids(ids)),
            sha256_hex(text.encode()),
            len(text),
        )


def test_near_duplicate_report(spark, folder, texts):
    report_df = plans.near_duplicate_report(spark, folder)
    assert sorted(report_df.collect()) == brute_force_duplicate_clusters(
        texts, SimilarityConfig(4, 0.85)
    )


def test_repeated_text_report(spark, folder, texts):
    encoded = [text.encode() for text in texts]
    window_counts = Counter(
        data[i : i + 200] for data in encoded for i in range(len(data) - 199)
    )
    for row, data in zip(
        sorted(plans.repeated_text_report(spark, folder).collect()),
        encoded,
        strict=True,
    ):
        repeat_mask = np.zeros(len(data), int)
        for i in range(len(data) - 199):
            if window_counts[data[i : i + 200]] > 1:
                repeat_mask[i : i + 200] = 1
        retained_bytes = np.frombuffer(data, np.uint8)[repeat_mask == 0].tobytes()
        assert row[1:] == (
            len(data),
            repeat_mask.sum(),
            (np.diff(repeat_mask, prepend=0) == 1).sum(),
            sha256_hex(retained_bytes),
        )


def test_nearest_neighbours(spark, tmp_path):
    vectors = (
        np.random.default_rng(0).normal(size=(500, 16)).astype(np.float32).astype(float)
    )
    rows = [*enumerate(vectors.tolist()), (500, None), (520, [0.0] * 16)]
    vectors_df = create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    results = sorted(plans.nearest_neighbours(spark, str(tmp_path)).collect())
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    exact_top_k = np.argsort(-dot_products, axis=1)[:, :20]
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 500, 20) for rank in range(1, 21)
    ]
    assert [row.score for row in results] == pytest.approx(
        [dot_products[row[::2]] for row in results], rel=1e-12
    )
    assert np.mean([row.vec_id in exact_top_k[row.query_id] for row in results]) > 0.99
