from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growthloom.llm.packing import (
    pack_pieces,
    plan_patterns,
    build_sequences,
    tokenize_into_pieces,
)
from growthloom.llm.plans import PACKING_TOKENIZER
from growthloom.llm.tokens import get_vocabulary_path
from growthloom.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)))
def test_patterns_pack_each_piece_exactly_once_for_any_histogram(histogram):
    patterns = plan_patterns(histogram, 50)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * copies for length, copies in pattern.contents)
            <= 50
        )
        packed_counts.update(
            {length: copies * pattern.count for length, copies in pattern.contents}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_patterns_fill_shortest_pack_first():
    patterns = plan_patterns({7: 1, 5: 1, 3: 1}, 10)
    assert [pattern.contents for pattern in patterns] == [((5, 1), (3, 1)), ((7, 1),)]
    assert sum(pattern.count for pattern in plan_patterns({3: 1000}, 10)) == 334


def test_sequences_are_contiguous_and_nearly_full_with_skewed_lengths(spark):
    rng = random.Random(0)
    rows = [(i, min(1 + int(rng.expovariate(0.05)), 128), -1, "x") for i in range(2000)]
    rows += [(None, 17, None, None)] * 1000
    pieces_df = create_local_df(
        spark, rows, "id int, length int, rank int, offset string"
    )
    packed = pack_pieces(pieces_df, 128, pieces_per_salt=50).collect()
    assert Counter(row[:3] for row in packed) == Counter(row[:3] for row in rows)

    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= 128 and sum(
        sequence_lengths.values()
    ) > 0.99 * 128 * len(sequence_lengths)
    assert Counter(
        pack_pieces(pieces_df.repartition(3), 128, pieces_per_salt=50).collect()
    ) == Counter(packed)


def test_packing_emits_each_token_exactly_once(spark):
    path = get_vocabulary_path(PACKING_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 3000), "a " * 63, "a " * 64]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"length": F.lit(0), "ids": F.lit(0)}
    )
    pieces_by_doc = defaultdict(dict)
    for row in build_sequences(
        pack_pieces(tokenize_into_pieces(docs_df, path, end_id=2, capacity=64), 64)
    ).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == row.n_tokens <= 64
        for doc_id, start, piece in zip(
            row.doc_ids, row.starts, np.split(ids, np.cumsum(row.lengths))
        ):
            pieces_by_doc[doc_id][start] = piece.tolist()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert pieces_by_doc[doc_id] == {
            i: expected[i : i + 64] for i in range(0, len(expected), 64)
        }


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, []), get_vocabulary_path(PACKING_TOKENIZER), end_id=2
    )
    assert build_sequences(pack_pieces(pieces_df)).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_df(spark, [(0,), (None,), (9,), (8,)], "length int"),
            capacity=8,
        )
