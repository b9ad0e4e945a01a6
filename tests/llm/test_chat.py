"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from growthloom.llm import chat
from growthloom.sources.tables import create_local_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def formatted(spark, rows, **settings):
    chats = chat.format_chats(create_local_df(spark, rows, TURNS_SCHEMA), **settings)
    trained_texts = chat.extract_trained_texts("formatted", "loss_spans")
    parsed_columns = {"turns": chat.parse_turns("formatted"), "trained": trained_texts}
    return chats.withColumns(parsed_columns).orderBy("conv_id", "part").collect()


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [(1, 2, "assistant", "é😀"), (1, 0, "user", "hi")]
    rows += [(1, 3, "assistant", "ok"), (1, 1, "user", "there")]
    (result,) = formatted(spark, rows)
    assert result.formatted == (
        "<|im_start|>user\nhi<|im_sep|>there<|im_end|>\n<|im_start|>assistant\né😀<|im_sep|>ok<|im_end|>\n"
    )
    assert result.n_messages == 2
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        "é😀",
        "ok",
    ]


def test_escapes_special_tokens_in_text_and_role(spark):
    rng = random.Random(0)
    fragments = [
        chat.START,
        chat.END,
        chat.SEPARATOR,
        "<",
        "|",
        "\\",
        "<\\|",
        ">",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "é",
    ]
    roles = ["user", "assistant", "assistant", "tool\n<|im_end|>", "a b+%"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(8)
        ]
        for _ in range(40)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(chats)
        for turn, message in enumerate(turns)
    ]
    for result, turns in zip(formatted(spark, rows), chats, strict=True):
        assert [tuple(turn) for turn in result.turns] == turns
        assert result.trained == [text for role, text in turns if role == "assistant"]
        assert result.formatted.count(chat.START) == result.n_messages


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
    ]
    null_id_chat, first_chat = formatted(spark, rows)
    assert null_id_chat.trained == [long_text]
    assert first_chat.turns == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (7, 10 * turn, ("user", "assistant")[turn % 2], str(turn))
        for turn in range(100)
    ]
    sparse_rows = [(1, 0, "user", "a"), (1, 10**12, "user", "b")]
    short_chat, *parts = formatted(spark, rows + sparse_rows, turns_per_part=10)
    assert short_chat.is_whole and len(short_chat.turns) == 2
    assert max(len(part.turns) for part in parts) <= 11 and not any(
        part.is_whole for part in parts
    )
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        row[2:] for row in rows
    ]


def test_limits_part_size_when_turn_numbers_are_skewed(spark):
    turn_numbers = [*range(100), 10**15, None]
    rows = [(None, turn, "user", str(turn)) for turn in turn_numbers]
    parts = formatted(spark, rows, turns_per_part=10)
    assert [len(part.turns) for part in parts] == [10] * 10 + [2]
    assert [turn.text for part in parts for turn in part.turns] == list(
        map(str, turn_numbers)
    )


def test_ranks_oversized_conversation_by_range(spark):
    turns = spark.range(110_000).selectExpr(
        "bigint(NULL) conv_id", "id * id turn", "'user' role", "'a' text"
    )
    sizes = chat.format_chats(turns, turns_per_part=100).select(
        "part", F.size(chat.parse_turns("formatted"))
    )
    assert sorted(sizes.collect()) == [(part, 100) for part in range(1100)]


def test_splits_hot_turn_number_across_parts_preserving_turn_order(spark):
    hot_texts = [str(number) for number in range(300)]
    rows = [
        (1, 0, "user", "first"),
        *((1, 1, "user", text) for text in hot_texts),
        (1, 2, "user", "last"),
    ]
    parts = formatted(spark, rows, turns_per_part=20)
    first, *middle, last = (turn.text for part in parts for turn in part.turns)
    assert (first, sorted(middle), last) == ("first", sorted(hot_texts), "last")
    assert max(len(part.turns) for part in parts) < 40


def test_handles_empty_input_and_column_name_collisions_without_python_udfs(
    spark, capsys
):
    assert formatted(spark, []) == []
    turns = create_local_df(
        spark,
        [(1, 0, "user", "a", 5, "x", 9)],
        f"{TURNS_SCHEMA}, part int, turns string, low int",
    )
    result = chat.format_chats(turns)
    assert result.first().formatted == "<|im_start|>user\na<|im_end|>\n"
    result.explain()
    assert "Python" not in capsys.readouterr().out
