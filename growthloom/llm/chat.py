r"""Format conversations as training text with a loss mask, using only native Spark expressions.

A message is ``<|im_start|>role\ntext<|im_end|>\n``. Consecutive turns with the same role are merged into one
message, separated by ``<|im_sep|>``. Within a text, ``<|`` is escaped as ``<\|`` (and ``<\|`` as ``<\\|``, and
so on), and roles are percent-encoded. This prevents marker injection and lets every turn be parsed back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import alias_columns
from growthloom.llm.batches import sanitize_text
from growthloom.operators.ranking import running_totals
from growthloom.sources.workspace import broadcast_if_small, checkpoint_df

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 1024

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_MAX_TURN_SENTINEL = 2**63 - 1


def format_chats(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per conversation: ``conv_id``, ``part``, ``is_whole``, ``n_messages``, the ``formatted`` text
    and ``loss_spans``, the code point offsets of each ``trained_role`` text (zero-based, end-exclusive).

    Turn numbers are integers, sorted with nulls last; ties are broken by role and text. A null role or text is
    treated as empty, duplicate rows are kept, and all rows with a null ``conv_id`` form one conversation.

    A conversation with more than ``turns_per_part`` rows is split into parts of about that size, regardless of
    gaps in its turn numbers, so that separate tasks can format them. Rows with the same turn number stay together
    unless they alone exceed that size, in which case a hash of role and text distributes them over adjacent parts.
    """
    turn_struct = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    rendered = F.transform(
        "messages",
        lambda msg: F.concat(
            _format_header(msg.role), _format_body(msg.texts), F.lit(END)
        ),
    )
    return (
        _assign_parts(turns, turns_per_part)
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "is_whole")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .withColumn("roles", F.transform("turns", lambda turn: F.url_encode(turn.role)))
        .withColumn("texts", F.transform("turns", lambda turn: escape(turn.text)))
        .withColumn("messages", _merged(F.col("roles"), F.col("texts")))
        .select(
            "conv_id",
            "part",
            "is_whole",
            F.size("messages").alias("n_messages"),
            F.array_join(rendered, "").alias("formatted"),
            _loss_spans(F.col("messages"), trained_role).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        texts = F.split(F.replace(message[1], F.lit(END)), re.escape(SEPARATOR))
        role = F.url_decode(message[0])
        return F.transform(
            texts, lambda text: F.struct(*alias_columns(role=role, text=unescape(text)))
        )

    messages = F.array_remove(F.split(formatted, re.escape(START)), "")
    return F.flatten(
        F.transform(
            F.transform(messages, lambda msg: F.split(msg, "\n", 2)), parse_message
        )
    )


def extract_trained_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract the original, unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span.start + 1, span.end - span.start)
        ),
    )


def escape(text: Column) -> Column:
    """Escape every potential marker prefix by inserting a backslash."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each row a ``part`` by turn rank. Only long conversations are ranked, without their text column."""
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN_SENTINEL))
    # Wrap the id in a struct to make the join key null-safe.
    keys = alias_columns(chat=F.struct("conv_id"), number=turn_number)
    df = turns.select(
        "conv_id",
        "turn",
        *keys,
        *alias_columns(role=sanitize_text("role"), text=sanitize_text("text")),
    )
    long_chats = checkpoint_df(
        df.groupBy("chat").count().filter(F.col("count") > turns_per_part)
    )
    long_chat_turns = df.join(broadcast_if_small(long_chats), "chat", "left_semi")
    tie_counts = checkpoint_df(
        long_chat_turns.groupBy("chat", "number").agg(F.count("*").alias("tied"))
    )
    ranks = checkpoint_df(
        running_totals(tie_counts, "chat", "number", "tied").drop("total")
    )

    salt = F.when(
        F.col("tied") > turns_per_part, F.pmod(F.xxhash64("role", "text"), "tied")
    )
    part = F.floor((F.col("before") + salt.otherwise(0)) / turns_per_part)
    ranked_df = df.join(broadcast_if_small(ranks), ["chat", "number"], "left")
    return ranked_df.withColumns(
        {"part": F.coalesce(part, F.lit(0)), "is_whole": F.isnull("tied")}
    )


def _merged(roles: Column, texts: Column) -> Column:
    """Merge consecutive turns with the same role into structs of ``role`` and ``texts``."""

    def add_turn(acc: Column, index: Column) -> Column:
        is_same_role = F.get(roles, index - 1) == roles[index]
        run_start = F.when(is_same_role, F.element_at(acc, -1).first).otherwise(index)
        completed_runs = F.when(
            is_same_role, F.slice(acc, 1, F.size(acc) - 1)
        ).otherwise(acc)
        return F.array_append(
            completed_runs,
            F.struct(*alias_columns(first=run_start, size=index - run_start + 1)),
        )

    empty_runs = F.array().cast("array<struct<first: int, size: int>>")
    runs = F.aggregate(F.sequence(F.lit(0), F.size(roles) - 1), empty_runs, add_turn)
    return F.transform(
        runs,
        lambda run: F.struct(
            *alias_columns(
                role=roles[run.first], texts=F.slice(texts, run.first + 1, run.size)
            )
        ),
    )


def _format_header(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def _format_body(texts: Column) -> Column:
    return F.array_join(texts, SEPARATOR)


def _loss_spans(messages: Column, trained_role: str) -> Column:
    """Compute the spans of ``trained_role`` texts by aggregating over the messages with a running offset."""

    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(*alias_columns(position=position, spans=spans))

    def add_message(acc: Column, message: Column) -> Column:
        is_trained = message.role == F.url_encode(F.lit(trained_role))

        def add_text(text_acc: Column, text: Column) -> Column:
            end = text_acc.position + F.length(text)
            updated_spans = F.array_append(
                text_acc.spans,
                F.struct(*alias_columns(start=text_acc.position, end=end)),
            )
            return make_state(
                end + len(SEPARATOR),
                F.when(is_trained, updated_spans).otherwise(text_acc.spans),
            )

        return F.aggregate(
            message.texts,
            make_state(
                acc.position + F.length(_format_header(message.role)), acc.spans
            ),
            add_text,
            lambda text_acc: make_state(
                text_acc.position - len(SEPARATOR) + len(END), text_acc.spans
            ),
        )

    return F.aggregate(
        messages, make_state(F.lit(0), F.array().cast(_SPANS_SCHEMA)), add_message
    ).spans
