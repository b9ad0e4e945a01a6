"""Score toxicity with a weighted clause grammar and an insult lexicon learned from labelled text."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthloom.functions.columns import constant_array, alias_columns
from growthloom.functions.draws import fast_hash_uniform
from growthloom.functions.sql import quoted
from growthloom.llm.abuse_grammar import (
    CLASS_WORDS,
    SEED_WORDS,
    Symbol,
    build_clause_grammar,
)
from growthloom.llm.batches import lengths_to_offsets, map_slices, sanitize_text
from growthloom.llm.transducers import ArcTable
from growthloom.llm.word_cache import WordCache
from growthloom.sources.workspace import (
    broadcast_if_small,
    checkpoint_df,
    stage_as_parquet,
)

MAX_TRAINING_ROWS = 40_000
MAX_LEXICON_WORDS = 20_000
SEED_WEIGHTS = {Symbol.INSULT: 0.6, Symbol.HARM: 0.65}
# A stem is a word prefix. A word matched only by its stem gets STEM_SHARE times the stem's weight.
STEM_LENGTHS = range(4, 11)
STEM_SHARE = 0.6

# Priors: one word in 3,000 is an insult, and 90% of the documents containing it are labelled toxic.
_INSULT_ODDS, _INSULT_PRECISION = 1 / 3000, 0.9
_MIN_WEIGHT, _CERTAIN_WEIGHT = 0.05, 0.99
_CANDIDATES_PER_DOCUMENT = 3
_MAX_INSULT_LENGTH = 64

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:'\p{L}++)?"
_TOKEN_PATTERN = regex.compile(rf"{_WORD_PATTERN}|\n|\S")


@dataclass(frozen=True)
class ToxicityModel:
    """Learned weights in [0, 1] for ``insults`` and ``stems``. The seed words always apply."""

    insults: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)

    def score(self, text: Column | str) -> Column:
        """Return the probability that any clause in the full text is abusive, or 0 for null or empty text."""
        grammar = build_clause_grammar()
        return map_slices(sanitize_text(text), lambda: _Scorer(grammar, self), "double")


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_words: int = MAX_LEXICON_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn up to ``max_words`` insults from at most ``max_rows`` rows of ``labels_df``, sampled by id hash.

    A word's weight is the posterior probability that it is an insult, given its toxic and clean document
    counts. Only the top-ranked words of each toxic document are kept, which excludes harmless words from
    widely duplicated toxic text. Exact duplicates count once. Rows with a null id or a label other than 0 or
    1 are ignored, and nothing is learned unless both classes are present.

    Individual inflections of an insult may be too rare to learn, so up to ``max_words`` stems are learned
    the same way from documents with no high-confidence insult. Stems also match unseen inflections.
    """
    examples_df = _sample_training_examples(
        docs_df, labels_df, max_rows, id_column, text_column, label_column
    )
    insults = _select_predictive_words(examples_df, _CANDIDATES_PER_DOCUMENT, max_words)
    confident_insults = constant_array(
        [word for word, weight in insults.items() if weight > _CERTAIN_WEIGHT]
    )
    unmatched_df = examples_df.filter(
        ~F.arrays_overlap("words", confident_insults.cast("array<string>"))
    )
    stems = F.array_distinct(F.flatten(F.transform("words", _extract_stems)))
    return ToxicityModel(
        insults,
        _select_predictive_words(unmatched_df.withColumn("words", stems), 1, max_words),
    )


def _extract_stems(word: Column) -> Column:
    lengths = F.filter(
        constant_array(STEM_LENGTHS), lambda length: length < F.length(word)
    )
    return F.transform(lengths, lambda length: F.left(word, length.cast("int")))


def _select_predictive_words(
    examples_df: DataFrame, top_k: int, max_words: int
) -> dict[str, float]:
    """Return weights for the ``words`` that rank in the ``top_k`` of at least one toxic example."""
    n_examples, n_toxic = examples_df.selectExpr("count(*)", "count_if(toxic)").first()
    if not 0 < n_toxic < n_examples:
        return {}

    occurrences_df = examples_df.select(
        "example", "toxic", F.explode("words").alias("word")
    )
    candidates_df = (
        occurrences_df.groupBy("word")
        .agg(_insult_log_odds(n_toxic / n_examples).alias("log_odds"))
        .withColumn("weight", 1 / (1 + F.exp(-F.col("log_odds"))))
        .filter(
            (F.col("weight") >= _MIN_WEIGHT) & (F.length("word") <= _MAX_INSULT_LENGTH)
        )
    )
    rank_order = (F.desc("log_odds"), F.length("word").desc(), "word")
    top_words_df = (
        occurrences_df.filter("toxic")
        .join(broadcast_if_small(checkpoint_df(candidates_df)), "word")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("example").orderBy(*rank_order)),
        )
        .filter(F.col("place") <= top_k)
        .select("word", "weight", "log_odds")
        .distinct()
    )
    lexicon = top_words_df.orderBy(*rank_order).take(max_words)
    return {entry.word: entry.weight for entry in lexicon}


def _sample_training_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Return the distinct ``words`` and ``toxic`` label of sampled texts, deduplicated by text and label."""
    join_key = F.col(quoted(id_column)).alias("key")
    label = F.col(quoted(label_column)).cast("double")
    valid_df = (
        labels_df.filter(label.isin(0, 1))
        .select(join_key, (label == 1).alias("toxic"))
        .dropna()
    )
    uniform = fast_hash_uniform("toxicity", "key")
    sample_df = (
        valid_df.filter(uniform * valid_df.count() < max_rows)
        .orderBy(uniform, "toxic")
        .limit(max_rows)
    )
    text = F.replace(F.lower(sanitize_text("text")), F.lit("’"), F.lit("'"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    examples_df = (
        docs_df.select(join_key, F.col(quoted(text_column)).alias("text"))
        .join(F.broadcast(sample_df), "key")
        .select("text", "toxic")
        .distinct()
        .select("toxic", *alias_columns(example=F.xxhash64("text"), words=words))
    )
    return stage_as_parquet(examples_df, "toxicity-examples")


def _insult_log_odds(toxic_rate: float) -> Column:
    """Return the posterior log-odds that a word is an insult rather than independent of the label."""
    precision = max(_INSULT_PRECISION, (1 + toxic_rate) / 2)
    return (
        math.log(_INSULT_ODDS)
        + F.count_if("toxic") * math.log(precision / toxic_rate)
        + F.count_if(~F.col("toxic")) * math.log((1 - precision) / (1 - toxic_rate))
    )


class _Scorer:
    """Scores a batch of texts by mapping words to symbols and running the grammar on candidate clauses."""

    def __init__(self, grammar: ArcTable, model: ToxicityModel):
        entries = {"": (Symbol.WORD, 0.0), "\n": (Symbol.LINE_END, 0.0)}
        entries |= {
            word: (Symbol.INSULT, weight) for word, weight in model.insults.items()
        }
        entries |= {
            f"{stem}-": (Symbol.INSULT, STEM_SHARE * weight)
            for stem, weight in model.stems.items()
        }
        for symbol, words in SEED_WORDS.items():
            min_weight = SEED_WEIGHTS[symbol]
            entries |= {
                word: (symbol, max(min_weight, model.insults.get(word, 0)))
                for word in words.split()
            }
        entries |= {
            word: (symbol, 0.0)
            for symbol, words in CLASS_WORDS.items()
            for word in words.split()
        }
        self._numbers = {word: entry_id for entry_id, word in enumerate(entries)}
        self._symbols = np.array([symbol for symbol, _ in entries.values()], np.uint8)
        self._weights = np.array([weight for _, weight in entries.values()])
        self._stem_starts = {stem[: STEM_LENGTHS.start] for stem in model.stems}
        self._grammar = grammar
        self._words = WordCache(self._entry_numbers)

    def __call__(self, texts: pa.Array) -> pa.Array:
        entry_ids, offsets = self._words.encode(texts)
        symbols = self._symbols.take(entry_ids)
        weights = self._weights.take(entry_ids)
        line_offsets = np.union1d(
            offsets, np.flatnonzero(symbols == Symbol.LINE_END) + 1
        )
        clause_offsets = np.union1d(
            line_offsets, np.flatnonzero(symbols == Symbol.CLAUSE_END) + 1
        )
        candidates = np.unique(
            _find_segment_indices(clause_offsets, np.flatnonzero(weights))
        )
        starts = clause_offsets[candidates]
        ends = clause_offsets[candidates + 1]

        # A quotation can span multiple clauses, but never continues past the end of a line.
        quotes_before = lengths_to_offsets(symbols == Symbol.QUOTE)
        open_quotes = (
            quotes_before[starts]
            - quotes_before[line_offsets[_find_segment_indices(line_offsets, starts)]]
        ) % 2

        clean_probs = np.ones(len(texts))
        for row, start, end, in_quote in zip(
            _find_segment_indices(offsets, starts), starts, ends, open_quotes.tolist()
        ):
            clause = [Symbol.QUOTE] * in_quote + symbols[start:end].tolist()
            word_weights = [0.0] * in_quote + weights[start:end].tolist()
            clean_probs[row] *= 1 - self._grammar.best_weight(
                clause, word_weights, int(Symbol.ABUSE)
            )
        return pa.array(1 - clean_probs)

    def _entry_numbers(self, words: list[str]) -> Iterator[list[int]]:
        for word in words:
            yield [
                self._entry_number(token)
                for token in _TOKEN_PATTERN.findall(word.lower().replace("’", "'"))
            ]

    def _entry_number(self, token: str) -> int:
        """Return the token's lexicon entry id, or that of a matching stem with a higher insult weight."""
        entry_id = self._numbers.get(token, 0)
        if token[: STEM_LENGTHS.start] not in self._stem_starts:
            return entry_id
        if self._symbols[entry_id] not in (Symbol.WORD, Symbol.INSULT):
            return entry_id
        stem_ids = (
            self._numbers.get(f"{token[:length]}-", 0)
            for length in STEM_LENGTHS
            if length < len(token)
        )
        return max((entry_id, *stem_ids), key=self._weights.item)


def _find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1
