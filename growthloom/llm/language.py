"""Language identification using a byte-level convolutional network over every window of a text."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthloom.functions.columns import alias_columns
from growthloom.functions.draws import fast_hash_uniform
from growthloom.functions.sql import quoted
from growthloom.llm.batches import (
    build_byte_mask,
    flatten_bytes,
    map_slices,
    concat_ranges,
    sanitize_text,
)
from growthloom.llm.byte_network import PADDING, ByteNetwork, train
from growthloom.sources.workspace import broadcast_if_small, checkpoint_df

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_TRAINING_WINDOWS = 40_000
TRAINING_STEPS = 1500
MIN_SCORE = 0.4

# Possible UTF-8 lead bytes of a letter. Outside ASCII, the lead byte roughly identifies the script.
_LETTER_LEAD_BYTES = string.ascii_letters.encode() + bytes(range(0xC2, 0xF5))


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``languages``, plus the letter lead bytes that were absent from its training data."""

    languages: Sequence[str]
    network: ByteNetwork | None
    unseen_starts: bytes = b""

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``lang`` for the full text and its ``score``.

        The score is the language's mean probability over the text's windows, weighted by window length.
        Softmax is overconfident on scripts not seen in training, so those characters score 0. Ties are broken
        alphabetically. Returns ``und`` with score 0 if the text is null or has no letters, or if the model
        had no labelled training data.
        """
        valid_text = F.when(sanitize_text(text).rlike(r"\p{L}"), sanitize_text(text))
        return map_slices(
            valid_text, lambda: self._identify, "lang string, score double"
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network is not None:
            windows, row_indices, weights = _split_into_windows(texts)
            np.add.at(
                probabilities[:, 1:],
                row_indices,
                self.network.probabilities(windows) * weights[:, None],
            )
        languages = pa.array([UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        scores = probabilities.max(axis=1).clip(0, 1) * self._familiar_shares(texts)
        return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])

    def _familiar_shares(self, texts: pa.Array) -> np.ndarray:
        data, bounds = flatten_bytes(texts)
        unseen_positions = np.flatnonzero(build_byte_mask(self.unseen_starts)[data])
        return (
            1
            - np.diff(np.searchsorted(unseen_positions, bounds))
            / pc.utf8_length(texts).fill_null(1).to_numpy()
        )


def fit_languages(
    docs: DataFrame,
    max_windows: int = MAX_TRAINING_WINDOWS,
    steps: int = TRAINING_STEPS,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on at most ``max_windows`` windows, sampled by content hash and balanced across languages.

    Rows with a null label or no text are ignored, and windows are deduplicated. Training is deterministic.
    """
    label = F.col(quoted(label_column)).cast("string")
    data = sanitize_text(quoted(text_column)).cast("binary")
    labelled = docs.select(*alias_columns(lang=label, data=data)).filter(
        "lang IS NOT NULL AND length(data) > 0"
    )
    window_counts = checkpoint_df(
        labelled.groupBy("lang").agg(
            F.sum(F.ceil(F.length("data") / WINDOW_BYTES)).alias("n_windows")
        )
    )
    sample_key = fast_hash_uniform("language", "window")
    sample = (
        labelled.join(broadcast_if_small(window_counts), "lang")
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length("data"), F.lit(WINDOW_BYTES))),
        )
        .withColumn("window", F.substring("data", F.col("start"), WINDOW_BYTES))
        .filter(sample_key * F.col("n_windows") * window_counts.count() < max_windows)
        .select("lang", "window")
        .distinct()
        .orderBy(sample_key, "lang")
        .limit(max_windows)
        .toArrow()
    )
    if sample.num_rows == 0:
        return LanguageModel((), None)
    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _, _ = _split_into_windows(sample["window"])
    unseen_lead_bytes = _LETTER_LEAD_BYTES.translate(None, delete=windows.tobytes())
    return LanguageModel(
        tuple(languages), train(windows, classes, steps), unseen_lead_bytes
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, filling in ``lang`` where missing."""
    predictions = docs.select(
        *alias_columns(row=F.struct("*"), found=model.identify(quoted(text_column)))
    )
    accepted = predictions.filter(
        (F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= min_score)
    )
    lang = (
        F.coalesce("row.lang", "found.lang")
        if "lang" in docs.columns
        else F.col("found.lang")
    )
    return accepted.select(F.col("row").withField("lang", lang).alias("row")).select(
        "row.*"
    )


def _split_into_windows(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows, also returning each window's row index and fraction of that row's bytes."""
    data, bounds = flatten_bytes(texts)
    text_lengths = np.diff(bounds)
    window_counts = -(-text_lengths // WINDOW_BYTES)
    row_indices = np.repeat(np.arange(len(texts)), window_counts)
    offsets = WINDOW_BYTES * concat_ranges(np.zeros_like(window_counts), window_counts)
    window_lengths = np.minimum(text_lengths[row_indices] - offsets, WINDOW_BYTES)
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[
        bounds[row_indices] + offsets
    ]
    windows[np.arange(WINDOW_BYTES) >= window_lengths[:, None]] = PADDING
    return windows, row_indices, window_lengths / text_lengths[row_indices]
