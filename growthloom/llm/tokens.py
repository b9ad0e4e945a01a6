"""Tokenize text with the ``tokenizers`` library.

Token ids are *packed*: each row holds one binary value of little-endian unsigned 32-bit integers. Training
loaders memory-map this format, and Spark can shuffle, slice and hash it without processing individual ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from growthloom.llm.batches import Worker, to_binary_array, map_slices, sanitize_text
from growthloom.llm.word_cache import WordCache

ID_BYTES = 4
_WORDS_PER_CALL = 4096


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """Encode the full text as packed ids without adding special tokens. Null or empty text yields no ids.

    The tokenizer's JSON file is read only on the driver. Tokens must not span word boundaries.
    """
    get_encoder = broadcast_encoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def create_worker() -> Worker:
        encoder = get_encoder()
        return lambda texts: to_binary_array(*encoder.encode(texts)).cast(pa.binary())

    return map_slices(sanitize_text(text), create_worker, "binary")


def broadcast_encoder(tokenizer_json: str) -> Callable[[], WordCache]:
    """Broadcast a tokenizer definition and return a function that tasks call to get its encoder.

    Python workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def get_encoder() -> WordCache:
        if "encoder" not in (worker_state := broadcast.value):
            worker_state["encoder"] = _build_word_encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def _build_word_encoder(tokenizer_json: str) -> WordCache:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        for batch in batched(words, _WORDS_PER_CALL):
            yield from (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    return WordCache(encode_words)
