"""Byte-level BPE: encode text to packed token ids with offsets, and decode it back.

The ``tokenizers`` library merges characters, so each byte is mapped to a printable character before merging.
Decoding inverts that mapping. A token may contain only part of a multi-byte character.
"""

from __future__ import annotations

import base64
import codecs
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from growthloom.llm.batches import (
    Worker,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    map_slices,
    sanitize_text,
)
from growthloom.llm.tokens import ID_BYTES, broadcast_encoder
from growthloom.llm.word_cache import WordCache

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_TOKENS_SCHEMA = "ids binary, starts array<int>, ends array<int>"


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    fallback_chars = map(chr, count(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, specified by its JSON ``definition``.

    Text is pre-tokenized into contractions, letters, digits, other characters and whitespace, and merges apply
    within each piece. There are no special tokens: their names are encoded as ordinary text. Null texts and
    null ids are treated as empty.
    """

    definition: str

    @classmethod
    def from_rank_file(cls, path: str) -> ByteBpe:
        """Load a file with one base64-encoded token and its rank per line. The file is read on the driver only."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        byte_to_char = bytes_to_unicode()

        def to_printable(token: bytes) -> str:
            return token.decode("latin-1").translate(byte_to_char)

        splits = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            tuple(map(to_printable, parts)) for parts in splits if len(parts) == 2
        ]
        vocabulary = {to_printable(token): rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as a struct of packed ``ids`` and per-token ``starts`` and exclusive ``ends``.

        Offsets are in code points. A character split across tokens is included in the span of each of them.
        """
        worker_factory = partial(self._encoder, broadcast_encoder(self.definition))
        return map_slices(sanitize_text(text), worker_factory, _TOKENS_SCHEMA)

    def round_trip(self, text: Column | str) -> Column:
        """Return the fields of ``encode`` plus the bytes ``decoded`` from the ids, to audit an encoding.

        Uses one Python worker per core, whereas chaining ``encode`` and ``decode_bytes`` would use two.
        """
        worker_factory = partial(
            self._round_tripper, broadcast_encoder(self.definition)
        )
        return map_slices(
            sanitize_text(text), worker_factory, f"{_TOKENS_SCHEMA}, decoded binary"
        )

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode packed ids to bytes. Unknown ids decode to U+FFFD."""
        return map_slices(ids, self._decoder, "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to text. Incomplete UTF-8 sequences become U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def token_texts(self, ids: Column | str) -> Column:
        """Decode packed ids to one string per token. A split character belongs to the token that completes it."""
        return map_slices(ids, self._token_decoder, "array<string>")

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a final entry for unknown ids."""
        char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        table = [_REPLACEMENT_BYTES] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            table[token_id] = token.translate(char_to_byte).encode("latin-1")
        return pa.array(table, pa.large_binary())

    def _encoder(self, get_encoder: Callable[[], WordCache]) -> Worker:
        encoder = get_encoder()
        data, token_bounds = flatten_bytes(self._token_bytes)
        is_continuation = data & 0xC0 == 0x80
        lead_byte_counts = np.diff(
            lengths_to_offsets(~is_continuation)[token_bounds]
        ).astype(np.int32)
        span_lengths = lead_byte_counts + is_continuation[token_bounds[:-1]]

        def encode(texts: pa.Array) -> pa.Array:
            ids, bounds = encoder.encode(texts)
            cumulative_chars = np.cumulative_sum(
                lead_byte_counts.take(ids), dtype=np.int32, include_initial=True
            )
            ends = cumulative_chars[1:] - np.repeat(
                cumulative_chars[bounds[:-1]], np.diff(bounds)
            )
            starts = ends - span_lengths.take(ids)
            offsets = (
                pa.ListArray.from_arrays(bounds, positions)
                for positions in (starts, ends)
            )
            packed_ids = to_binary_array(ids, bounds).cast(pa.binary())
            return pa.StructArray.from_arrays(
                [packed_ids, *offsets], ["ids", "starts", "ends"]
            )

        return encode

    def _decoder(self) -> Worker:
        table = self._token_bytes

        def decode(packed_ids: pa.Array) -> pa.Array:
            tokens, bounds = _lookup_token_bytes(table, packed_ids)
            data, token_bounds = flatten_bytes(tokens)
            return to_binary_array(data, token_bounds[bounds]).cast(pa.binary())

        return decode

    def _round_tripper(self, get_encoder: Callable[[], WordCache]) -> Worker:
        encode = self._encoder(get_encoder)
        decode = self._decoder()

        def round_trip(texts: pa.Array) -> pa.Array:
            tokens = encode(texts)
            fields = [*tokens.flatten(), decode(tokens.field("ids"))]
            return pa.StructArray.from_arrays(
                fields, [*(field.name for field in tokens.type), "decoded"]
            )

        return round_trip

    def _token_decoder(self) -> Worker:
        table = self._token_bytes
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")

        def decode(packed_ids: pa.Array) -> pa.Array:
            tokens, bounds = _lookup_token_bytes(table, packed_ids)
            is_last = np.isin(np.arange(len(tokens)), bounds - 1).tolist()
            texts = map(decoder.decode, tokens.to_numpy(zero_copy_only=False), is_last)
            return pa.ListArray.from_arrays(bounds, pa.array(texts, pa.string()))

        return decode


def _lookup_token_bytes(
    table: pa.Array, packed_ids: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the bytes of each token across all rows, and the row offsets into that token array."""
    data, bounds = flatten_bytes(packed_ids)
    if (bounds % ID_BYTES).any():
        raise ValueError(f"packed ids must be a multiple of {ID_BYTES} bytes long")
    return (
        table.take(np.minimum(data.view(np.uint32), len(table) - 1)),
        bounds // ID_BYTES,
    )


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the pair whose BPE merge produces ``token``, or a different number of parts if no merge does."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = (left + right for left, right in pairwise(parts))
        candidates = [
            (ranks[pair], position, pair)
            for position, pair in enumerate(pairs)
            if pair in ranks
        ]
        if not candidates:
            break
        _, position, merged = min(candidates)
        parts[position : position + 2] = [merged]
    return parts
