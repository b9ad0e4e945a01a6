"""Encode texts as ids, caching each distinct word to avoid re-encoding it."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growthloom.llm.batches import to_binary_array, build_byte_mask, flatten_bytes

CACHE_BYTES = 64 * 2**20

_IS_SPACE = build_byte_mask(b" \t\n")
# Covers the leading UTF-8 byte of every Unicode whitespace character.
_MAY_START_SPACE = build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_IS_LETTER = build_byte_mask(string.ascii_letters.encode())
_IS_PERIOD_OR_COMMA = build_byte_mask(b".,")


class WordCache:
    """Encodes text by concatenating the cached ids of its words.

    Splitting is lossless: a word starts at the last character of a whitespace run, or at a period or comma
    after a letter. ``encode_words`` must produce the same ids for the split words as for the whole text.
    Only cache misses are passed to it. When the cache exceeds ``max_bytes``, the newer half is evicted,
    since frequent words tend to be cached first.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of ids and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary).take(words.indices.to_numpy())
        packed, packed_offsets = flatten_bytes(self._ids.take(cache_indices))
        return (
            packed.view(np.uint32),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache any missing words and return each word's cache index. ``words`` must be distinct."""
        cached_words, cached_ids = self._words, self._ids
        if cached_words.nbytes + cached_ids.nbytes > self._max_bytes:
            cached_words = cached_words[: len(cached_words) // 2]
            cached_ids = cached_ids[: len(cached_ids) // 2]
        # Build the hash table from the batch's words, since there are far fewer of them than cached words.
        matches = pc.index_in(cached_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))

        texts = (
            new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encoded = pa.array(self._encode_words(texts), pa.large_list(pa.uint32()))
        new_ids = to_binary_array(encoded.values.to_numpy(), encoded.offsets.to_numpy())
        self._words, self._ids = pa.concat_arrays(
            [cached_words, new_words]
        ), pa.concat_arrays([cached_ids, new_ids])
        return cache_indices


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    current_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[:-2] = _IS_SPACE.take(current_bytes) & ~_MAY_START_SPACE.take(
        next_bytes
    )
    is_boundary[1:-1] |= _IS_LETTER.take(current_bytes) & _IS_PERIOD_OR_COMMA.take(
        next_bytes
    )
    # Do not split a text's trailing whitespace based on the first word of the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
