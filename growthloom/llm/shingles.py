"""Convert texts to sets of 64-bit word shingle hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from growthloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    build_byte_mask,
    differs_from_previous,
    flatten_bytes,
    concat_ranges,
)
from growthloom.llm.text_blocks import mix_hashes

_IS_WORD_BYTE = ~build_byte_mask(b" \t\n\v\f\r")
_BASE = np.uint64(0x2545F4914F6CDD1D)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles, with per-text offsets.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``size`` words
    produces one shingle, and a text with no words produces none.
    """
    word_hashes, word_offsets = _hash_words(texts)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so shingles don't cross text boundaries.
    padded_offsets = lengths_to_offsets(n_words + (size - 1))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes

    n_shingles = np.maximum(n_words - (size - 1), n_words > 0)
    starts = concat_ranges(padded_offsets[:-1], n_shingles)
    shingle_offsets = lengths_to_offsets(n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        hashes = hashes * _BASE + padded[offset:].take(starts)
    hashes = mix_hashes(hashes)

    for start, end in pairwise(shingle_offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = differs_from_previous(hashes)
    is_distinct[shingle_offsets[:-1][n_shingles > 0]] = True
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[shingle_offsets]


def _hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    in_word = _IS_WORD_BYTE.take(data)
    is_boundary = np.append(differs_from_previous(in_word), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    words = to_binary_array(
        word_bytes, lengths_to_offsets(np.diff(boundaries)[is_word])
    ).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    return hashes.take(words.indices.to_numpy()), np.searchsorted(
        boundaries[:-1][is_word], offsets
    )
