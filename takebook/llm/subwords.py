"""Hashed subword features, which let a model handle out-of-vocabulary words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from takebook.llm.arrays import sizes_to_offsets, batch_slices, splitmix64
from takebook.llm.texts import flatten_strings, span_hashes

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BATCH_BYTES = 1 << 16


def subword_features(
    words: pa.Array, ngram_sizes: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each word and its character n-grams of `ngram_sizes`, with per-word offsets.

    Words are padded with a space on each side to mark prefix and suffix n-grams. The high bits are the best mixed.
    """
    parts = [
        _hash_subword_batch(words[rows], ngram_sizes)
        for rows in batch_slices(pc.binary_length(words).to_numpy(), _BATCH_BYTES)
    ]
    hashes, counts = map(
        np.concatenate, zip(*parts or [_hash_subword_batch(words, ngram_sizes)])
    )
    return hashes, sizes_to_offsets(counts)


def _hash_subword_batch(
    words: pa.Array, ngram_sizes: range
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(words)
    padded = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" "))
    code_points = np.frombuffer(
        padded.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    leading_spaces, trailing_spaces = (
        np.flatnonzero(code_points == ord(" ")).reshape(-1, 2).T
    )
    lengths = trailing_spaces + 1 - leading_spaces
    remaining_chars = np.repeat(trailing_spaces + 1, lengths) - np.arange(
        len(code_points)
    )

    hashes = np.empty((len(code_points), 1 + len(ngram_sizes)), np.uint64)
    is_valid = np.zeros(hashes.shape, bool)
    hashes[leading_spaces, 0], is_valid[leading_spaces, 0] = (
        splitmix64(span_hashes(data, offsets[:-1], offsets[1:])),
        True,
    )
    char_hashes = np.pad(splitmix64(code_points), (0, ngram_sizes.stop))
    rolling_hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, ngram_sizes.stop):
        rolling_hashes = (
            rolling_hashes + char_hashes[size - 1 :][: len(code_points)]
        ) * _HASH_MULTIPLIER
        if size in ngram_sizes:
            column = 1 + ngram_sizes.index(size)
            hashes[:, column], is_valid[:, column] = (
                rolling_hashes,
                remaining_chars >= size,
            )
    return hashes[is_valid], 1 + sum(
        np.maximum(lengths - size + 1, 0) for size in ngram_sizes
    )
