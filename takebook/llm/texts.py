"""Vectorized word and sentence segmentation over the bytes of many texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from takebook.llm.arrays import (
    sizes_to_offsets,
    batch_slices,
    splitmix64,
    segment_sums,
    concat_ranges,
)

# Intermediate arrays use tens of times as much memory as the block itself.
BLOCK_BYTES = 2 << 20


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_SENTENCE_MARKS = np.frombuffer(byte_class(rb"[.!?]"), bool)
_CLOSERS = np.frombuffer(byte_class(rb"""["')\]]"""), bool)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges within a block. The spans of text i are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBlock(NamedTuple):
    """Concatenated, newline-terminated texts. `rows` is their slice of the source column."""

    data: bytes
    bounds: np.ndarray
    rows: slice

    def lowered(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=self.data.lower())

    def words(self, word_class: bytes) -> Spans:
        """Return the maximal runs of bytes in `word_class`, a `byte_class` table that must exclude the newline."""
        in_word = np.frombuffer(b"\0" + self.data.translate(word_class), bool)
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def sentences(self) -> Spans:
        """Split into sentences at newlines and after words ending in . ! or ? plus an optional quote or bracket."""
        data = np.frombuffer(self.data, np.uint8)
        words = self.words(NOT_SPACE)
        last_bytes = data[words.ends - 1]
        is_sentence_end = _SENTENCE_MARKS[last_bytes] | (
            _CLOSERS[last_bytes] & _SENTENCE_MARKS[data[words.ends - 2]]
        )
        line_end_words = (
            np.searchsorted(words.ends, np.flatnonzero(data == ord("\n")), side="right")
            - 1
        )
        is_sentence_end[line_end_words[line_end_words >= 0]] = True
        starts = words.starts[np.roll(is_sentence_end, 1)]
        return Spans(
            starts, words.ends[is_sentence_end], np.searchsorted(starts, self.bounds)
        )


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Group a column of byte strings into blocks without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    for rows in batch_slices(sizes, block_bytes):
        yield TextBlock(
            b"\n".join(texts[rows].to_pylist()) + b"\n",
            sizes_to_offsets(sizes[rows]),
            rows,
        )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string column, with per-string offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_strings`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def build_vocabulary(data: bytes, words: Spans) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and the vocabulary index of each word occurrence."""
    offsets = np.concatenate([[0], np.column_stack([words.starts, words.ends]).ravel()])
    encoded = (
        unflatten_strings(data, offsets)
        .take(np.arange(1, len(offsets), 2))
        .dictionary_encode()
    )
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def sliding_uint64(data: bytes | np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded by `padding` extra positions."""
    return np.ndarray(
        len(data) + padding + 1, "<u8", bytes(data) + bytes(padding + 8), strides=(1,)
    )


def span_hashes(
    data: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of the bytes of each span."""
    uint64s = sliding_uint64(data)
    lengths = ends - starts
    hashes = splitmix64(
        uint64s[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        uint64s[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        splitmix64(tail_chunks ^ splitmix64(offsets)), sizes_to_offsets(tail_counts)
    )
    return hashes
