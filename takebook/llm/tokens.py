"""Tokenize documents and split the token ids into chunks that fit the sequence length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from takebook.llm.arrays import (
    sizes_to_offsets,
    batch_slices,
    segment_ids,
    concat_ranges,
)
from takebook.llm.corpus import document_bytes
from takebook.llm.memory import frugal
from takebook.llm.texts import (
    BLOCK_BYTES,
    byte_class,
    unflatten_strings,
    flatten_strings,
)

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)

# Every Unicode whitespace character starts with one of these bytes in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.frombuffer(byte_class(rb"[\x00-\x20\xC2\xE1-\xE3]"), bool)

# A task clears its cache of encoded words once it exceeds this size.
_MAX_CACHE_BYTES = 48 << 20

_WORDS_PER_CALL = 256


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece`, `start`, `length` and `token_ids` (little-endian uint32).

    `end_id` is appended to every document, so an empty or null text has one token. Only documents longer than
    `max_tokens` are split, into full-size chunks except for the first, which may be shorter. `start` is the
    chunk's token offset within its document. `tokenizer_file` is read on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_bytes = _token_bytes(json.loads(tokenizer_json))

    @frugal
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (
            _TextEncoder(tokenizer_json)
            if token_bytes is None
            else _CachedWordEncoder(tokenizer_json, token_bytes)
        )
        for batch in batches:
            for rows in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][rows],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    return document_bytes(docs).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // max_tokens)
    doc_indices = segment_ids(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    ends = (
        token_counts[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_tokens
    )
    starts = np.maximum(ends - max_tokens, 0)
    token_ids = unflatten_strings(
        ids.astype("<u4", copy=False), 4 * sizes_to_offsets(ends - starts)
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        starts,
        ends - starts,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None unless this is a byte-level BPE whose tokens never span words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    model = config["model"]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    has_whitespace_tokens = any(
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in added_tokens
    )
    if (
        not is_plain_byte_level
        or config["normalizer"]
        or model.get("type") != "BPE"
        or has_affixes
        or has_whitespace_tokens
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


class _TextEncoder:
    """Encodes whole texts directly. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with per-text offsets."""
        ids, token_counts = [np.empty(0, np.uint32)], []
        for rows in batch_slices(pc.binary_length(texts).to_numpy(), 1 << 16):
            strings = texts[rows].cast(pa.large_string()).to_pylist()
            encoded = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            token_counts.extend(map(len, encoded))
        return np.concatenate(ids), sizes_to_offsets(np.array(token_counts, np.int64))


class _CachedWordEncoder:
    """Produces the same ids as `_TextEncoder` several times faster by caching the tokens of each distinct word."""

    def __init__(self, tokenizer_json: str, token_bytes: np.ndarray):
        self._plain = _TextEncoder(tokenizer_json)
        self._token_bytes = token_bytes
        # An added token terminates the preceding text, which changes how the whitespace before it is split.
        added_tokens = self._plain.tokenizer.get_added_tokens_decoder().values()
        self._opens_word = ~_IS_WHITESPACE_LEAD_BYTE
        self._opens_word[[token.content.encode()[0] for token in added_tokens]] = False
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with per-text offsets."""
        data, offsets = flatten_strings(texts)
        is_boundary = self._word_starts(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_strings(data, word_offsets).dictionary_encode()
        cache_indices = self._places(words.dictionary)
        token_starts = self._bounds[cache_indices]
        word_indices = words.indices.to_numpy()
        token_counts = (self._bounds[cache_indices + 1] - token_starts)[word_indices]
        return (
            self._ids[concat_ranges(token_starts[word_indices], token_counts)],
            sizes_to_offsets(token_counts)[np.searchsorted(word_offsets, offsets)],
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses first."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache words, joining them where the tokenizer splits anyway and separating the ids by byte length."""
        data, offsets = flatten_strings(words)
        needs_split = ~self._word_starts(data, offsets)[offsets]
        needs_split[::_WORDS_PER_CALL] = True
        ids, _ = self._plain.encode(unflatten_strings(data, offsets[needs_split]))
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            raise ValueError(
                "The vocabulary of this byte-level tokenizer lacks some bytes."
            )
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.searchsorted(token_offsets, offsets[1:])]
        )
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.concatenate(
            [self._ids, ids]
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark each space or newline before a visible character in the same text. Byte-level tokenizers always split there."""
        is_word_start = np.zeros(len(data) + 1, bool)
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_word_start[separators[self._opens_word[data[separators + 1]]]] = True
        is_word_start[offsets - 1] = False
        return is_word_start
