"""Positional inverted index over documents, with phrase search.

The index is partitioned by document: each row is a *segment* holding the postings for a few megabytes of text.
Building and searching therefore need no shuffle, and even the largest posting list is spread across segments.
Words are runs of digits, letters and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from takebook.llm.arrays import (
    sizes_to_offsets,
    compress_bytes,
    batch_slices,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from takebook.llm.corpus import document_bytes
from takebook.llm.memory import frugal
from takebook.llm.texts import (
    ALPHANUMERIC,
    TextBlock,
    blocks,
    unflatten_strings,
    flatten_strings,
    build_vocabulary,
)

SEGMENTS_SCHEMA = (
    "doc_ids array<bigint>, doc_words array<bigint>, terms binary, term_sizes binary, term_counts binary, "
    "positions binary"
)

# Padding term ID for phrases shorter than the longest one.
NO_TERM = -1

# Number of candidate matches to evaluate per batch.
_CANDIDATE_BATCH_SIZE = 1 << 20


def build_index(docs_df: DataFrame) -> DataFrame:
    """Build the index with one row per segment. Materialize it once to reuse it across benchmarks."""

    @frugal
    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                yield _build_segment_row(batch["doc_id"][block.rows], block)

    return document_bytes(docs_df).mapInArrow(build_segments, SEGMENTS_SCHEMA)


def word_counts(index_df: DataFrame) -> DataFrame:
    """Return the word count (`n_words`) of each indexed document."""
    return index_df.select(inline(arrays_zip("doc_ids", "doc_words"))).toDF(
        "doc_id", "n_words"
    )


def extract_terms(block: TextBlock) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize a text block and return its vocabulary, a flat array of term IDs, and per-text offsets."""
    block = block.lowered()
    words = block.words(ALPHANUMERIC)
    return *build_vocabulary(block.data, words), words.bounds


def _build_segment_row(doc_ids: pa.Array, block: TextBlock) -> pa.RecordBatch:
    terms, term_ids, doc_offsets = extract_terms(block)
    term_bytes, term_offsets = flatten_strings(terms)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    row = {
        "doc_ids": doc_ids.to_numpy(),
        "doc_words": np.diff(doc_offsets),
        "terms": compress_bytes(term_bytes),
        "term_sizes": _compress_int32(np.diff(term_offsets)),
        "term_counts": _compress_int32(np.bincount(term_ids)),
        "positions": _compress_int32(np.diff(positions, prepend=0)),
    }
    return pa.RecordBatch.from_pylist([row])


def _compress_int32(values: np.ndarray) -> bytes:
    """Split 32-bit integers into byte planes and compress them; the high-order planes shrink to almost nothing."""
    return compress_bytes(values.astype("<i4").view(np.uint8).reshape(-1, 4).T.ravel())


def _decompress_int32(compressed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_py()), np.uint8
    ).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


class PhraseMatches(NamedTuple):
    """Phrase matches as half-open word spans [`starts`, `ends`) within a segment."""

    phrases: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Segment:
    """One index row, decompressed for searching. Word positions are numbered consecutively across its documents."""

    def __init__(self, row: pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values.to_numpy()
        self.doc_bounds = sizes_to_offsets(row["doc_words"][0].values.to_numpy())
        term_bytes = zstandard.decompress(row["terms"][0].as_py())
        self._terms = unflatten_strings(
            term_bytes, sizes_to_offsets(_decompress_int32(row["term_sizes"][0]))
        )
        self._counts = _decompress_int32(row["term_counts"][0])
        self._firsts = sizes_to_offsets(self._counts)
        # Keep all posting lists in one sorted array, with the term ID in the upper 32 bits and a trailing sentinel.
        postings = segment_ids(self._counts) << 32 | np.cumsum(
            _decompress_int32(row["positions"][0]), dtype=np.int64
        )
        self._postings = np.append(postings, len(self._counts) << 32)

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        """Map each word position to the index of its document in `doc_ids`."""
        return np.searchsorted(self.doc_bounds, positions, side="right") - 1

    def search(
        self, terms: pa.Array, phrases: np.ndarray, slop: int
    ) -> Iterator[PhraseMatches]:
        """Yield in-order matches of each phrase within a single document, allowing up to `slop` intervening words.

        Each phrase is a row of indices into `terms`. Only the shortest match from each start position is returned.
        """
        query_term_ids = pc.index_in(self._terms, terms).fill_null(NO_TERM).to_numpy()
        matched_ids = np.flatnonzero(query_term_ids != NO_TERM)
        local_term_ids = np.full(len(terms) + 1, NO_TERM)
        term_counts = np.zeros(len(terms) + 1, np.int64)
        (
            local_term_ids[query_term_ids[matched_ids]],
            term_counts[query_term_ids[matched_ids]],
        ) = (matched_ids, self._counts[matched_ids])
        term_counts[NO_TERM] = len(self._postings)

        min_term_counts = term_counts[phrases].min(axis=1)
        candidate_idx = np.flatnonzero(min_term_counts)
        for batch_slice in batch_slices(
            min_term_counts[candidate_idx] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            batch_phrases = phrases[candidate_idx[batch_slice]]
            offsets_by_freq = np.argsort(
                term_counts[batch_phrases], axis=1, kind="stable"
            )
            phrase_idx, starts = self._intersect(
                local_term_ids[batch_phrases], offsets_by_freq, slop
            )
            matches = self._in_order(
                local_term_ids[batch_phrases], phrase_idx, starts, slop
            )
            yield matches._replace(phrases=candidate_idx[batch_slice][matches.phrases])

    def _intersect(
        self, phrases: np.ndarray, offsets_by_freq: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (phrase index, start) candidates where every term occurs at its offset or up to `slop` words later."""
        term_ids = phrases[np.arange(len(phrases)), offsets_by_freq[:, 0]]
        phrase_idx = segment_ids(self._counts[term_ids])
        positions = (
            self._postings[
                concat_ranges(self._firsts[term_ids], self._counts[term_ids])
            ]
            & 0xFFFFFFFF
        )
        starts = (positions - offsets_by_freq[phrase_idx, 0])[:, None] - np.arange(
            slop + 1
        )
        candidates = np.sort((phrase_idx[:, None] << 32 | starts)[starts >= 0])
        phrase_idx, starts = np.divmod(candidates[run_start_mask(candidates)], 1 << 32)
        for offsets in offsets_by_freq.T[1:]:
            term_ids = phrases[phrase_idx, offsets[phrase_idx]]
            expected_positions = starts + offsets[phrase_idx]
            is_match = (term_ids == NO_TERM) | (
                self._next_position(term_ids, expected_positions)
                <= expected_positions + slop
            )
            phrase_idx = phrase_idx[is_match]
            starts = starts[is_match]
        return phrase_idx, starts

    def _in_order(
        self, phrases: np.ndarray, phrase_idx: np.ndarray, starts: np.ndarray, slop: int
    ) -> PhraseMatches:
        """Verify candidates by greedily matching each term at its first occurrence after the previous term."""
        ends = starts
        lengths = (phrases != NO_TERM).sum(axis=1)[phrase_idx]
        for column in phrases.T:
            term_ids = column[phrase_idx]
            ends = np.where(
                term_ids == NO_TERM, ends, self._next_position(term_ids, ends) + 1
            )
        is_match = (self._next_position(phrases[phrase_idx, 0], starts) == starts) & (
            ends - starts <= lengths + slop
        )
        is_match &= ends <= self.doc_bounds[self.documents_at(starts) + 1]
        return PhraseMatches(phrase_idx[is_match], starts[is_match], ends[is_match])

    def _next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or an out-of-range sentinel if none."""
        sentinel = 1 << 31
        next_postings = self._postings[
            np.searchsorted(
                self._postings, term_ids << 32 | np.minimum(positions, sentinel)
            )
        ]
        return np.minimum(next_postings - (term_ids << 32), sentinel)
