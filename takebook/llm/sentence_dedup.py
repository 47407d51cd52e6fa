"""Deduplicate passages using a sliding window of whole sentences (based on Raffel et al., 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from takebook.llm.arrays import (
    merge_spans,
    splitmix64,
    segment_ids,
    segment_sums,
    concat_ranges,
    run_start_mask,
)
from takebook.llm.corpus import document_bytes
from takebook.llm.cutting import remove_spans
from takebook.llm.memory import frugal
from takebook.llm.texts import NOT_SPACE, TextBlock, blocks, span_hashes
from takebook.operators.lookup import join_lookup
from takebook.sources.storage import ScratchWorkspace


class SpanRule(NamedTuple):
    """Span size thresholds. Each sentence starts the shortest span that satisfies both `sentences` and `min_words`.

    The word minimum prevents stock phrases such as "Yes. No. Thanks." from counting as duplicate passages. Long
    sentences are distinctive on their own, so a span also ends once it reaches `enough_words`.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25


def find_repeated_sentences(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return the `doc_id` and the `start` and `end` byte offsets of spans that also occur earlier. Spans may overlap.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Spans are compared
    by a 128-bit hash of their words, ignoring ASCII case and the amount of whitespace, and they include trailing
    whitespace. Texts that are null or too short for one span produce no rows.
    """
    if min(rule) < 1:
        raise ValueError("A span needs at least one sentence and one word.")

    @frugal
    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                yield from _spans(
                    batch["doc_id"][block.rows].to_numpy(), block.lowered(), rule
                )

    hashed = document_bytes(docs).mapInArrow(
        hash_spans, "doc_id bigint, start bigint, end bigint, digest binary"
    )
    with ScratchWorkspace(docs.sparkSession, "spans") as workspace:
        spans = workspace.store(hashed)
        intra_doc_duplicates = spans.filter(isnull("digest"))
        first_occurrences = spans.filter(isnotnull("digest"))
        digest_stats = first_occurrences.groupBy("digest").agg(
            F.min("doc_id").alias("owner"), count("*").alias("holders")
        )
        shared_digests = workspace.store(
            digest_stats.filter(col("holders") > 1).drop("holders")
        )
        cross_doc_duplicates = join_lookup(
            first_occurrences, shared_digests, "digest", spread_by="doc_id", how="inner"
        ).filter("doc_id > owner")
        return workspace.keep(
            workspace.store(
                cross_doc_duplicates.drop("owner")
                .unionByName(intra_doc_duplicates)
                .drop("digest")
            )
        )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove the spans returned by `find_repeated_sentences` and drop documents that end up empty."""
    return remove_spans(docs, find_repeated_sentences(docs, rule))


def _spans(
    doc_ids: np.ndarray, block: TextBlock, rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield each span's first occurrence per document with its digest, then its repeats with a null digest."""
    sentences = block.sentences()
    words = block.words(NOT_SPACE)
    word_bounds = np.searchsorted(
        words.starts, np.append(sentences.starts, len(block.data))
    )
    doc_idx = segment_ids(np.diff(sentences.bounds))
    start_idx = np.arange(len(sentences.starts))

    def find_span_ends(num_words: int) -> np.ndarray:
        return np.searchsorted(word_bounds, word_bounds[:-1] + num_words)

    end_idx = np.minimum(
        np.maximum(start_idx + rule.sentences, find_span_ends(rule.min_words)),
        find_span_ends(rule.enough_words),
    )
    is_complete = end_idx <= sentences.bounds[doc_idx + 1]
    doc_idx = doc_idx[is_complete]
    start_idx = start_idx[is_complete]
    end_idx = end_idx[is_complete]
    digests = _hash_sentence_spans(
        span_hashes(block.data, words.starts, words.ends),
        word_bounds,
        start_idx,
        end_idx,
    )
    starts = sentences.starts[start_idx]
    ends = np.minimum(
        np.append(sentences.starts, len(block.data))[end_idx],
        block.bounds[doc_idx + 1] - 1,
    )

    order = np.lexsort((digests[:, 0], doc_idx))
    digests = digests.view("V16").ravel()
    is_new = np.empty(len(order), bool)
    is_new[order] = run_start_mask(doc_idx[order]) | run_start_mask(digests[order])

    def build_batch(
        starts: np.ndarray, ends: np.ndarray, digest: pa.Array
    ) -> pa.RecordBatch:
        row = np.searchsorted(block.bounds, starts, side="right") - 1
        columns = [
            doc_ids[row],
            starts - block.bounds[row],
            ends - block.bounds[row],
            digest.cast(pa.binary()),
        ]
        return pa.record_batch(columns, ["doc_id", "start", "end", "digest"])

    new_digests = pa.Array.from_buffers(
        pa.binary(16), is_new.sum(), [None, pa.py_buffer(digests[is_new].tobytes())]
    )
    yield build_batch(starts[is_new], ends[is_new], new_digests)
    duplicate_spans = merge_spans(starts[~is_new], ends[~is_new])
    yield build_batch(*duplicate_spans, pa.nulls(len(duplicate_spans[0])))


def _hash_sentence_spans(
    word_hashes: np.ndarray,
    word_bounds: np.ndarray,
    start_idx: np.ndarray,
    end_idx: np.ndarray,
) -> np.ndarray:
    """Compute two 64-bit hashes for each span of sentences."""
    positional_hashes = splitmix64(
        word_hashes ^ splitmix64(concat_ranges(1, np.diff(word_bounds)))
    )
    sentence_hashes = np.column_stack(
        [
            segment_sums(positional_hashes, word_bounds),
            segment_sums(splitmix64(positional_hashes), word_bounds),
        ]
    )
    digests = np.zeros((len(start_idx), 2), np.uint64)
    active_spans = np.arange(len(start_idx))
    step = 0
    while len(active_spans):
        digests[active_spans] = splitmix64(
            digests[active_spans] + sentence_hashes[start_idx[active_spans] + step]
        )
        step += 1
        active_spans = active_spans[
            start_idx[active_spans] + step < end_idx[active_spans]
        ]
    return digests
