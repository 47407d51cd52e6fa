"""Word n-gram (shingle) sets, and a cheap prefilter for documents that cannot have a near-duplicate."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from takebook.llm.arrays import (
    singleton_mask,
    sizes_to_offsets,
    batch_by_size,
    to_list_array,
    splitmix64,
    segment_ids,
    segment_sums,
    concat_ranges,
    run_start_mask,
)
from takebook.llm.corpus import total_bytes
from takebook.llm.memory import frugal
from takebook.llm.parcels import BUCKET_PAYLOAD_SCHEMA, opened, serialize_by_bucket
from takebook.llm.texts import (
    NOT_SPACE,
    TextBlock,
    blocks,
    unflatten_strings,
    span_hashes,
)
from takebook.session import get_shuffle_partitions

_POSTING_DTYPE = np.dtype([("shingle", "u8"), ("doc_id", "i8"), ("size", "i4")])
_UNIQUE_COUNT_DTYPE = np.dtype([("doc_id", "i8"), ("size", "i4"), ("own", "i4")])

# Approximate number of postings a task holds in memory, and estimated bytes per word including its separator.
_POSTINGS, _WORD_BYTES = 1 << 20, 6


def shingle_sets(texts: DataFrame, ngram_size: int) -> DataFrame:
    """Return each document's distinct `shingles` as sorted 64-bit hashes, with their count and a `digest` of the set.

    A shingle is `ngram_size` consecutive words, split on whitespace and ASCII-lowercased. A text with fewer
    words produces a single shingle, and a text with no words produces none.
    """

    @frugal
    def build_shingle_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles, offsets in _iter_shingle_sets(batches, ngram_size):
            sums = np.column_stack(
                [
                    segment_sums(shingles, offsets),
                    segment_sums(splitmix64(shingles), offsets),
                ]
            )
            digests = unflatten_strings(sums, np.arange(len(offsets)) * 16).cast(
                pa.binary()
            )
            columns = [
                doc_ids,
                np.diff(offsets),
                digests,
                to_list_array(offsets, shingles.view(np.int64)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "shingles"]
            )

    return texts.mapInArrow(
        build_shingle_batches,
        "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>",
    )


def find_isolated_documents(
    texts: DataFrame, ngram_size: int, threshold_pct: int
) -> DataFrame:
    """Return `doc_id` and `n_shingles` for documents with too many unique shingles to reach `threshold_pct` overlap.

    Only shingles in a fixed hash range are sampled, but they are counted across all documents. There are no false
    positives. An isolated document may be missed, in which case it goes through the similarity join as usual.
    """
    sample_fraction = min(1.0, 2.2 * (100 - threshold_pct) / 100 + 0.01)
    expected_postings = total_bytes(texts) / _WORD_BYTES * sample_fraction
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(expected_postings / _POSTINGS),
    )

    @frugal
    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled = (
            _postings(*sets, sample_fraction)
            for sets in _iter_shingle_sets(batches, ngram_size)
        )
        for chunks in batch_by_size(
            ((postings, len(postings)) for postings in sampled), _POSTINGS
        ):
            postings = np.concatenate(chunks)
            # Keep at most two postings per shingle, which is enough to show that it is shared.
            order = np.argsort(postings["shingle"])
            sorted_shingles = postings["shingle"][order]
            postings = np.delete(
                postings, order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]
            )
            yield serialize_by_bucket(postings, postings["shingle"] % num_buckets)

    @frugal
    def count_unique_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unique = np.empty(0, _POSTING_DTYPE)
        shared = np.empty(0, np.uint64)
        for chunks in batch_by_size(
            ((postings, len(postings)) for postings in opened(batches, _POSTING_DTYPE)),
            _POSTINGS,
        ):
            unique, shared = _split_unique_and_shared(
                np.concatenate([unique, *chunks]), shared
            )
        unique_counts = _sum_unique_counts(unique, np.ones(len(unique), np.int32))
        yield serialize_by_bucket(
            unique_counts, splitmix64(unique_counts["doc_id"]) % num_buckets
        )

    def select_isolated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.concatenate(list(opened(batches, _UNIQUE_COUNT_DTYPE)))
        unique_counts = _sum_unique_counts(partial_counts, partial_counts["own"])
        sizes = unique_counts["size"].astype(np.int64)
        is_isolated = 100 * (sizes - unique_counts["own"]) < threshold_pct * sizes
        yield pa.record_batch(
            {
                "doc_id": unique_counts["doc_id"][is_isolated],
                "n_shingles": sizes[is_isolated],
            }
        )

    counts_df = (
        texts.mapInArrow(emit_postings, BUCKET_PAYLOAD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_unique_shingles, BUCKET_PAYLOAD_SCHEMA)
    )
    return counts_df.groupBy("bucket").applyInArrow(
        select_isolated, "doc_id bigint, n_shingles bigint"
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], ngram_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for block in blocks(batch["text"]):
            yield batch["doc_id"][block.rows].to_numpy(), *_compute_shingles(
                block.lowered(), ngram_size
            )


def _compute_shingles(
    block: TextBlock, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, with per-text offsets."""
    words = block.words(NOT_SPACE)
    # Zero-pad each text so that shingles never cross texts and a short text still fills one shingle.
    hashes = np.insert(
        span_hashes(block.data, words.starts, words.ends),
        np.repeat(words.bounds[1:], ngram_size),
        0,
    )
    rolling_hashes = np.zeros(len(hashes) - ngram_size, np.uint64)
    for shift in range(ngram_size):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += hashes[shift : shift + len(rolling_hashes)]
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    shingles = splitmix64(
        rolling_hashes[
            concat_ranges(
                words.bounds[:-1] + ngram_size * np.arange(len(word_counts)),
                shingle_counts,
            )
        ]
    )
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(shingles) | run_start_mask(segment_ids(shingle_counts))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _postings(
    doc_ids: np.ndarray,
    shingles: np.ndarray,
    offsets: np.ndarray,
    sample_fraction: float,
) -> np.ndarray:
    sampled = np.flatnonzero(shingles >> 32 < int(sample_fraction * 2**32))
    counts = np.diff(np.searchsorted(sampled, offsets))
    postings = np.empty(len(sampled), _POSTING_DTYPE)
    postings["shingle"] = shingles[sampled]
    postings["doc_id"], postings["size"] = np.repeat(doc_ids, counts), np.repeat(
        np.diff(offsets), counts
    )
    return postings


def _split_unique_and_shared(
    postings: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings whose shingle has been seen only once so far, and the updated `shared` shingles."""
    shingles = np.concatenate([postings["shingle"], shared, shared])
    order = np.argsort(shingles)
    is_group_start = run_start_mask(shingles[order])
    is_unique = singleton_mask(is_group_start)
    return (
        postings.take(np.sort(order[is_unique])),
        shingles[order[is_group_start & ~is_unique]],
    )


def _sum_unique_counts(records: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum `counts` grouped by the `doc_id` of each record."""
    doc_ids, first_indices, inverse = np.unique(
        records["doc_id"], return_index=True, return_inverse=True
    )
    totals = np.empty(len(doc_ids), _UNIQUE_COUNT_DTYPE)
    totals["doc_id"], totals["size"], totals["own"] = (
        doc_ids,
        records["size"][first_indices],
        np.bincount(inverse, counts),
    )
    return totals
