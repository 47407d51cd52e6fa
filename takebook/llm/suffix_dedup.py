"""Exact substring deduplication using suffix arrays.

A *window* is a substring of `min_bytes` bytes within a single text.

1. Texts are split into shards. Each shard's suffix array and LCP array identify the duplicates within it.
2. Each remaining window selects an *anchor* (minimizer): the position in it whose following bytes have the smallest
   hash. Equal windows select the same anchor, and dozens of adjacent windows share one. The suffixes at these
   anchors, in suffix array order and with their surrounding text, form the shard's sorted *run*.
3. Runs are partitioned into buckets by key prefix, and each bucket merges its parts of all runs by binary
   search. Equal windows end up in the same group of tied suffixes, where they are compared byte by byte.

Each task merges its own runs before the shuffle, so a very frequent passage is shuffled only once per several
megabytes. A common line that appears in many different contexts would skew its bucket, so its suffixes are partitioned
by window instead. That takes dozens of times more space, so it is applied only to the hot keys, not the whole bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from takebook.llm.arrays import (
    singleton_mask,
    sizes_to_offsets,
    batch_by_size,
    batch_slices,
    splitmix64,
    run_start_mask,
)
from takebook.llm.corpus import document_bytes, ticket, total_bytes
from takebook.llm.cutting import remove_spans
from takebook.llm.memory import frugal
from takebook.llm.parcels import BUCKET_PAYLOAD_SCHEMA, opened, serialize_by_bucket
from takebook.llm.suffix_array import (
    build_lcp_array,
    argsort_sorted_runs,
    build_suffix_array,
)
from takebook.llm.texts import unflatten_strings, sliding_uint64, span_hashes
from takebook.session import get_shuffle_partitions
from takebook.sources.storage import ScratchWorkspace

_SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i8"), ("end", "i8")])

# Number of runs merged map-side before they are shuffled.
_RUNS_PER_FLUSH = 16

# Expected number of anchors sampled from a full bucket when detecting hot keys.
_SKEW_SAMPLE_ANCHORS = 2000


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 18,
    bucket_bytes: int = 24 << 20,
) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) covering exactly the `min_bytes`-byte substrings that also occur earlier.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same document, where the
    two may overlap. Substrings never cross documents, so shorter and null texts produce no rows. Spans may overlap.
    `shard_bytes` and `bucket_bytes` bound task memory and do not affect which bytes are covered.
    """
    if not 1 <= min_bytes <= shard_bytes:
        raise ValueError("min_bytes must be positive and fit into a shard.")
    texts = document_bytes(docs)
    deduplicator = _WindowDeduplicator(min_bytes)
    capacity = max(1, bucket_bytes // deduplicator.record.itemsize)
    partitioner = _build_partitioner(texts, deduplicator, shard_bytes, capacity)

    @frugal
    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards in batched(
            _iter_shards(batches, min_bytes, shard_bytes), _RUNS_PER_FLUSH
        ):
            yield from partitioner.send(*deduplicator.sort_together(shards))

    @frugal
    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        batches = chain([first_batch], batches)
        if first_batch["bucket"][0].as_py() < 0:
            span_batches = opened(batches, _SPAN_DTYPE)
        else:
            span_batches = deduplicator.merge_all(
                opened(batches, deduplicator.record), capacity
            )
        for spans in span_batches:
            yield pa.record_batch(
                {name: spans[name].copy() for name in _SPAN_DTYPE.names}
            )

    # Sort so that a lost partition produces the same shards when it is recomputed.
    bucket_payloads = texts.sortWithinPartitions("doc_id").mapInArrow(
        sort_shards, BUCKET_PAYLOAD_SCHEMA
    )
    spans = bucket_payloads.groupBy("bucket").applyInArrow(
        merge_bucket, "doc_id bigint, start bigint, end bigint"
    )
    with ScratchWorkspace(docs.sparkSession, "repeats") as workspace:
        return workspace.keep(workspace.store(spans))


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` and drop documents that become empty."""
    return remove_spans(docs, find_repeated_spans(docs, min_bytes))


class _Shard(NamedTuple):
    """Concatenated text chunks in document order. Chunk i starts at byte `offsets[i]` of its document."""

    data: bytes
    bounds: np.ndarray
    doc_ids: np.ndarray
    offsets: np.ndarray

    def window_starts(self, window_bytes: int) -> np.ndarray:
        """Return a mask of the positions where a window of `window_bytes` bytes fits within a single chunk."""
        sizes = np.diff(self.bounds)
        run_lengths = np.column_stack(
            [sizes - (window_bytes - 1), np.full(len(sizes), window_bytes - 1)]
        )
        return np.repeat(np.tile([True, False], len(sizes)), run_lengths.ravel())

    def places(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to document ids and byte offsets within those documents."""
        chunk_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return (
            self.doc_ids[chunk_indices],
            positions + (self.offsets - self.bounds[:-1])[chunk_indices],
        )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], window_bytes: int, shard_bytes: int
) -> Iterator[_Shard]:
    """Group texts into shards. Long texts are split into overlapping chunks so that each window is in exactly one."""

    def iter_chunks() -> Iterator[tuple[int, int, bytes]]:
        for batch in batches:
            for doc_id, scalar in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = scalar.as_py()
                for offset in range(
                    0, len(text) - window_bytes + 1, shard_bytes - window_bytes + 1
                ):
                    yield doc_id, offset, text[offset : offset + shard_bytes]

    for chunks in batch_by_size(
        ((chunk, len(chunk[2])) for chunk in iter_chunks()), shard_bytes
    ):
        doc_ids, offsets, texts = zip(*sorted(chunks))
        yield _Shard(
            b"".join(texts),
            sizes_to_offsets([len(text) for text in texts]),
            np.array(doc_ids),
            np.array(offsets),
        )


@dataclass(frozen=True)
class _WindowDeduplicator:
    """Finds duplicate windows of a fixed length."""

    length: int

    @property
    def key_bytes(self) -> int:
        """Length of the merge key: the bytes starting at an anchor that are guaranteed to lie within its window."""
        return max(1, self.length // 4)

    @property
    def reach(self) -> int:
        """Number of windows that contain a given key."""
        return self.length - self.key_bytes + 1

    @property
    def record(self) -> np.dtype:
        """The dtype of a run entry. `text` is the context around an anchor, starting at byte `origin` of its document.

        Bit i of `open` is set if the window at byte i of `text` is *open*: it has this anchor and no known earlier copy.
        """
        text_dtype = f"V{self.reach + self.length - 1}"
        flags_dtype = f"V{math.ceil(self.reach / 8)}"
        return np.dtype(
            [
                ("doc_id", "i8"),
                ("origin", "i4"),
                ("open", flags_dtype),
                ("text", text_dtype),
            ]
        )

    def keys(self, run: np.ndarray) -> np.ndarray:
        """Return the merge keys of a run: the first `key_bytes` bytes of each suffix."""
        return (
            _field_byte_view(run, "text")[:, self.reach - 1 : self.length]
            .copy()
            .view(f"S{self.key_bytes}")
            .ravel()
        )

    def flags(
        self, run: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Unpack the `open` bits of a run into a boolean matrix."""
        return np.unpackbits(
            _field_byte_view(run, "open")[rows], axis=1, count=self.reach
        ).view(bool)

    def anchors(self, data: bytes) -> np.ndarray:
        """Return the anchor of the window at each position, breaking hash ties by the leftmost position."""
        hashes = (
            sliding_uint64(data)[:-1] << 8 * max(0, 8 - self.key_bytes)
        ) * 0x9E3779B97F4A7C15
        minima = hashes >> 32 << 32 | np.arange(len(data), dtype=np.uint64)
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima.astype(np.uint32)

    def sort(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's sorted run and the duplicate spans within the shard."""
        suffix_array = build_suffix_array(shard.data, self.length)
        is_group_start = (
            build_lcp_array(shard.data, suffix_array, self.length) < self.length
        )
        is_open = shard.window_starts(self.length)

        tied = np.flatnonzero(~singleton_mask(is_group_start))
        is_full_window = is_open[suffix_array[tied]]
        positions = suffix_array[tied][is_full_window]
        group_starts = np.flatnonzero(
            run_start_mask(np.cumsum(is_group_start[tied])[is_full_window])
        )
        earliest = np.repeat(
            np.minimum.reduceat(positions, group_starts),
            np.diff(group_starts, append=len(positions)),
        )
        duplicates = np.sort(positions[positions != earliest])
        is_open[duplicates] = False
        return self._run(shard, suffix_array, np.flatnonzero(is_open)), self._spans(
            *shard.places(duplicates)
        )

    def sort_together(self, shards: Iterable[_Shard]) -> tuple[np.ndarray, np.ndarray]:
        """Return one merged run for several shards, and the duplicate spans within and across them."""
        runs, within_shard_spans = map(list, zip(*map(self.sort, shards)))
        run, cross_shard_spans = self.merge(runs)
        return run, np.concatenate([*within_shard_spans, cross_shard_spans])

    def _run(
        self, shard: _Shard, suffix_array: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Build a run from the anchors of the windows at `starts`, in suffix array order."""
        window_anchors = self.anchors(shard.data)[starts]
        group_starts = np.flatnonzero(run_start_mask(window_anchors))
        counts = np.diff(group_starts, append=len(starts))
        anchors = window_anchors[group_starts].astype(np.int64)
        origins = anchors - (self.reach - 1)
        flags = np.zeros((len(anchors), self.reach), bool)
        flags.ravel()[
            starts + np.repeat(np.arange(len(anchors)) * self.reach - origins, counts)
        ] = True

        width = self.record["text"].itemsize
        padding = bytes(self.reach - 1)
        contexts = sliding_window_view(
            np.frombuffer(padding + shard.data + padding, np.uint8), width
        )[anchors]
        # Zero the bytes outside the open windows so that they compress away.
        prefix_masks = np.tri(width + 1, width, -1, np.uint8)
        contexts *= (
            prefix_masks[starts[group_starts + counts - 1] + self.length - origins]
            - prefix_masks[starts[group_starts] - origins]
        )

        run = np.empty(len(anchors), self.record)
        run["doc_id"], offsets = shard.places(anchors)
        run["origin"] = offsets - (self.reach - 1)
        _field_byte_view(run, "open")[:], _field_byte_view(run, "text")[:] = (
            np.packbits(flags, axis=1),
            contexts,
        )
        entry_by_position = np.full(len(suffix_array), -1, np.int32)
        entry_by_position[anchors] = np.arange(len(anchors))
        entries = entry_by_position[suffix_array]
        return run.take(entries[entries >= 0])

    def merge(self, runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return a merged run with only the earliest copy of each window open, and the duplicate spans. Clears `runs`."""
        order = argsort_sorted_runs([self.keys(run) for run in runs])
        run = np.concatenate(runs)
        runs.clear()
        tied = order[~singleton_mask(run_start_mask(self.keys(run)[order]))]
        tied = tied[np.lexsort((run["origin"][tied], run["doc_id"][tied]))]
        text = _field_byte_view(run, "text")
        was_open = self.flags(run, tied)
        is_duplicate = np.zeros_like(was_open)
        # Equal windows have their anchors at the same relative offset, so they fall in the same column.
        for column in np.flatnonzero(was_open.any(axis=0)):
            rows = np.flatnonzero(was_open[:, column])
            is_duplicate[
                rows[_duplicate_mask(text[tied[rows], column : column + self.length])],
                column,
            ] = True
        _field_byte_view(run, "open")[tied] = np.packbits(
            was_open & ~is_duplicate, axis=1
        )

        rows, columns = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        spans = np.empty(len(rows) // 2, _SPAN_DTYPE)
        entries = tied[rows[::2]]
        spans["doc_id"] = run["doc_id"][entries]
        spans["start"] = run["origin"][entries] + columns[::2]
        spans["end"] = run["origin"][entries] + columns[1::2] + (self.length - 1)
        return run.take(order[_field_byte_view(run, "open").any(axis=1)[order]]), spans

    def merge_all(
        self, runs: Iterable[np.ndarray], capacity: int
    ) -> Iterator[np.ndarray]:
        """Merge runs incrementally and yield the duplicate spans. Only entries with open windows stay in memory."""
        merged = np.empty(0, self.record)
        for run_batch in batch_by_size(((run, len(run)) for run in runs), capacity):
            run_batch.append(merged)
            merged, spans = self.merge(run_batch)
            yield spans

    def singly(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode a run into one entry per open window, and return it with the bytes of those windows."""
        rows, columns = np.nonzero(self.flags(run))
        exploded = run.take(rows)
        _field_byte_view(exploded, "open")[:] = np.packbits(
            np.eye(self.reach, dtype=bool), axis=1
        )[columns]
        all_windows = sliding_window_view(
            _field_byte_view(exploded, "text"), self.length, axis=1, writeable=True
        )
        open_windows = all_windows[np.arange(len(rows)), columns]
        _field_byte_view(exploded, "text")[:] = 0
        all_windows[np.arange(len(rows)), columns] = open_windows
        return exploded, open_windows

    def _spans(self, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Merge windows at consecutive byte offsets of a document into spans."""
        is_span_start = run_start_mask(doc_ids) | run_start_mask(
            starts - np.arange(len(starts))
        )
        spans = np.empty(is_span_start.sum(), _SPAN_DTYPE)
        spans["doc_id"], spans["start"] = doc_ids[is_span_start], starts[is_span_start]
        spans["end"] = starts[np.roll(is_span_start, -1)] + self.length
        return spans


def _field_byte_view(records: np.ndarray, field_name: str) -> np.ndarray:
    """Return a writable view of one field, with one row of bytes per record."""
    field_dtype, offset = records.dtype.fields[field_name]
    return records.view(np.uint8).reshape(-1, records.itemsize)[
        :, offset : offset + field_dtype.itemsize
    ]


def _duplicate_mask(rows: np.ndarray) -> np.ndarray:
    """Return a mask of the byte rows that duplicate an earlier row."""
    strings = unflatten_strings(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
    return ~run_start_mask(
        np.maximum.accumulate(strings.dictionary_encode().indices.to_numpy())
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each byte row or string."""
    offsets = np.arange(len(rows) + 1) * (rows.nbytes // max(len(rows), 1))
    return splitmix64(span_hashes(rows.tobytes(), offsets[:-1], offsets[1:])).view(
        np.int64
    )


class _BucketPartitioner(NamedTuple):
    """Hash-partitions entries into `buckets` by key. Hot keys (`crowded`) are spread over `spare` buckets by window.

    Spans already known to be duplicates pass through the shuffle in buckets with negative ids.
    """

    windows: _WindowDeduplicator
    buckets: int
    crowded: np.ndarray
    spare: int

    def send(self, run: np.ndarray, spans: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield serialize_by_bucket(
            spans, -1 - _hash_rows(spans["doc_id"]) % self.buckets
        )
        key_hashes = _hash_rows(self.windows.keys(run))
        bucket_ids = key_hashes % self.buckets
        is_hot_key = np.isin(key_hashes, self.crowded)
        yield serialize_by_bucket(
            run[~is_hot_key] if is_hot_key.any() else run, bucket_ids[~is_hot_key]
        )
        run = run[is_hot_key]
        for rows in batch_slices(
            self.windows.flags(run).sum(axis=1) * run.itemsize, 16 << 20
        ):
            exploded, open_windows = self.windows.singly(run[rows])
            yield serialize_by_bucket(
                exploded, self.buckets + _hash_rows(open_windows) % self.spare
            )


def _build_partitioner(
    texts: DataFrame, deduplicator: _WindowDeduplicator, shard_bytes: int, capacity: int
) -> _BucketPartitioner:
    """Build a partitioner with about `capacity` entries per bucket, detecting hot keys that would fill a bucket alone.

    Hot keys come from a sample, which affects only load balance. Duplicates within a shard are not emitted or counted.
    """
    expected_entries = total_bytes(texts) * 2 / (deduplicator.reach + 1)
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(expected_entries / capacity),
    )
    sample_fraction = min(1.0, _SKEW_SAMPLE_ANCHORS / capacity)

    @frugal
    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, deduplicator.length, shard_bytes):
            run, _ = deduplicator.sort(shard)
            window_counts = deduplicator.flags(run).sum(axis=1, dtype=np.int64)
            yield pa.record_batch(
                {"key": _hash_rows(deduplicator.keys(run)), "windows": window_counts}
            )

    hot_keys = (
        texts.filter(ticket("doc_id") < sample_fraction)
        .mapInArrow(count_anchors, "key bigint, windows bigint")
        .groupBy("key")
        .agg(count("*").alias("entries"), F.sum("windows").alias("windows"))
        .filter(col("entries") > capacity * sample_fraction)
        .toArrow()
    )
    num_spare_buckets = math.ceil(
        hot_keys["windows"].to_numpy().sum() / sample_fraction / capacity
    )
    return _BucketPartitioner(
        deduplicator, num_buckets, hot_keys["key"].to_numpy(), num_spare_buckets
    )
