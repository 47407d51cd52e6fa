"""Detect benchmark contamination in training documents using a positional inverted index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_sort,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from takebook.functions.columns import struct_of
from takebook.llm.arrays import (
    sizes_to_offsets,
    merge_spans,
    segment_ids,
    concat_ranges,
)
from takebook.llm.corpus import documents, text_bytes, total_bytes
from takebook.llm.inverted_index import (
    NO_TERM,
    PhraseMatches,
    Segment,
    build_index,
    extract_terms,
    word_counts,
)
from takebook.llm.sieve import anti_join_ids
from takebook.llm.texts import TextBlock, blocks
from takebook.sources.storage import ScratchWorkspace, materialize

_PASSAGES_SCHEMA = (
    "doc_id bigint, item_id string, start bigint, end bigint, exact boolean"
)


def find_passages(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Find word spans matching benchmark n-grams, as rows of `doc_id`, `item_id`, `start`, `end` and `exact`.

    An n-gram is `window` consecutive words of an item; a shorter, non-empty item is a single n-gram. A match is
    either `exact` or near, with the words in order and up to `slop` other words in between. Spans may overlap.
    Benchmark items have `item_id` and `text` columns. `item_id` is returned as a string, empty if null.

    The benchmark is sent to the segments in blocks of about `block_bytes`; a stored index is scanned once per block.
    """
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = (
        benchmark_df.select(item_id, text_bytes().alias("text"))
        .filter(octet_length("text") > 0)
        .distinct()
    )
    n_buckets = math.ceil(total_bytes(items_df) / block_bytes)
    passage_dfs = [index_df.sparkSession.createDataFrame([], _PASSAGES_SCHEMA).limit(0)]
    for bucket in range(n_buckets):
        bucket_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_buckets)) == bucket
        ).toArrow()
        for block in blocks(bucket_items["text"].combine_chunks(), 2 * block_bytes):
            windows = _BenchmarkWindows.of(
                bucket_items["item_id"].combine_chunks()[block.rows], block, window
            )
            passage_dfs.append(materialize(windows.search(index_df, slop), "passages"))
    return reduce(lambda acc, df: acc.unionByName(df), passage_dfs)


def measure_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report each document's `n_words`, words covered by exact matches (`n_hit`), and two sorted lists of item IDs.

    `items` lists items with an exact n-gram match. `near_items` lists those that only match with up to `slop`
    inserted words. Null text has zero words, and items without words never match.
    """
    with ScratchWorkspace(docs_df.sparkSession, "index") as workspace:
        index_df = workspace.store(build_index(docs_df))
        passages_df = find_passages(index_df, benchmark_df, window, slop)
        word_counts_df = workspace.keep(workspace.store(word_counts(index_df)))
    is_exact = col("exact")
    empty_array = array().cast("array<string>")
    hits_df = passages_df.groupBy("doc_id").agg(
        _span_union_length(collect_set(when(is_exact, struct("start", "end")))).alias(
            "n_hit"
        ),
        collect_set(when(is_exact, col("item_id"))).alias("items"),
        collect_set("item_id").alias("all_items"),
    )
    return word_counts_df.join(hits_df, "doc_id", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce(array_sort("items"), empty_array).alias("items"),
        coalesce(array_sort(array_except("all_items", "items")), empty_array).alias(
            "near_items"
        ),
    )


def remove_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents in which `find_passages` finds any benchmark match."""
    with ScratchWorkspace(docs_df.sparkSession, "index") as workspace:
        passages_df = find_passages(
            workspace.store(build_index(docs_df)), benchmark_df, window, slop
        )
    return anti_join_ids(
        documents(docs_df),
        materialize(passages_df.select("doc_id").distinct(), "contaminated"),
    )


def _span_union_length(spans: Column) -> Column:
    """Return the total length covered by the spans, counting overlaps once."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return struct_of(
            reach=max_end,
            size=acc["size"] + max_end - greatest(acc["reach"], span["start"]),
        )

    zero = lit(0).cast("bigint")
    return aggregate(array_sort(spans), struct_of(reach=zero, size=zero), add_span)[
        "size"
    ]


class _BenchmarkWindows(NamedTuple):
    """Distinct benchmark n-grams: `phrases` holds indices into `terms`, and `holders` the items containing each."""

    item_ids: pa.Array
    terms: pa.Array
    phrases: np.ndarray
    holders: np.ndarray
    holder_bounds: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, block: TextBlock, window: int) -> _BenchmarkWindows:
        terms, term_ids, offsets = extract_terms(block)
        item_lengths = np.diff(offsets)
        window_counts = np.maximum(item_lengths - window + 1, item_lengths > 0)
        item_idx = segment_ids(window_counts)
        positions = concat_ranges(offsets[:-1], window_counts)[:, None] + np.arange(
            window
        )
        positions[positions >= offsets[item_idx + 1, None]] = len(term_ids)
        phrases, phrase_idx = np.unique(
            np.append(term_ids, NO_TERM).astype(np.int32)[positions],
            axis=0,
            return_inverse=True,
        )
        phrase_idx, phrase_items = np.divmod(
            np.unique(phrase_idx.ravel() << 32 | item_idx), 1 << 32
        )
        return cls(
            item_ids,
            terms,
            phrases,
            phrase_items,
            sizes_to_offsets(np.bincount(phrase_idx)),
        )

    def search(self, index_df: DataFrame, slop: int) -> DataFrame:
        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(batch.num_rows):
                    segment = Segment(batch.slice(row_idx, 1))
                    for matches in segment.search(self.terms, self.phrases, slop):
                        yield self._passages(segment, matches)

        return index_df.mapInArrow(search_segments, _PASSAGES_SCHEMA)

    def _passages(self, segment: Segment, matches: PhraseMatches) -> pa.RecordBatch:
        """Merge each item's overlapping matches into passages, keeping exact and near matches separate."""
        is_exact = matches.ends - matches.starts == (
            self.phrases[matches.phrases] != NO_TERM
        ).sum(axis=1)
        item_counts = np.diff(self.holder_bounds)[matches.phrases]
        match_idx = segment_ids(item_counts)
        item_idx = self.holders[
            concat_ranges(self.holder_bounds[matches.phrases], item_counts)
        ]
        group_keys = (item_idx << 1 | is_exact[match_idx]) << 32
        starts, ends = merge_spans(
            group_keys + matches.starts[match_idx],
            group_keys + matches.ends[match_idx],
            touching=False,
        )
        group_keys, positions = np.divmod(starts, 1 << 32)
        doc_idx = segment.documents_at(positions)
        starts_in_doc = positions - segment.doc_bounds[doc_idx]
        item_ids = self.item_ids.take(group_keys >> 1)
        is_exact = group_keys & 1 > 0
        columns = [
            segment.doc_ids[doc_idx],
            item_ids,
            starts_in_doc,
            starts_in_doc + ends - starts,
            is_exact,
        ]
        return pa.record_batch(columns, ["doc_id", "item_id", "start", "end", "exact"])
