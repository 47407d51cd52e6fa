"""Test suffix arrays and exact substring deduplication against brute-force implementations."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from takebook.llm.corpus import document_bytes
from takebook.llm.cutting import build_span_removal_report
from takebook.llm.suffix_array import (
    build_lcp_array,
    argsort_sorted_runs,
    build_suffix_array,
)
from takebook.llm.suffix_dedup import (
    _build_partitioner,
    _iter_shards,
    _WindowDeduplicator,
    remove_repeated_spans,
    find_repeated_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    assign_doc_ids,
    generate_text,
    make_docs_df,
)

small_alphabet_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abaab" * 3]), min_size=1, max_size=60
).map(b"".join)


@settings(deadline=None, database=None)
@given(small_alphabet_bytes, st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    suffix_array = build_suffix_array(data, depth)
    prefixes = [(data + bytes(depth))[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == [0, *expected_lcp]


def test_merging_sorted_runs_matches_stable_argsort():
    rng = np.random.default_rng(1)
    runs = [
        np.sort(rng.integers(0, 256, (size, 2), np.uint8).view("S2").ravel())
        for size in (0, 90, 1, 400, 33)
    ]
    concatenated = np.concatenate(runs)
    assert (
        argsort_sorted_runs(runs).tolist()
        == np.argsort(concatenated, kind="stable").tolist()
    )


def brute_force_suffix_dedup(texts: dict, min_bytes: int) -> dict:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        expected[doc_id] = (
            len(data),
            duplicate_mask.sum(),
            list(map(tuple, spans)),
            retained_bytes,
        )
    return expected


def make_corpus() -> dict:
    rng = random.Random(2)
    shared_passage = generate_text(rng, 120)
    common_line = generate_text(rng, 12)
    slice_bounds = [
        sorted(rng.sample(range(len(shared_passage)), 2)) for _ in range(25)
    ]
    texts = [
        generate_text(rng, 20) + shared_passage[start:end] + generate_text(rng, 20)
        for start, end in slice_bounds
    ]
    texts += [
        generate_text(rng, 15) + common_line + generate_text(rng, 15)
        for _ in range(150)
    ]
    texts += [shared_passage] * 5 + [
        "a" * 3000,
        "ab" * 70,
        "\0" * 250,
        "q" * 99,
        "q" * 100,
        "q" * 100,
    ]
    texts += ["é" * 80, "ǩ" + "é" * 50]
    return assign_doc_ids(
        [
            *texts,
            generate_text(rng, 3000) + shared_passage + generate_text(rng, 900) * 2,
            *EDGE_CASE_TEXTS,
        ]
    )


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 100},
        {"min_bytes": 100, "shard_bytes": 700, "bucket_bytes": 6000},
        {"min_bytes": 13, "shard_bytes": 2000, "bucket_bytes": 4000},
        {"min_bytes": 1, "shard_bytes": 5000},
    ],
)
def test_suffix_dedup_matches_brute_force(sprawling_spark, options):
    texts = make_corpus()
    docs = make_docs_df(sprawling_spark, texts)
    actual = collect_by_doc_id(
        build_span_removal_report(docs, find_repeated_spans(docs, **options)),
        "n_bytes",
        "n_removed",
        "removed",
        "kept",
    )
    assert actual == brute_force_suffix_dedup(texts, options["min_bytes"])


def test_partitions_hot_keys_by_window(spark):
    partitioner = _build_partitioner(
        document_bytes(make_docs_df(spark, make_corpus())),
        _WindowDeduplicator(100),
        shard_bytes=700,
        capacity=30,
    )
    assert 0 < len(partitioner.crowded) < partitioner.buckets / 2
    assert partitioner.spare > 100


def test_routes_only_hot_keys_to_overflow_buckets(spark):
    deduplicator = _WindowDeduplicator(100)
    rng = random.Random(3)
    partitioner = _build_partitioner(
        document_bytes(make_docs_df(spark, make_corpus())),
        deduplicator,
        shard_bytes=700,
        capacity=30,
    )
    unrelated_batch = pa.record_batch({"doc_id": [1], "text": [rng.randbytes(100_000)]})
    partitioned = pa.Table.from_batches(
        partitioner.send(
            *deduplicator.sort_together(_iter_shards([unrelated_batch], 100, 1 << 18))
        )
    )
    assert (
        len(partitioner.crowded)
        and max(partitioned["bucket"].to_pylist()) < partitioner.buckets
    )


def test_repeats_within_document_do_not_skew_buckets(spark):
    texts = document_bytes(
        make_docs_df(spark, {1: "de " * 5000, 2: generate_text(random.Random(4), 2000)})
    )
    partitioner = _build_partitioner(
        texts, _WindowDeduplicator(100), shard_bytes=1 << 18, capacity=30
    )
    assert (len(partitioner.crowded), partitioner.spare) == (0, 0)


def test_dedup_preserves_valid_utf8_and_input_columns(spark):
    docs = make_docs_df(
        spark, {1: "é0123456789é", 2: "<©0123456789è>", 3: "0123456789", 4: None, 5: ""}
    )
    deduped_df = remove_repeated_spans(docs, min_bytes=10)
    assert deduped_df.columns == docs.columns
    assert collect_by_doc_id(deduped_df, "text", "spans") == {
        1: ("é0123456789é", "mine"),
        2: ("<>", "mine"),
        4: (None, "mine"),
        5: ("", "mine"),
    }


def test_empty_table_has_no_repeated_spans(spark):
    assert remove_repeated_spans(make_docs_df(spark, {})).collect() == []
