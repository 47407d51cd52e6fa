"""Test that sharding produces balanced shards, contiguous row numbers and a small edge cut."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from takebook.llm.sharding import assign_shards, shared_line_links
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    make_docs_df,
)


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "a bigint, b bigint")


def validate_and_collect_shards(
    assignments_df, texts: dict, num_shards: int, tolerance: float
) -> dict:
    assignments = collect_by_doc_id(
        assignments_df, "size", "text_crc32", "shard", "slot"
    )
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    assert assignments.keys() == texts.keys()
    for doc_id, (size, checksum, shard, slot) in assignments.items():
        data = (texts[doc_id] or "").encode()
        assert (size, checksum) == (len(data) + 1, zlib.crc32(data))
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        abs(shard_sizes[shard] * num_shards / shard_sizes.total() - 1) <= tolerance
        for shard in range(num_shards)
    )
    return {doc_id: row[2] for doc_id, row in assignments.items()}


def test_colocates_communities_when_every_document_has_edges(sprawling_spark):
    rng = random.Random(13)
    texts = {doc_id: generate_text(rng, rng.randint(5, 60)) for doc_id in range(2400)}
    edges = [
        (doc_id, doc_id // 8 * 8 + rng.randrange(8))
        for doc_id in texts
        for _ in range(4)
    ]
    edges_df = make_edges_df(sprawling_spark, [*edges, (1, None), (1, 10**9)])
    shard_by_doc = validate_and_collect_shards(
        assign_shards(make_docs_df(sprawling_spark, texts), edges_df, 4),
        texts,
        4,
        tolerance=0.04,
    )
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.15 * len(edges)


def test_colocates_duplicates_unless_they_exceed_shard_capacity(spark, sprawling_spark):
    rng = random.Random(14)
    unique_texts = [generate_text(rng, rng.randint(5, 60)) for _ in range(700)]
    texts = dict(
        enumerate(
            [
                *unique_texts,
                *unique_texts[:100] * 3,
                *[generate_text(rng, 30)] * 500,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    shard_by_doc, rerun_shard_by_doc = (
        validate_and_collect_shards(
            assign_shards(
                make_docs_df(session, texts), make_edges_df(session, []), 8, rounds=2
            ),
            texts,
            8,
            0.03,
        )
        for session in (spark, sprawling_spark)
    )
    assert shard_by_doc == rerun_shard_by_doc
    assert all(
        shard_by_doc[doc_id] == shard_by_doc[doc_id + offset]
        for doc_id in range(100)
        for offset in (700, 800, 900)
    )


def test_does_not_split_group_that_nearly_fills_shard(spark):
    texts = {
        doc_id: "copy" if doc_id < 190 else f"{doc_id:04d}" for doc_id in range(800)
    }
    edges_df = make_edges_df(
        spark, [(doc_id, doc_id + 1) for doc_id in range(200, 600, 2)]
    )
    shard_by_doc = validate_and_collect_shards(
        assign_shards(make_docs_df(spark, texts), edges_df, 4, rounds=2),
        texts,
        4,
        tolerance=0.03,
    )
    assert len({shard_by_doc[doc_id] for doc_id in range(190)}) == 1


def test_shared_long_lines_link_to_first_document(spark):
    line = "long " * 20
    docs = make_docs_df(
        spark,
        {
            5: f"{line}\nshort",
            6: f"other\n{line}\n{line}",
            7: line,
            8: "short",
            9: None,
        },
    )
    assert sorted(shared_line_links(docs).collect()) == [(6, 5), (7, 5)]


def test_handles_fewer_documents_than_shards(spark):
    assert (
        assign_shards(make_docs_df(spark, {}), make_edges_df(spark, []), 16).collect()
        == []
    )
    assignments = collect_by_doc_id(
        assign_shards(
            make_docs_df(spark, {1: None, 2: "a"}), make_edges_df(spark, [(1, 2)]), 16
        ),
        "shard",
        "slot",
    )
    assert sorted(assignments.values()) == [(0, 0), (1, 0)]
