"""Test tokenization and sequence packing for exact round trips, and check bin count bounds against the optimum."""

from __future__ import annotations

import os
import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, count_distinct
from tokenizers import Tokenizer

from takebook.llm.bins import best_fit_decreasing, lower_bound
from takebook.llm.packing import assemble_sequences, pack
from takebook.llm.tokens import tokenize_into_chunks
from takebook.sources.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    generate_text,
    make_docs_df,
)

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def find_min_bins(num_packed: int, free_space: tuple[int, ...]) -> int:
        if num_packed == len(sizes):
            return len(free_space)
        size = sizes[num_packed]
        next_states = [
            (*free_space[:i], free - size, *free_space[i + 1 :])
            for i, free in enumerate(free_space)
            if free >= size
        ]
        return min(
            find_min_bins(num_packed + 1, tuple(sorted(state)))
            for state in [*next_states, (*free_space, capacity - size)]
        )

    return find_min_bins(0, ())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 24).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=9)
        )
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    sizes = np.array(case[1], np.int64)
    bins, offsets = best_fit_decreasing(sizes, capacity)
    assert (offsets + sizes <= capacity).all()
    assert (
        lower_bound(sizes, capacity)
        <= optimal_bin_count(case[1], capacity)
        <= len(set(bins))
    )


def test_lower_bound_is_tighter_than_total_size_bound():
    assert lower_bound(np.array([35] * 10), 100) == 5
    assert lower_bound(np.array([70] * 6 + [40] * 4), 100) == 8


def test_assigns_item_to_fullest_bin_that_fits():
    bins, offsets = best_fit_decreasing(np.array([1, 6, 6, 8, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([2, 1, 2, 0, 2], [9, 0, 0, 0, 6])


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_round_trip_through_packed_sequences(sprawling_spark, name):
    rng = random.Random(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        " ",
        " ",
        "\u0085",
        "\x1c",
        "'s",
        "'",
        "a",
        "Bé",
        "7",
        "!",
        "—",
    ]
    fuzz_texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randint(1, 30)))
        for _ in range(400)
    ]
    texts = assign_doc_ids(
        [
            *fuzz_texts,
            *(generate_text(rng, num_words) for num_words in (5, 30, 3000)),
            " a" * 63,
            " a" * 64,
            *EDGE_CASE_TEXTS,
        ]
    )
    chunks_df = materialize(
        tokenize_into_chunks(make_docs_df(sprawling_spark, texts), path, 64, end_id=2),
        "pieces",
    )
    packed_df = pack(chunks_df, 64, partition_pieces=100)

    sequences = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in assemble_sequences(chunks_df, packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64
    restored = {doc_id: [] for doc_id in texts}
    for row in (
        packed_df.join(chunks_df.drop("length"), ["doc_id", "piece"])
        .orderBy("piece")
        .collect()
    ):
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(path)
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    assert restored == expected
    assert sum(map(len, sequences.values())) == sum(map(len, expected.values()))


def test_repacking_reduces_sequence_count_and_reports_correct_partition_stats(spark):
    chunks_df = spark.range(1500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(xxhash64(id, 5), 100) AS length"
    )
    baseline_count = (
        pack(chunks_df, 100, partition_pieces=60, rounds=0)
        .select("sequence_id")
        .distinct()
        .count()
    )
    packed_df = pack(chunks_df, 100, partition_pieces=60)
    partition_stats_df = packed_df.groupBy(
        "partition", "partition_sequences", "partition_lower_bound"
    ).agg(count_distinct("sequence_id"), collect_list("length"))
    rows = partition_stats_df.collect()
    assert all(
        reported == actual >= bound == lower_bound(np.array(sizes), 100)
        for _, reported, bound, actual, sizes in rows
    )
    assert sum(len(row[4]) for row in rows) == 1500
    assert sum(row[1] for row in rows) < baseline_count


@needs_tokenizers
def test_empty_table_has_no_sequences(spark):
    chunks_df = tokenize_into_chunks(
        make_docs_df(spark, {}),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        64,
        2,
    )
    assert assemble_sequences(chunks_df, pack(chunks_df, 64)).collect() == []
