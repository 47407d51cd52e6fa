"""Test benchmark contamination detection against a brute-force scan."""

from __future__ import annotations

import random
import re

import pytest

from takebook.llm.decontamination import (
    measure_contamination,
    find_passages,
    remove_contaminated,
)
from takebook.llm.inverted_index import build_index
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    assign_doc_ids,
    generate_text,
    make_docs_df,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def is_subsequence(phrase: list[bytes], words: list[bytes]) -> bool:
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int, slop: int
) -> tuple:
    words = split_words(text)
    matched_positions = set()
    exact_matches = set()
    near_matches = set()
    for item_id, item in items:
        item_key, item = "" if item_id is None else str(item_id), split_words(item)
        for phrase in filter(
            None, (item[i : i + window] for i in range(max(len(item) - window + 1, 1)))
        ):
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                if words[start : start + len(phrase)] == phrase:
                    matched_positions.update(range(start, start + len(phrase)))
                    exact_matches.add(item_key)
                elif is_subsequence(phrase, words[start : start + len(phrase) + slop]):
                    near_matches.add(item_key)
    return (
        len(words),
        len(matched_positions),
        sorted(exact_matches),
        sorted(near_matches - exact_matches),
    )


@pytest.mark.parametrize(
    ("syllables", "window", "slop"), [("ka lo mi nu pe ra si bé", 10, 2), ("a", 6, 1)]
)
def test_contamination_matches_brute_force(sprawling_spark, syllables, window, slop):
    rng = random.Random(3)
    items = [
        (item_id, generate_text(rng, rng.randint(8, 30), syllables))
        for item_id in range(12)
    ]
    items += [
        (20, "One, TWO"),
        (21, None),
        (22, "?!"),
        (None, "çödé 字字"),
        (3, items[4][1]),
        items[0],
    ]
    texts = (
        [generate_text(rng, 40, syllables) for _ in range(10)]
        + EDGE_CASE_TEXTS
        + ["one", "two"]
    )
    for _, item in items[:12]:
        words = item.split()
        padded = " ".join(word + " um" * (i % 6 == 3) for i, word in enumerate(words))
        texts += [
            f"{generate_text(rng, 9, syllables)} {variant} {generate_text(rng, 9, syllables)}"
            for variant in (item.title(), padded)
        ]
        texts += [" ".join(words[:5]), " ".join(words[5:12]), "-".join(words[:15] * 2)]
    texts = assign_doc_ids(texts)
    contamination_df = measure_contamination(
        make_docs_df(sprawling_spark, texts),
        sprawling_spark.createDataFrame(items, ITEMS_SCHEMA),
        window,
        slop,
    )
    expected = {
        doc_id: brute_force_contamination(text, items, window, slop)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(contamination_df, "n_words", "n_hit", "items", "near_items")
        == expected
    )
    assert any(near_matches for *_, near_matches in expected.values())


def test_searches_persisted_index_in_blocks(spark, tmp_path):
    filler = "pad " * 700_000
    docs = make_docs_df(
        spark, {1: f"{filler} red green blue", 2: "red, dark green: blue"}
    )
    build_index(docs).write.parquet(f"{tmp_path}/i")
    items = spark.createDataFrame(
        [(7, "Red green blue"), (8, "green blue"), (9, "blue red")], ITEMS_SCHEMA
    )
    passages = find_passages(
        spark.read.parquet(f"{tmp_path}/i"), items, slop=1, block_bytes=12
    )
    assert sorted(passages.collect()) == [
        (1, "7", 700_000, 700_003, True),
        (1, "8", 700_001, 700_003, True),
        (2, "7", 0, 4, False),
        (2, "8", 2, 4, True),
    ]


def test_removes_only_contaminated_documents(spark):
    docs = make_docs_df(spark, {1: "the answer is 42", 2: "the answer is 43", 3: None})
    filtered_df = remove_contaminated(
        docs, spark.createDataFrame([(1, "Answer is 42!")], ITEMS_SCHEMA)
    )
    assert filtered_df.columns == docs.columns
    assert collect_by_doc_id(filtered_df, "text") == {2: "the answer is 43", 3: None}


@pytest.mark.parametrize("items", [[], [(1, "?")], [(1, "word")]])
def test_handles_tables_without_rows_or_words(spark, items):
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    assert measure_contamination(make_docs_df(spark, {}), benchmark).collect() == []
    assert measure_contamination(
        make_docs_df(spark, {1: None}), benchmark
    ).collect() == [(1, 0, 0, [], [])]
