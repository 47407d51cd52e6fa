"""Test that semi and anti joins on document ID are exact regardless of Bloom filter false positives."""

from __future__ import annotations

from unittest import mock

import pytest

from takebook.llm import sieve


@pytest.mark.parametrize(
    ("max_words", "most_let_through"), [(1, 9000), (1 << 21, 1300)]
)
def test_semi_and_anti_joins_are_exact(spark, max_words, most_let_through):
    docs = spark.range(9000).selectExpr(
        "int(id) AS doc_id", "id AS word", "id AS bits", "id AS listed"
    )
    ids = spark.range(0, 10_000, 9).toDF("doc_id")
    with mock.patch.object(sieve, "_MAX_WORDS", max_words):
        matched_rows = sieve.semi_join_ids(docs, ids).collect()
        unmatched_rows = sieve.anti_join_ids(docs, ids).collect()
        assert sieve._prefilter_by_ids(docs, ids)[0].count() <= most_let_through
    assert sorted(row.word for row in matched_rows) == list(range(0, 9000, 9))
    assert sorted(row.word for row in unmatched_rows) == [
        doc_id for doc_id in range(9000) if doc_id % 9
    ]
