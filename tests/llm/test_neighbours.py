"""Test maximum inner product search against exact brute-force results."""

from __future__ import annotations

from collections.abc import Iterator
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from takebook.llm.neighbours import VectorIndex, nearest_neighbours, clean_embeddings


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<float>"
    ).withColumn("leaf", lit("mine"))


def exact_neighbours(vectors: np.ndarray, every: int, k: int) -> Iterator[tuple]:
    for query_id in range(0, len(vectors), every):
        scores = np.cumsum(vectors.astype(np.float64) * vectors[query_id], axis=1)[
            :, -1
        ]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize("clusters", [0, 40])
def test_recall_reaches_90_percent_without_probing_all_leaves(spark, clusters):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 24))
    if clusters:
        vectors = (
            vectors
            + 3 * rng.normal(size=(clusters, 24))[rng.integers(clusters, size=6000)]
        )
    vectors = (vectors * rng.uniform(0.7, 1.4, (6000, 1))).astype(np.float32)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    actual = nearest_neighbours(
        embeddings_df,
        col("vec_id") % 10 == 0,
        k=10,
        sample_values=3000 * 24,
        leaf_size=16,
    ).collect()
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in exact_neighbours(vectors, every=10, k=10)
    }
    hits = [
        row for row in actual if expected.get((row.query_id, row.vec_id)) == row.score
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert actual[0].leaf_visits < 3000 / 16 / (8 if clusters else 1)


@mock.patch("takebook.llm.neighbours._QUERY_BLOCK", 5)
def test_probing_all_leaves_is_exact_with_many_duplicate_vectors(sprawling_spark):
    vectors = np.random.default_rng(2).normal(size=(900, 16)).astype(np.float32)
    vectors[::3] = vectors[1]
    valid_df = clean_embeddings(
        embeddings(sprawling_spark, enumerate(vectors.tolist()))
    )
    index = VectorIndex.build(valid_df, leaf_size=8, cell_rows=3)
    neighbours_df = index.search(
        valid_df.filter("vec_id % 100 = 0"), 7, visits=index.layout.tree.leaf_count
    )
    assert sorted(neighbours_df.collect()) == list(
        exact_neighbours(vectors, every=100, k=7)
    )
    assert index.layout.cell_counts.max() >= 100


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0, 0.0]),
        (2, [3.0]),
        (3, [1.0, 1.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    embeddings_df = embeddings(
        spark,
        [*valid_rows, (None, [5.0, 5.0]), *zip(range(10, 70, 10), invalid_vectors)],
    )
    neighbours_df = nearest_neighbours(embeddings_df, col("vec_id") % 10 == 0, k=20)
    assert sorted(row[:4] for row in neighbours_df.collect()) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    neighbours_df = nearest_neighbours(embeddings(spark, rows), col("vec_id") == 0, k=3)
    assert neighbours_df.collect() == [] and neighbours_df.columns[:4] == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
