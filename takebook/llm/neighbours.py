"""Approximate maximum inner product search using a `KMeansTree`, calibrated to a target recall.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Adjacent leaves are packed into
*cells* of bounded size, and an oversized leaf is split across several. Each query traverses the tree best bin
first and is routed to the cells of the leaves it visits, where it is scored against only the rows in those leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from takebook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    batch_slices,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from takebook.llm.corpus import deduplicate_by_key, hash_sample, ticket
from takebook.llm.kmeans_tree import KMeansTree
from takebook.operators.lookup import join_lookup
from takebook.operators.spread import repartition_by_key
from takebook.session import get_shuffle_partitions
from takebook.sources.storage import materialize

_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_PROBES_SCHEMA = (
    "vec_id bigint, embedding array<double>, cell bigint, leaves array<int>"
)
_CELL_TOP_K_SCHEMA = (
    "query_id bigint, best array<struct<negated: double, vec_id: bigint>>, cell bigint"
)

# Approximate number of queries per cell handled by one task, and the number scored per batch.
_QUERY_BLOCK, _QUERIES_AT_ONCE = 8192, 128

# Maximum number of partial result lists merged per query in one aggregation step.
_MERGE_FAN_IN = 256


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    recall: float = 0.96,
    **index_options: int,
) -> DataFrame:
    """Find the approximate top `k` other rows by inner product for each row whose `vec_id` satisfies `is_query`.

    The result has the columns of `VectorIndex.search`, plus the `leaf_visits` needed to reach `recall` and the
    `measured_recall` at that setting. The input is filtered and deduplicated by `clean_embeddings`.
    """
    vectors = clean_embeddings(embeddings)
    if vectors.filter(is_query).isEmpty():
        return embeddings.sparkSession.createDataFrame(
            [], f"{_NEIGHBOURS_SCHEMA}, leaf_visits int, measured_recall double"
        )
    index = VectorIndex.build(vectors, **index_options)
    queries = index.rows.filter(is_query)
    visits, measured_recall = index.calibrate(queries, k, recall)
    neighbours = index.search(queries, k, visits)
    return neighbours.withColumns(
        {"leaf_visits": lit(visits), "measured_recall": lit(measured_recall)}
    )


def clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by `vec_id`, keeping the greatest `embedding`. Other columns are ignored.

    A row is invalid if its id is null, or its vector is null, all zeros or has a null or non-finite component.
    Shorter vectors are treated as zero-padded.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid = embeddings.filter(is_finite & exists("embedding", lambda value: value != 0))
    return deduplicate_by_key(
        valid.select(col("vec_id").cast("bigint"), "embedding"), "vec_id", "embedding"
    )


class _IndexLayout(NamedTuple):
    """The tree, with each leaf's row count and its cell range: `cell_counts` cells starting at `first_cells`."""

    tree: KMeansTree
    sizes: np.ndarray
    first_cells: np.ndarray
    cell_counts: np.ndarray

    @classmethod
    def of(cls, tree: KMeansTree, sizes: np.ndarray, cell_rows: int) -> _IndexLayout:
        first_cells = np.empty(len(sizes), np.int64)
        cell_counts = np.maximum(1, -(-sizes // cell_rows))
        next_cell = 0
        for leaves in batch_slices(sizes, cell_rows):
            first_cells[leaves] = next_cell
            next_cell += cell_counts[leaves].max()
        return cls(tree, sizes, first_cells, cell_counts)

    @property
    def cell_total(self) -> int:
        return int(self.first_cells[-1] + self.cell_counts[-1])

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _to_matrix(vectors, self.tree.centres.shape[1])

    def visited(self, query: np.ndarray, visits: int, min_rows: int = 0) -> np.ndarray:
        """Return the first `visits` leaves for a query, adding more until they hold at least `min_rows` rows."""
        leaves, row_count = [], 0
        for leaf in self.tree.best_bins(query):
            if len(leaves) >= visits and row_count >= min_rows:
                break
            leaves.append(leaf)
            row_count += self.sizes[leaf]
        return np.array(leaves, np.int32)

    def probes(
        self, queries: pa.RecordBatch, visits: int, min_rows: int
    ) -> pa.RecordBatch:
        """Return one row per query and target cell, with the leaves to scan in that cell."""
        visited = [
            self.visited(query, visits, min_rows)
            for query in self.matrix(queries["embedding"])
        ]
        query_idx = segment_ids([len(leaves) for leaves in visited])
        leaves = np.concatenate(visited)
        cell_counts = self.cell_counts[leaves]
        probe_keys = np.repeat(query_idx, cell_counts) << 32 | concat_ranges(
            self.first_cells[leaves], cell_counts
        )
        order = np.argsort(probe_keys, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(probe_keys[order]))
        query_idx, cells = np.divmod(probe_keys[order][run_starts], 1 << 32)
        probed_leaves = to_list_array(
            np.append(run_starts, len(probe_keys)),
            np.repeat(leaves, cell_counts)[order],
        )
        return (
            queries.take(query_idx)
            .append_column("cell", pa.array(cells))
            .append_column("leaves", probed_leaves)
        )

    def search_cell(self, probes: pa.Table, rows: pa.Table, k: int) -> pa.Table:
        """Return each query's top `k` within one cell. Scores are negated so that the highest sort first."""
        rows = rows.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
        vec_ids = rows["vec_id"].to_numpy()
        row_leaves = rows["leaf"].to_numpy()
        vectors = self.matrix(rows["embedding"])
        results = []
        for batch in probes.to_batches(_QUERIES_AT_ONCE) if rows.num_rows else []:
            queries = self.matrix(batch["embedding"])
            query_ids = batch["vec_id"].to_numpy()
            scores = _score_probed_leaves(queries, batch["leaves"], vectors, row_leaves)
            scores[query_ids[:, None] == vec_ids] = -np.inf
            query_idx, row_idx, exact_scores = _select_top_k(
                scores, queries, vectors, vec_ids, k
            )
            pairs = pa.StructArray.from_arrays(
                [-exact_scores, vec_ids[row_idx]], ["negated", "vec_id"]
            )
            top_k = to_list_array(
                np.searchsorted(query_idx, np.arange(len(queries) + 1)), pairs
            )
            results.append(pa.record_batch({"query_id": query_ids, "best": top_k}))
        return pa.Table.from_batches(results) if results else pa.table({})


class VectorIndex(NamedTuple):
    """A vector index: the materialized `rows`, each with its `leaf`, and the leaf-to-cell `layout`."""

    rows: DataFrame
    layout: _IndexLayout

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_values: int = 1 << 22,
        branching: int = 16,
        leaf_size: int = 64,
        cell_rows: int = 16384,
    ) -> VectorIndex:
        """Build an index over the output of `clean_embeddings`, which must not be empty.

        The tree is fitted on a sample of up to `sample_values` vector components in total, with at most `leaf_size`
        sampled vectors per leaf, so its size does not grow with the table. A cell holds up to about `cell_rows` rows.
        """
        dimensions = vectors.agg(F.max(size("embedding"))).first()[0]
        sample = hash_sample(
            vectors, ticket("vec_id"), max(1, sample_values // dimensions)
        )
        tree = KMeansTree.fit(
            _to_matrix(sample["embedding"], dimensions), branching, leaf_size
        )

        @arrow_udf("int")
        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_matrix(embeddings, dimensions)))

        rows = materialize(
            vectors.withColumn("leaf", assign_leaves("embedding")), "vectors"
        )
        row_counts = rows.groupBy("leaf").count().toArrow()
        sizes = np.zeros(tree.leaf_count, np.int64)
        sizes[row_counts["leaf"].to_numpy()] = row_counts["count"].to_numpy()
        rows_per_partition = math.ceil(
            sizes.sum() / get_shuffle_partitions(vectors.sparkSession)
        )
        return cls(
            rows, _IndexLayout.of(tree, sizes, min(cell_rows, rows_per_partition))
        )

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return rows of `query_id`, 1-based `rank`, `vec_id` and `score`, the double-precision inner product.

        Queries need a `vec_id` and an `embedding`; the row with the same id is excluded from the candidates. Each
        query scans `visits` leaves, or more until it has `k` candidates or the index is exhausted. Ties go to the
        smaller id. Visiting all leaves makes the search exact.
        """
        layout = self.layout

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _QUERIES_AT_ONCE):
                    yield layout.probes(
                        batch.slice(start, _QUERIES_AT_ONCE), visits, k + 1
                    )

        def search_cell(
            key: tuple[pa.Scalar, ...], probes: pa.Table, rows: pa.Table
        ) -> pa.Table:
            top_k = layout.search_cell(probes, rows, k)
            return (
                top_k.append_column("cell", pa.repeat(key[0], top_k.num_rows))
                if top_k.num_rows
                else top_k
            )

        queries = repartition_by_key(
            queries.select("vec_id", col("embedding").cast("array<double>")), "vec_id"
        )
        probes, rows = _split_probe_blocks(
            materialize(queries.mapInArrow(route_queries, _PROBES_SCHEMA), "probes"),
            self._rows_in_cells(),
        )
        cogrouped = probes.groupBy("cell", "block").cogroup(
            rows.groupBy("cell", "block")
        )
        return _merge_top_k(
            cogrouped.applyInArrow(search_cell, _CELL_TOP_K_SCHEMA),
            layout.cell_total,
            k,
        )

    def _rows_in_cells(self) -> DataFrame:
        layout = self.layout
        leaves = {
            "leaf": np.arange(len(layout.sizes)),
            "first": layout.first_cells,
            "cells": layout.cell_counts,
        }
        joined = self.rows.join(
            broadcast(self.rows.sparkSession.createDataFrame(pa.table(leaves))), "leaf"
        )
        cell = col("first") + pmod(xxhash64("vec_id"), col("cells"))
        return joined.select(*self.rows.columns, cell.alias("cell"))

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 256
    ) -> tuple[int, float]:
        """Return the number of leaf visits needed to reach `recall`, and the recall measured at that number.

        An exact search on at most `sample_queries` queries provides the ground truth. The number of visits is then
        increased one leaf at a time until it covers the target fraction of their true neighbours.
        """
        leaf_count = self.layout.tree.leaf_count
        sample = hash_sample(
            queries.select("vec_id", "embedding"),
            ticket("vec_id", lit(1)),
            sample_queries,
        )
        ground_truth = self.search(
            queries.sparkSession.createDataFrame(sample), k, leaf_count
        ).select("query_id", "vec_id")
        true_leaves = self.rows.join(
            broadcast(materialize(ground_truth, "truth")), "vec_id"
        ).select("query_id", "leaf")
        query_ids, leaves = (
            column.to_numpy() for column in true_leaves.toArrow().columns
        )
        if not len(leaves):
            return 1, 1.0

        hits_per_visit = np.zeros(leaf_count)
        for query_id, query in zip(
            sample["vec_id"].to_numpy(), self.layout.matrix(sample["embedding"])
        ):
            hits_per_leaf = np.bincount(
                leaves[query_ids == query_id], minlength=leaf_count
            )
            hits_per_visit += hits_per_leaf[self.layout.visited(query, leaf_count)]
        recalls = np.cumsum(hits_per_visit) / len(leaves)
        visits = int(np.searchsorted(recalls, min(recall, 1.0))) + 1
        return visits, float(recalls[visits - 1])


def _split_probe_blocks(
    probes: DataFrame, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's probes into blocks and replicate its rows to every block. Cells without probes are dropped."""
    block_counts = probes.groupBy("cell").agg(
        ceil(count("*") / _QUERY_BLOCK).cast("int").alias("blocks")
    )
    block_counts = materialize(block_counts, "demand")
    probes, rows = (
        join_lookup(df, block_counts, "cell", spread_by="vec_id", how="inner")
        for df in (probes, rows)
    )
    return (
        probes.withColumn("block", pmod(F.hash("vec_id"), col("blocks"))).drop(
            "blocks"
        ),
        rows.withColumn("block", explode(sequence(lit(0), col("blocks") - 1))).drop(
            "blocks"
        ),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to `dimensions`."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _score_probed_leaves(
    queries: np.ndarray,
    probed_leaves: pa.Array,
    vectors: np.ndarray,
    row_leaves: np.ndarray,
) -> np.ndarray:
    """Return the inner products of each query with the vectors in its `probed_leaves`, and -inf elsewhere."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    leaf_ids = probed_leaves.flatten().to_numpy()
    query_idx = segment_ids(probed_leaves.value_lengths().to_numpy())
    order = np.argsort(leaf_ids, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(leaf_ids[order]))
    for leaf, leaf_queries in zip(
        leaf_ids[order][run_starts], np.split(query_idx[order], run_starts[1:])
    ):
        leaf_rows = slice(*np.searchsorted(row_leaves, [leaf, leaf + 1]))
        scores[leaf_queries, leaf_rows] = queries[leaf_queries] @ vectors[leaf_rows].T
    return scores


def _select_top_k(
    scores: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return the query indices, vector indices and exact scores of each query's top `k` matches.

    Matrix multiplication can round identical vectors differently depending on their position. To keep results
    deterministic, all candidates within rounding tolerance of the top `k` are rescored one component at a time,
    then ranked only by these scores, with `vec_ids` as the tie-breaker.
    """
    kth = max(scores.shape[1] - k, 0)
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    thresholds = np.partition(scores, kth)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero(
        (scores >= thresholds[:, None]) & (scores > -np.inf)
    )
    exact_scores = np.zeros(len(query_idx))
    for query_values, vector_values in zip(queries.T, vectors.T):
        exact_scores += query_values[query_idx] * vector_values[row_idx]
    order = np.lexsort((vec_ids[row_idx], -exact_scores, query_idx))
    top_k = order[
        np.arange(len(order)) - sizes_to_offsets(np.bincount(query_idx))[query_idx] < k
    ]
    return query_idx[top_k], row_idx[top_k], exact_scores[top_k]


def _merge_top_k(results: DataFrame, num_cells: int, k: int) -> DataFrame:
    """Merge per-cell results into each query's top `k`, using tree aggregation to keep group sizes bounded."""
    top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while num_cells > 1:
        results = results.groupBy(
            "query_id", expr(f"div(cell, {_MERGE_FAN_IN})").alias("cell")
        ).agg(top_k)
        num_cells = math.ceil(num_cells / _MERGE_FAN_IN)
    ranked = results.select("query_id", posexplode("best").alias("place", "best"))
    score = (lit(0.0) - col("best.negated")).alias("score")
    return ranked.select(
        "query_id", (col("place") + 1).alias("rank"), "best.vec_id", score
    )
