"""Connected components and forest roots, in a number of iterations logarithmic in the longest path.

Each iteration is checkpointed to the shared scratch folder, so losing an executor recomputes only part of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from takebook.functions.columns import struct_of
from takebook.operators.lookup import HotKeyStats, join_lookup
from takebook.sources.storage import ScratchWorkspace

_MAX_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`. Edges have endpoint columns `a` and `b`.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each iteration merges every node into
    the node with the minimum hash within three hops. A star collapses in one iteration and any graph shrinks by a
    constant factor. Iterates until no edges remain. `edges` is read more than once, so it should be
    materialized.
    """
    with ScratchWorkspace(edges.sparkSession, "components") as workspace:
        merges: list[DataFrame] = []
        while not merges or not edges.isEmpty():
            hot_key_stats = HotKeyStats(edges, ["a", "b"], xxhash64("a", "b"))
            merges.append(
                workspace.store(
                    _find_merge_targets(edges, hot_key_stats, seed=len(merges))
                )
            )
            edges = workspace.store(
                _contract_edges(edges, merges[-1], hot_key_stats), replacing=[edges]
            )

        labels = merges.pop()
        for merge_targets in reversed(merges):
            joined = join_lookup(
                merge_targets,
                labels.toDF("component", "_final"),
                "component",
                spread_by="node",
            )
            labels = joined.select(
                "node", coalesce("_final", "component").alias("component")
            )
        return workspace.keep(workspace.store(labels) if merges else labels)


def _find_merge_targets(
    edges: DataFrame, hot_key_stats: HotKeyStats, seed: int
) -> DataFrame:
    """Map each node to the node with the minimum hash within `_MAX_HOPS` hops."""

    def node_priority(endpoint: str) -> Column:
        return struct_of(hash=xxhash64(lit(seed), endpoint), node=endpoint)

    symmetric_edges = edges.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
    min_neighbors = symmetric_edges.groupBy("a").agg(
        F.min(least(node_priority("a"), node_priority("b"))).alias("ticket")
    )
    for _ in range(_MAX_HOPS - 1):
        candidates = join_lookup(
            symmetric_edges, min_neighbors, "a", spread_by="b", census=hot_key_stats
        )
        min_neighbors = candidates.groupBy(col("b").alias("a")).agg(
            F.min("ticket").alias("ticket")
        )
    return min_neighbors.select(
        col("a").alias("node"), col("ticket.node").alias("component")
    )


def _contract_edges(
    edges: DataFrame, merge_targets: DataFrame, hot_key_stats: HotKeyStats
) -> DataFrame:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    for endpoint, other in ("ab", "ba"):
        edges = join_lookup(
            edges,
            merge_targets.toDF(endpoint, f"_new_{endpoint}"),
            endpoint,
            spread_by=other,
            census=hot_key_stats,
        )
    canonical_edges = edges.select(
        least("_new_a", "_new_b").alias("a"), greatest("_new_a", "_new_b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of every `node` that has a `parent`. The input must be acyclic.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the distance covered.
    """
    ancestors = parents.filter(isnotnull("parent")).select(
        "node",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        lit(True).alias("moved"),
    )
    with ScratchWorkspace(parents.sparkSession, "reach") as workspace:
        while not ancestors.filter("moved").isEmpty():
            next_hops = ancestors.select(
                col("node").alias("root"), struct("root", "depth").alias("_onward")
            )
            updated = join_lookup(
                ancestors.filter("moved"), next_hops, "root", spread_by="node"
            ).select(
                "node",
                coalesce("_onward.root", "root").alias("root"),
                (col("depth") + coalesce("_onward.depth", lit(0))).alias("depth"),
                isnotnull("_onward").alias("moved"),
            )
            ancestors = workspace.store(
                ancestors.filter(~col("moved")).unionByName(updated),
                replacing=[ancestors],
            )
        return workspace.keep(ancestors).drop("moved")
