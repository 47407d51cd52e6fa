"""Exact Jaccard similarity join on word shingle sets using prefix trees, and near-duplicate grouping.

Two documents match if 100 * |intersection| >= percent * |union| of their `shingle_sets`.

1. Identical sets are deduplicated to one representative, and sets that provably have no match are pruned.
2. The shingles of the remaining sets are sorted in one global order, rarest first. Matching sets must share a
   shingle among the first few of each, their prefix.
3. Every shingle has a leader, the smallest id of any document containing it. A set is assigned to the group of each
   leader in its prefix, so every matching pair shares a group without replicating a set once per shingle.
4. Groups are split into blocks of bounded size, and the sets in each block are joined using a `PrefixTree`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from takebook.llm.corpus import document_bytes, documents
from takebook.llm.prefix_tree import PrefixTree, TokenSet
from takebook.llm.shingles import find_isolated_documents, shingle_sets
from takebook.llm.sieve import semi_join_ids, anti_join_ids
from takebook.operators.graph import connected_components
from takebook.operators.lookup import join_lookup
from takebook.session import get_shuffle_partitions
from takebook.sources.storage import ScratchWorkspace, materialize

WIDTH, PERCENT = 5, 80

# Target number of shingles per block. Each set adds a fixed overhead, which also bounds blocks of small sets.
BLOCK_SHINGLES, _SET_OVERHEAD = 1 << 17, 1024

_CELL_KEYS = ["leader", "block", "visitors"]


def near_duplicate_groups(
    docs: DataFrame,
    width: int = WIDTH,
    percent: int = PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id in its connected component.

    Null texts and texts without words match nothing. Only edges that merge two components are searched for, so the
    cost of a huge group of near duplicates stays linear in its size: each block is joined with itself and its
    group's most typical set, and only sets still outside the group's largest component probe the other blocks.
    """
    with ScratchWorkspace(docs.sparkSession, "jaccard") as workspace:
        join = _SimilarityJoin.prepare(docs, width, percent, block_shingles, workspace)
        labels = connected_components(
            workspace.store(
                join.links(join.at_home().unionByName(join.centres()), True)
            )
        )
        outliers = join.strays(labels, workspace)
        if (
            not outliers.isEmpty()
            and not (
                extra_edges := workspace.store(join.links(join.visits(outliers), True))
            ).isEmpty()
        ):
            labels = connected_components(
                workspace.store(extra_edges.unionByName(labels.toDF("a", "b")))
            )
        component_ids = labels.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        components = join_lookup(labels, component_ids, "component", spread_by="node")
        components = workspace.store(
            components.select(col("node").alias("representative"), "component_id")
        )
        grouped = join_lookup(
            workspace.keep(join.membership),
            workspace.keep(components),
            "representative",
            spread_by="doc_id",
        )
    return grouped.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "representative").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame,
    width: int = WIDTH,
    percent: int = PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets as representatives `a` < `b`, and each document's `representative`.

    A representative is the smallest id among documents with the same set. For n near duplicates there are about
    n^2 / 2 pairs, so use `near_duplicate_groups` if only the groups are needed.
    """
    with ScratchWorkspace(docs.sparkSession, "jaccard") as workspace:
        join = _SimilarityJoin.prepare(docs, width, percent, block_shingles, workspace)
        cross_block_assignments = join.visits(
            join.members.withColumn("visitors", col("block"))
        ).filter("visitors < block")
        edges = join.links(join.at_home().unionByName(cross_block_assignments), False)
        pairs = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        return workspace.keep(workspace.store(pairs)), workspace.keep(join.membership)


def remove_near_duplicates(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Keep only the document with the smallest id in each of the `near_duplicate_groups`."""
    duplicates = near_duplicate_groups(docs, width, percent).filter(
        "doc_id != component_id"
    )
    return anti_join_ids(
        documents(docs), materialize(duplicates.select("doc_id"), "duplicates")
    )


class _SimilarityJoin(NamedTuple):
    """Materialized intermediate tables of a similarity join.

    `sets` holds the candidate sets, and `members` maps them to groups and blocks. Work is distributed by assigning
    sets to cells: a cell pairs a block with one probe batch (`visitors`), and only `hosts` are indexed in its tree.
    """

    percent: int
    membership: DataFrame
    sets: DataFrame
    members: DataFrame

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        width: int,
        percent: int,
        block_shingles: int,
        workspace: ScratchWorkspace,
    ) -> _SimilarityJoin:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must be from 1 to 100."
            )
        membership, sets = _build_candidate_sets(
            document_bytes(docs), width, percent, workspace
        )
        prefixes = _compute_prefixes(sets, percent, workspace)
        return cls(
            percent,
            membership,
            sets,
            workspace.store(_members(prefixes, block_shingles), replacing=[prefixes]),
        )

    def at_home(self) -> DataFrame:
        """Assign each set to the self-join cell of its own block."""
        return _select_cell_assignments(
            self.members.withColumn("visitors", col("block")), hosts=True
        )

    def centres(self) -> DataFrame:
        """Assign each group's most typical set to the self-join cells of the group's other blocks."""
        replicas = _replicate_to_other_blocks(self.members.filter("doc_id = centre"))
        return _select_cell_assignments(
            replicas.withColumn("visitors", col("block")), hosts=True
        )

    def visits(self, probes: DataFrame) -> DataFrame:
        """Return cell assignments that compare `probes`, members batched by `visitors`, with their group's other blocks."""
        replicas = _replicate_to_other_blocks(probes)
        batches_per_block = replicas.groupBy("leader", "block").agg(
            collect_set("visitors").alias("visitors")
        )
        build_side = self.members.filter("blocks > 1").join(
            batches_per_block, ["leader", "block"]
        )
        build_side_per_batch = build_side.withColumn("visitors", explode("visitors"))
        return _select_cell_assignments(replicas, hosts=False).unionByName(
            _select_cell_assignments(build_side_per_batch, hosts=True)
        )

    def strays(self, labels: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Return members of multi-block groups outside their group's largest component, in block-sized batches."""
        labelled = self.members.filter("blocks > 1").join(
            labels.toDF("doc_id", "label"), "doc_id", "left"
        )
        labelled = workspace.store(
            labelled.withColumn("label", coalesce("label", "doc_id"))
        )
        component_sizes = labelled.groupBy("leader", "label").count()
        outlier_fraction = (1 - F.max("count") / F.sum("count")).alias("outside")
        largest_components = component_sizes.groupBy("leader").agg(
            F.max(struct("count", "label"))["label"].alias("bulk"), outlier_fraction
        )
        outliers = join_lookup(
            labelled, largest_components, "leader", spread_by="doc_id"
        ).filter("label != bulk")
        num_batches = ceil(col("blocks") * col("outside"))
        return workspace.store(
            outliers.withColumn("visitors", pmod(xxhash64("doc_id"), num_batches))
        )

    def links(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Return the matching pairs in each cell or, if `spanning`, just enough edges to form the same components."""
        percent = self.percent
        num_partitions = get_shuffle_partitions(assignments.sparkSession)
        cells = (
            assignments.join(self.sets, "doc_id")
            .repartition(num_partitions, *_CELL_KEYS)
            .groupBy(*_CELL_KEYS)
        )
        return cells.applyInArrow(
            lambda cell: _join_cell(cell, percent, spanning), "a bigint, b bigint"
        )


def _build_candidate_sets(
    texts: DataFrame, width: int, percent: int, workspace: ScratchWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `representative`, and the shingle sets of the representatives that are not isolated.

    Identical sets are deduplicated first, as they would prevent each other from being detected as isolated. A set is
    larger than its text, so it is recomputed at each step and materialized only if it passes all filters.
    """
    digests = workspace.store(shingle_sets(texts, width).drop("shingles"))
    min_ids = (
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    with_min_id = join_lookup(digests, min_ids, "digest", spread_by="doc_id")
    with_representative = with_min_id.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("representative")
    )
    membership = workspace.store(with_representative, replacing=[digests])
    isolated_docs = find_isolated_documents(
        anti_join_ids(texts, membership.filter("doc_id != representative")),
        width,
        percent,
    )
    representatives = membership.filter(
        "doc_id = representative AND n_shingles > 0"
    ).select("doc_id")
    candidate_ids = workspace.store(
        representatives.join(isolated_docs, "doc_id", "left_anti")
    )
    return membership, workspace.store(
        shingle_sets(semi_join_ids(texts, candidate_ids), width).drop("digest"),
        replacing=[candidate_ids],
    )


def _compute_prefixes(
    sets: DataFrame, percent: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Compute each set's prefix `leaders` and `typicality`, its mean shingle frequency (unique shingles count as 0).

    Frequency ties are broken by leader, so the shingles themselves need not be shuffled back to the set.
    Shingles unique to a set would sort first. They only shorten its prefix, and a set with an empty prefix is dropped.
    """
    postings = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("leader")
    )
    shared = workspace.store(counts.filter("holders > 1"))
    prefix_length = (
        F.size("tokens")
        - expr(f"div(n_shingles * {percent} + 99, 100)").cast("int")
        + 1
    )
    prefixes = (
        join_lookup(postings, shared, "shingle", spread_by="doc_id", how="inner")
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("holders", "leader"))).alias("tokens"),
            (F.sum("holders") / col("n_shingles")).alias("typicality"),
        )
        .filter(prefix_length > 0)
        .withColumn(
            "leaders", array_distinct(F.slice("tokens.leader", 1, prefix_length))
        )
    )
    return workspace.store(prefixes.drop("tokens"), replacing=[shared])


def _members(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per set in each group of two or more, with its `block` and the group's `blocks` and `centre`."""
    members = sets.select(
        "doc_id", "n_shingles", "typicality", explode("leaders").alias("leader")
    )
    blocks_by_size = ceil(F.sum(col("n_shingles") + _SET_OVERHEAD) / block_shingles)
    groups = members.groupBy("leader").agg(
        F.count("*").alias("sets"),
        # Keep about four documents per block even if they are very long, or block self-joins would compare no pairs.
        least(blocks_by_size, ceil(F.count("*") / 4)).alias("blocks"),
        F.max(struct("typicality", "doc_id"))["doc_id"].alias("centre"),
    )
    with_group_stats = join_lookup(
        members, groups.filter("sets > 1"), "leader", spread_by="doc_id", how="inner"
    )
    block = pmod(xxhash64("leader", "doc_id"), col("blocks")).alias("block")
    return with_group_stats.select(
        "leader", "doc_id", "typicality", block, "blocks", "centre"
    )


def _replicate_to_other_blocks(members: DataFrame) -> DataFrame:
    """Replicate each member to every `block` of its group except its own."""
    all_blocks = explode(sequence(lit(0).cast("bigint"), col("blocks") - 1))
    return (
        members.withColumnRenamed("block", "home")
        .withColumn("block", all_blocks)
        .filter("block != home")
    )


def _select_cell_assignments(df: DataFrame, hosts: bool) -> DataFrame:
    return df.select(*_CELL_KEYS, "doc_id", "typicality", lit(hosts).alias("hosts"))


def _join_cell(cell: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Probe each set against the `hosts` indexed before it, most typical first so that most sets match early."""
    cell = cell.sort_by(
        [(name, "descending") for name in ("hosts", "typicality", "doc_id")]
    )
    tree = PrefixTree(percent)
    pairs = []
    components = _ConnectedComponents(cell.num_rows)
    for probe, should_index in zip(_token_sets(cell), cell["hosts"].to_pylist()):
        if spanning:
            for match_index in tree.similar(
                probe, lambda index=probe.number: ~components.members(index)
            ):
                components.unite(probe.number, match_index)
        else:
            pairs += [
                (match_index, probe.number) for match_index in tree.similar(probe)
            ]
        if should_index:
            tree.add(probe)
    roots = map(components.first, range(cell.num_rows))
    pairs += [(root, index) for index, root in enumerate(roots) if root != index]
    a, b = cell["doc_id"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2)].T
    return pa.table({"a": a, "b": b})


def _token_sets(cell: pa.Table) -> Iterator[TokenSet]:
    """Encode a cell's sets as bitsets over the shingles shared by at least two of them, rarest in the cell first."""
    shingles = cell["shingles"].combine_chunks()
    distinct = np.unique_all(shingles.values.to_numpy())
    shared = np.flatnonzero(distinct.counts > 1)
    bit_positions = np.full(len(distinct.values), len(shared))
    rarest_first = np.argsort(distinct.counts[shared], kind="stable")
    bit_positions[shared[rarest_first]] = np.arange(len(shared))
    offset_ranges = pairwise(shingles.offsets.to_pylist())
    for index, (size, (start, end)) in enumerate(
        zip(cell["n_shingles"].to_pylist(), offset_ranges)
    ):
        present = np.zeros(len(shared) + 1, bool)
        present[bit_positions[distinct.inverse_indices[start:end]]] = True
        yield TokenSet(
            index,
            size,
            int.from_bytes(
                np.packbits(present[:-1], bitorder="little").tobytes(), "little"
            ),
        )


class _ConnectedComponents:
    """Union-find over the sets in a cell, tracking each component's members as a bitmask."""

    def __init__(self, count: int):
        self._parents = list(range(count))
        self._members = [1 << index for index in range(count)]

    def first(self, index: int) -> int:
        while self._parents[index] != index:
            self._parents[index] = self._parents[self._parents[index]]
            index = self._parents[index]
        return index

    def members(self, index: int) -> int:
        return self._members[self.first(index)]

    def unite(self, left: int, right: int) -> None:
        root, child = sorted([self.first(left), self.first(right)])
        self._parents[child] = root
        self._members[root] |= self._members[child]
