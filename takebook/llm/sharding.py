"""Partition documents into shards of similar byte size while co-locating linked documents.

Implements balanced label propagation (Ugander and Backstrom, 2013) using only DataFrame operations. Documents with
identical text form one *unit*, unless their total size exceeds a shard. Linked units are initially spread evenly.
In each round, a unit proposes a move to the shard that holds most of its neighbours. Moves are accepted in priority
order as long as the net change keeps every shard within its load limits. Unlinked units do not affect the edge
cut, so the small ones are assigned last to balance the shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    crc32,
    create_map,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    md5,
    octet_length,
    pmod,
    shiftright,
    size,
    split,
    stack,
    struct,
    transform,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from takebook.llm.corpus import document_bytes
from takebook.operators.lookup import HotKeyStats, join_lookup
from takebook.session import get_shuffle_partitions
from takebook.sources.storage import ScratchWorkspace

# Number of largest units per shard to assign greedily, one at a time.
_GREEDY_UNITS_PER_SHARD = 8

# Proposed moves are ranked into priority classes, each split into about `_LOTS` batches across all shard pairs.
_WORTH_CLASSES, _LOTS = 16, 4096


def shared_line_links(docs: DataFrame, min_chars: int = 80) -> DataFrame:
    """Link each document `a` to the first document `b` that has the same line of at least `min_chars` characters.

    This connects near-duplicates and documents that quote the same passage, with one link per line, not all pairs.
    """
    lines = F.filter(
        split(col("text").cast("string"), "\n"), lambda line: length(line) >= min_chars
    )
    hashes = explode(array_distinct(transform(lines, lambda line: xxhash64(line))))
    with ScratchWorkspace(docs.sparkSession, "lines") as workspace:
        doc_lines = workspace.store(
            document_bytes(docs).select(col("doc_id").alias("a"), hashes.alias("line"))
        )
        shared_lines = (
            doc_lines.groupBy("line")
            .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        links = join_lookup(doc_lines, shared_lines, "line", spread_by="a", how="inner")
        return workspace.keep(workspace.store(links.filter("a != b").select("a", "b")))


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    rounds: int = 6,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each document's `size`, `text_crc32`, `shard` and `slot` (contiguous from 0 per shard, in hash order).

    A document's size is the byte length of its text plus 1, and null text is treated as empty. `links` has the
    endpoints `a` and `b`. Duplicate links add weight, and links to unknown or null ids are ignored. No move takes a
    shard more than `tolerance` above the mean load, and final loads differ by about that much or by one unit. Ties
    are broken by a hash of the ids, so the result does not depend on input partitioning.
    """
    with ScratchWorkspace(docs.sparkSession, "sharding") as workspace:
        doc_units, mean_load = _build_units(docs, num_shards, workspace)
        edges = workspace.store(_build_unit_edges(doc_units, links))
        weights = doc_units.groupBy("unit").agg(F.sum("size").alias("weight"))
        landmarks = edges.groupBy("unit").agg(
            least("unit", F.min("neighbour")).alias("landmark")
        )
        units = workspace.store(weights.join(landmarks, "unit", "left"))

        is_small_unlinked = isnull("landmark") & (
            col("weight") <= tolerance * mean_load
        )
        initial_labels = workspace.store(
            _balance_shards(units.filter(~is_small_unlinked), [0] * num_shards)
        )
        loads, hot_keys = _collect_shard_loads(initial_labels, num_shards), HotKeyStats(
            edges, ["neighbour"], "unit"
        )
        # A shard may be underloaded by as much as the small unlinked units can fill in later.
        min_load = mean_load * (1 - tolerance) - (mean_load * num_shards - sum(loads))
        max_load = mean_load * (1 + tolerance)
        labels = proposals = initial_labels.filter(isnotnull("landmark"))
        for round_idx in range(rounds):
            proposals = workspace.store(
                _propose_moves(labels, edges, hot_keys, num_shards, round_idx),
                replacing=[proposals],
            )
            labels, loads = _apply_moves(proposals, loads, min_load, max_load)
            if proposals.filter("gain > 0").isEmpty():
                break

        unlinked_labels = _balance_shards(
            units.filter(is_small_unlinked), loads
        ).unionByName(initial_labels.filter(isnull("landmark")))
        assignments = join_lookup(
            doc_units, labels.unionByName(unlinked_labels), "unit", spread_by="doc_id"
        )
        assignments = workspace.keep(
            workspace.store(assignments.select("doc_id", "size", "text_crc32", "shard"))
        )
    return _with_prefix_sum(
        assignments, "doc_id", lit(1), ["shard"], num_shards
    ).withColumnRenamed("before", "slot")


def _build_units(
    docs: DataFrame, num_shards: int, workspace: ScratchWorkspace
) -> tuple[DataFrame, float]:
    """Return the documents with their `unit` and `first` (smallest id with the same text), and the mean shard load.

    Groups of identical texts that exceed a shard are split into units of about 1/16 of a shard.
    """
    metric_cols = {
        "size": octet_length("text").cast("bigint") + 1,
        "text_crc32": crc32("text"),
    }
    doc_stats = document_bytes(docs).withColumns(
        {**metric_cols, "digest": unhex(md5("text"))}
    )
    doc_stats = workspace.store(doc_stats.drop("text"))
    mean_load = (doc_stats.agg(F.sum("size")).first()[0] or 1) / num_shards
    num_parts = when(
        F.sum("size") > mean_load, ceil(16 * F.sum("size") / mean_load)
    ).otherwise(1)
    groups = doc_stats.groupBy("digest").agg(
        F.min("doc_id").alias("first"), num_parts.alias("parts")
    )
    unit = xxhash64("first", pmod(xxhash64("doc_id"), col("parts")))
    doc_units = (
        join_lookup(doc_stats, groups, "digest", spread_by="doc_id")
        .withColumn("unit", unit)
        .drop("digest")
    )
    return workspace.store(doc_units, replacing=[doc_stats]), mean_load


def _build_unit_edges(doc_units: DataFrame, links: DataFrame) -> DataFrame:
    """Count the `links` from each `unit` to each `neighbour`. The parts of a split group are also linked."""
    split_links = doc_units.filter("parts > 1").select(
        col("doc_id").alias("a"), col("first").alias("b")
    )
    edges = (
        links.select(col("a").cast("bigint"), col("b").cast("bigint"))
        .dropna()
        .unionByName(split_links)
    )
    hot_keys = HotKeyStats(edges, ["a", "b"], xxhash64("a", "b"))
    for join_key, other_key in ("ab", "ba"):
        units = doc_units.select(
            col("doc_id").alias(join_key), col("unit").alias(f"unit_{join_key}")
        )
        edges = join_lookup(
            edges, units, join_key, spread_by=other_key, how="inner", census=hot_keys
        )
    both_directions = stack(lit(2), "unit_a", "unit_b", "unit_b", "unit_a").alias(
        "unit", "neighbour"
    )
    unit_edges = edges.filter("unit_a != unit_b").select(both_directions)
    return unit_edges.groupBy("unit", "neighbour").agg(F.count("*").alias("links"))


def _propose_moves(
    labels: DataFrame,
    edges: DataFrame,
    hot_keys: HotKeyStats,
    num_shards: int,
    round_idx: int,
) -> DataFrame:
    """Return each linked unit's best `target` shard, its `gain` in links, and a batch id (`lot`) if it proposes a move.

    If all units moved at once, two neighbours would just swap shards. Each unit therefore ranks the shards by a
    hash seeded with its `landmark`, the smallest unit id in its neighbourhood, which neighbours tend to share.
    Rounds alternate between moving up and down that ranking.
    """

    def get_shard_rank(shard_col: str) -> Column:
        return xxhash64("landmark", shard_col)

    neighbour_shards = labels.select(
        col("unit").alias("neighbour"), col("shard").alias("target")
    )
    shard_links = join_lookup(
        edges, neighbour_shards, "neighbour", spread_by="unit", census=hot_keys
    )
    shard_links = shard_links.groupBy("unit", "target").agg(
        F.sum("links").alias("pull")
    )
    local_links = F.sum(when(col("target") == col("shard"), col("pull")).otherwise(0))
    best = F.max(struct("pull", get_shard_rank("target"), "target"))
    grouped = labels.join(shard_links, "unit").groupBy(*labels.columns)
    best_moves = grouped.agg(
        best["target"].alias("target"), (best["pull"] - local_links).alias("gain")
    )

    is_upward = get_shard_rank("target") > get_shard_rank("shard")
    # Zero-gain moves are only allowed upwards, which breaks ties without oscillating.
    should_propose = ~is_upward & (col("gain") > 0) if round_idx % 2 else is_upward
    # Prioritize moves that transfer fewer bytes per link gained.
    priority_class = least(
        floor(log2(1 + try_divide("weight", "gain"))), lit(_WORTH_CLASSES - 1)
    )
    batches_per_pair = max(1, _LOTS // num_shards**2)
    batch_rank = priority_class * batches_per_pair + pmod(
        F.hash("unit", lit(round_idx)), lit(batches_per_pair)
    )
    return best_moves.withColumn(
        "lot",
        when(
            should_propose,
            (batch_rank * num_shards + col("shard")) * num_shards + col("target"),
        ),
    )


def _apply_moves(
    proposals: DataFrame, loads: Sequence[int], min_load: float, max_load: float
) -> tuple[DataFrame, list[int]]:
    """Apply the moves that the load limits allow and return the units and loads. Only batch totals are collected."""
    batch_weights = dict(
        proposals.filter(isnotnull("lot")).groupBy("lot").agg(F.sum("weight")).collect()
    )
    rejected, loads = _reject_unbalanced_moves(batch_weights, loads, min_load, max_load)
    is_accepted = ~expr(f"lot IN ({', '.join(map(str, [-1, *rejected]))})")
    updated = proposals.withColumn(
        "shard", when(is_accepted, col("target")).otherwise(col("shard"))
    )
    return updated.drop("target", "gain", "lot"), loads


def _reject_unbalanced_moves(
    batch_weights: dict[int, int],
    loads: Sequence[int],
    min_load: float,
    max_load: float,
) -> tuple[set[int], list[int]]:
    """Accept all batches, then revert the last ones into shards above `max_load` or out of shards below `min_load`."""
    loads, rejected = list(loads), set()
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]

    def transfer_load(batch_id: int, weight: int) -> tuple[int, int]:
        source, target = divmod(batch_id % len(loads) ** 2, len(loads))
        loads[source] -= weight
        loads[target] += weight
        return source, target

    for batch_id in sorted(batch_weights):
        source, target = transfer_load(batch_id, batch_weights[batch_id])
        outgoing[source].append(batch_id)
        incoming[target].append(batch_id)
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        candidates = (
            incoming[shard]
            if loads[shard] > max_load
            else outgoing[shard] if loads[shard] < min_load else []
        )
        while candidates and candidates[-1] in rejected:
            candidates.pop()
        if candidates:
            rejected.add(candidates[-1])
            pending_shards += transfer_load(
                candidates[-1], -batch_weights[candidates[-1]]
            )
    return rejected, loads


def _collect_shard_loads(labels: DataFrame, num_shards: int) -> list[int]:
    loads = dict(labels.groupBy("shard").agg(F.sum("weight")).collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _balance_shards(units: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign a `shard` to each unit, balancing the shards as evenly as possible given their existing `loads`.

    The largest few units are assigned greedily to the least loaded shard. The rest are range-partitioned by
    cumulative weight, with boundaries chosen to bring all shards to the same load.
    """
    largest_units = (
        units.select("unit", "weight")
        .orderBy(desc("weight"), "unit")
        .limit(_GREEDY_UNITS_PER_SHARD * len(loads))
        .collect()
    )
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    map_args = []
    for unit, weight in largest_units:
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + weight, shard))
        map_args += [lit(unit).cast("bigint"), lit(shard)]
    greedy_shard = try_element_at(
        create_map(*map_args).cast("map<bigint, int>"), col("unit")
    )
    remaining_units = units.filter(greedy_shard.isNull())

    remaining_weight = remaining_units.agg(F.sum("weight")).first()[0] or 0
    cumulative_loads = accumulate(load for load, _ in sorted(load_heap))
    target_load = min(
        (remaining_weight + total) / count
        for count, total in enumerate(cumulative_loads, start=1)
    )
    bounds = list(
        accumulate(
            max(0.0, target_load - load)
            for load, _ in sorted(load_heap, key=lambda entry: entry[1])
        )
    )
    midpoint = col("before") + col("weight") / 2
    shard = size(
        F.filter(
            lit(bounds[:-1]).cast("array<double>"), lambda bound: bound <= midpoint
        )
    )
    range_assigned = _with_prefix_sum(remaining_units, "unit", col("weight")).select(
        *units.columns, shard.alias("shard")
    )
    return range_assigned.unionByName(
        units.filter(greedy_shard.isNotNull()).withColumn("shard", greedy_shard)
    )


def _with_prefix_sum(
    df: DataFrame,
    id_col: str,
    value: Column,
    keys: Sequence[str] = (),
    num_groups: int = 1,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` over rows with the same `keys`, ordered by a hash of the id.

    The high bits of the hash split the groups into evenly sized slices, several per partition. Only the slice
    totals are broadcast, so no group has to fit in a single task.
    """
    slice_bits = (
        8 * get_shuffle_partitions(df.sparkSession) // num_groups + 1
    ).bit_length()
    row_hash = xxhash64(id_col, lit(len(keys)))
    sliced = df.withColumn("slice", shiftright(row_hash, 64 - slice_bits))
    slice_totals = sliced.groupBy(*keys, "slice").agg(F.sum(value).alias("total"))
    preceding_total = F.sum("total").over(W.partitionBy(*keys).orderBy("slice")) - col(
        "total"
    )
    slice_offsets = broadcast(
        slice_totals.select(*keys, "slice", preceding_total.alias("carried"))
    )
    local_sum = (
        F.sum(value).over(W.partitionBy(*keys, "slice").orderBy(row_hash, id_col))
        - value
    )
    return sliced.join(slice_offsets, [*keys, "slice"]).select(
        *df.columns, (col("carried") + local_sum).alias("before")
    )
