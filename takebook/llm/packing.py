"""Bin-pack document chunks into as few training sequences as possible and report a lower bound on that count.

Chunks are hash-partitioned into partitions of bounded size. Each partition is packed with best-fit decreasing and
is optimal if its sequence count equals its lower bound. The remaining partitions are paired. Each pair repacks
the chunks of its partially filled sequences and redistributes the resulting bins, so that the next round combines
different chunks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from takebook.llm.bins import best_fit_decreasing, lower_bound
from takebook.sources.storage import ScratchWorkspace

_PLACEMENT_SCHEMA = (
    "doc_id bigint, piece int, length bigint, partition bigint, bin bigint, offset bigint, "
    "partition_sequences bigint, partition_lower_bound bigint"
)

# Partitions are paired within groups of about this size. Groups are reassigned every round.
_PAIRING_GROUP_SIZE = 256


def pack(
    chunks: DataFrame, capacity: int, partition_pieces: int = 16384, rounds: int = 3
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk (`doc_id`, `piece` and a `length` from 1 to `capacity`).

    Offsets are contiguous from 0. Each row also includes its `partition`, that partition's sequence count
    (`partition_sequences`) and a lower bound on that count (`partition_lower_bound`). Repacking stops after
    `rounds`, or earlier if a round brings no improvement, and never adds a sequence. Chunks of equal length are
    placed in id order. `chunks` is read twice, so it should be materialized.
    """
    num_partitions = max(1, math.ceil(chunks.count() / partition_pieces))
    partition = pmod(xxhash64("doc_id", "piece"), lit(num_partitions)).alias(
        "partition"
    )
    typed_cols = (
        col("doc_id").cast("bigint"),
        col("piece").cast("int"),
        col("length").cast("bigint"),
    )
    partitioned = chunks.select(*typed_cols, partition)
    with ScratchWorkspace(chunks.sparkSession, "packing") as workspace:
        placements = workspace.store(
            partitioned.groupBy("partition").applyInArrow(
                lambda table: _pack_partition(table, capacity), _PLACEMENT_SCHEMA
            )
        )
        prev_num_sequences = math.inf
        for round_idx in range(rounds):
            partition_stats = placements.select(
                "partition", "partition_sequences", "partition_lower_bound"
            ).distinct()
            has_gap = col("partition_sequences") > col("partition_lower_bound")
            num_sequences, num_candidates = partition_stats.agg(
                F.sum("partition_sequences"), count_if(has_gap)
            ).first()
            if num_candidates < 2 or num_sequences == prev_num_sequences:
                break
            paired = placements.join(
                _pair_partitions(
                    partition_stats.filter(has_gap), num_candidates, round_idx
                ),
                "partition",
                "left",
            )
            pair_groups = paired.filter(isnotnull("pair")).groupBy("pair")
            repacked = pair_groups.applyInArrow(
                lambda table: _repack_partition_pair(table, capacity), _PLACEMENT_SCHEMA
            )
            unchanged = paired.filter(isnull("pair")).drop("pair")
            placements, prev_num_sequences = (
                workspace.store(
                    repacked.unionByName(unchanged), replacing=[placements]
                ),
                num_sequences,
            )
        return (
            workspace.keep(placements)
            .withColumn("sequence_id", shiftleft("partition", 32) + col("bin"))
            .drop("bin")
        )


def assemble_sequences(chunks: DataFrame, placements: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus chunk `doc_ids` and `offsets` for attention masks."""
    parts = placements.join(
        chunks.select("doc_id", "piece", "token_ids"), ["doc_id", "piece"]
    )
    sorted_parts = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        parts.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "token_ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pair_partitions(
    candidates: DataFrame, num_candidates: int, seed: int
) -> DataFrame:
    """Assign each partition a `pair` id that it shares with at most one other partition."""
    partition_hash = xxhash64("partition", lit(seed))
    group_id = pmod(
        partition_hash, lit(math.ceil(num_candidates / _PAIRING_GROUP_SIZE))
    )
    position = (
        row_number().over(W.partitionBy(group_id).orderBy(partition_hash, "partition"))
        - 1
    )
    return candidates.select(
        "partition", (shiftleft(group_id, 32) + shiftright(position, 1)).alias("pair")
    )


def _to_sorted_columns(table: pa.Table) -> dict[str, np.ndarray]:
    """Return writable NumPy columns, sorted so that results do not depend on input row order."""
    sorted_table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    return {
        name: sorted_table[name].to_numpy().copy() for name in sorted_table.column_names
    }


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    columns = _to_sorted_columns(table)
    if not 1 <= columns["length"].min() <= columns["length"].max() <= capacity:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    columns["bin"], columns["offset"] = best_fit_decreasing(columns["length"], capacity)
    return _with_packing_stats(columns, capacity)


def _repack_partition_pair(table: pa.Table, capacity: int) -> pa.Table:
    """Repack the partially filled bins of a partition pair. Full bins are already optimal and stay unchanged."""
    columns = _to_sorted_columns(table.drop_columns("pair"))
    partition_ids = np.unique(columns["partition"])
    lengths = columns["length"]
    bins = np.unique(columns["partition"] << 32 | columns["bin"], return_inverse=True)[
        1
    ]
    repack_indices = np.flatnonzero(np.bincount(bins, lengths)[bins] < capacity)
    new_bins, new_offsets = best_fit_decreasing(lengths[repack_indices], capacity)
    if len(np.unique(new_bins)) <= len(np.unique(bins[repack_indices])):
        bins[repack_indices], columns["offset"][repack_indices] = (
            len(bins) + new_bins,
            new_offsets,
        )
        columns["partition"][repack_indices] = partition_ids[
            new_bins % len(partition_ids)
        ]
    return _with_packing_stats(columns | {"bin": bins}, capacity)


def _with_packing_stats(columns: dict[str, np.ndarray], capacity: int) -> pa.Table:
    """Renumber each partition's bins from 0 and add its bin count and lower bound."""
    bin_counts, lower_bounds = np.empty((2, len(columns["bin"])), np.int64)
    for partition in np.unique(columns["partition"]):
        mask = columns["partition"] == partition
        bins, columns["bin"][mask] = np.unique(
            columns["bin"][mask], return_inverse=True
        )
        bin_counts[mask], lower_bounds[mask] = len(bins), lower_bound(
            columns["length"][mask], capacity
        )
    return pa.table(
        columns
        | {"partition_sequences": bin_counts, "partition_lower_bound": lower_bounds}
    )
