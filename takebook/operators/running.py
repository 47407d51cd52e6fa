"""Running sums, minima and maxima over ordered groups of any size.

A plain window processes each group in a single task. Instead, this module range-partitions the rows
evenly, runs windows within each partition, and carries totals across boundaries in a small table.
A row number is a running sum of 1, and the previous row is the running maximum of a struct whose
leading fields are the sort columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from takebook.sources.storage import materialize

Aggregate = Callable[[Column | str], Column]

_MERGE_FUNCTIONS: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda local, carryover: coalesce(local, lit(0))
    + coalesce(carryover, lit(0)),
    F.min: least,
    F.max: greatest,
}


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over the rows preceding or following each row in its group."""

    aggregate: Aggregate
    value: Column
    looks_ahead: bool


def before(agg_func: Aggregate, value: Column) -> RunningAggregate:
    """Define `F.sum`, `F.min` or `F.max` over the preceding rows. An empty frame gives 0 for a sum, otherwise null."""
    return RunningAggregate(agg_func, value, looks_ahead=False)


def after(agg_func: Aggregate, value: Column) -> RunningAggregate:
    """Like `before`, but over the following rows."""
    return RunningAggregate(agg_func, value, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **specs: RunningAggregate,
) -> DataFrame:
    """Add a column to `rows` for each running aggregate in `specs`.

    Rows are grouped by `keys` using null-safe equality; with no keys, the whole table is one group.
    `order` lists ascending sort expressions that must uniquely order the rows of each group.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to ensure both consumers below see the same partitioning.
    segments = materialize(partitioned, "slices").withColumn(
        "_piece", struct(*keys, "_slice")
    )
    running_cols = []
    for name, spec in specs.items():
        local_agg = spec.aggregate(spec.value).over(
            _build_one_sided_window([*keys, "_slice"], order, spec)
        )
        running_cols.append(
            _MERGE_FUNCTIONS[spec.aggregate](local_agg, col(f"_carried.{name}")).alias(
                name
            )
        )
    carryover = broadcast(_compute_carryover_totals(segments, keys, specs))
    # Repartition by ID, since hash partitioning would send several ranges of a large group to the same task.
    repartitioned = segments.repartitionById(
        max(len(segments.inputFiles()), 1), "_slice"
    )
    return repartitioned.join(carryover, "_piece", "left").select(
        *rows.columns, *running_cols
    )


def _compute_carryover_totals(
    segments: DataFrame, keys: Sequence[str], specs: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the `_carried` struct: the totals each segment of a group carries over from other partitions.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    if keys:
        boundaries = segments.groupBy("_slice").agg(
            array(F.min("_piece"), F.max("_piece")).alias("_ends")
        )
        segments = segments.join(
            broadcast(boundaries.select(explode("_ends").alias("_piece"))),
            "_piece",
            "left_semi",
        )
    segment_totals = segments.groupBy(*keys, "_slice").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in specs.items())
    )
    carryover_cols = [
        spec.aggregate(name)
        .over(_build_one_sided_window(keys, ["_slice"], spec))
        .alias(name)
        for name, spec in specs.items()
    ]
    return segment_totals.select(
        struct(*keys, "_slice").alias("_piece"),
        struct(*carryover_cols).alias("_carried"),
    )


def _build_one_sided_window(
    keys: Sequence[str], order: Sequence[Column | str], spec: RunningAggregate
) -> WindowSpec:
    """Build a growing frame over the preceding or following rows. Growing frames are linear, shrinking ones quadratic."""
    direction = desc if spec.looks_ahead else asc
    return (
        W.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(W.unboundedPreceding, -1)
    )
