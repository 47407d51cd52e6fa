"""Many-to-one lookup joins that handle skew by salting hot keys.

Spark's built-in skew handling cannot split a join whose other side was just aggregated on the join key,
which is the case for nearly every lookup in this project.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from takebook.session import get_shuffle_partitions

# Inputs above this size are never broadcast, regardless of the session's threshold.
_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Sampling this fraction of the rows is enough to detect a key that could overload a task.
_HOT_KEY_SAMPLE_FRACTION = 0.05


@dataclass
class HotKeyStats:
    """Hot key statistics for a set of columns, computed lazily in one pass when a lookup first needs them."""

    rows: DataFrame
    keys: Sequence[str]
    spread_by: Column | str

    @cached_property
    def ways(self) -> dict:
        """The number of salt buckets for each key, including null, estimated to exceed the average partition size.

        The count is a power of two that limits each bucket to half an average partition. Each column has fewer
        hot keys than there are partitions, regardless of table size.
        """
        num_partitions = get_shuffle_partitions(self.rows.sparkSession)
        # Unlike `sample`, a hash filter is pushed down to the scan, so unsampled rows are never computed.
        sampled = self.rows.filter(
            F.hash(self.spread_by).between(0, int(_HOT_KEY_SAMPLE_FRACTION * 2**32))
        )
        key_counts = (
            sampled.select(explode(array(*map(self._value, self.keys))).alias("key"))
            .groupBy("key")
            .count()
        )
        rows_per_partition = key_counts.agg(
            F.sum("count") / (num_partitions * len(self.keys))
        ).scalar()
        hot_keys = key_counts.select(
            "key", (col("count") / rows_per_partition).alias("shares")
        ).filter(col("shares") > 1)
        return {
            row.key: 2 << int(row.shares).bit_length() for row in hot_keys.collect()
        }

    def ways_of(self, key: str) -> Column:
        """Return the salt bucket count from `ways` as a column expression, defaulting to 1 for other keys."""
        buckets_expr = when(isnull(key), self.ways.get(None, 1))
        for num_buckets in sorted(set(self.ways.values())):
            matching_keys = [
                hot_key
                for hot_key, key_buckets in self.ways.items()
                if key_buckets == num_buckets
            ]
            buckets_expr = buckets_expr.when(
                self._value(key).isin(matching_keys), num_buckets
            )
        return buckets_expr.otherwise(1)

    def _value(self, key: str) -> Column:
        """Return the key column, cast to string if the key columns have different types."""
        key_types = {self.rows.schema[name].dataType for name in self.keys}
        return col(key).cast("string") if len(key_types) > 1 else col(key)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    census: HotKeyStats | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per `key` and be no larger than its inputs.

    A small lookup table is broadcast. Otherwise each hot key is salted in proportion to its frequency, using a
    hash of the `spread_by` column, which should have high cardinality within a key. Only the lookup rows for hot
    keys are replicated. The salt is deterministic, so a row goes to the same partition when a task is retried.

    Hot keys are detected in `df` by default. Pass `census` to share statistics between lookups, or to use ones from
    an earlier stage if `df` is expensive to compute twice. They only affect load balancing, never the result.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    census = census or HotKeyStats(df, [key], spread_by)
    if not census.ways:
        return df.join(lookup_df, key, how)

    num_buckets = census.ways_of(key)
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), num_buckets).cast("int"))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= min(threshold, _MAX_BROADCAST_BYTES)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df` from the leaves of its logical plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
