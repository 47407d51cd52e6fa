"""Repartitioning for rows that are small but expensive to process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from takebook.session import get_shuffle_partitions


def repartition_by_key(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition `df` by `key` into exactly `num_partitions`, defaulting to the session's shuffle partition count.

    Partitioning by the raw key is not enough: after a join or aggregation on that key, Spark removes the
    repartition as redundant and then coalesces the partitions because they are small.
    """
    return df.repartition(
        num_partitions or get_shuffle_partitions(df.sparkSession), xxhash64(key)
    )
