"""Tests of DataFrame operators against plain Python, on skewed data where one key has a third of the rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, spark_partition_id

from takebook.operators.graph import connected_components, find_forest_roots
from takebook.operators.latest import get_latest_records, get_earliest_records
from takebook.operators.lookup import HotKeyStats, fits_broadcast, join_lookup
from takebook.operators.running import after, before, with_running_aggregates
from takebook.operators.spread import repartition_by_key
from takebook.sources.storage import materialize
from tests.compare import collect_by_key


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with key 7 in a third of its rows and null in another third, using 24 shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session.range(30_000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_latest_and_earliest_records_break_ties_by_id_and_keep_nulls(spark):
    versions = [("a", 1, 9, "x"), ("a", 2, 1, "y"), ("a", 2, 2, None), ("a", 1, 8, "z")]
    df = spark.createDataFrame(versions * 2, ["key", "time", "id", "value"])
    assert collect_by_key(
        get_latest_records(df, ["key"], ["time", "id"], ["value"]), "key", "id", "value"
    ) == {"a": (2, None)}
    assert collect_by_key(
        get_earliest_records(df, ["key"], ["time", "id"], ["value"]),
        "key",
        "id",
        "value",
    ) == {"a": (8, "z")}


def test_hot_key_stats_flag_only_skewed_keys(skewed):
    assert HotKeyStats(skewed, ["key"], "id").ways.keys() == {7, None}
    assert HotKeyStats(skewed.filter("key > 7"), ["key"], "id").ways == {}
    assert HotKeyStats(skewed.limit(0), ["key"], "id").ways == {}


def test_hot_key_stats_cover_multiple_columns_and_scale_salt_buckets_by_frequency(
    skewed,
):
    df = skewed.selectExpr(
        "id", "IF(id % 5 < 2, -1, id) AS heavy", "IF(id % 16 = 0, -2, id) AS slight"
    )
    assert HotKeyStats(df, ["heavy", "slight"], "id").ways == {-1: 32, -2: 4}
    mixed_type_stats = HotKeyStats(
        df.withColumn("slight", col("slight").cast("string")), ["heavy", "slight"], "id"
    )
    assert df.agg(F.max(mixed_type_stats.ways_of("heavy"))).first()[0] == 32


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_plain_join(skewed, how):
    lookup_df = skewed.sparkSession.range(20_000).select(
        col("id").alias("key"), (-col("id")).alias("detail")
    )
    expected = collect_by_key(skewed.join(lookup_df, "key", how), "id", "key", "detail")
    assert (
        collect_by_key(
            join_lookup(skewed, lookup_df, "key", "id", how), "id", "key", "detail"
        )
        == expected
    )


def test_lookup_join_distributes_hot_keys_across_partitions(skewed):
    lookup_df = skewed.sparkSession.range(20_000).select(
        col("id").alias("key"), (-col("id")).alias("detail")
    )
    assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
    assert largest_partition_fraction(join_lookup(skewed, lookup_df, "key", "id")) < 0.1


def test_only_small_inputs_are_broadcast(spark):
    assert fits_broadcast(materialize(spark.range(100), "small"))
    assert not fits_broadcast(spark.range(10**9).filter("id = 1"))
    high_threshold_session = spark.newSession()
    high_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100g")
    assert not fits_broadcast(high_threshold_session.range(10**9))


def test_repartition_by_key_is_not_coalesced_after_aggregation_on_same_key(spark):
    assert (
        largest_partition_fraction(
            repartition_by_key(
                spark.range(2000).selectExpr("id % 1000 AS key").distinct(), "key"
            )
        )
        < 0.3
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_span_partition_boundaries(sprawling_spark, keys):
    rng = random.Random(1)
    values = [None, *range(-9, 9)]
    rows = [
        (
            rng.choice(["hot"] * 3 + [None] * 2 + [str(pos % 40)]),
            pos,
            rng.choice(values),
        )
        for pos in range(400)
    ]
    value_col = col("value")
    aggregates = {
        "total": before(F.sum, value_col),
        "peak": before(F.max, value_col),
        "low": after(F.min, value_col),
    }
    result_df = with_running_aggregates(
        sprawling_spark.createDataFrame(rows, ["key", "at", "value"]),
        keys,
        ["at"],
        **aggregates,
    )

    def compute_expected(key: str | None, pos: int) -> tuple:
        group = [
            row for row in rows if row[2] is not None and (row[0] == key or not keys)
        ]
        preceding = [row[2] for row in group if row[1] < pos]
        following = [row[2] for row in group if row[1] > pos]
        return (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert collect_by_key(result_df, "at", *aggregates) == {
        pos: compute_expected(key, pos) for key, pos, _ in rows
    }


def test_running_aggregates_distribute_hot_keys_across_partitions(skewed):
    numbered_df = with_running_aggregates(
        skewed, ["key"], ["id"], earlier=before(F.sum, lit(1))
    )
    assert largest_partition_fraction(numbered_df.filter("earlier >= 0")) < 0.07


def test_connected_components_of_chain_star_pairs_and_singleton(spark):
    nodes = random.Random(1).sample(range(1000), 1000)
    chain = nodes[:400]
    star = nodes[400:799]
    pairs = nodes[799:999]
    singleton = nodes[999]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
        (singleton, singleton),
    ]
    edges_df = materialize(
        spark.createDataFrame(edges + edges[:50], ["a", "b"]), "edges"
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    expected = [chain, star, *zip(pairs[::2], pairs[1::2]), [singleton]]
    assert sorted(sorted(members) for _, members in components_df.collect()) == sorted(
        map(sorted, expected)
    )


def test_finds_roots_of_deep_and_wide_trees(spark):
    parents = [(0, None), (-1, None)] + [(node, node - 1) for node in range(1, 300)]
    parents += [(-node, -1) for node in range(2, 150)]
    actual = collect_by_key(
        find_forest_roots(spark.createDataFrame(parents, "node int, parent int")),
        "node",
        "root",
        "depth",
    )
    assert actual == {
        node: (0, node) if node > 0 else (-1, 1)
        for node, parent in parents
        if parent is not None
    }
