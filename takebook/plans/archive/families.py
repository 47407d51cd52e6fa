"""Asset families and run lineage, computed from transitive links between sources and runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    split,
    stack,
    try_element_at,
    when,
)

from takebook.operators.graph import connected_components, find_forest_roots
from takebook.operators.lookup import HotKeyStats, join_lookup
from takebook.plans.archive.runs import read_preflights
from takebook.registry import job
from takebook.sources.storage import materialize

_SOURCE_COLUMNS = ("source_video", "source_image")


@job
def asset_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group videos and portraits into families: the connected components of sources used together in a run."""
    pair_counts = (
        read_preflights(spark, data_dir, *_SOURCE_COLUMNS)
        .dropna()
        .groupBy(*_SOURCE_COLUMNS)
        .count()
    )
    edges = materialize(pair_counts.toDF("a", "b", "runs"), "links")
    # Attribute each edge's runs to its video node only, to avoid double counting within a family.
    endpoints = edges.select(
        stack(lit(2), "a", "runs", "b", lit(0).cast("bigint")).alias("node", "runs")
    )
    node_run_counts = endpoints.groupBy("node").agg(F.sum("runs").alias("runs"))
    components = connected_components(edges)
    family_stats = (
        components.join(node_run_counts, "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("family_id"),
            count("*").alias("family_paths"),
            F.sum("runs").alias("family_runs"),
        )
    )
    enriched_nodes = join_lookup(
        components, family_stats, "component", spread_by="node"
    )
    return enriched_nodes.drop("component").withColumnRenamed("node", "source_path")


def _containing_run_id(path_column: str) -> Column:
    """Return the run ID for a file directly inside a run folder, or null for any other path."""
    segments = split(path_column, "/")
    return when(
        try_element_at(segments, lit(-3)) == "runs", try_element_at(segments, lit(-2))
    )


@job
def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's parent (the run whose file it used as a source) and the root of its lineage.

    A parent must be older than its child, which excludes folders that were reused later. The source video's
    run takes precedence over the source image's.
    """
    preflights = read_preflights(
        spark, data_dir, "created_at", *_SOURCE_COLUMNS
    ).filter(isnotnull("created_at"))
    source_run_ids = (
        _containing_run_id(source).alias(f"{source}_run") for source in _SOURCE_COLUMNS
    )
    dated_runs = joined_runs = materialize(
        preflights.select("run_id", "created_at", *source_run_ids), "runs"
    )
    source_key_stats = HotKeyStats(
        dated_runs, [f"{source}_run" for source in _SOURCE_COLUMNS], "run_id"
    )
    parent_candidates = []
    for source in _SOURCE_COLUMNS:
        source_runs = dated_runs.select(
            col("run_id").alias(f"{source}_run"),
            col("created_at").alias(f"{source}_at"),
        )
        joined_runs = join_lookup(
            joined_runs,
            source_runs,
            f"{source}_run",
            spread_by="run_id",
            census=source_key_stats,
        )
        parent_candidates.append(
            when(col(f"{source}_at") < col("created_at"), col(f"{source}_run"))
        )
    parents = joined_runs.select(
        col("run_id").alias("node"), coalesce(*parent_candidates).alias("parent")
    )
    parents = materialize(parents, "parents")

    descendants = find_forest_roots(parents)
    lineage = parents.join(descendants, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    descendant_counts = descendants.groupBy("root").count()
    root_key_stats = HotKeyStats(descendants, ["root"], "node")
    return join_lookup(
        lineage, descendant_counts, "root", spread_by="node", census=root_key_stats
    ).select(
        col("node").alias("run_id"),
        col("parent").alias("parent_run_id"),
        col("root").alias("root_run_id"),
        coalesce("depth", lit(0)).alias("depth"),
        (coalesce("count", lit(0)) + 1).alias("family_runs"),
    )
