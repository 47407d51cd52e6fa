"""Reports on source files and the requests that reference them: readiness, probe freshness and usage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from takebook.functions.columns import alias_columns
from takebook.functions.framing import AUTO_TRIM_ABOVE_SECONDS
from takebook.functions.paths import parent_folder
from takebook.functions.quality import MAX_CLIP_SECONDS, MIN_CLIP_SECONDS
from takebook.functions.text import first_matching_label
from takebook.functions.times import seconds_between
from takebook.operators.filters import filter_without_pushdown
from takebook.operators.latest import get_latest_records
from takebook.operators.running import after, before, with_running_aggregates
from takebook.plans.preflight.probes import PROBE_ORDER, parse_video_probes
from takebook.plans.preflight.requests import MEDIA_KINDS, read_requests, with_paths
from takebook.registry import job
from takebook.sources.tables import read_table

# Clip duration range, in seconds, that gives the best results.
RECOMMENDED_DURATION_SECONDS = (4, 10)

# A source is a heavy hitter if its estimated share of requests meets this threshold. The sketch keeps
# enough counters to overestimate by at most 0.03% of requests, and at most 667 sources can qualify.
DEMAND_SHARE = 0.0015
_SKETCH_COUNTERS = 10_000
_SKETCH_TOP_K = 1_000


def read_source_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request and referenced source file, with its `media_kind` and `file_path`."""
    stack_args = (
        arg for kind in MEDIA_KINDS for arg in (lit(kind), col(f"{kind}_path"))
    )
    reference = stack(lit(len(MEDIA_KINDS)), *stack_args).alias(
        "media_kind", "file_path"
    )
    return (
        with_paths(read_requests(spark, data_dir))
        .select("requested_at", reference)
        .filter(isnotnull("file_path"))
    )


@job
def library_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise source videos by codec, orientation and duration against the recommended vertical 4-10 second clip.

    The median frame rate is exact and is computed from counts per frame rate rather than individual files.
    """
    probes = parse_video_probes(read_table(spark, data_dir, "video_probes"))
    videos = filter_without_pushdown(probes, isnotnull("video_probe")).select(
        "video_probe.*"
    )
    width = col("width")
    height = col("height")
    seconds = col("duration_seconds")
    group_columns = {
        "codec": col("codec"),
        "shape": first_matching_label(
            landscape=height < width, square=height == width, upright=height > width
        ),
        "length_band": first_matching_label(
            too_short=seconds < MIN_CLIP_SECONDS,
            too_long=seconds > MAX_CLIP_SECONDS,
            advised=seconds.between(*RECOMMENDED_DURATION_SECONDS),
            usable=seconds.isNotNull(),
        ),
    }
    aggregates = {
        "file_count": count("*"),
        "auto_trim_count": count_if(seconds > AUTO_TRIM_ABOVE_SECONDS),
        "total_seconds": coalesce(F.sum(seconds), lit(0.0)),
        "total_bytes": coalesce(F.sum("size_bytes"), lit(0)),
    }
    by_rate = (
        videos.withColumns(
            {
                name: coalesce(value, lit("unknown"))
                for name, value in group_columns.items()
            }
        )
        .groupBy(*group_columns, "frame_rate")
        .agg(*alias_columns(aggregates))
    )
    rate_count = when(isnotnull("frame_rate"), col("file_count"))
    cumulative = with_running_aggregates(
        by_rate,
        list(group_columns),
        ["frame_rate"],
        slower=before(F.sum, rate_count),
        faster=after(F.sum, rate_count),
    )
    is_median_rate = F.abs(col("slower") - col("faster")) <= rate_count
    median = avg(when(is_median_rate, col("frame_rate")))
    return cumulative.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in aggregates),
        median.alias("median_frame_rate"),
    )


@job
def probe_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested files whose latest probe is missing, failed or older than the file, with request counts."""
    keys = ["file_path", "media_kind"]
    logs = (
        read_table(spark, data_dir, f"{kind}_probes").withColumn(
            "media_kind", lit(kind)
        )
        for kind in MEDIA_KINDS
    )
    latest_probes = get_latest_records(
        reduce(DataFrame.unionByName, logs), keys, PROBE_ORDER, ["exit_code"]
    )
    reason = first_matching_label(
        never_probed=isnull("probe_id"),
        failed=col("exit_code") != 0,
        stale=col("probed_at") < col("modified_at"),
    )
    return (
        read_source_references(spark, data_dir)
        .groupBy(*keys)
        .agg(
            count("*").alias("request_count"),
            F.min("requested_at").alias("first_requested_at"),
        )
        .join(latest_probes, keys, "left")
        .join(read_table(spark, data_dir, "media_files"), "file_path")
        .select(*keys, reason.alias("reason"), "request_count", "first_requested_at")
        .filter(isnotnull("reason"))
    )


@job
def probe_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful portrait probe as of each request, with a summary of later probes.

    The as-of join unions requests and probes into one timeline per file to avoid a many-to-many join.
    """
    requests = with_paths(
        read_requests(spark, data_dir).filter(col("image_arg") != "")
    ).select(
        col("image_path").alias("file_path"),
        col("requested_at").alias("at"),
        "request_id",
    )
    probes = (
        read_table(spark, data_dir, "image_probes")
        .filter(col("exit_code") == 0)
        .select("file_path", col("probed_at").alias("at"), "probe_id", "tool_output")
        .dropDuplicates(["probe_id"])
    )
    probe = when(isnotnull("probe_id"), struct("at", "probe_id", "tool_output"))
    # Probes have a null request_id, so they sort before requests with the same timestamp.
    timeline = with_running_aggregates(
        requests.unionByName(probes, allowMissingColumns=True),
        keys=["file_path"],
        order=["at", "request_id", "probe_id"],
        in_force=before(F.max, probe),
        last=after(F.max, probe),
        later_probes=after(F.sum, isnotnull("probe_id").cast("int")),
    )
    has_changed = isnotnull("last") & ~col("in_force.tool_output").eqNullSafe(
        col("last.tool_output")
    )
    return timeline.filter(isnotnull("request_id")).select(
        "request_id",
        "in_force.probe_id",
        seconds_between("in_force.at", "at").alias("age_seconds"),
        "later_probes",
        when(isnotnull("in_force"), has_changed).alias("changed_since"),
    )


@job
def unused_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise unreferenced source files by folder as cleanup candidates. No files are deleted."""
    referenced_files = (
        read_source_references(spark, data_dir)
        .select("file_path")
        .distinct()
        .withColumn("is_used", lit(True))
    )
    is_unused = isnull("is_used")
    return (
        read_table(spark, data_dir, "media_files")
        .join(referenced_files, "file_path", "left")
        .groupBy(parent_folder(col("file_path")).alias("media_folder"))
        .agg(
            count("*").alias("file_count"),
            count_if(is_unused).alias("unused_count"),
            F.sum(when(is_unused, col("size_bytes"))).alias("unused_bytes"),
            F.min(when(is_unused, col("modified_at"))).alias("oldest_unused_at"),
        )
        .filter(col("unused_count") > 0)
    )


@job
def approx_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently requested portraits and videos whose probes and prepared files are worth caching.

    Includes every source referenced by at least 0.2% of requests and none referenced by fewer than 0.1%.
    """
    top_sources = call_function(
        "approx_top_k", col("file_path"), lit(_SKETCH_TOP_K), lit(_SKETCH_COUNTERS)
    )
    return (
        read_source_references(spark, data_dir)
        .groupBy("media_kind")
        .agg(top_sources.alias("leaders"), count("*").alias("kind_requests"))
        .select(
            "media_kind",
            inline("leaders").alias("file_path", "request_estimate"),
            "kind_requests",
        )
        .filter(col("request_estimate") >= DEMAND_SHARE * col("kind_requests"))
    )
