"""Parse raw requests into resolved paths, typed options and run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from takebook.functions.framing import SUPPORTED_RATIOS
from takebook.functions.options import (
    DEFAULT_TIMEOUT_MINUTES,
    non_negative_number,
    run_slug,
)
from takebook.functions.paths import base_name, needs_normalizing, resolve_path
from takebook.functions.text import concat_text, null_if_empty
from takebook.functions.times import format_utc
from takebook.operators.lookup import HotKeyStats, join_lookup
from takebook.registry import job
from takebook.sources.tables import read_table

MEDIA_KINDS = ("video", "image")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request queue, deduplicated by `request_id`."""
    return read_table(spark, data_dir, "run_requests").dropDuplicates(["request_id"])


def with_paths(requests_df: DataFrame) -> DataFrame:
    """Add the absolute source paths `video_path` and `image_path`, which are null when not specified."""
    return requests_df.withColumns(
        {
            f"{kind}_path": resolve_path(col("work_dir"), col(f"{kind}_arg"))
            for kind in MEDIA_KINDS
        }
    )


def build_path_hot_key_stats(requests_df: DataFrame) -> HotKeyStats:
    """Build hot key statistics for the `video_path` and `image_path` join keys added by `with_paths`."""
    return HotKeyStats(
        requests_df, [f"{kind}_path" for kind in MEDIA_KINDS], "request_id"
    )


def with_options(requests_df: DataFrame) -> DataFrame:
    """Add the parsed options (null when invalid) and a validity flag for each."""
    default_timeout = when(isnull("timeout_minutes"), float(DEFAULT_TIMEOUT_MINUTES))
    parsed_options = {
        "start_seconds": non_negative_number(col("trim_start")),
        "duration_seconds": non_negative_number(col("trim_duration")),
        "wait_minutes": default_timeout.otherwise(
            non_negative_number(col("timeout_minutes"))
        ),
        "ratio_override": when(col("ratio").isin(*SUPPORTED_RATIOS), col("ratio")),
    }
    validity_flags = {
        "start_ok": isnull("trim_start") | isnotnull("start_seconds"),
        "duration_ok": isnull("trim_duration") | isnotnull("duration_seconds"),
        "timeout_ok": isnotnull("wait_minutes"),
        "ratio_ok": null_if_empty(col("ratio")).isNull() | isnotnull("ratio_override"),
    }
    return requests_df.withColumns(parsed_options).withColumns(validity_flags)


def with_run_folder(requests_df: DataFrame) -> DataFrame:
    """Add `run_dir` (the request's `output_dir`, defaulting to a timestamped folder under runs/) and its `run_id`."""
    default_run_dir = concat_text(
        "runs/", run_slug(col("requested_at"), col("run_label"))
    )
    run_dir = resolve_path(col("work_dir"), col("run_dir"))
    return (
        requests_df.withColumn(
            "run_dir", coalesce(null_if_empty(col("output_dir")), default_run_dir)
        )
        .withColumn("run_dir", run_dir)
        .withColumn("run_id", base_name(col("run_dir")))
    )


@job
def request_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's absolute source paths, and flag whether they exist and the image needs normalizing."""
    media_files_df = read_table(spark, data_dir, "media_files")
    requests_df = joined_df = with_paths(read_requests(spark, data_dir))
    hot_key_stats = build_path_hot_key_stats(requests_df)
    for kind in MEDIA_KINDS:
        lookup_df = media_files_df.select(
            col("file_path").alias(f"{kind}_path"), lit(True).alias(f"{kind}_listed")
        )
        joined_df = join_lookup(
            joined_df,
            lookup_df,
            f"{kind}_path",
            spread_by="request_id",
            census=hot_key_stats,
        )
    return joined_df.select(
        "request_id",
        "video_path",
        "image_path",
        isnotnull("video_listed").alias("video_exists"),
        isnotnull("image_listed").alias("image_exists"),
        needs_normalizing(col("image_path")).alias("needs_normalizing"),
    )


@job
def request_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's start, duration, timeout and ratio options, with a validity flag for each."""
    return with_options(read_requests(spark, data_dir)).select(
        "request_id",
        "start_seconds",
        "duration_seconds",
        col("wait_minutes").alias("timeout_minutes"),
        "start_ok",
        "duration_ok",
        "timeout_ok",
        "ratio_override",
        "ratio_ok",
    )


@job
def run_id_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a run ID and run folder to each request, and count the requests that share that folder."""
    requests_df = with_run_folder(read_requests(spark, data_dir))
    shared_dirs_df = requests_df.groupBy("run_dir").count().filter(col("count") > 1)
    return join_lookup(
        requests_df, shared_dirs_df, "run_dir", spread_by="request_id"
    ).select(
        "request_id",
        format_utc(col("requested_at")).alias("created_text"),
        "run_id",
        "run_dir",
        coalesce("count", lit(1)).alias("dir_requests"),
    )
