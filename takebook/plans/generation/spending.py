"""Request funnel drop-off, and credits spent on duplicate or undelivered tasks."""

from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from takebook.functions.options import is_set
from takebook.functions.text import first_matching_label
from takebook.functions.times import seconds_between, utc_date
from takebook.operators.lookup import join_lookup
from takebook.operators.running import before, with_running_aggregates
from takebook.plans.generation.calls import (
    DOWNLOAD,
    UPLOAD_IMAGE,
    UPLOAD_VIDEO,
    is_http_success,
)
from takebook.plans.generation.tasks import (
    SUCCEEDED,
    build_creation_hot_key_stats,
    get_task_creations,
    read_tasks,
)
from takebook.plans.preflight.prepared import get_measured_media
from takebook.plans.preflight.requests import read_requests, with_paths
from takebook.registry import job
from takebook.sources.tables import read_table


@job
def request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests at each funnel stage through download. Each stage requires passing all earlier ones."""

    def has_successful_call(kind: str, is_success: Column) -> Column:
        return bool_or((col("call_kind") == kind) & is_success)

    has_uploads = has_successful_call(
        UPLOAD_IMAGE, isnull("error_json")
    ) & has_successful_call(UPLOAD_VIDEO, isnull("error_json"))
    has_download = has_successful_call(DOWNLOAD, is_http_success(col("http_status")))
    calls = read_table(spark, data_dir, "service_calls")
    transfer_flags = calls.groupBy("request_id").agg(
        has_uploads.alias("has_uploads"), has_download.alias("has_download")
    )
    has_success = bool_or(col("final_status").eqNullSafe(SUCCEEDED))
    task_flags = (
        read_tasks(spark, data_dir)
        .groupBy("request_id")
        .agg(has_success.alias("has_success"))
    )
    stage_conditions = {
        "requested": lit(True),
        "meant_to_run": ~is_set("preflight_only"),
        "uploaded": col("has_uploads"),
        "created": isnotnull("has_success"),
        "task_succeeded": col("has_success"),
        "downloaded": col("has_download"),
    }
    cumulative_conditions = zip(
        stage_conditions, accumulate(stage_conditions.values(), operator.and_)
    )
    return (
        read_requests(spark, data_dir)
        .join(transfer_flags, "request_id", "left")
        .join(task_flags, "request_id", "left")
        .groupBy(utc_date("requested_at").alias("request_date"))
        .agg(
            *(
                count_if(condition).alias(stage)
                for stage, condition in cumulative_conditions
            )
        )
    )


@job
def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billed tasks that duplicate an earlier task's source files and user-supplied options."""
    requests = with_paths(
        read_requests(spark, data_dir).filter(
            (col("video_arg") != "") & (col("image_arg") != "")
        )
    )
    flags = (is_set(flag).alias(flag) for flag in ("no_auto_crop", "no_auto_trim"))
    request_params = requests.select(
        "request_id",
        "video_path",
        "image_path",
        "trim_start",
        "trim_duration",
        "ratio",
        *flags,
    )
    tasks = get_task_creations(read_table(spark, data_dir, "service_calls"))
    numbered_tasks = with_running_aggregates(
        join_lookup(
            tasks, request_params, "request_id", spread_by="task_id", how="inner"
        ),
        keys=request_params.drop("request_id").columns,
        order=["created_at", "task_id"],
        repeat_no=before(F.sum, lit(1)),
        first=before(F.min, struct("created_at", "task_id")),
        previous_at=before(F.max, col("created_at")),
    )
    return numbered_tasks.filter(col("repeat_no") > 0).select(
        "task_id",
        "request_id",
        col("repeat_no").cast("int"),
        col("first.task_id").alias("first_task_id"),
        seconds_between("previous_at", "created_at").alias("gap_seconds"),
    )


@job
def service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the clip seconds sent to the service per working directory, broken down by delivery status.

    Each task contributes the measured duration of its request's clip. A task is delivered if it has a successful
    download; otherwise it is unfinished, uncollected (succeeded but not downloaded), or failed.
    """
    calls = read_table(spark, data_dir, "service_calls")
    probes = read_table(spark, data_dir, "prepared_probes")
    downloads = calls.filter(
        (col("call_kind") == DOWNLOAD) & is_http_success(col("http_status"))
    )
    delivered_tasks = downloads.select(
        "task_id", lit(True).alias("is_delivered")
    ).distinct()
    clips = get_measured_media(probes.filter(col("media_kind") == "video"))
    request_clips = read_requests(spark, data_dir).join(clips, "request_id", "full")
    request_clips = request_clips.select(
        "request_id",
        "work_dir",
        col("measured_video.duration_seconds").alias("seconds"),
    )
    status_conditions = {
        "delivered": col("is_delivered"),
        "unfinished": isnull("final_status"),
        "uncollected": col("final_status") == SUCCEEDED,
        "failed": lit(True),
    }

    def sum_seconds_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("seconds"))), lit(0.0))

    tasks = read_tasks(spark, data_dir).join(delivered_tasks, "task_id", "left")
    undelivered_seconds = (
        col("unfinished_seconds") + col("uncollected_seconds") + col("failed_seconds")
    )
    return (
        join_lookup(
            tasks,
            request_clips,
            "request_id",
            spread_by="task_id",
            census=build_creation_hot_key_stats(calls),
        )
        .groupBy(coalesce("work_dir", lit("unknown")).alias("work_dir"))
        .agg(
            count("*").alias("task_count"),
            count_if(isnull("seconds")).alias("unmeasured_count"),
            sum_seconds_where(lit(True)).alias("sent_seconds"),
            *(
                sum_seconds_where(
                    first_matching_label(**status_conditions) == status
                ).alias(f"{status}_seconds")
                for status in status_conditions
            ),
        )
        .withColumn(
            "undelivered_share", try_divide(undelivered_seconds, "sent_seconds")
        )
    )
