"""Service task lifecycle: creation, completion and timeouts.

A task starts at its earliest creation call and completes at its earliest poll with a terminal status.
Later polls are ignored, even if they also report a terminal status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from takebook.functions.options import DEFAULT_TIMEOUT_MINUTES, non_negative_number
from takebook.functions.payloads import POLL_SCHEMA, output_shape, output_url
from takebook.functions.strict_json import prune_schema, with_parsed_object
from takebook.functions.times import MICROS_PER_MINUTE, micros_between, seconds_between
from takebook.operators.latest import get_earliest_records
from takebook.operators.lookup import HotKeyStats, join_lookup
from takebook.plans.generation.calls import CALL_ORDER, CREATE_TASK
from takebook.registry import job
from takebook.sources.tables import read_table

# Task statuses used in this module.
THROTTLED = "THROTTLED"
RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FINAL_STATUSES = (SUCCEEDED, "FAILED", "CANCELLED")

POLL_ORDER = ("polled_at", "poll_id")


def is_task_creation() -> Column:
    """Return whether a call created a task."""
    return (col("call_kind") == CREATE_TASK) & isnotnull("task_id")


def is_final() -> Column:
    """Return whether a poll reported a terminal status."""
    return col("task_status").isin(*FINAL_STATUSES)


def get_task_creations(calls: DataFrame) -> DataFrame:
    """Return the `request_id` and `created_at` of each task's earliest creation call."""
    earliest_calls = get_earliest_records(
        calls.filter(is_task_creation()), ["task_id"], CALL_ORDER, ["request_id"]
    )
    return earliest_calls.select(
        "task_id", "request_id", col("called_at").alias("created_at")
    )


def build_creation_hot_key_stats(calls: DataFrame) -> HotKeyStats:
    """Build hot key statistics to identify requests that created a large number of tasks."""
    return HotKeyStats(calls.filter(is_task_creation()), ["request_id"], "task_id")


def get_task_completions(polls: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `poll_id`, `finished_at`, `final_status` and `extra_columns` from each task's earliest terminal poll."""
    earliest_polls = get_earliest_records(
        polls.filter(is_final()),
        ["task_id"],
        POLL_ORDER,
        ["task_status", *extra_columns],
    )
    return earliest_polls.withColumnsRenamed(
        {"polled_at": "finished_at", "task_status": "final_status"}
    )


def read_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the task creations in `data_dir`, left-joined to their completions."""
    creations = get_task_creations(read_table(spark, data_dir, "service_calls"))
    return creations.join(
        get_task_completions(read_table(spark, data_dir, "task_polls")),
        "task_id",
        "left",
    )


def with_output(completions: DataFrame) -> DataFrame:
    """Add `output_shape` and `output_url`, parsed from each completion's `task_json`."""
    parsed = with_parsed_object(
        completions, "answer", col("task_json"), prune_schema(POLL_SCHEMA, ["output"])
    )
    output = col("answer.output")
    return parsed.withColumns(
        {"output_shape": output_shape(output), "output_url": output_url(output)}
    ).drop("answer")


def join_task_timeouts(
    creations: DataFrame,
    completions: DataFrame,
    requests: DataFrame,
    hot_key_stats: HotKeyStats,
) -> DataFrame:
    """Join task creations to completions, adding the request's `timeout_minutes` and a `timed_out` flag."""
    request_timeouts = (
        requests.filter(isnotnull("timeout_minutes"))
        .groupBy("request_id")
        .agg(
            F.max(non_negative_number(col("timeout_minutes"))).alias("timeout_minutes")
        )
    )
    timeout = coalesce("timeout_minutes", lit(float(DEFAULT_TIMEOUT_MINUTES)))
    exceeds_timeout = (
        micros_between("created_at", "finished_at") > timeout * MICROS_PER_MINUTE
    )
    return (
        join_lookup(
            creations,
            request_timeouts,
            "request_id",
            spread_by="task_id",
            census=hot_key_stats,
        )
        .join(completions, "task_id", "left")
        .withColumns(
            {
                "timeout_minutes": timeout,
                "timed_out": coalesce(exceeds_timeout, lit(True)),
            }
        )
    )


def compute_task_phases(calls: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each task's creation details, poll statistics up to completion, queue time and execution time."""
    completions = get_task_completions(polls).withColumnRenamed("poll_id", "final_poll")
    up_to_completion = isnull("finished_at") | (
        struct(*POLL_ORDER) <= struct("finished_at", "final_poll")
    )
    distinct_polls = polls.select("task_id", *POLL_ORDER, "task_status").distinct()
    poll_stats = (
        join_lookup(distinct_polls, completions, "task_id", spread_by="poll_id")
        .filter(up_to_completion)
        .groupBy("task_id", "final_status", "finished_at")
        .agg(
            count("*").alias("poll_count"),
            bool_or(col("task_status") == THROTTLED).alias("was_throttled"),
            F.min(when(col("task_status") == RUNNING, col("polled_at"))).alias(
                "started_at"
            ),
        )
    )
    tasks = (
        get_task_creations(calls)
        .join(poll_stats, "task_id", "left")
        .fillna({"poll_count": 0, "was_throttled": False})
    )
    return tasks.select(
        "task_id",
        "request_id",
        "created_at",
        "final_status",
        "poll_count",
        "was_throttled",
        seconds_between("created_at", "started_at").alias("waiting_seconds"),
        seconds_between("started_at", "finished_at").alias("working_seconds"),
    )


@job
def task_output_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful task's output URL and the shape of its output payload."""
    completions = get_task_completions(
        read_table(spark, data_dir, "task_polls"), "task_json"
    )
    succeeded = completions.filter(col("final_status") == SUCCEEDED)
    return with_output(succeeded).select(
        "task_id", "poll_id", "output_shape", "output_url"
    )


@job
def task_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each task completed within its request's timeout."""
    calls = read_table(spark, data_dir, "service_calls")
    requests = read_table(spark, data_dir, "run_requests")
    completions = get_task_completions(read_table(spark, data_dir, "task_polls"))
    return join_task_timeouts(
        get_task_creations(calls),
        completions,
        requests,
        build_creation_hot_key_stats(calls),
    ).select(
        "task_id",
        "request_id",
        "created_at",
        "timeout_minutes",
        "finished_at",
        "final_status",
        seconds_between("created_at", "finished_at").alias("elapsed_seconds"),
        "timed_out",
    )


@job
def task_phase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each task's queue time and execution time at the service."""
    calls = read_table(spark, data_dir, "service_calls")
    polls = read_table(spark, data_dir, "task_polls")
    return compute_task_phases(calls, polls).drop("request_id", "created_at")
