"""Streaming jobs that monitor the generation service: task states, missed deadlines and error rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    unix_micros,
    when,
    window,
)

from takebook.functions.options import DEFAULT_TIMEOUT_MINUTES
from takebook.functions.payloads import POLL_SCHEMA
from takebook.functions.strict_json import prune_schema, with_parsed_object
from takebook.functions.times import (
    MICROS_PER_MINUTE,
    timestamp_literal,
    micros_between,
)
from takebook.operators.lookup import join_lookup
from takebook.plans.generation.calls import CALL_ORDER, HTTP_DENIED, HTTP_THROTTLED
from takebook.plans.generation.tasks import POLL_ORDER, is_task_creation, is_final
from takebook.registry import job
from takebook.sources.batch_tables import KeyedTable
from takebook.sources.storage import resolve_output_folder
from takebook.sources.tables import read_table, stream_table
from takebook.streaming.runner import Pace, for_each_batch, upsert_stream

_DEFAULT_TIMEOUT = DEFAULT_TIMEOUT_MINUTES * MICROS_PER_MINUTE


def _poll_struct() -> Column:
    return struct(*POLL_ORDER, "task_status")


@job
def stream_task_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track the state and progress of every polled task.

    The earliest terminal poll determines the final status; stale polls never reopen a task. Writes `task_state`.
    """
    polls = stream_table(spark, data_dir, "task_polls", pace.files_per_batch)
    first_terminal_poll = F.min(when(is_final(), _poll_struct()))
    status_poll = coalesce(
        first_terminal_poll, F.max(when(isnotnull("task_status"), _poll_struct()))
    )
    changes = (
        with_parsed_object(
            polls, "answer", col("task_json"), prune_schema(POLL_SCHEMA, ["progress"])
        )
        .groupBy("task_id")
        .agg(
            status_poll["task_status"].alias("task_status"),
            status_poll["polled_at"].alias("status_at"),
            first_terminal_poll.isNotNull().alias("is_final"),
            F.max("answer.progress").alias("max_progress"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
    )
    folder = resolve_output_folder(spark, output_dir, "stream_task_state")
    return upsert_stream(spark, changes, ["task_id"], f"{folder}/task_state", pace)


@job
def stream_service_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count failed, denied and throttled calls by kind over a 1-hour window that slides every 15 minutes.

    Writes `error_rates`.
    """
    calls = stream_table(spark, data_dir, "service_calls", pace.files_per_batch)
    changes = (
        calls.select(
            "call_id",
            "called_at",
            "call_kind",
            "http_status",
            isnotnull("error_json").alias("failed"),
        )
        .dropDuplicates(["call_id"])
        .withColumn(
            "period_start", window("called_at", "1 hour", "15 minutes")["start"]
        )
        .groupBy("period_start", "call_kind")
        .agg(
            count("*").alias("call_count"),
            count_if("failed").alias("error_count"),
            count_if(col("http_status") == HTTP_DENIED).alias("denied_count"),
            count_if(col("http_status") == HTTP_THROTTLED).alias("throttled_count"),
        )
        .withColumn("error_rate", col("error_count") / col("call_count"))
    )
    folder = resolve_output_folder(spark, output_dir, "stream_service_errors")
    return upsert_stream(
        spark, changes, ["period_start", "call_kind"], f"{folder}/error_rates", pace
    )


def _compute_verdicts(tasks: DataFrame) -> DataFrame:
    """Determine whether each task met its deadline, given its `creation` and first subsequent `finish`."""
    on_time_finish = when(
        micros_between("creation.called_at", "finish.polled_at").between(
            0, _DEFAULT_TIMEOUT
        ),
        col("finish"),
    )
    return tasks.select(
        "task_id",
        "creation.request_id",
        col("creation.called_at").alias("created_at"),
        on_time_finish["polled_at"].alias("finished_at"),
        on_time_finish["task_status"].alias("final_status"),
        on_time_finish.isNull().alias("timed_out"),
    )


def _replace_early_completions(tasks: DataFrame, poll_log: DataFrame) -> DataFrame:
    """Replace a `finish` that predates task creation with the first terminal poll since creation, if any."""
    created_at = col("creation.called_at")
    ambiguous_tasks = tasks.filter(
        (col("finish.polled_at") < created_at) & (col("last_finish_at") >= created_at)
    )
    earliest, latest = ambiguous_tasks.agg(
        F.min(unix_micros(created_at)), F.max(unix_micros(created_at))
    ).first()
    if earliest is None:
        return tasks
    in_range = col("polled_at").between(
        timestamp_literal(earliest), timestamp_literal(latest + _DEFAULT_TIMEOUT)
    )
    candidate_polls = (
        poll_log.filter(is_final() & in_range)
        .select("task_id", *POLL_ORDER, "task_status")
        .distinct()
    )
    corrected_finishes = (
        join_lookup(
            candidate_polls,
            ambiguous_tasks,
            "task_id",
            spread_by="poll_id",
            how="inner",
        )
        .filter(col("polled_at") >= created_at)
        .groupBy("task_id")
        .agg(F.min(_poll_struct()).alias("later_finish"))
    )
    return tasks.join(corrected_finishes, "task_id", "left").withColumn(
        "finish", coalesce("later_finish", "finish")
    )


@job
def stream_task_deadlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track whether each task finished within 15 minutes of creation. Late-arriving polls update the result.

    The call and poll logs feed one fixed-size state per task: its first creation call and its first and last terminal
    polls. The poll log is re-read only when clock skew puts the creation between those two polls. Writes `verdicts`.
    """
    calls = stream_table(spark, data_dir, "service_calls", pace.files_per_batch)
    polls = stream_table(spark, data_dir, "task_polls", pace.files_per_batch)
    creations = calls.filter(is_task_creation()).select(
        "task_id", struct(*CALL_ORDER, "request_id").alias("creation")
    )
    completions = polls.filter(is_final()).select(
        "task_id", _poll_struct().alias("finish")
    )
    changes = (
        creations.unionByName(completions, allowMissingColumns=True)
        .groupBy("task_id")
        .agg(
            F.min("creation").alias("creation"),
            F.min("finish").alias("finish"),
            F.max("finish.polled_at").alias("last_finish_at"),
        )
        .filter(isnotnull("creation"))
    )
    path = (
        f"{resolve_output_folder(spark, output_dir, 'stream_task_deadlines')}/verdicts"
    )
    verdicts = KeyedTable(spark, path, _compute_verdicts(changes).schema, ["task_id"])

    def upsert_verdicts(tasks: DataFrame, label: str) -> None:
        verdicts.upsert(
            _compute_verdicts(
                _replace_early_completions(
                    tasks, read_table(spark, data_dir, "task_polls")
                )
            ),
            label,
        )

    for_each_batch(spark, changes, upsert_verdicts, f"{path}/_checkpoint", pace)
    return verdicts.read()
