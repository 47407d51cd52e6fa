"""Outcomes and result records of accepted requests, and resume actions for unfinished ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_variant_object,
    try_parse_json,
    when,
)

from takebook import layout
from takebook.functions import checklist
from takebook.functions.columns import struct_of
from takebook.functions.options import is_set
from takebook.functions.strict_json import members, parse_value
from takebook.functions.text import first_matching_label, map_lookup
from takebook.operators.latest import latest_value_where
from takebook.operators.lookup import HotKeyStats, join_lookup
from takebook.plans.generation.calls import (
    CALL_KINDS,
    CALL_ORDER,
    CREATE_TASK,
    DOWNLOAD,
    UPLOAD_IMAGE,
    UPLOAD_VIDEO,
    is_http_success,
    with_error_envelope,
    with_upload_uri,
)
from takebook.plans.generation.tasks import (
    SUCCEEDED,
    get_task_creations,
    join_task_timeouts,
    get_task_completions,
    with_output,
)
from takebook.plans.preflight.batch import (
    materialize_for_output,
    write_request_records,
    write_request_texts,
)
from takebook.plans.preflight.documents import (
    DEFAULT_MODEL,
    preflight_record,
    review_inputs,
)
from takebook.plans.preflight.prepared import read_prepared
from takebook.plans.preflight.requests import with_run_folder
from takebook.plans.preflight.validation import (
    accepted,
    read_validated_requests,
    get_rejected_requests,
)
from takebook.registry import job
from takebook.sources.sinks import write_table, write_concurrently
from takebook.sources.storage import materialize, resolve_output_folder
from takebook.sources.tables import read_table

# Outcomes that produce a result record, those that get a review checklist, and those that can be resumed.
RECORD_FILES = {
    "succeeded": layout.TASK,
    "request_failed": layout.REQUEST_FAILED,
    "task_failed": layout.TASK_FAILED,
}
REVIEWED_OUTCOMES = ("succeeded", "preflight_only")
UNFINISHED_OUTCOMES = ("pending", "timed_out", "download_failed")

# Next actions that are not call kinds: resume polling the task, or abandon it.
POLL = "poll"
CLOSE = "close"

# The required result field of each call through task creation, and the error message if a successful call omits it.
_REQUIRED_CALL_RESULTS = {
    UPLOAD_IMAGE: (
        "upload_uri",
        "The image was uploaded, but the service returned no URI.",
    ),
    UPLOAD_VIDEO: (
        "upload_uri",
        "The video was uploaded, but the service returned no URI.",
    ),
    CREATE_TASK: (
        "task_id",
        "The task was requested, but the service returned no task id.",
    ),
}


def summarize_submissions(calls: DataFrame) -> DataFrame:
    """Summarize the results of each request's latest call of each kind.

    `stopped_at` is the first upload or task creation call that is missing or failed; `error_json` holds its error.
    """
    call_result = struct("upload_uri", "task_id", "http_status", "error_json")
    latest_calls = (
        with_upload_uri(calls)
        .groupBy("request_id")
        .agg(
            *(
                latest_value_where(
                    col("call_kind") == kind, call_result, CALL_ORDER
                ).alias(kind)
                for kind in CALL_KINDS
            )
        )
    )
    stop_reasons = []
    for kind, (required_field, error_message) in _REQUIRED_CALL_RESULTS.items():
        call = col(kind)
        error = coalesce(call["error_json"], when(call.isNotNull(), error_message))
        stop_reason = struct_of(stopped_at=lit(kind), error_json=error)
        stop_reasons.append(
            when(
                call["error_json"].isNotNull() | call[required_field].isNull(),
                stop_reason,
            )
        )
    return latest_calls.withColumn("stop", coalesce(*stop_reasons)).select(
        "request_id",
        "stop.*",
        col(UPLOAD_IMAGE)["upload_uri"].alias("image_uri"),
        col(UPLOAD_VIDEO)["upload_uri"].alias("video_uri"),
        when(isnull("stop"), col(CREATE_TASK)["task_id"]).alias("task_id"),
        is_http_success(col(DOWNLOAD)["http_status"]).alias("downloaded"),
    )


def with_outcome(
    validated_requests: DataFrame,
    raw_requests: DataFrame,
    calls: DataFrame,
    polls: DataFrame,
) -> DataFrame:
    """Join validated requests to their submission summary and task completion, and add `outcome` and `record_file`.

    `raw_requests` is the raw request queue, which supplies each task's timeout.
    """
    hot_key_stats = HotKeyStats(calls, ["request_id", "task_id"], "call_id")
    tasks = join_task_timeouts(
        get_task_creations(calls),
        with_output(get_task_completions(polls, "task_json")),
        raw_requests,
        hot_key_stats,
    ).select(
        "task_id",
        "timed_out",
        "final_status",
        "task_json",
        col("output_url").alias("result_url"),
    )
    submissions = join_lookup(
        summarize_submissions(calls),
        tasks,
        "task_id",
        spread_by="request_id",
        census=hot_key_stats,
    )
    should_call_service = ~is_set("preflight_only") & is_set("has_api_key")
    outcome = first_matching_label(
        preflight_only=is_set("preflight_only"),
        no_key=~is_set("has_api_key"),
        request_failed=isnotnull("error_json"),
        pending=isnull("task_id"),
        timed_out=col("timed_out"),
        task_failed=col("final_status") != SUCCEEDED,
        no_output_url=isnull("result_url"),
        download_failed=~col("downloaded"),
    ).otherwise("succeeded")
    result_columns = {
        "task_id": when(should_call_service, col("task_id")),
        "output_url": when(
            col("outcome").isin("download_failed", "succeeded"), col("result_url")
        ),
        "record_file": map_lookup(col("outcome"), RECORD_FILES),
    }
    return (
        validated_requests.join(submissions, "request_id", "left")
        .withColumn("outcome", outcome)
        .withColumns(result_columns)
    )


def read_outcomes(
    spark: SparkSession, data_dir: str, validated_requests: DataFrame
) -> DataFrame:
    """Read the request, call and poll logs from `data_dir` and apply `with_outcome`."""
    return with_outcome(
        validated_requests,
        *(
            read_table(spark, data_dir, name)
            for name in ("run_requests", "service_calls", "task_polls")
        ),
    )


def result_records() -> dict[str, Column]:
    """Return the result record expression for each outcome that has one. Requires `with_error_envelope`."""
    parsed_task = parse_value(col("task_json"))
    # A failure must be recorded even if the service's last response could not be parsed.
    fallback_record = struct_of(id="task_id", status="final_status", answer="task_json")
    return {
        "succeeded": struct_of(
            taskId="task_id",
            outputUrl="output_url",
            completedTask=try_parse_json("task_json"),
        ),
        "request_failed": col("envelope"),
        "task_failed": when(members(parsed_task).isNotNull(), parsed_task).otherwise(
            to_variant_object(fallback_record)
        ),
    }


def review_service() -> Column:
    """Render the task section of a checklist, or a note that no task was created."""
    return checklist.service_text(col("task_id"), col("output_url"))


def review_text() -> Column:
    """Render the full blank review checklist for a request."""
    return checklist.render_blank_checklist(review_inputs(), review_service())


@job
def generation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Determine the outcome of each accepted request from its uploads, task status, timeout and download.

    Only the logs are read; the service is not called. Writes the quarantine table `rejects`, the JSON records
    `preflight_records`, `success_records`, `request_failures` and `task_failures`, and `checklists`.
    """
    output_folder = resolve_output_folder(spark, output_dir, "generation_run")
    outcome_columns = ["outcome", "task_id", "output_url", "record_file"]
    outcomes = read_outcomes(spark, data_dir, read_prepared(spark, data_dir))
    materialized_outcomes = materialize_for_output(
        outcomes, *outcome_columns, "error_json", "final_status", "task_json"
    )
    accepted_requests = accepted(materialized_outcomes)
    records = result_records()

    def filter_by_outcome(*outcome_names: str) -> DataFrame:
        return accepted_requests.filter(col("outcome").isin(*outcome_names))

    failed_requests = with_error_envelope(filter_by_outcome("request_failed"))
    failed_task_record = struct_of(taskId="task_id", failedTask=records["task_failed"])
    write_concurrently(
        spark,
        lambda: write_table(
            get_rejected_requests(materialized_outcomes), f"{output_folder}/rejects"
        ),
        lambda: write_request_records(
            accepted_requests,
            preflight_record(model),
            f"{output_folder}/preflight_records",
        ),
        lambda: write_request_records(
            filter_by_outcome("succeeded"),
            records["succeeded"],
            f"{output_folder}/success_records",
        ),
        lambda: write_request_records(
            failed_requests,
            records["request_failed"],
            f"{output_folder}/request_failures",
        ),
        lambda: write_request_records(
            filter_by_outcome("task_failed"),
            failed_task_record,
            f"{output_folder}/task_failures",
        ),
        lambda: write_request_texts(
            filter_by_outcome(*REVIEWED_OUTCOMES),
            review_text(),
            f"{output_folder}/checklists",
        ),
    )
    return accepted_requests.select("request_id", *outcome_columns)


def work_list(outcomes: DataFrame) -> DataFrame:
    """Filter the outcomes of accepted requests to unfinished ones, each with its `next_action` and reusable results."""
    unfinished_requests = outcomes.filter(col("outcome").isin(*UNFINISHED_OUTCOMES))
    result_url = when(col("final_status") == SUCCEEDED, col("result_url"))
    next_action = (
        when(col("outcome") == "pending", coalesce("stopped_at", lit(UPLOAD_IMAGE)))
        .when(isnull("final_status"), POLL)
        .when(result_url.isNotNull(), DOWNLOAD)
        .otherwise(CLOSE)
    )
    return unfinished_requests.withColumns(
        {"next_action": next_action, "output_url": result_url}
    )


@job
def generation_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine where to resume each unfinished request, reusing its uploads and task to avoid duplicate charges.

    Writes `work_list`, overwriting the previous one.
    """
    unfinished_requests = work_list(
        read_outcomes(
            spark, data_dir, accepted(read_validated_requests(spark, data_dir))
        )
    )
    columns = [
        "request_id",
        "outcome",
        "next_action",
        "task_id",
        "image_uri",
        "video_uri",
        "output_url",
    ]
    output_folder = resolve_output_folder(spark, output_dir, "generation_resume")
    return write_table(
        unfinished_requests.select(*columns), f"{output_folder}/work_list"
    )


@job
def review_checklists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render a blank review checklist for each successful or preflight-only request.

    Writes `checklists` as text.
    """
    outcomes = read_outcomes(spark, data_dir, accepted(read_prepared(spark, data_dir)))
    requests_to_review = with_run_folder(
        outcomes.filter(col("outcome").isin(*REVIEWED_OUTCOMES))
    )
    sections = requests_to_review.select(
        "request_id",
        review_inputs().alias("inputs_text"),
        review_service().alias("service_text"),
    )
    checklist_text = checklist.render_blank_checklist(
        col("inputs_text"), col("service_text")
    )
    checklists = materialize(sections, "checklists").withColumn(
        "review_md", checklist_text
    )
    output_folder = resolve_output_folder(spark, output_dir, "review_checklists")
    write_request_texts(checklists, col("review_md"), f"{output_folder}/checklists")
    return checklists
