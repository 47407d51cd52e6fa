"""Run outcome trends and failure analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    try_divide,
    when,
    xxhash64,
)

from takebook import layout
from takebook.functions.columns import alias_columns, struct_of
from takebook.functions.options import is_set
from takebook.functions.status import FAILED, PREFLIGHT_ONLY, SUCCEEDED, run_status
from takebook.functions.strict_json import (
    ANY,
    INT,
    TEXT,
    as_type,
    object_schema,
    with_parsed_object,
)
from takebook.functions.times import utc_date, utc_month
from takebook.operators.filters import filter_without_pushdown
from takebook.operators.running import after, before, with_running_aggregates
from takebook.plans.archive.catalog import is_incomplete
from takebook.plans.archive.runs import (
    current,
    get_latest_files,
    mask_other_files,
    matches_file_names,
    read_entries,
    runs,
    with_record_fields,
)
from takebook.registry import job

NO_WARNING_KIND = "(none)"

# Error fields of request and task failure records. `status` is a number for requests and a string for tasks.
_FAILURE_SCHEMA = object_schema(
    name=TEXT, message=TEXT, failure=TEXT, failureCode=TEXT, status=ANY
)

# Theta sketches with 2^14 entries are exact up to that many distinct values, with a 0.8% standard error above it.
_SKETCH_LG_CONFIG_K = 14


@job
def daily_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs by creation date and status, with daily and trailing seven-day success rates."""
    runs_df = runs(
        read_entries(spark, data_dir, *layout.RECORD_FILES.values()),
        "created_at",
        "preflight_only",
    )
    count_aggregates = {
        "run_count": count("*"),
        "succeeded": count_if(col("status") == SUCCEEDED),
        "failed": count_if(col("status") == FAILED),
        "dry_runs": count_if(
            (col("status") == PREFLIGHT_ONLY) & is_set("preflight_only")
        ),
        "incomplete": count_if(is_incomplete()),
    }
    daily_counts = (
        runs_df.filter(isnotnull("created_at"))
        .groupBy(utc_date("created_at").alias("day"))
        .agg(*alias_columns(count_aggregates))
    )
    same_day_counts = {
        name: F.max(when(col("days_later") == 0, col(name)))
        for name in count_aggregates
    }
    return (
        daily_counts.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy(date_add("day", "days_later").alias("run_date"))
        .agg(
            *alias_columns(same_day_counts),
            try_divide(
                same_day_counts["succeeded"],
                same_day_counts["succeeded"] + same_day_counts["failed"],
            ).alias("success_rate"),
            try_divide(F.sum("succeeded"), F.sum("succeeded") + F.sum("failed")).alias(
                "success_rate_7d"
            ),
        )
        .filter(isnotnull("run_count"))
    )


@job
def warning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the task failure rate for each warning kind and its lift over the overall failure rate."""
    entries = read_entries(
        spark, data_dir, layout.PREFLIGHT, layout.TASK, layout.TASK_FAILED
    )
    task_runs = runs(entries, "warnings").filter(
        col("has_preflight") & (col("has_task") | col("has_task_failed"))
    )
    warning_kinds = array_distinct(
        transform(
            array_compact("warnings"), lambda text: substring_index(text, ". ", 1)
        )
    )
    kinds_or_default = when(array_size(warning_kinds) > 0, warning_kinds).otherwise(
        lit([NO_WARNING_KIND])
    )
    # Also count each run under a null kind to compute the overall rate in the same pass.
    failure_rates = (
        task_runs.select(
            "has_task",
            explode(array_append(kinds_or_default, None)).alias("warning_kind"),
        )
        .groupBy("warning_kind")
        .agg(
            count("*").alias("run_count"),
            count_if(~col("has_task")).alias("failed_count"),
        )
        .withColumn("failure_rate", col("failed_count") / col("run_count"))
    )
    overall_rate = (
        failure_rates.filter(isnull("warning_kind")).select("failure_rate").scalar()
    )
    return failure_rates.filter(isnotnull("warning_kind")).withColumn(
        "lift", try_divide("failure_rate", overall_rate)
    )


@job
def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored request and task failures by cause and message pattern (the message with numbers masked)."""
    latest_files = get_latest_files(
        read_entries(spark, data_dir, layout.REQUEST_FAILED, layout.TASK_FAILED),
        "file_text",
    )
    failures = filter_without_pushdown(
        with_parsed_object(latest_files, "said", col("file_text"), _FAILURE_SCHEMA),
        isnotnull("said"),
    )
    is_request_failure = matches_file_names(layout.REQUEST_FAILED)
    status = col("said.status")
    cause = when(
        is_request_failure, coalesce(as_type(status, INT).cast("string"), "said.name")
    ).otherwise(coalesce("said.failureCode", as_type(status, TEXT)))
    message = when(is_request_failure, col("said.message")).otherwise(
        col("said.failure")
    )
    return failures.groupBy(
        when(is_request_failure, "request").otherwise("task").alias("failure_kind"),
        coalesce(cause, lit("unknown")).alias("cause"),
        coalesce(regexp_replace(message, r"\d+", "#"), lit("")).alias(
            "message_pattern"
        ),
    ).agg(
        count("*").alias("record_count"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        F.min("run_id").alias("example_run_id"),
    )


def _get_status_change_times(entries: DataFrame) -> DataFrame:
    """Return the timestamps (`at`) when a run's status can change, with a validity flag for each result written then.

    These are the write times of the result files, plus the earliest timestamp among the run's other entries.
    """
    return (
        with_record_fields(mask_other_files(entries, *layout.RESULT_FILES))
        .groupBy(
            "run_id",
            when(isnotnull("file_name"), col("modified_at")).alias("written_at"),
        )
        .agg(
            F.min("modified_at").alias("at"),
            *(
                current(layout.RECORD_FILES[kind], "is_record").alias(kind)
                for kind in layout.RESULT_KINDS
            ),
        )
    )


@job
def run_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's status history as validity periods (SCD Type 2). A reused folder can have many periods."""
    result_writes = {
        kind: when(isnotnull(kind), struct_of(at="at", sound=kind))
        for kind in layout.RESULT_KINDS
    }
    events = with_running_aggregates(
        _get_status_change_times(read_entries(spark, data_dir)),
        keys=["run_id"],
        order=["at", isnull("written_at")],
        earlier=before(F.sum, lit(1)),
        **{
            f"last_{kind}": before(F.max, write)
            for kind, write in result_writes.items()
        },
    )
    previous_status = run_status(*(col(f"last_{kind}.sound") for kind in result_writes))
    new_status = run_status(
        *(coalesce(kind, f"last_{kind}.sound") for kind in result_writes)
    )
    transitions = events.filter(
        (col("earlier") == 0) | (previous_status != new_status)
    ).select("run_id", new_status.alias("status"), "at")
    periods = with_running_aggregates(
        transitions,
        ["run_id"],
        ["at"],
        earlier=before(F.sum, lit(1)),
        valid_to=after(F.min, col("at")),
    )
    period_no = (col("earlier") + 1).cast("int").alias("period_no")
    return periods.select(
        "run_id", period_no, "status", col("at").alias("valid_from"), "valid_to"
    )


@job
def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of videos, portraits and their pairs per month, with the overall total labeled 'all'.

    Overwritten preflight records are included because each represents a separate attempt.
    """
    columns_by_metric = {
        "video_count": ["source_video"],
        "image_count": ["source_image"],
    }
    columns_by_metric["pair_count"] = ["source_video", "source_image"]

    def hash_paths(path_columns: list[str]) -> Column:
        return when(concat(*path_columns).isNotNull(), xxhash64(*path_columns))

    parsed = with_record_fields(
        read_entries(spark, data_dir, layout.PREFLIGHT),
        "created_at",
        *columns_by_metric["pair_count"],
    )
    attempts = filter_without_pushdown(parsed, isnotnull("created_at")).select(
        "entry_id",
        utc_month("created_at").alias("run_month"),
        *(
            hash_paths(path_columns).alias(name)
            for name, path_columns in columns_by_metric.items()
        ),
    )
    estimates = (
        theta_sketch_estimate(theta_sketch_agg(name, _SKETCH_LG_CONFIG_K)).alias(name)
        for name in columns_by_metric
    )
    totals = (
        attempts.distinct()
        .rollup("run_month")
        .agg(count("*").alias("version_count"), *estimates)
    )
    return totals.fillna({"run_month": "all"})
