"""Reports on the attempts for each take (source video): setting changes, best result and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    negate,
    struct,
    when,
)

from takebook import layout
from takebook.functions.columns import struct_of
from takebook.functions.text import matching_labels
from takebook.operators.running import before, with_running_aggregates
from takebook.plans.archive.reviews import read_results
from takebook.plans.archive.runs import read_entries, read_preflights, runs
from takebook.registry import job

# Settings that users change between attempts, mapped to the fields that record them.
SETTINGS = {
    "image": ["source_image"],
    "crop": ["auto_crop_applied"],
    "trim": ["trim_start_seconds", "trim_duration_seconds"],
    "ratio": ["ratio"],
}
_SETTING_FIELDS = [field for fields in SETTINGS.values() for field in fields]
ATTEMPT_FIELDS = ("source_video", "created_at", *_SETTING_FIELDS)


def with_attempt_sequence(runs_df: DataFrame, outcome_column: str) -> DataFrame:
    """Number the attempts on each take chronologically. `runs_df` must have `ATTEMPT_FIELDS` and `outcome_column`.

    Adds `attempt_no`, a `previous` struct with the preceding attempt, and `changes` and `change_count` relative to it.
    """
    order_columns = ["created_at", "run_id"]
    attempt_columns = [*order_columns, outcome_column, *_SETTING_FIELDS]
    attempts = with_running_aggregates(
        runs_df.dropna(subset=["created_at", "source_video"]).select(
            "source_video", *attempt_columns
        ),
        keys=["source_video"],
        order=order_columns,
        earlier=before(F.sum, lit(1)),
        previous=before(F.max, struct(*attempt_columns)),
    )

    def differs_from_previous(names: list[str]) -> Column:
        return struct(*names) != struct(*(col(f"previous.{name}") for name in names))

    changed_settings = array(
        *matching_labels(
            **{
                setting: differs_from_previous(names)
                for setting, names in SETTINGS.items()
            }
        )
    )
    return attempts.withColumn(
        "changed", when(col("earlier") > 0, array_compact(changed_settings))
    ).withColumns(
        {
            "attempt_no": (col("earlier") + 1).cast("int"),
            "changes": array_join("changed", ","),
            "change_count": array_size("changed"),
        }
    )


@job
def attempt_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settings changed between consecutive attempts on a take, to show whether users change one at a time."""
    runs_df = runs(
        read_entries(spark, data_dir, *layout.RECORD_FILES.values()), *ATTEMPT_FIELDS
    )
    return with_attempt_sequence(runs_df, "status").select(
        "run_id",
        "source_video",
        "attempt_no",
        "status",
        col("previous.run_id").alias("previous_run_id"),
        col("previous.status").alias("previous_status"),
        "changes",
        "change_count",
    )


@job
def best_attempt_per_take(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best result for each take: most checks passed, then fewest warnings, then most recent."""
    attempts = read_results(
        spark, data_dir, "source_video", "created_at", "warning_count"
    )
    ranking_key = struct_of(
        checks_passed=coalesce("checks_passed", lit(0)),
        warnings_negated=negate("warning_count"),
        created_at="created_at",
        run_id="run_id",
        warning_count="warning_count",
    )
    best_attempt_columns = ["best.run_id", "best.checks_passed", "best.warning_count"]
    return (
        attempts.filter(isnotnull("source_video"))
        .groupBy("source_video")
        .agg(
            F.max(when(col("has_result"), ranking_key)).alias("best"),
            count("*").alias("attempt_count"),
            count_if("has_result").alias("candidate_count"),
        )
        .filter(col("candidate_count") > 0)
        .select(
            "source_video", *best_attempt_columns, "attempt_count", "candidate_count"
        )
    )


def has_excerpt() -> Column:
    """Return whether a run has a source video and a valid trim interval."""
    return (
        isnotnull("source_video")
        & (col("trim_start_seconds") >= 0)
        & (col("trim_duration_seconds") > 0)
    )


def aggregate_tried_excerpts(attempts: DataFrame) -> DataFrame:
    """Aggregate excerpts by take and `start`.

    Returns the run count (`runs`), the maximum `end`, and the maximum end of all earlier-starting excerpts (`reach`).
    """
    start = col("trim_start_seconds")
    excerpts = (
        attempts.filter(has_excerpt())
        .groupBy("source_video", start.alias("start"))
        .agg(
            F.max(start + col("trim_duration_seconds")).alias("end"),
            count("*").alias("runs"),
        )
    )
    return with_running_aggregates(
        excerpts, ["source_video"], ["start"], reach=before(F.max, col("end"))
    )


@job
def take_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of each take covered by attempts, merging overlapping and adjacent excerpts.

    An excerpt begins a new interval if it starts after the end of every earlier excerpt (gaps and islands).
    """
    attempts = read_preflights(
        spark, data_dir, "source_video", "trim_start_seconds", "trim_duration_seconds"
    )
    excerpts = aggregate_tried_excerpts(attempts)
    new_interval_flag = coalesce(col("start") > col("reach"), lit(True)).cast("int")
    return (
        with_running_aggregates(
            excerpts,
            ["source_video"],
            ["start"],
            opened=before(F.sum, new_interval_flag),
        )
        .groupBy(
            "source_video",
            (col("opened") + new_interval_flag).cast("int").alias("stretch_no"),
        )
        .agg(
            F.min("start").alias("from_seconds"),
            F.max("end").alias("to_seconds"),
            F.sum("runs").alias("run_count"),
        )
    )
