"""Recommendations for poor results: what to change next, which changes have helped, and which portraits work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from takebook import layout
from takebook.functions.checklist import ACCEPTED, REJECTED
from takebook.functions.columns import struct_of
from takebook.functions.framing import AUTO_TRIM_ABOVE_SECONDS, AUTO_TRIM_SECONDS
from takebook.plans.archive.reviews import aggregate_runs_with_reviews
from takebook.plans.archive.runs import read_entries
from takebook.plans.archive.takes import (
    ATTEMPT_FIELDS,
    has_excerpt,
    with_attempt_sequence,
    aggregate_tried_excerpts,
)
from takebook.registry import job
from takebook.sources.storage import materialize

# Z-score for the lower bounds used in `assured_rate` (97.5% one-sided confidence).
CONFIDENCE_Z = 1.96

# Task outcomes other than the two review verdicts: the task failed, or its result has not been reviewed.
TASK_FAILED, UNJUDGED = "task_failed", "unjudged"


def read_runs_with_outcome(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    """Read runs with their task outcome in `fate`, which is null for dry runs and others with no finished task."""
    entries = read_entries(
        spark,
        data_dir,
        layout.PREFLIGHT,
        layout.TASK,
        layout.TASK_FAILED,
        layout.REVIEW,
    )
    review_outcome = when(
        col("verdict").isin(ACCEPTED, REJECTED), col("verdict")
    ).otherwise(UNJUDGED)
    outcome = when(col("has_task"), review_outcome).when(
        col("has_task_failed"), TASK_FAILED
    )
    return aggregate_runs_with_reviews(entries, *fields).select(
        "run_id", *fields, outcome.alias("fate")
    )


def _estimate_good_rate(
    attempts: DataFrame, keys: list[str], count_name: str, *extra_aggs: Column
) -> DataFrame:
    """Estimate `good_rate`, the probability of an accepted result, for each group of finished tasks.

    Success is known for every task, but acceptance only for reviewed results, so the two rates are estimated
    separately and multiplied. The estimate is null if a group has results but none has been reviewed.
    """
    outcome = col("fate")
    counts = attempts.groupBy(*keys).agg(
        *extra_aggs,
        count("*").alias(count_name),
        count_if(outcome != TASK_FAILED).alias("success_count"),
        count_if(outcome.isin(ACCEPTED, REJECTED)).alias("judged_count"),
        count_if(outcome == ACCEPTED).alias("good_count"),
    )
    success_rate = col("success_count") / col(count_name)
    acceptance_rate = try_divide("good_count", "judged_count")
    good_rate = when(
        col("success_count") > 0, success_rate * acceptance_rate
    ).otherwise(0.0)
    return counts.withColumns(
        {
            "success_rate": success_rate,
            "acceptance_rate": acceptance_rate,
            "good_rate": good_rate,
        }
    )


@job
def change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate `good_rate` for retries after a rejected result or a failed task, grouped by what changed.

    An empty `changes` string means an unchanged retry. Dry runs between two paid attempts are ignored.
    """
    finished = read_runs_with_outcome(spark, data_dir, *ATTEMPT_FIELDS).filter(
        isnotnull("fate")
    )
    retries = with_attempt_sequence(finished, "fate").filter(
        col("previous.fate").isin(REJECTED, TASK_FAILED)
    )
    return _estimate_good_rate(retries, ["changes", "change_count"], "retry_count")


def _wilson_lower_bound(successes_col: str, trials_col: str) -> Column:
    """Return the lower bound of the Wilson score interval, or 0 if there are no trials."""
    successes = col(successes_col)
    trials = col(trials_col)
    z = CONFIDENCE_Z
    margin = z * sqrt(try_divide(successes, trials) * (trials - successes) + z**2 / 4)
    return greatest((successes + z**2 / 2 - margin) / (trials + z**2), lit(0.0))


@job
def portrait_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each portrait's `good_rate` and number of takes, to help choose a better portrait.

    `assured_rate` multiplies the lower confidence bounds of the success and acceptance rates, so one lucky run
    does not outrank a long track record.
    """
    finished = read_runs_with_outcome(
        spark, data_dir, "source_image", "source_video"
    ).dropna(subset=["source_image", "fate"])
    rates = _estimate_good_rate(
        finished,
        ["source_image"],
        "task_count",
        count_distinct("source_video").alias("take_count"),
    )
    lower_bound = _wilson_lower_bound(
        "success_count", "task_count"
    ) * _wilson_lower_bound("good_count", "judged_count")
    return rates.withColumn("assured_rate", when(isnotnull("good_rate"), lower_bound))


@job
def next_attempt_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one change for each take that has rejected results and no accepted result.

    Starting from the latest rejected attempt, trim a clip over six seconds to its middle five, unless that clip was
    already submitted. Otherwise, use the nearest untried five seconds after that attempt's start, or else before
    it. As a last resort, recommend a different portrait and leave `source_image` null.
    """
    start = col("trim_start_seconds")
    duration = col("trim_duration_seconds")
    target_duration = lit(AUTO_TRIM_SECONDS)
    setting_cols = [
        "source_image",
        "source_seconds",
        "trim_start_seconds",
        "trim_duration_seconds",
    ]
    attempts = materialize(
        read_runs_with_outcome(
            spark, data_dir, "source_video", "created_at", *setting_cols
        ),
        "attempts",
    )
    is_rejected = has_excerpt() & (col("fate") == REJECTED)
    takes = (
        attempts.groupBy("source_video")
        .agg(
            F.max(
                when(is_rejected, struct("created_at", "run_id", *setting_cols))
            ).alias("latest"),
            count_if(is_rejected).alias("rejected_count"),
            count_if(col("fate") == ACCEPTED).alias("accepted_count"),
            F.max(when(has_excerpt(), start + duration)).alias("tried_to"),
        )
        .filter((col("rejected_count") > 0) & (col("accepted_count") == 0))
        .select("*", "latest.*")
    )

    def build_clip_key(clip_start: Column, seconds: Column) -> Column:
        """Build a join key for a clip and its portrait, at millisecond precision because records may round times."""
        return struct_of(
            take="source_video",
            image="source_image",
            at=F.round(clip_start, 3),
            seconds=F.round(seconds, 3),
        )

    def build_attempt(
        change: str, clip_start: Column, seconds: Column, image: Column
    ) -> Column:
        return struct_of(
            change=lit(change),
            trim_start_seconds=clip_start,
            trim_duration_seconds=seconds,
            source_image=image,
        )

    centered_start = start + (duration - target_duration) / 2
    image = col("source_image")
    submitted_clips = (
        attempts.filter(isnotnull("fate"))
        .groupBy(build_clip_key(start, duration).alias("clip"))
        .count()
    )
    can_shorten = (duration > AUTO_TRIM_ABOVE_SECONDS) & isnull("count")
    plan = (
        when(
            can_shorten,
            build_attempt("shorter_clip", centered_start, target_duration, image),
        )
        .when(
            isnotnull("untried_at"),
            build_attempt("other_timing", col("untried_at"), target_duration, image),
        )
        .otherwise(build_attempt("other_portrait", start, duration, lit(None)))
    )
    return (
        _with_untried_start(takes, attempts)
        .withColumn("clip", build_clip_key(centered_start, target_duration))
        .join(submitted_clips, "clip", "left")
        .withColumn("plan", plan)
        .select(
            "source_video",
            col("run_id").alias("rejected_run_id"),
            "rejected_count",
            "plan.*",
        )
    )


def _with_untried_start(takes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add `untried_at`, the start of the untried five seconds nearest to the latest rejected attempt, if any."""
    gap_start = coalesce("reach", lit(0.0))
    last_start = col("start") - AUTO_TRIM_SECONDS
    is_after_attempt = gap_start > col("trim_start_seconds")
    # A take has at most one such gap per five seconds of video, regardless of the number of attempts.
    gaps = (
        aggregate_tried_excerpts(attempts)
        .filter(gap_start <= last_start)
        .join(takes, "source_video")
    )
    fits_in_source = coalesce(
        gap_start + AUTO_TRIM_SECONDS <= col("source_seconds"), lit(True)
    )
    nearest_gaps = gaps.groupBy("source_video").agg(
        F.min(when(is_after_attempt & fits_in_source, gap_start)).alias("behind"),
        F.max(when(~is_after_attempt, last_start)).alias("ahead"),
    )
    tail_start = when(
        col("tried_to") + AUTO_TRIM_SECONDS <= col("source_seconds"), col("tried_to")
    )
    untried_at = coalesce("behind", tail_start, "ahead")
    return takes.join(nearest_gaps, "source_video", "left").withColumn(
        "untried_at", untried_at
    )
