"""Manual review reports: checklist verdicts, common issues, acceptance rates and review queue sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    row_number,
    sha2,
    struct,
    transform,
    when,
)

from takebook import layout
from takebook.functions import checklist
from takebook.functions.checklist import ACCEPTED, REJECTED, UNREVIEWED
from takebook.functions.framing import SUPPORTED_RATIOS
from takebook.functions.text import strip
from takebook.plans.archive.runs import (
    current,
    contains_file,
    matches_file_names,
    read_entries,
    runs,
)
from takebook.registry import job
from takebook.sources.storage import materialize

CHECKLIST_SUMMARY_COLUMNS = ("checks_total", "checks_passed", "note_count", "next_step")


def with_checklist(entries: DataFrame) -> DataFrame:
    """Add `CHECKLIST_SUMMARY_COLUMNS`, `open_checks` and `noted_topics` for review.md versions that have text."""
    text = when(matches_file_names(layout.REVIEW), col("file_text"))
    lines = col("_lines")
    checks = col("_checks")
    parsed_columns = {
        "checks_passed": array_size(checklist.extract_checked_items(checks)),
        "open_checks": checklist.extract_unchecked_items(checks),
        "noted_topics": checklist.noted_topics(
            checklist.extract_section(lines, checklist.NOTES_SECTION)
        ),
        "next_step": checklist.extract_first_checked_item(
            checklist.extract_section(lines, checklist.NEXT_STEP_SECTION)
        ),
    }
    count_columns = {
        "checks_total": col("checks_passed") + array_size("open_checks"),
        "note_count": array_size("noted_topics"),
    }
    return (
        entries.withColumn("_lines", checklist.lstrip_lines(text))
        .withColumn(
            "_checks", checklist.extract_section(lines, checklist.CHECKS_SECTION)
        )
        .withColumns(parsed_columns)
        .withColumns(count_columns)
    )


def aggregate_runs_with_reviews(
    entries: DataFrame, *values: str, **aggregates: Column
) -> DataFrame:
    """Return `runs` with the latest checklist's `CHECKLIST_SUMMARY_COLUMNS` and `verdict`, all null if there is none."""
    runs_df = runs(
        with_checklist(entries),
        *values,
        _review=current(layout.REVIEW, struct(*CHECKLIST_SUMMARY_COLUMNS)),
        **aggregates,
    )
    summary_columns = [col(f"_review.{name}") for name in CHECKLIST_SUMMARY_COLUMNS]
    return runs_df.select(
        "*", *summary_columns, checklist.verdict(*summary_columns).alias("verdict")
    ).drop("_review")


def read_results(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    """Read runs with their reviews and add `has_result`, true for successful runs that have an output video."""
    entries = read_entries(
        spark,
        data_dir,
        layout.PREFLIGHT,
        layout.TASK,
        layout.OUTPUT_VIDEO,
        layout.REVIEW,
    )
    runs_df = aggregate_runs_with_reviews(
        entries, *values, has_output=contains_file(layout.OUTPUT_VIDEO)
    )
    return runs_df.withColumn("has_result", col("has_task") & col("has_output"))


@job
def review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check counts, note count, selected next step and verdict of each run's checklist."""
    runs_df = aggregate_runs_with_reviews(read_entries(spark, data_dir, layout.REVIEW))
    return runs_df.filter(isnotnull("verdict")).select(
        "run_id", *CHECKLIST_SUMMARY_COLUMNS, "verdict"
    )


@job
def review_issue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the failed checks, noted topics and next steps of rejected results by frequency within each kind."""
    latest_findings = current(layout.REVIEW, struct("open_checks", "noted_topics"))
    runs_df = aggregate_runs_with_reviews(
        read_entries(spark, data_dir, layout.REVIEW), found=latest_findings
    )
    issues_by_kind = {
        "check": array_distinct(transform("found.open_checks", strip)),
        "note": array_distinct(transform("found.noted_topics", strip)),
        "next_step": array_compact(array("next_step")),
        # Add one sentinel per rejected review to compute the total in the same pass.
        "any": lit([""]),
    }
    issue_map = map_from_arrays(
        lit(list(issues_by_kind)), array(*issues_by_kind.values())
    )
    issue_counts = materialize(
        runs_df.filter(col("verdict") == REJECTED)
        .select(explode(issue_map).alias("issue_kind", "issues"))
        .select("issue_kind", explode("issues").alias("issue"))
        .groupBy("issue_kind", "issue")
        .agg(count("*").alias("review_count")),
        "issues",
    )
    rejected_count = (
        issue_counts.filter(col("issue_kind") == "any").select("review_count").scalar()
    )
    # Rank the distinct counts: free-text issues have unbounded cardinality, but n mentions yield at most sqrt(2n) counts.
    rank_window = W.partitionBy("issue_kind").orderBy(desc("review_count"))
    rank = (F.sum("count").over(rank_window) - col("count") + 1).cast("int")
    ranks = (
        issue_counts.groupBy("issue_kind", "review_count")
        .count()
        .withColumn("issue_rank", rank)
    )
    share = (col("review_count") / rejected_count).alias("review_share")
    return (
        issue_counts.filter(col("issue_kind") != "any")
        .join(broadcast(ranks), ["issue_kind", "review_count"])
        .select("issue_kind", "issue", "review_count", share, "issue_rank")
    )


@job
def acceptance_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acceptance rate of reviewed results by aspect ratio, auto-crop and auto-trim, with all subtotals."""
    entries = read_entries(spark, data_dir, layout.PREFLIGHT, layout.REVIEW)
    runs_df = aggregate_runs_with_reviews(
        entries, "ratio", "auto_crop_applied", "auto_trim_applied"
    )
    settings = {
        "ratio": when(col("ratio").isin(*SUPPORTED_RATIOS), col("ratio")),
        "auto_crop": col("auto_crop_applied").cast("string"),
        "auto_trim": col("auto_trim_applied").cast("string"),
    }
    return (
        runs_df.filter(col("verdict").isin(ACCEPTED, REJECTED))
        .withColumns(
            {
                name: coalesce(setting, lit("unknown"))
                for name, setting in settings.items()
            }
        )
        .cube(*settings)
        .agg(
            count("*").alias("reviewed_count"),
            count_if(col("verdict") == ACCEPTED).alias("accepted_count"),
        )
        .withColumn("acceptance_rate", col("accepted_count") / col("reviewed_count"))
        .fillna("all", list(settings))
    )


@job
def review_queue_sample(
    spark: SparkSession, data_dir: str, per_ratio: int = 20
) -> DataFrame:
    """Return a deterministic sample of unreviewed results, stratified by aspect ratio, with sampling weights.

    Runs are selected in order of their hashed IDs. Each Spark task shuffles only its local top rows per ratio.
    """
    results = read_results(spark, data_dir, "ratio")
    is_unreviewed = coalesce("verdict", lit(UNREVIEWED)) == UNREVIEWED
    candidates = (
        results.filter(col("has_result") & is_unreviewed)
        .select("run_id", "ratio")
        .fillna({"ratio": "unknown"})
    )
    sample_window = W.partitionBy("ratio").orderBy(sha2("run_id", 256))
    sample = candidates.withColumn("pick_no", row_number().over(sample_window)).filter(
        col("pick_no") <= per_ratio
    )
    candidate_counts = candidates.groupBy("ratio").agg(
        count("*").alias("candidate_count")
    )
    weight = col("candidate_count") / least("candidate_count", lit(per_ratio))
    return sample.join(candidate_counts, "ratio").select(
        "run_id", "ratio", "pick_no", "candidate_count", weight.alias("sample_weight")
    )
