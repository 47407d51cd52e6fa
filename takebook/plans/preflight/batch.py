"""Batch preflight of the request queue: builds records, reports and rejects from requests and raw probes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnull, lit, posexplode

from takebook.functions import checklist
from takebook.functions.options import is_set
from takebook.functions.quality import METRIC_COLUMNS
from takebook.functions.text import concat_text
from takebook.plans.preflight.documents import (
    DEFAULT_MODEL,
    DOCUMENT_COLUMNS,
    RECORD_KEYS,
    preflight_record,
    report_lines,
    review_inputs,
)
from takebook.plans.preflight.prepared import read_prepared
from takebook.plans.preflight.requests import with_run_folder
from takebook.plans.preflight.validation import (
    REJECT_COLUMNS,
    accepted,
    get_rejected_requests,
)
from takebook.registry import job
from takebook.sources.sinks import (
    write_records,
    write_table,
    write_texts,
    write_concurrently,
)
from takebook.sources.storage import materialize, resolve_output_folder


def materialize_for_output(
    prepared_df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Materialize the document columns, reject columns and `extra_columns` of all requests for reuse across writes."""
    output_df = with_run_folder(prepared_df).select(
        *REJECT_COLUMNS, *DOCUMENT_COLUMNS, *extra_columns
    )
    return materialize(output_df, "requests")


def write_request_records(requests_df: DataFrame, record: Column, path: str) -> None:
    """Write one JSON line per request, with the request keys followed by the fields of the `record` struct."""
    records_df = requests_df.select(*RECORD_KEYS, record.alias("record")).select(
        *RECORD_KEYS, "record.*"
    )
    write_records(records_df.withColumnsRenamed(RECORD_KEYS), path)


def write_request_texts(requests_df: DataFrame, text: Column, path: str) -> None:
    """Write one text block per request, each with a header line containing the request ID."""
    write_texts(
        requests_df.select(
            concat_text("==> request ", col("request_id"), " <==\n", text).alias("text")
        ),
        path,
    )


@job
def preflight_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the crop, trim range, ratio and warnings of each accepted request and write its preflight record.

    Writes `preflight_records` and the `rejects` quarantine table, plus `reports` and `checklists` for dry runs.
    Every request appears in exactly one of `preflight_records` and `rejects`.
    """
    output_folder = resolve_output_folder(spark, output_dir, "preflight_batch")
    is_planned = isnull("measured_image") | isnull("measured_video")
    validated_df = materialize_for_output(
        read_prepared(spark, data_dir),
        "run_id",
        is_planned.alias("prepared_is_planned"),
    )
    accepted_df = accepted(validated_df)
    dry_runs_df = accepted_df.filter(is_set("preflight_only"))
    checklist_text = checklist.render_blank_checklist(
        review_inputs(), lit(checklist.SERVICE_NOT_CALLED)
    )
    write_concurrently(
        spark,
        lambda: write_request_records(
            accepted_df, preflight_record(model), f"{output_folder}/preflight_records"
        ),
        lambda: write_table(
            get_rejected_requests(validated_df), f"{output_folder}/rejects"
        ),
        lambda: write_request_texts(
            dry_runs_df, array_join(report_lines(), "\n"), f"{output_folder}/reports"
        ),
        lambda: write_request_texts(
            dry_runs_df, checklist_text, f"{output_folder}/checklists"
        ),
    )
    return accepted_df.select(
        "request_id",
        "run_id",
        col("video_path").alias("source_video"),
        col("image_path").alias("source_image"),
        is_set("preflight_only").alias("preflight_only"),
        "auto_crop_applied",
        "auto_trim_applied",
        "trim_start_seconds",
        "trim_duration_seconds",
        *METRIC_COLUMNS,
        "prepared_is_planned",
        col("output_ratio").alias("ratio"),
        "warning_codes",
    )


@job
def preflight_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the report for each accepted dry run and return one row per report line.

    Writes `reports` as text.
    """
    dry_runs_df = accepted(read_prepared(spark, data_dir)).filter(
        is_set("preflight_only")
    )
    reports_df = materialize(
        dry_runs_df.select("request_id", report_lines().alias("lines")), "reports"
    )
    output_folder = resolve_output_folder(spark, output_dir, "preflight_report")
    write_request_texts(
        reports_df, array_join("lines", "\n"), f"{output_folder}/reports"
    )
    lines_df = reports_df.select(
        "request_id", posexplode("lines").alias("place", "line")
    )
    return lines_df.select("request_id", (col("place") + 1).alias("line_no"), "line")
