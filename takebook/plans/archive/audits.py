"""Audits for runs that stalled, are internally inconsistent, or disagree with the current preflight rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from takebook import layout
from takebook.functions.columns import struct_of
from takebook.functions.framing import closest_ratio
from takebook.functions.quality import METRIC_COLUMNS, warning_rules
from takebook.functions.text import matching_labels, first_matching_label
from takebook.operators.latest import get_latest_records
from takebook.plans.archive.catalog import is_incomplete
from takebook.plans.archive.runs import (
    VERSION_ORDER,
    current,
    aggregate_runs,
    contains_file,
    matches_file_names,
    read_entries,
    read_preflights,
    runs,
    with_record_fields,
)
from takebook.registry import job


@job
def stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interrupted runs that appear as dry runs, with the last stage reached and the storage used."""
    parsed = with_record_fields(read_entries(spark, data_dir), "preflight_only")
    latest_versions = get_latest_records(
        parsed,
        ["run_id", "file_name"],
        VERSION_ORDER,
        ["size_bytes", "is_record", "preflight_only"],
    )
    runs_df = aggregate_runs(
        latest_versions,
        "preflight_only",
        **{
            artifact: contains_file(file_name)
            for artifact, file_name in layout.ARTIFACTS.items()
        },
        last_activity=F.max("modified_at"),
        held_bytes=coalesce(
            F.sum(when(isnotnull("file_name"), col("size_bytes"))), lit(0)
        ),
    )
    last_stage = first_matching_label(
        downloaded=col("output_video"),
        preflight=col("has_preflight"),
        video_prepared=col("prepared_video"),
        image_prepared=col("prepared_image"),
        image_normalized=col("normalized_image"),
    ).otherwise("folder_only")
    return runs_df.filter(is_incomplete()).select(
        "run_id", last_stage.alias("last_stage"), "last_activity", "held_bytes"
    )


@job
def run_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inconsistency among a run's records and artifacts. Consistent runs are omitted."""
    entries = read_entries(
        spark, data_dir, *layout.RECORD_FILES.values(), *layout.ARTIFACTS.values()
    )
    runs_df = runs(
        entries,
        "image_bytes",
        "video_bytes",
        **{
            f"{kind}_at": F.max(when(matches_file_names(name), col("modified_at")))
            for kind, name in layout.RECORD_FILES.items()
        },
        **{
            artifact: current(name, struct("size_bytes"))
            for artifact, name in layout.ARTIFACTS.items()
        },
    )
    has_preflight = col("has_preflight")
    succeeded = col("has_task")
    failed = col("has_request_failed") | col("has_task_failed")
    first_result_at = least(
        *(when(col(f"has_{kind}"), col(f"{kind}_at")) for kind in layout.RESULT_KINDS)
    )
    sizes = {artifact: col(f"{artifact}.size_bytes") for artifact in layout.ARTIFACTS}
    size_mismatch = (sizes["prepared_image"] != col("image_bytes")) | (
        sizes["prepared_video"] != col("video_bytes")
    )
    findings = matching_labels(
        success_without_output=succeeded & isnull("output_video"),
        output_without_success=~succeeded & isnotnull("output_video"),
        success_and_failure=succeeded & failed,
        result_without_preflight=~has_preflight & (succeeded | failed),
        stale_result=has_preflight & (first_result_at < col("preflight_at")),
        prepared_file_missing=has_preflight
        & (isnull("prepared_image") | isnull("prepared_video")),
        prepared_size_differs=size_mismatch,
        empty_artifact=array_contains(array(*sizes.values()), 0),
    )
    return runs_df.select("run_id", explode(array(*findings)).alias("finding")).filter(
        isnotnull("finding")
    )


@job
def preflight_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose stored ratio or warning count differs from what the current rules derive from their probes."""
    width = col("video_width")
    height = col("video_height")
    expected = {
        "warning_count": sum(
            condition.eqNullSafe(True).cast("int")
            for condition in warning_rules().values()
        ),
        "ratio": when(
            (width > 0) & (height > 0), closest_ratio(width, height)["ratio"]
        ),
    }

    def build_check(name: str) -> Column:
        stored_value = col(name).cast("string")
        expected_value = expected[name].cast("string")
        return struct_of(
            check_name=lit(name),
            stored_value=stored_value,
            expected_value=expected_value,
        )

    preflights = read_preflights(spark, data_dir, *expected, *METRIC_COLUMNS)
    checks = preflights.select("run_id", inline(array(*map(build_check, expected))))
    return checks.filter(col("stored_value") != col("expected_value"))
