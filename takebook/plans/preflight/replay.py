"""Replay requests that were quarantined because a source file was unreadable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from takebook.plans.media.probing import extend_probe_logs
from takebook.plans.preflight.batch import materialize_for_output, write_request_records
from takebook.plans.preflight.documents import DEFAULT_MODEL, preflight_record
from takebook.plans.preflight.prepared import with_prepared_media
from takebook.plans.preflight.requests import MEDIA_KINDS
from takebook.plans.preflight.validation import (
    RAW_REQUEST_COLUMNS,
    accepted,
    validate_requests,
    build_media_sources,
    read_validated_requests,
    get_rejected_requests,
)
from takebook.registry import job
from takebook.sources.sinks import write_table
from takebook.sources.storage import materialize, resolve_output_folder
from takebook.sources.tables import read_table


@job
def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Probe the backlog, revalidate requests with an unreadable source, and release those that now pass.

    The new reject reason may be unchanged, come from a later check that the old failure masked, or come from an
    earlier check if a modified file is now unreadable. Writes the `source_probe` logs, `released_records` and the
    `still_rejected` quarantine table. A rerun overwrites them, so no request is released twice.
    """
    output_folder = resolve_output_folder(spark, output_dir, "quarantine_replay")
    reason = col("reject_reason")
    quarantined_df = read_validated_requests(spark, data_dir).filter(
        reason.isin([f"{kind}_unreadable" for kind in MEDIA_KINDS])
    )
    quarantined_df = materialize(
        quarantined_df.select(*RAW_REQUEST_COLUMNS, reason.alias("old_reason")),
        "quarantined",
    )

    extend_probe_logs(spark, data_dir, output_folder)
    probe_logs = (
        read_table(spark, output_folder, f"{kind}_probes") for kind in MEDIA_KINDS
    )
    validated_df = validate_requests(
        quarantined_df,
        build_media_sources(read_table(spark, data_dir, "media_files"), *probe_logs),
    )
    prepared_df = with_prepared_media(
        validated_df, read_table(spark, data_dir, "prepared_probes")
    )
    replayed_df = materialize_for_output(prepared_df, "run_id", "old_reason")
    write_request_records(
        accepted(replayed_df),
        preflight_record(model),
        f"{output_folder}/released_records",
    )
    write_table(get_rejected_requests(replayed_df), f"{output_folder}/still_rejected")

    plan_columns = [
        "run_id",
        "trim_start_seconds",
        "trim_duration_seconds",
        "image_width",
        "image_height",
        "ratio",
    ]
    return replayed_df.withColumn("ratio", col("output_ratio")).select(
        "request_id",
        "old_reason",
        reason.alias("new_reason"),
        reason.isNull().alias("released"),
        *(
            when(reason.isNull(), col(name)).alias(name)
            for name in [*plan_columns, "warning_codes"]
        ),
    )
