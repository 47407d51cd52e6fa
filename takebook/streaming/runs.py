"""Streaming job that updates run status as run files are synced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takebook import layout
from takebook.plans.archive.runs import select_run_entries, contains_file, runs
from takebook.registry import job
from takebook.sources.storage import resolve_output_folder
from takebook.sources.tables import stream_table
from takebook.streaming.runner import Pace, upsert_stream


@job
def stream_run_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track the records and status of every run, updating only runs with newly arrived files.

    Per-run state holds the timestamp and validity of its four latest record files. Writes `run_status`.
    """
    entries = select_run_entries(
        stream_table(spark, data_dir, "run_files", pace.files_per_batch)
    )
    changes = runs(
        entries,
        has_output=contains_file(layout.OUTPUT_VIDEO),
        last_modified_at=F.max("modified_at"),
    )
    folder = resolve_output_folder(spark, output_dir, "stream_run_status")
    return upsert_stream(spark, changes, ["run_id"], f"{folder}/run_status", pace)
