"""Schemas and readers for the input tables.

Each table is stored in the data folder as `<name>.parquet`, either a single file or a folder of files. In every
log table, rows with the same id are exact duplicates.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from takebook.sources.storage import is_file

_PROBE_LOG_SCHEMA = "probe_id bigint, file_path string, probed_at timestamp, exit_code int, tool_output string, tool_error string"

SCHEMAS = {
    "run_requests": (
        "request_id bigint, requested_at timestamp, work_dir string, video_arg string, image_arg string, "
        "output_dir string, run_label string, trim_start string, trim_duration string, ratio string, "
        "timeout_minutes string, preflight_only boolean, no_auto_crop boolean, no_auto_trim boolean, "
        "has_api_key boolean"
    ),
    "media_files": "file_path string, size_bytes bigint, modified_at timestamp",
    "video_probes": _PROBE_LOG_SCHEMA,
    "image_probes": _PROBE_LOG_SCHEMA,
    "prepared_probes": (
        "probe_id bigint, request_id bigint, media_kind string, probed_at timestamp, exit_code int, tool_output string"
    ),
    "service_calls": (
        "call_id bigint, request_id bigint, call_kind string, called_at timestamp, http_status int, "
        "task_id string, response_json string, error_json string"
    ),
    "task_polls": (
        "poll_id bigint, task_id string, polled_at timestamp, received_at timestamp, task_status string, "
        "task_json string"
    ),
    "run_files": (
        "entry_id bigint, run_folder string, file_name string, size_bytes bigint, modified_at timestamp, "
        "synced_at timestamp, file_text string"
    ),
    "image_files": "file_path string, file_bytes binary",
    "source_files": "file_path string, file_bytes binary",
}


def column_names(name: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [column.split()[0] for column in SCHEMAS[name].split(",")]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, with at most `files_per_batch` files per micro-batch."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file stream source requires a folder or a glob, so express a single file as a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    # The default maxFileAge skips files a week older than the newest one, which would drop restored files.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
