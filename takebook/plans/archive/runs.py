"""Aggregation of file versions into runs, the starting point for every archive job.

The current version of a file is its latest one. A record is a current record file that contains a single
JSON object; a malformed version supersedes earlier valid ones. File contents are parsed in the scan stage,
so only the fields a job requests go through the single shuffle on run ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from takebook import layout
from takebook.functions.columns import alias_columns
from takebook.functions.status import run_status
from takebook.functions.strict_json import prune_schema, with_parsed_object
from takebook.functions.times import parse_iso
from takebook.operators.latest import get_latest_records, latest_value_where
from takebook.sources.tables import read_table

VERSION_ORDER = ("modified_at", "entry_id")

# Fields that jobs can request, mapped to their JSON paths in the records.
PREFLIGHT_FIELDS = {
    "created_at": "createdAt",
    "preflight_only": "preflightOnly",
    "model": "model",
    "ratio": "ratio",
    "source_video": "sourceVideo",
    "source_image": "sourceImage",
    "prepared_video": "preparedVideo",
    "prepared_image": "preparedImage",
    "preparation": "preparation",
    "auto_crop_applied": "preparation.autoCropApplied",
    "auto_trim_applied": "preparation.autoTrimApplied",
    "trim_start_seconds": "preparation.trimStartSeconds",
    "trim_duration_seconds": "preparation.trimDurationSeconds",
    "image": "image",
    "source_format": "image.source.format",
    "image_width": "image.prepared.width",
    "image_height": "image.prepared.height",
    "image_bytes": "image.prepared.sizeBytes",
    "video": "video",
    "frame_rate": "video.source.frameRate",
    "source_seconds": "video.source.duration",
    "video_width": "video.prepared.width",
    "video_height": "video.prepared.height",
    "video_seconds": "video.prepared.duration",
    "video_bytes": "video.prepared.sizeBytes",
    "warnings": "warnings",
    "warning_count": "warnings",
}
TASK_FIELDS = {"task_id": "taskId", "output_url": "outputUrl"}

_RECORD_FIELDS = {**PREFLIGHT_FIELDS, **TASK_FIELDS}
_FIELDS_BY_KIND = {"preflight": PREFLIGHT_FIELDS, "task": TASK_FIELDS}
_CONVERSIONS = {"created_at": parse_iso, "warning_count": array_size}
_COMBINED_RECORD_SCHEMA = StructType([*layout.PREFLIGHT_SCHEMA, *layout.TASK_SCHEMA])


def select_run_entries(run_files: DataFrame) -> DataFrame:
    """Drop entries outside run folders and rename `run_folder` to `run_id`."""
    return run_files.filter(isnotnull("run_folder")).withColumnRenamed(
        "run_folder", "run_id"
    )


def read_entries(spark: SparkSession, data_dir: str, *file_names: str) -> DataFrame:
    """Read all versions of the named files for all runs, or all file and folder entries if no names are given."""
    entries = select_run_entries(read_table(spark, data_dir, "run_files"))
    return entries.filter(matches_file_names(*file_names)) if file_names else entries


def matches_file_names(*file_names: str) -> Column:
    """Return whether an entry's file name is in `file_names`, or null for a folder entry."""
    return col("file_name").isin(*file_names)


def mask_other_files(entries: DataFrame, *file_names: str) -> DataFrame:
    """Null out the name and text of files not in `file_names`.

    Masked rows are treated as folder entries, which skips parsing them without dropping any run.
    """
    is_selected = matches_file_names(*file_names)
    return entries.withColumns(
        {name: when(is_selected, col(name)) for name in ("file_name", "file_text")}
    )


def current(file_name: str, value: Column | str) -> Column:
    """Build a per-run aggregate that returns `value` from a file's latest version, or null if the file is missing."""
    return latest_value_where(matches_file_names(file_name), value, VERSION_ORDER)


def contains_file(file_name: str) -> Column:
    """Build a per-run aggregate that checks whether the run contains the given file."""
    return bool_or(col("file_name").eqNullSafe(file_name))


def get_latest_files(entries: DataFrame, *values: str) -> DataFrame:
    """Return the latest version of each file in each run, with the columns named in `values`."""
    return get_latest_records(
        entries.filter(isnotnull("file_name")),
        ["run_id", "file_name"],
        VERSION_ORDER,
        values,
    )


def with_record_fields(entries: DataFrame, *values: str) -> DataFrame:
    """Parse record files and add the fields named in `values`, plus an `is_record` flag for valid versions."""
    text = when(matches_file_names(*layout.RECORD_FILES.values()), col("file_text"))
    parsed = with_parsed_object(
        entries,
        "_record",
        text,
        prune_schema(
            _COMBINED_RECORD_SCHEMA, (_RECORD_FIELDS[name] for name in values)
        ),
    )
    columns = {"is_record": isnotnull("_record")}
    for name in values:
        field = col(f"_record.{_RECORD_FIELDS[name]}")
        columns[name] = _CONVERSIONS[name](field) if name in _CONVERSIONS else field
    return parsed.withColumns(columns).drop("_record")


def aggregate_runs(
    versions: DataFrame,
    *values: str,
    by: Sequence[str] = ("run_id",),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate the output of `with_record_fields` to one row per run, or per group of the `by` columns.

    Each row has a `has_<kind>` flag per record kind, the run's `status`, the fields named in `values`
    from its latest records, and any additional `aggregates` over its entries.
    """
    requested_fields = {
        kind: [name for name in values if name in _FIELDS_BY_KIND.get(kind, ())]
        for kind in layout.RECORD_FILES
    }
    latest_records = {
        f"_{kind}": current(layout.RECORD_FILES[kind], struct("is_record", *names))
        for kind, names in requested_fields.items()
    }
    aggregated = versions.groupBy(*by).agg(*alias_columns(latest_records | aggregates))
    columns = {
        f"has_{kind}": coalesce(f"_{kind}.is_record", lit(False))
        for kind in requested_fields
    }
    columns["status"] = run_status(
        *(columns[f"has_{kind}"] for kind in layout.RESULT_KINDS)
    )
    columns.update(
        {
            name: col(f"_{kind}.{name}")
            for kind, names in requested_fields.items()
            for name in names
        }
    )
    if "warning_count" in values:
        columns["warning_count"] = coalesce(columns["warning_count"], lit(0))
    return aggregated.select(*by, *alias_columns(columns), *aggregates)


def runs(entries: DataFrame, *values: str, **aggregates: Column) -> DataFrame:
    """Parse raw archive entries and aggregate them to one row per run with `aggregate_runs`."""
    return aggregate_runs(with_record_fields(entries, *values), *values, **aggregates)


def read_preflights(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    """Return `run_id` and the fields in `values` for runs with a preflight record. Reads only preflight files."""
    runs_df = runs(read_entries(spark, data_dir, layout.PREFLIGHT), *values)
    return runs_df.filter("has_preflight").select("run_id", *values)
