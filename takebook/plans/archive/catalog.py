"""Jobs that write the run catalog tables and quarantine corrupt record files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from takebook import layout
from takebook.functions.options import is_set
from takebook.functions.status import PREFLIGHT_ONLY, build_file_url
from takebook.functions.strict_json import object_problem
from takebook.functions.times import utc_date
from takebook.operators.latest import latest_value_where
from takebook.plans.archive.runs import (
    TASK_FIELDS,
    VERSION_ORDER,
    current,
    aggregate_runs,
    mask_other_files,
    contains_file,
    matches_file_names,
    read_entries,
    runs,
    with_record_fields,
)
from takebook.registry import job
from takebook.sources.sinks import write_table
from takebook.sources.storage import resolve_output_folder

UNKNOWN_DAY = "unknown"

# All fields of a preflight record.
_ALL_PREFLIGHT_FIELDS = (
    "created_at",
    "preflight_only",
    "model",
    "ratio",
    "source_video",
    "source_image",
    "prepared_video",
    "prepared_image",
    "preparation",
    "image",
    "video",
    "warnings",
)


class CorruptRecordsError(ValueError):
    """Raised when the archive contains record files that cannot be parsed."""


def record_text(file_name: str) -> Column:
    """Aggregate a run's entries to the raw text of a record, or null if it is missing or corrupt."""
    return current(file_name, when(col("is_record"), col("file_text")))


def artifact_link(file_name: str) -> Column:
    """Aggregate a run's entries to the URL of a file, or null if the file is missing."""
    return when(contains_file(file_name), build_file_url(col("run_id"), file_name))


def is_incomplete() -> Column:
    """Check whether a run has no result despite not being a dry run (timeout, missing API key or interruption)."""
    return (col("status") == PREFLIGHT_ONLY) & ~is_set("preflight_only")


def _prune_texts(parsed: DataFrame, keep_condition: Column) -> DataFrame:
    """Null out `file_text` unless `keep_condition` holds, to reduce the data sorted during aggregation."""
    return parsed.withColumn("file_text", when(keep_condition, col("file_text")))


def _corrupt_files() -> Column:
    """Aggregate a run's entries to an array of the record files whose current version is corrupt."""

    def get_corrupt_entry(name: str) -> Column:
        corrupt_entry = current(
            name, when(~col("is_record"), struct("entry_id", "file_text"))
        )
        last_valid_id = latest_value_where(
            matches_file_names(name) & col("is_record"), "entry_id", VERSION_ORDER
        )
        return corrupt_entry.withField("file_name", lit(name)).withField(
            "restore_entry_id", last_valid_id
        )

    return array_compact(array(*map(get_corrupt_entry, layout.RECORD_FILES.values())))


def _quarantine_corrupt_records(runs_df: DataFrame, folder: str) -> DataFrame:
    corrupt_files = runs_df.select("run_id", inline("corrupt_files"))
    parse_error = object_problem(col("file_text")).alias("problem")
    quarantine_df = corrupt_files.select(
        "run_id", "file_name", "entry_id", parse_error, "restore_entry_id", "file_text"
    )
    return write_table(quarantine_df, f"{folder}/corrupt_records")


def build_catalog(entries: DataFrame) -> DataFrame:
    """Build one row per run with its status, preflight fields, raw JSON payloads and artifact links."""
    fields = (*_ALL_PREFLIGHT_FIELDS, *TASK_FIELDS)
    is_valid_preflight = matches_file_names(layout.PREFLIGHT) & col("is_record")
    return aggregate_runs(
        _prune_texts(
            with_record_fields(entries, *fields),
            matches_file_names(*layout.RECORD_FILES.values()) & ~is_valid_preflight,
        ),
        *fields,
        **{
            f"{kind}_payload": record_text(layout.RECORD_FILES[kind])
            for kind in layout.RESULT_KINDS
        },
        **{
            f"{artifact}_link": artifact_link(file_name)
            for artifact, file_name in layout.ARTIFACTS.items()
        },
        corrupt_files=_corrupt_files(),
    )


@job
def run_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per run folder with its status, main preflight fields, task fields and artifact links.

    Writes `catalog`, which also includes the nested probes, warnings and payloads, and the quarantine table
    `corrupt_records`. A run with a corrupt record is listed as if that file were missing.
    """
    folder = resolve_output_folder(spark, output_dir, "run_catalog")
    catalog_df = write_table(
        build_catalog(read_entries(spark, data_dir)), f"{folder}/catalog"
    )
    _quarantine_corrupt_records(catalog_df, folder)
    return catalog_df.select(
        "run_id",
        "status",
        "created_at",
        "ratio",
        "source_video",
        "source_image",
        col("preparation.autoCropApplied").alias("auto_crop_applied"),
        col("preparation.autoTrimApplied").alias("auto_trim_applied"),
        col("preparation.trimStartSeconds").alias("trim_start_seconds"),
        col("preparation.trimDurationSeconds").alias("trim_duration_seconds"),
        col("image.prepared.width").alias("image_width"),
        col("image.prepared.height").alias("image_height"),
        col("video.prepared.duration").alias("video_seconds"),
        coalesce(array_size("warnings"), lit(0)).alias("warning_count"),
        *TASK_FIELDS,
        *(f"{artifact}_link" for artifact in layout.ARTIFACTS),
    )


@job
def record_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which records each run has, its status, and whether an apparent dry run is actually incomplete."""
    runs_df = runs(read_entries(spark, data_dir), "preflight_only")
    return runs_df.withColumn(
        "status_detail", when(is_incomplete(), "incomplete")
    ).drop("preflight_only")


@job
def corrupt_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return current record files that are not valid JSON objects, each with the last valid version to restore from.

    Writes the quarantine table `corrupt_records`, including the raw text. If it is not empty and `strict` is set,
    raises `CorruptRecordsError`.
    """
    folder = resolve_output_folder(spark, output_dir, "corrupt_records")
    parsed = with_record_fields(
        read_entries(spark, data_dir, *layout.RECORD_FILES.values())
    )
    runs_df = aggregate_runs(
        _prune_texts(parsed, ~col("is_record")), corrupt_files=_corrupt_files()
    )
    quarantine_df = _quarantine_corrupt_records(runs_df, folder)
    if strict and not quarantine_df.isEmpty():
        raise CorruptRecordsError(
            f"{quarantine_df.count()} record files cannot be read; see {folder}/corrupt_records"
        )
    return quarantine_df.drop("file_text")


@job
def catalog_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the small JSON record files into Parquet, partitioned by creation date, and return daily totals.

    Writes `catalog_by_day`, with one row per run containing the raw text of its four records.
    """
    text_aggs = {
        f"{kind}_text": record_text(file_name)
        for kind, file_name in layout.RECORD_FILES.items()
    }
    entries = mask_other_files(
        read_entries(spark, data_dir), *layout.RECORD_FILES.values()
    )
    runs_df = runs(entries, "created_at", "warning_count", **text_aggs)
    created_day = coalesce(utc_date("created_at").cast("string"), lit(UNKNOWN_DAY))
    # Rebalance so that a low-volume day gets one file and a high-volume day is split across many tasks.
    rebalanced = runs_df.withColumn("created_day", created_day).hint(
        "rebalance", "created_day"
    )
    folder = resolve_output_folder(spark, output_dir, "catalog_compaction")
    return (
        write_table(rebalanced, f"{folder}/catalog_by_day", partition_by="created_day")
        .groupBy("created_day")
        .agg(
            count("*").alias("run_count"),
            sum(count(name) for name in text_aggs).alias("record_count"),
            sum(
                F.sum(coalesce(octet_length(name), lit(0))) for name in text_aggs
            ).alias("record_bytes"),
            F.sum("warning_count").alias("warning_count"),
            F.min("run_id").alias("least_run_id"),
            F.max("run_id").alias("greatest_run_id"),
        )
    )
