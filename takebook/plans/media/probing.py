"""Process the probe backlog by extracting metadata from source file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    isnull,
    regexp_replace,
    unix_micros,
    when,
)

from takebook.functions.movies import probe_movie
from takebook.functions.pictures import detect_image_format, parse_image_header
from takebook.functions.probes import (
    FORMAT_LABEL,
    HEIGHT_LABEL,
    VIDEO_PROBE_SCHEMA,
    WIDTH_LABEL,
    image_probe,
    video_probe,
)
from takebook.functions.strict_json import with_parsed_object
from takebook.functions.text import concat_text, map_lookup
from takebook.functions.times import timestamp_literal
from takebook.operators.numbering import numbered
from takebook.plans.media.library import probe_backlog
from takebook.plans.preflight.requests import MEDIA_KINDS
from takebook.registry import job
from takebook.sources.sinks import write_table
from takebook.sources.storage import resolve_output_folder
from takebook.sources.tables import column_names, read_table, table_path

# Error message for each probe outcome other than 'probed'.
PROBE_ERRORS = {
    "missing": "No such file in the media store.",
    "unreadable": "The file has no readable header.",
}


def probe_files(files: DataFrame) -> DataFrame:
    """Probe each file according to its `media_kind`, adding `outcome`, `exit_code`, `tool_output` and `tool_error`."""
    video_bytes, image_bytes = (
        when(col("media_kind") == kind, col("file_bytes")) for kind in MEDIA_KINDS
    )
    width = col("header.width")
    height = col("header.height")
    # Escape colons so the path cannot be parsed as one of the report's labelled lines.
    escaped_path = regexp_replace("file_path", r":(?=\s|\z)", "%3A")
    report_fields = {
        WIDTH_LABEL: width,
        HEIGHT_LABEL: height,
        FORMAT_LABEL: detect_image_format(image_bytes),
    }
    image_report = concat_text(
        escaped_path,
        *(
            concat_text(f"\n  {label} ", value)
            for label, value in report_fields.items()
        ),
        "\n",
    )
    outcome = (
        when(isnull("file_bytes"), "missing")
        .when(isnull("tool_output"), "unreadable")
        .otherwise("probed")
    )
    return (
        files.withColumn(
            "header", parse_image_header(image_bytes, detect_image_format(image_bytes))
        )
        .withColumn(
            "tool_output",
            when((width > 0) & (height > 0), image_report).otherwise(
                probe_movie(video_bytes)
            ),
        )
        .withColumns(
            {"outcome": outcome, "exit_code": isnull("tool_output").cast("int")}
        )
        .withColumn("tool_error", map_lookup(col("outcome"), PROBE_ERRORS))
        .drop("header", "file_bytes")
    )


def extend_probe_logs(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write both probe logs to `folder` with one new probe per backlog file, and return the new probes.

    New probes take precedence: they have higher IDs, and timestamps no earlier than the file's
    modification time or any existing probe.
    """
    logs = {kind: read_table(spark, data_dir, f"{kind}_probes") for kind in MEDIA_KINDS}
    existing_probes = logs["video"].unionByName(logs["image"])
    max_id, latest_micros = existing_probes.agg(
        F.max("probe_id"), F.max(unix_micros("probed_at"))
    ).first()
    files = (
        probe_backlog(spark, data_dir)
        .join(read_table(spark, data_dir, "media_files"), "file_path")
        .join(read_table(spark, data_dir, "source_files"), "file_path", "left")
    )
    probed_at = greatest(
        current_timestamp(), "modified_at", timestamp_literal(latest_micros or 0)
    ).alias("probed_at")
    probe_results = probe_files(
        files.select("file_path", "media_kind", "file_bytes", probed_at)
    )
    new_probes, _ = numbered(probe_results, "probe_id", first=(max_id or 0) + 1)
    for kind, log in logs.items():
        new_rows = new_probes.filter(col("media_kind") == kind).select(
            *column_names(f"{kind}_probes")
        )
        write_table(log.unionByName(new_rows), table_path(folder, f"{kind}_probes"))
    return new_probes


@job
def source_probe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Probe each file in `probe_backlog` once, regardless of how many requests reference it.

    PNG, JPEG, MP4 and QuickTime are detected from file contents. Writes the existing logs plus the new
    probes to `video_probes.parquet` and `image_probes.parquet`. The input logs are not modified.
    """
    probes = extend_probe_logs(
        spark, data_dir, resolve_output_folder(spark, output_dir, "source_probe")
    )
    video_output, image_output = (
        when(col("media_kind") == kind, col("tool_output")) for kind in MEDIA_KINDS
    )
    parsed = with_parsed_object(
        probes, "document", video_output, VIDEO_PROBE_SCHEMA
    ).withColumns(
        {
            "video": video_probe(col("exit_code"), col("document")),
            "image": image_probe(col("exit_code"), image_output),
        }
    )
    return parsed.select(
        "file_path",
        "media_kind",
        "outcome",
        *(
            coalesce(f"video.{dim}", f"image.{dim}").alias(dim)
            for dim in ("width", "height")
        ),
        coalesce("video.codec", "image.image_format").alias("media_format"),
        "video.duration_seconds",
        "video.frame_rate",
    )
