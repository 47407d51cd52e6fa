"""Parse raw source file probes into one typed row per file, and derive crop and aspect ratio plans.

The latest probe of a file is always used, even if it failed, because earlier ones may describe an older version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, struct, when

from takebook.functions.framing import (
    closest_ratio,
    normalized_side,
    portrait_crop,
    parse_ratio,
)
from takebook.functions.paths import needs_normalizing
from takebook.functions.probes import (
    VIDEO_PROBE_SCHEMA,
    image_probe,
    image_probe_error,
    video_probe,
    video_probe_error,
)
from takebook.functions.strict_json import with_parsed_object
from takebook.operators.filters import filter_without_pushdown
from takebook.operators.latest import get_latest_records
from takebook.registry import job
from takebook.sources.sinks import write_table
from takebook.sources.storage import resolve_output_folder
from takebook.sources.tables import read_table

PROBE_ORDER = ("probed_at", "probe_id")


def get_latest_probes(probe_log_df: DataFrame) -> DataFrame:
    """Return the latest record for each file in a probe log."""
    return get_latest_records(
        probe_log_df,
        ["file_path"],
        PROBE_ORDER,
        ["exit_code", "tool_output", "tool_error"],
    )


def parse_video_probes(video_probes_df: DataFrame) -> DataFrame:
    """Parse each file's latest probe into either a `video_probe` struct or a `reject_reason`."""
    parsed_df = with_parsed_object(
        get_latest_probes(video_probes_df),
        "document",
        col("tool_output"),
        VIDEO_PROBE_SCHEMA,
    )
    probe_columns = col("exit_code"), col("document")
    return parsed_df.withColumns(
        {
            "video_probe": video_probe(*probe_columns),
            "reject_reason": video_probe_error(*probe_columns),
        }
    )


def parse_image_probes(image_probes_df: DataFrame) -> DataFrame:
    """Parse each file's latest probe into either an `image_probe` struct or a `reject_reason`."""
    return (
        get_latest_probes(image_probes_df)
        .withColumn("image_probe", image_probe(col("exit_code"), col("tool_output")))
        .withColumn(
            "reject_reason", image_probe_error(col("exit_code"), col("image_probe"))
        )
    )


def with_crop(images_df: DataFrame) -> DataFrame:
    """Add a `crop` struct to `parse_image_probes` output: frame size after any normalization and portrait crop box."""
    width = col("image_probe.width")
    height = col("image_probe.height")
    side_to_fit = when(needs_normalizing(col("file_path")), greatest(width, height))
    frame_columns = {
        "frame_width": normalized_side(width, side_to_fit),
        "frame_height": normalized_side(height, side_to_fit),
    }
    crop_box = portrait_crop(*map(col, frame_columns))
    crop = struct(
        *frame_columns,
        *(pixels.alias(f"crop_{name}") for name, pixels in crop_box._asdict().items()),
    )
    return images_df.withColumns(frame_columns).withColumn("crop", crop)


def _write_probes_and_rejects(
    probes_df: DataFrame, value_columns: list[str], output_folder: str
) -> DataFrame:
    """Write one row per file, plus a separate table of rejected probes with their full raw tool output."""
    raw_probe = when(
        isnotnull("reject_reason"),
        struct("probed_at", "exit_code", "tool_output", "tool_error"),
    )
    common_columns = ["file_path", "probe_id", "reject_reason"]
    written_df = write_table(
        probes_df.select(*common_columns, *value_columns, raw_probe.alias("raw")),
        f"{output_folder}/probes",
    )
    write_table(
        written_df.filter(isnotnull("reject_reason")).select(*common_columns, "raw.*"),
        f"{output_folder}/rejected_probes",
    )
    return written_df.drop("raw")


@job
def video_probe_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the size, codec, duration and frame rate of each probed video, or the probe's reject reason.

    Writes `probes` and the `rejected_probes` quarantine table.
    """
    probes_df = parse_video_probes(read_table(spark, data_dir, "video_probes"))
    return _write_probes_and_rejects(
        probes_df,
        ["video_probe.*"],
        resolve_output_folder(spark, output_dir, "video_probe_ingest"),
    )


@job
def image_probe_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the dimensions, format and file size of each probed image, or the probe's reject reason.

    Writes `probes` and the `rejected_probes` quarantine table.
    """
    probes_df = parse_image_probes(read_table(spark, data_dir, "image_probes"))
    with_size_df = probes_df.join(
        read_table(spark, data_dir, "media_files"), "file_path", "left"
    )
    return _write_probes_and_rejects(
        with_size_df,
        ["image_probe.*", "size_bytes"],
        resolve_output_folder(spark, output_dir, "image_probe_ingest"),
    )


@job
def crop_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 4:5 portrait crop box for each image with a valid probe."""
    valid_df = filter_without_pushdown(
        parse_image_probes(read_table(spark, data_dir, "image_probes")),
        isnotnull("image_probe"),
    )
    return with_crop(valid_df).select("file_path", "crop.*")


@job
def nearest_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest supported output aspect ratio for each video with a valid probe."""
    valid_df = filter_without_pushdown(
        parse_video_probes(read_table(spark, data_dir, "video_probes")),
        isnotnull("video_probe"),
    )
    dimensions = col("video_probe.width"), col("video_probe.height")
    ratio_width, ratio_height = parse_ratio(col("closest.ratio"))
    return valid_df.withColumn("closest", closest_ratio(*dimensions)).select(
        "file_path",
        *dimensions,
        "closest.ratio",
        ratio_width.alias("ratio_width"),
        ratio_height.alias("ratio_height"),
        "closest.score",
    )
