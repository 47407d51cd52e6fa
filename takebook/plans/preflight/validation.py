"""Join requests to their source files, plan their prepared media, and accept or reject them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from takebook.functions.framing import SUPPORTED_RATIOS, compute_trim_range
from takebook.functions.options import is_set
from takebook.functions.text import first_matching_label, map_lookup
from takebook.operators.filters import filter_without_pushdown
from takebook.operators.lookup import join_lookup
from takebook.plans.preflight.probes import (
    parse_image_probes,
    parse_video_probes,
    with_crop,
)
from takebook.plans.preflight.requests import (
    MEDIA_KINDS,
    build_path_hot_key_stats,
    read_requests,
    with_options,
    with_paths,
)
from takebook.registry import job
from takebook.sources.sinks import write_table, write_concurrently
from takebook.sources.storage import materialize, resolve_output_folder
from takebook.sources.tables import column_names, read_table

# Output encodings of the prepared image and video.
PREPARED_IMAGE_FORMAT = "jpeg"
PREPARED_VIDEO_CODEC = "h264"

RAW_REQUEST_COLUMNS = column_names("run_requests")
REJECT_COLUMNS = [*RAW_REQUEST_COLUMNS, "reject_reason", "message"]

# Maps each numeric option's reject reason to its CLI flag and the column holding its raw value.
NUMBER_OPTIONS = {
    "bad_start": ("--start", "trim_start"),
    "bad_duration": ("--duration", "trim_duration"),
    "bad_timeout": ("--timeoutMinutes", "timeout_minutes"),
}


class MediaSources(NamedTuple):
    """Lookup tables of every file listed in the media store, with its video and image probe results."""

    videos: DataFrame
    images: DataFrame


def build_media_sources(
    media_files_df: DataFrame, video_probes_df: DataFrame, image_probes_df: DataFrame
) -> MediaSources:
    """Build the media lookup tables, parsing probes and planning crops once per file rather than per request."""
    tool_error = when(col("exit_code") != 0, col("tool_error"))
    videos_df = media_files_df.join(
        parse_video_probes(video_probes_df), "file_path", "left"
    ).select(
        col("file_path").alias("video_path"),
        col("modified_at").alias("video_modified_at"),
        "video_probe",
        (col("reject_reason") == "no_stream").alias("lacks_stream"),
        tool_error.alias("video_error"),
    )
    images_df = media_files_df.join(
        with_crop(parse_image_probes(image_probes_df)), "file_path", "left"
    ).select(
        col("file_path").alias("image_path"),
        col("modified_at").alias("image_modified_at"),
        col("size_bytes").alias("image_bytes"),
        "image_probe",
        "crop",
        tool_error.alias("image_error"),
    )
    return MediaSources(videos_df, images_df)


def read_sources(spark: SparkSession, data_dir: str) -> MediaSources:
    """Read the media and probe tables in `data_dir` and apply `build_media_sources`."""
    return build_media_sources(
        *(
            read_table(spark, data_dir, name)
            for name in ("media_files", "video_probes", "image_probes")
        )
    )


def with_excerpt(requests_df: DataFrame) -> DataFrame:
    """Add the trim range columns. Requires the parsed options and `video_probe`."""
    trim_range = compute_trim_range(
        col("video_probe.duration_seconds"),
        col("start_seconds"),
        col("duration_seconds"),
        is_set("no_auto_trim"),
    )
    return requests_df.withColumns(
        {
            "auto_trim_applied": trim_range.automatic,
            "trim_start_seconds": trim_range.start,
            "trim_duration_seconds": trim_range.duration,
            "clip_ok": coalesce(trim_range.duration > 0, lit(False)),
        }
    )


def _first_error() -> Column:
    return first_matching_label(
        video_required=isnull("video_path"),
        image_required=isnull("image_path"),
        video_not_found=isnull("video_modified_at"),
        image_not_found=isnull("image_modified_at"),
        video_unreadable=isnull("video_probe"),
        image_unreadable=isnull("image_probe"),
        bad_start=~col("start_ok"),
        bad_duration=~col("duration_ok"),
        bad_timeout=~col("timeout_ok"),
        empty_clip=~col("clip_ok"),
        bad_ratio=~col("ratio_ok"),
    )


def _reject_message() -> Column:
    """Build the user-facing message for `reject_reason`, including the path for file errors."""
    reason = col("reject_reason")
    messages_by_reason = {
        **{f"{kind}_required": f"--{kind} is required." for kind in MEDIA_KINDS},
        **{
            f"{kind}_not_found": f"The {kind} file does not exist: "
            for kind in MEDIA_KINDS
        },
        **{
            f"{kind}_unreadable": f"The {kind} file cannot be read: "
            for kind in MEDIA_KINDS
        },
        **{
            name: f"{option} must be a non-negative number."
            for name, (option, _) in NUMBER_OPTIONS.items()
        },
        "empty_clip": "Prepared video duration must be greater than zero.",
        "bad_ratio": f"--ratio must be one of: {', '.join(SUPPORTED_RATIOS)}",
    }
    no_stream_message = when(
        (reason == "video_unreadable") & col("lacks_stream"),
        "No video stream found in ",
    )
    paths = (when(reason.startswith(kind), col(f"{kind}_path")) for kind in MEDIA_KINDS)
    return concat(
        no_stream_message.otherwise(map_lookup(reason, messages_by_reason)),
        concat_ws("", *paths),
    )


def _planned_media() -> dict[str, Column]:
    """Build the expected probe results for the prepared image and video."""
    should_crop = ~is_set("no_auto_crop")
    dimensions = (
        when(should_crop, col(f"crop.crop_{dimension}"))
        .otherwise(col(f"crop.frame_{dimension}"))
        .alias(dimension)
        for dimension in ("width", "height")
    )
    video = struct(
        "video_probe.width",
        "video_probe.height",
        lit(PREPARED_VIDEO_CODEC).alias("codec"),
        col("trim_duration_seconds").alias("duration_seconds"),
        lit(None).cast("bigint").alias("size_bytes"),
        "video_probe.frame_rate",
    )
    image = struct(*dimensions, lit(PREPARED_IMAGE_FORMAT).alias("image_format"))
    return {
        "auto_crop_applied": should_crop,
        "planned_image": image,
        "planned_video": video,
    }


def validate_requests(requests_df: DataFrame, sources: MediaSources) -> DataFrame:
    """Return every request with its source probes, planned media and first applicable `reject_reason`, if any."""
    parsed_df = with_options(with_paths(requests_df))
    hot_key_stats = build_path_hot_key_stats(parsed_df)
    with_video_df = join_lookup(
        parsed_df,
        sources.videos,
        "video_path",
        spread_by="request_id",
        census=hot_key_stats,
    )
    with_sources_df = join_lookup(
        with_video_df,
        sources.images,
        "image_path",
        spread_by="request_id",
        census=hot_key_stats,
    )
    validated_df = with_excerpt(with_sources_df).withColumns(
        {**_planned_media(), "reject_reason": _first_error()}
    )
    return validated_df.withColumn("message", _reject_message())


def read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests and media sources in `data_dir` and apply `validate_requests`."""
    return validate_requests(
        read_requests(spark, data_dir), read_sources(spark, data_dir)
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated_df.filter(isnull("reject_reason"))


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw columns, `reject_reason` and `message`."""
    return validated_df.filter(isnotnull("reject_reason")).select(*REJECT_COLUMNS)


@job
def reject_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an error message for each rejected request, identifying the invalid option or file.

    `detail` holds the raw option value or the error output of the failed probe. Writes `explained_rejects`,
    which also includes all raw options.
    """
    detail_columns = {name: column for name, (_, column) in NUMBER_OPTIONS.items()} | {
        "bad_ratio": "ratio"
    }
    detail_columns |= {f"{kind}_unreadable": f"{kind}_error" for kind in MEDIA_KINDS}
    detail = coalesce(
        *(
            when(col("reject_reason") == name, col(column))
            for name, column in detail_columns.items()
        )
    )
    rejected_df = read_validated_requests(spark, data_dir).filter(
        isnotnull("reject_reason")
    )
    path = f"{resolve_output_folder(spark, output_dir, 'reject_messages')}/explained_rejects"
    written_df = write_table(
        rejected_df.select(*REJECT_COLUMNS, detail.alias("detail")), path
    )
    return written_df.select("request_id", "reject_reason", "message", "detail")


@job
def trim_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's trim range: either the middle five seconds of a long video or the requested range."""
    videos_df = parse_video_probes(read_table(spark, data_dir, "video_probes"))
    requests_df = with_options(with_paths(read_requests(spark, data_dir)))
    probes_df = videos_df.select(col("file_path").alias("video_path"), "video_probe")
    joined_df = join_lookup(
        requests_df, probes_df, "video_path", spread_by="request_id"
    )
    valid_df = filter_without_pushdown(
        joined_df, isnotnull("video_probe") & col("start_ok") & col("duration_ok")
    )
    return with_excerpt(valid_df).select(
        "request_id",
        col("video_probe.duration_seconds").alias("source_seconds"),
        "auto_trim_applied",
        "trim_start_seconds",
        "trim_duration_seconds",
        "clip_ok",
    )


@job
def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return whether each request is accepted and, if not, its first validation error.

    Writes `accepted` (with resolved paths and parsed options) and `rejects` (raw requests with an error message).
    """
    output_folder = resolve_output_folder(spark, output_dir, "request_validation")
    parsed_columns = [
        "video_path",
        "image_path",
        "start_seconds",
        "duration_seconds",
        "wait_minutes",
        "ratio_override",
    ]
    validated_df = materialize(
        read_validated_requests(spark, data_dir).select(
            *REJECT_COLUMNS, *parsed_columns
        ),
        "checked",
    )
    write_concurrently(
        spark,
        lambda: write_table(
            accepted(validated_df).drop("reject_reason", "message"),
            f"{output_folder}/accepted",
        ),
        lambda: write_table(
            get_rejected_requests(validated_df), f"{output_folder}/rejects"
        ),
    )
    return validated_df.select(
        "request_id", isnull("reject_reason").alias("accepted"), "reject_reason"
    )
