"""Column expressions for a request's output documents: the preflight record, report and review checklist.

The expressions read the `DOCUMENT_COLUMNS` of an accepted request, including its prepared media and run folder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, concat, lit, transform, when

from takebook import layout
from takebook.functions import checklist
from takebook.functions.columns import struct_of
from takebook.functions.options import is_set
from takebook.functions.paths import needs_normalizing
from takebook.functions.quality import METRIC_COLUMNS, triggered_warnings
from takebook.functions.text import concat_text, shortest_decimal, two_decimals
from takebook.functions.times import format_utc

DEFAULT_MODEL = "perform_v1"

DOCUMENT_COLUMNS = (
    "run_dir",
    "video_path",
    "video_probe",
    "image_path",
    "image_probe",
    "image_bytes",
    "auto_crop_applied",
    "auto_trim_applied",
    "trim_start_seconds",
    "trim_duration_seconds",
    "prepared_video",
    "prepared_image",
    *METRIC_COLUMNS,
    "output_ratio",
    "warning_codes",
)

# Key fields prepended to each record when multiple requests are written to the same file.
RECORD_KEYS = {"request_id": "requestId", "run_dir": "runDir"}


def run_file_path(file_name: str) -> Column:
    """Return the path of a file in the request's run folder."""
    return concat_text(col("run_dir"), f"/{file_name}")


def _image_struct(
    path: Column | str, probe_column: str, size_bytes: Column | str
) -> Column:
    return struct_of(
        path=path,
        width=f"{probe_column}.width",
        height=f"{probe_column}.height",
        format=f"{probe_column}.image_format",
        sizeBytes=size_bytes,
    )


def _video_struct(path: Column | str, probe_column: str) -> Column:
    return struct_of(
        path=path,
        width=f"{probe_column}.width",
        height=f"{probe_column}.height",
        codec=f"{probe_column}.codec",
        duration=f"{probe_column}.duration_seconds",
        sizeBytes=f"{probe_column}.size_bytes",
        frameRate=f"{probe_column}.frame_rate",
    )


def preflight_record(model: str) -> Column:
    """The content of preflight.json as a struct of `layout.PREFLIGHT_SCHEMA`."""
    image_file = run_file_path(layout.PREPARED_IMAGE)
    video_file = run_file_path(layout.PREPARED_VIDEO)
    normalized_image_file = when(
        needs_normalizing(col("image_path")), run_file_path(layout.NORMALIZED_IMAGE)
    )
    return struct_of(
        createdAt=format_utc(col("requested_at")),
        sourceVideo="video_path",
        sourceImage="image_path",
        preparedImage=image_file,
        preparedVideo=video_file,
        preflightOnly=is_set("preflight_only"),
        model=lit(model),
        ratio="output_ratio",
        preparation=struct_of(
            autoCropApplied="auto_crop_applied",
            autoTrimApplied="auto_trim_applied",
            normalizedImageInput=coalesce(normalized_image_file, "image_path"),
            trimStartSeconds="trim_start_seconds",
            trimDurationSeconds="trim_duration_seconds",
        ),
        image=struct_of(
            source=_image_struct("image_path", "image_probe", "image_bytes"),
            prepared=_image_struct(
                image_file, "prepared_image", lit(None).cast("bigint")
            ),
        ),
        video=struct_of(
            source=_video_struct("video_path", "video_probe"),
            prepared=_video_struct(video_file, "prepared_video"),
        ),
        warnings=triggered_warnings()["message"],
    )


def report_lines() -> Column:
    """Build the dry-run report as an array of lines."""

    def format_number(number: Column) -> Column:
        return coalesce(number.cast("string"), lit("NaN"))

    def format_dimensions(probe_column: str) -> Column:
        return concat_text(
            format_number(col(f"{probe_column}.width")),
            "x",
            format_number(col(f"{probe_column}.height")),
        )

    def format_video(probe_column: str) -> Column:
        return concat_text(
            format_dimensions(probe_column),
            ", ",
            format_number(two_decimals(col(f"{probe_column}.duration_seconds"))),
            "s",
        )

    def format_image(probe_column: str) -> Column:
        return concat_text(
            format_dimensions(probe_column), ", ", col(f"{probe_column}.image_format")
        )

    frame_rate = coalesce(
        shortest_decimal(col("video_probe.frame_rate")), lit("unknown")
    )
    report_fields = {
        "Source video": concat_text(
            format_video("video_probe"), ", ", frame_rate, " fps"
        ),
        "Prepared video": format_video("prepared_video"),
        "Source image": format_image("image_probe"),
        "Prepared image": format_image("prepared_image"),
        **_settings(),
    }
    warnings_heading = when(col("warning_codes") == "", "Warnings: none").otherwise(
        "Warnings:"
    )
    lines = [
        lit("Preflight complete."),
        *(concat_text(f"{label}: ", value) for label, value in report_fields.items()),
        warnings_heading,
    ]
    return concat(
        array(*lines),
        transform(
            triggered_warnings(), lambda warning: concat_text("- ", warning["message"])
        ),
    )


def _settings() -> dict[str, Column]:
    return {
        "Ratio": col("output_ratio"),
        "Auto crop": col("auto_crop_applied"),
        "Auto trim": col("auto_trim_applied"),
    }


def review_inputs() -> Column:
    """Build the checklist lines that list the run's input files and settings."""
    files = {
        "Video": col("video_path"),
        "Image": col("image_path"),
        "Prepared image": run_file_path(layout.PREPARED_IMAGE),
        "Prepared video": run_file_path(layout.PREPARED_VIDEO),
    }
    return checklist.inputs_text({**files, **_settings()})
