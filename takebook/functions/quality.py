"""Quality warnings for prepared media. Warnings are advisory and never reject a request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, concat_ws, lit, when

from takebook.functions.columns import struct_of
from takebook.functions.text import matching_labels, concat_text, two_decimals

# Warning thresholds. Values equal to a threshold do not trigger a warning.
MIN_CLIP_SECONDS = 3
MAX_CLIP_SECONDS = 30
MIN_IMAGE_WIDTH = 900
MIN_IMAGE_HEIGHT = 1100
MAX_IMAGE_ASPECT = 0.9

# Message templates by warning code, in reporting order. {} is a placeholder for the clip duration.
MESSAGES = {
    "duration": "Reference video should be between 3 and 30 seconds. Current duration: {}s.",
    "landscape": "Reference video is landscape. A vertical talking-head clip usually works better for this test.",
    "small_image": "Prepared image is relatively small. A larger portrait crop would usually transfer better.",
    "wide_image": "Prepared image is still wide. A tighter portrait crop often works better for this model.",
}

# Input columns required by the warning rules.
METRIC_COLUMNS = (
    "image_width",
    "image_height",
    "video_width",
    "video_height",
    "video_seconds",
)


def warning_rules() -> dict[str, Column]:
    """Map each warning code to its condition on `METRIC_COLUMNS`. Null metrics can make a condition null."""
    image_width, image_height, video_width, video_height, video_seconds = map(
        col, METRIC_COLUMNS
    )
    return {
        "duration": ~video_seconds.between(MIN_CLIP_SECONDS, MAX_CLIP_SECONDS),
        "landscape": video_height < video_width,
        "small_image": (image_width < MIN_IMAGE_WIDTH)
        | (image_height < MIN_IMAGE_HEIGHT),
        "wide_image": when(
            image_height > 0, image_width / image_height > MAX_IMAGE_ASPECT
        ),
    }


def warning_codes() -> Column:
    """Return the triggered warning codes, comma-separated in reporting order, or '' if there are none."""
    return concat_ws(",", *matching_labels(**warning_rules()))


def triggered_warnings() -> Column:
    """Return the triggered warnings as an array of (`code`, `message`) structs, in reporting order."""
    duration_text = two_decimals(col("video_seconds"))

    def build_warning(code: str) -> Column:
        prefix, placeholder, suffix = MESSAGES[code].partition("{}")
        message = (
            concat_text(prefix, duration_text, suffix) if placeholder else lit(prefix)
        )
        return struct_of(code=lit(code), message=message)

    return array_compact(
        array(
            *(
                when(condition, build_warning(code))
                for code, condition in warning_rules().items()
            )
        )
    )
