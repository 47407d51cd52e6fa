"""Compute the portrait crop, trim range and output aspect ratio used to prepare media."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    ln,
    struct,
    substring_index,
    when,
)

# Portrait crop settings: aspect ratio (width / height), maximum fraction of the frame width, and
# fraction of the remaining height left above the crop. Converted images are first scaled to fit a square.
CROP_ASPECT = 0.8
CROP_WIDTH_FRACTION = 0.74
CROP_TOP_FRACTION = 0.18
NORMALIZED_SIDE = 2400

# Clips longer than the threshold are trimmed to a centred segment of `AUTO_TRIM_SECONDS`.
AUTO_TRIM_ABOVE_SECONDS = 6.0
AUTO_TRIM_SECONDS = 5.0

# Output aspect ratios supported by the service, in tie-break order. The first is the default.
SUPPORTED_RATIOS = (
    "1280:720",
    "720:1280",
    "960:960",
    "1104:832",
    "832:1104",
    "1584:672",
)


class Box(NamedTuple):
    """A rectangle in pixels, with the origin at the top left."""

    width: Column
    height: Column
    x: Column
    y: Column


class TrimRange(NamedTuple):
    """A clip segment in seconds, and whether it was selected automatically."""

    automatic: Column
    start: Column
    duration: Column


def round_to_pixels(length: Column) -> Column:
    """Round a length half up to whole pixels."""
    return floor(length + 0.5)


def clamp(value: Column, lower: Column, upper: Column) -> Column:
    """Clamp `value` to the given bounds, preserving nulls."""
    return when(value.isNotNull(), greatest(lower, least(upper, value)))


def normalized_side(side: Column, longer_side: Column) -> Column:
    """Return a side's length after downscaling the image to fit `NORMALIZED_SIDE`. Images are never upscaled."""
    scaled_side = greatest(
        round_to_pixels(side * float(NORMALIZED_SIDE) / longer_side), lit(1)
    )
    return when(longer_side > NORMALIZED_SIDE, scaled_side.cast("int")).otherwise(side)


def portrait_crop(width: Column, height: Column) -> Box:
    """Compute the 4:5 crop box for a head and upper chest, centred horizontally and near the top of the frame."""
    min_size = lit(1)
    max_width = when(
        width.isNotNull() & height.isNotNull(),
        least(width * CROP_WIDTH_FRACTION, height * CROP_ASPECT),
    )
    crop_width = clamp(round_to_pixels(max_width), min_size, width)
    crop_height = clamp(round_to_pixels(crop_width / CROP_ASPECT), min_size, height)
    left = round_to_pixels((width - crop_width) / 2)
    top = round_to_pixels((height - crop_height) * CROP_TOP_FRACTION)
    return Box(*(pixels.cast("int") for pixels in (crop_width, crop_height, left, top)))


def compute_trim_range(
    clip_length: Column, start: Column, duration: Column, no_auto_trim: Column
) -> TrimRange:
    """Compute the trim range for a clip of `clip_length` seconds.

    Long clips with no timing options are trimmed to a centred segment. Otherwise `start` defaults to
    0 and `duration` to the rest of the clip. The range is not validated against the end of the clip.
    """
    zero = lit(0.0)
    can_auto_trim = start.isNull() & duration.isNull() & ~no_auto_trim
    is_automatic = coalesce(
        can_auto_trim & (clip_length > AUTO_TRIM_ABOVE_SECONDS), lit(False)
    )
    manual_start = coalesce(start, zero)
    remaining_seconds = when(
        clip_length.isNotNull(), greatest(clip_length - manual_start, zero)
    )
    return TrimRange(
        is_automatic,
        when(is_automatic, (clip_length - AUTO_TRIM_SECONDS) / 2).otherwise(
            manual_start
        ),
        when(is_automatic, AUTO_TRIM_SECONDS).otherwise(
            coalesce(duration, remaining_seconds)
        ),
    )


def parse_ratio(ratio: Column) -> tuple[Column, Column]:
    """Parse a 'w:h' ratio into integer width and height columns."""
    return substring_index(ratio, ":", 1).cast("int"), substring_index(
        ratio, ":", -1
    ).cast("int")


def closest_ratio(width: Column, height: Column) -> Column:
    """Return the supported aspect ratio closest to the frame's, as a struct of `score`, `place` and `ratio`.

    The score is the distance on a log scale, so too wide and too tall are penalized equally. Unless both
    dimensions are positive, all scores are null and the first ratio is returned.
    """
    aspect = when((width > 0) & (height > 0), width / height)

    def score_candidate(index: int, ratio: str) -> Column:
        ratio_width, ratio_height = map(int, ratio.split(":"))
        score = F.abs(ln(aspect / (ratio_width / ratio_height)))
        return struct(
            score.alias("score"), lit(index).alias("place"), lit(ratio).alias("ratio")
        )

    return least(
        *(score_candidate(index, ratio) for index, ratio in enumerate(SUPPORTED_RATIOS))
    )
