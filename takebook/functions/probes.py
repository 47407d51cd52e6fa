"""Parse the raw output of the video and image probe tools."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, regexp_extract, try_divide, when
from pyspark.sql.types import ArrayType

from takebook.functions.columns import struct_of
from takebook.functions.strict_json import ANY, INT, TEXT, as_type, object_schema
from takebook.functions.text import WHITESPACE, null_if_empty, strip

# Video probe JSON schema. Duration and size are numeric strings, which only VARIANT distinguishes from numbers.
VIDEO_PROBE_SCHEMA = object_schema(
    streams=ArrayType(
        object_schema(
            codec_name=TEXT,
            width=INT,
            height=INT,
            r_frame_rate=TEXT,
            avg_frame_rate=TEXT,
        )
    ),
    format=object_schema(duration=ANY, size=ANY),
)

# Field labels in the image probe's text output.
WIDTH_LABEL = "pixelWidth:"
HEIGHT_LABEL = "pixelHeight:"
FORMAT_LABEL = "format:"

_NUMERAL = r"\d+(?:\.\d+)?"


def _parse_number(text: Column, pattern: str, sql_type: str) -> Column:
    return regexp_extract(text, rf"^({pattern})\z", 1).try_cast(sql_type)


def frame_rate(average_rate: Column, base_rate: Column) -> Column:
    """Parse a fraction like '30000/1001' into frames per second, rounded to three decimals; null if invalid.

    The base rate is used only when the average is null or empty, so an average of '0/0' returns null.
    """
    rate = coalesce(null_if_empty(average_rate), base_rate)
    fraction_pattern = rf"^({_NUMERAL})?/({_NUMERAL})(?:/|\z)"
    numerator = coalesce(
        regexp_extract(rate, fraction_pattern, 1).try_cast("double"), lit(0.0)
    )
    return F.round(
        try_divide(
            numerator, regexp_extract(rate, fraction_pattern, 2).try_cast("double")
        ),
        3,
    )


def video_probe(exit_code: Column, probe_json: Column) -> Column:
    """Return video metadata as a struct, or null if the probe failed or its output is unusable.

    `probe_json` is the tool's output parsed with `VIDEO_PROBE_SCHEMA`. Only the first stream is used.
    """
    stream = get(probe_json["streams"], 0)
    container = probe_json["format"]
    metadata = struct_of(
        width=stream["width"],
        height=stream["height"],
        codec=stream["codec_name"],
        duration_seconds=_parse_number(
            as_type(container["duration"], TEXT), _NUMERAL, "double"
        ),
        size_bytes=_parse_number(as_type(container["size"], TEXT), r"\d+", "bigint"),
        frame_rate=frame_rate(stream["avg_frame_rate"], stream["r_frame_rate"]),
    )
    return when((exit_code == 0) & stream.isNotNull(), metadata)


def video_probe_error(exit_code: Column, probe_json: Column) -> Column:
    """Return the failure reason when `video_probe` is null, or null on success."""
    no_stream = get(probe_json["streams"], 0).isNull()
    return (
        when(exit_code != 0, "probe_failed")
        .when(probe_json.isNull(), "bad_json")
        .when(no_stream, "no_stream")
    )


def image_probe(exit_code: Column, output: Column) -> Column:
    """Return image metadata as a struct, or null if the probe failed or reported no valid dimensions."""

    def extract_field(label: str, pattern: str) -> Column:
        return regexp_extract(output, f"{label}[{WHITESPACE}]++({pattern})", 1)

    width, height = (
        extract_field(label, r"\d+").try_cast("int")
        for label in (WIDTH_LABEL, HEIGHT_LABEL)
    )
    image_format = coalesce(
        null_if_empty(strip(extract_field(FORMAT_LABEL, r"[^\r\n]+"))), lit("unknown")
    )
    metadata = struct_of(width=width, height=height, image_format=image_format)
    return when((exit_code == 0) & (width > 0) & (height > 0), metadata)


def image_probe_error(exit_code: Column, metadata: Column) -> Column:
    """Return the failure reason when `metadata`, the result of `image_probe`, is null, or null on success."""
    return when(exit_code != 0, "probe_failed").when(metadata.isNull(), "no_size")
