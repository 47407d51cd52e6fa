"""Detect image formats and parse image headers. Detection uses the file content, never the file name."""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    contains,
    conv,
    greatest,
    lit,
    substring,
    when,
)

from takebook.functions.columns import struct_of
from takebook.functions.text import first_matching_label

# Magic bytes (with their 1-based position) and file extensions for each format.
SIGNATURES = {
    "png": (1, b"\x89PNG\r\n\x1a\n"),
    "jpeg": (1, b"\xff\xd8\xff"),
    "heic": (5, b"ftypheic"),
}
EXTENSION_PATTERNS = {"png": "png", "jpeg": "jpg|jpeg", "heic": "heic|heif"}
UNKNOWN_FORMAT = "unknown"

# The final PNG chunk, and the header positions of the bit depth (followed by the colour type) and interlace method.
PNG_END = b"IEND\xae\x42\x60\x82"
PNG_BIT_DEPTH_POS = 25
PNG_INTERLACE_POS = 29

# JPEG markers: frame headers (SOF), markers with no length field, and markers that end the frame header search.
_FRAME_MARKERS = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_STANDALONE_MARKERS = {0x01, *range(0xD0, 0xD9)}
_HEADER_END_MARKERS = {0xD9, 0xDA}
_JPEG_END = b"\xff\xd9"

_HEADER_TYPE = pa.struct(
    {"width": pa.int32(), "height": pa.int32(), "has_end": pa.bool_()}
)


def detect_image_format(content: Column) -> Column:
    """Return the format in `SIGNATURES` whose magic bytes match, or 'unknown'."""
    matches = {
        name: substring(content, pos, len(magic)) == magic
        for name, (pos, magic) in SIGNATURES.items()
    }
    return first_matching_label(**matches).otherwise(UNKNOWN_FORMAT)


def has_extension_mismatch(path: Column, image_format: Column) -> Column:
    """Return whether an image of a known format lacks a matching file extension (case-insensitive)."""
    matches = {
        name: path.rlike(rf"(?i)\.({pattern})\z")
        for name, pattern in EXTENSION_PATTERNS.items()
    }
    return greatest(
        *(
            (image_format == name) & ~has_extension
            for name, has_extension in matches.items()
        )
    )


def parse_jpeg_header(content: bytes) -> tuple[int, int, bool] | None:
    """Return the first frame header's width and height, and whether an end marker follows. Thumbnails are skipped."""
    offset = 2
    while (
        offset + 9 <= len(content)
        and content[offset] == 0xFF
        and content[offset + 1] not in _HEADER_END_MARKERS
    ):
        marker, length, _, height, width = struct.unpack_from(
            ">xBHBHH", content, offset
        )
        if marker in _FRAME_MARKERS:
            return width, height, content.rfind(_JPEG_END) >= offset + 2 + length
        offset += (
            1 if marker == 0xFF else 2 if marker in _STANDALONE_MARKERS else 2 + length
        )
    return None


def _parse_jpeg_header_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        [
            parse_jpeg_header(content) if content else None
            for content in contents.to_pylist()
        ],
        _HEADER_TYPE,
    )


def parse_image_header(content: Column, image_format: Column) -> Column:
    """Return a struct of `width`, `height` and `has_end` for a PNG or JPEG long enough to contain its dimensions."""
    width, height = (
        conv(F.hex(substring(content, pos, 4)), 16, 10).try_cast("int")
        for pos in (17, 21)
    )
    png_header = struct_of(
        width=width, height=height, has_end=contains(content, lit(PNG_END))
    )
    is_png = (
        (image_format == "png")
        & (substring(content, 13, 4) == b"IHDR")
        & (F.length(content) >= 24)
    )
    jpeg_header_udf = arrow_udf(
        _parse_jpeg_header_batch, "width int, height int, has_end boolean"
    )
    return when(is_png, png_header).otherwise(
        jpeg_header_udf(when(image_format == "jpeg", content))
    )
