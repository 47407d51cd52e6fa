"""Extract video metadata from MP4 and QuickTime headers (ISO/IEC 14496-12) without decoding any frames."""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Maps a sample entry's FourCC to the common codec name.
CODECS = {
    "avc1": "h264",
    "avc3": "h264",
    "hev1": "hevc",
    "hvc1": "hevc",
    "jpeg": "mjpeg",
    "mjpa": "mjpeg",
}


def probe_movie(content: Column) -> Column:
    """Apply `probe_movie_bytes` to a column of file contents."""

    def probe_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [probe_movie_bytes(content.as_py() or b"") for content in contents],
            pa.string(),
        )

    return arrow_udf(probe_batch, "string")(content)


def probe_movie_bytes(content: bytes) -> str | None:
    """Return video probe JSON for the first video track, or None if there is none or the header is incomplete."""
    try:
        movie = _find_box(memoryview(content), b"moov")
        tracks = (
            _find_box(body, b"mdia")
            for box_type, body in _iter_boxes(movie)
            if box_type == b"trak"
        )
        track = next(
            media for media in tracks if _find_box(media, b"hdlr")[8:12] == b"vide"
        )
        sample_table = _find_box(track, b"minf", b"stbl")
        fourcc, width, height = struct.unpack_from(
            ">12x4s24xHH", _find_box(sample_table, b"stsd")
        )
        (entry_count,) = struct.unpack_from(
            ">4xI", time_to_sample := _find_box(sample_table, b"stts")
        )
        frame_count = sum(
            count
            for count, _ in struct.iter_unpack(
                ">II", time_to_sample[8 : 8 + 8 * entry_count]
            )
        )
        (movie_timescale, movie_ticks), (timescale, ticks) = (
            _parse_timescale_and_duration(_find_box(movie, b"mvhd")),
            _parse_timescale_and_duration(_find_box(track, b"mdhd")),
        )
    except (StopIteration, struct.error):
        return None
    fourcc = fourcc.decode("latin-1")
    stream = {
        "codec_name": CODECS.get(fourcc, fourcc),
        "width": width,
        "height": height,
    }
    stream |= dict.fromkeys(
        ["r_frame_rate", "avg_frame_rate"],
        f"{frame_count * timescale}/{ticks if timescale else 0}",
    )
    seconds = (
        (Decimal(movie_ticks) / movie_timescale).quantize(
            Decimal("0.000001"), ROUND_HALF_UP
        )
        if movie_timescale
        else "N/A"
    )
    return json.dumps(
        {
            "streams": [stream],
            "format": {"duration": str(seconds), "size": str(len(content))},
        }
    )


def _iter_boxes(content: memoryview) -> Iterator[tuple[bytes, memoryview]]:
    """Yield the type and body of each box, stopping at the first truncated box."""
    while len(content) >= 8:
        (size, box_type), header_size = struct.unpack_from(">I4s", content), 8
        if size == 1:
            (size,), header_size = struct.unpack_from(">8xQ", content), 16
        size = size or len(content)
        if not header_size <= size <= len(content):
            return
        yield box_type, content[header_size:size]
        content = content[size:]


def _find_box(content: memoryview, *path: bytes) -> memoryview:
    """Return the body of the nested box at `path`, or an empty view if it is missing."""
    for target_type in path:
        content = next(
            (
                body
                for box_type, body in _iter_boxes(content)
                if box_type == target_type
            ),
            memoryview(b""),
        )
    return content


def _parse_timescale_and_duration(header: memoryview) -> tuple[int, int]:
    """Parse the timescale (ticks per second) and duration (ticks) from a version 0 or 1 movie or media header."""
    return struct.unpack_from(">20xIQ" if header[:1] == b"\1" else ">12xII", header)
