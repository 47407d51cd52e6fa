"""Tests for header parsing and cropping on generated images. The corrupt files are synthetic."""

from __future__ import annotations

import math
import struct
import tracemalloc
import zlib
from unittest import mock

import numpy as np
import pytest

from takebook.functions.jpeg import encode_jpeg
from takebook.functions.pictures import PNG_END, parse_jpeg_header
from takebook.functions.png import decode_png_strips
from takebook.plans.media import pictures
from takebook.plans.media.pictures import (
    crop_and_encode,
    image_crop_pixels,
    image_file_probe,
    read_decoded_images,
)
from takebook.sources.tables import read_table
from tests.compare import collect_by_key
from tests.rows import write_tables

GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6

# The seven passes of an interlaced PNG: (row offset, row step, column offset, column step).
ADAM7_PASSES = [
    (0, 8, 0, 8),
    (0, 8, 4, 8),
    (4, 8, 0, 4),
    (0, 4, 2, 4),
    (2, 4, 0, 2),
    (0, 2, 1, 2),
    (1, 2, 0, 1),
]


def apply_png_filters(pixels: np.ndarray, filters: int) -> bytes:
    """Return filtered PNG scanlines, cycling through the first `filters` filter types row by row."""
    padded = np.pad(pixels.copy().view(np.uint8).astype(int), [(1, 0), (1, 0), (0, 0)])
    scanlines = bytearray()
    for y, x, channel in np.ndindex(padded[1:, 1:].shape):
        upper_left, above, left, value = padded[y : y + 2, x : x + 2, channel].ravel()
        paeth = min(
            (left, above, upper_left),
            key=lambda neighbour: abs(left + above - upper_left - neighbour),
        )
        filter_type = (y + 2) % filters
        scanlines += bytes([filter_type] * (x == channel == 0))
        scanlines.append(
            (value - [0, left, above, (left + above) // 2, paeth][filter_type]) % 256
        )
    return scanlines


def png(
    pixels: np.ndarray,
    colour_type: int,
    filters: int = 5,
    interlaced: bool = False,
    **extra_chunks: bytes,
) -> bytes:
    passes = (
        [
            pixels[top::row_step, left::col_step]
            for top, row_step, left, col_step in ADAM7_PASSES
        ]
        if interlaced
        else [pixels]
    )
    chunk_data = {
        "IHDR": struct.pack(
            ">IIBB2xB",
            *pixels.shape[1::-1],
            8 * pixels.itemsize,
            colour_type,
            interlaced,
        ),
        **extra_chunks,
        "IDAT": zlib.compress(
            b"".join(apply_png_filters(pass_pixels, filters) for pass_pixels in passes)
        ),
        "IEND": b"",
    }
    chunks = (chunk_type.encode() + data for chunk_type, data in chunk_data.items())
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def jpeg(pixels: np.ndarray) -> bytes:
    return encode_jpeg(np.array_split(pixels, 3), *pixels.shape[1::-1])


def noise(*shape: int) -> np.ndarray:
    return np.random.default_rng(1).integers(0, 256, shape, np.uint8)


def make_gradient_image(height: int, width: int) -> np.ndarray:
    y, x = np.mgrid[:height, :width]
    return np.stack(
        [40 + 150 * y / height, 200 - 150 * x / width, np.full_like(y, 90)], -1
    ).astype(np.uint8)


def cut(pixels: np.ndarray) -> np.ndarray:
    height, width = pixels.shape[:2]
    crop_width = max(math.floor(min(width * 0.74, height * 0.8) + 0.5), 1)
    crop_height = min(math.floor(crop_width / 0.8 + 0.5), height)
    left = math.ceil((width - crop_width) / 2)
    top = math.floor((height - crop_height) * 0.18 + 0.5)
    return pixels[top : top + crop_height, left : left + crop_width]


def write_image_files_table(base_dir, files: dict[str, bytes]) -> str:
    rows = [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]
    return write_tables(base_dir / "data", parts=2, image_files=rows)


def decode_with_spark(
    spark, image_dir, files: dict[str, bytes]
) -> dict[str, np.ndarray]:
    """Decode the files with Spark's built-in image decoder and return RGB arrays keyed by file name."""
    image_dir.mkdir()
    for name, content in files.items():
        (image_dir / name).write_bytes(content)
    decoded = collect_by_key(
        read_decoded_images(spark, str(image_dir)), "name", "data", "height", "width"
    )
    bgr_images = {
        name: np.frombuffer(data, np.uint8).reshape(*dims, 3)
        for name, (data, *dims) in decoded.items()
    }
    return {name: pixels[..., ::-1].astype(int) for name, pixels in bgr_images.items()}


def test_detects_format_and_dimensions_from_file_content(spark, tmp_path):
    small_png = png(noise(3, 5, 3), RGB)
    photo = jpeg(make_gradient_image(20, 30))
    thumbnail = jpeg(make_gradient_image(2, 2))
    with_thumbnail = (
        photo[:2]
        + b"\xff\xe1"
        + struct.pack(">H", len(thumbnail) + 2)
        + thumbnail
        + b"\xff"
        + photo[2:]
    )
    dimensions_end = photo.index(b"\xff\xc0") + 9
    files = {
        "/a.PNG": (small_png, "png", 5, 3, False),
        "/png.jpg": (small_png, "png", 5, 3, True),
        "/just-enough.png": (small_png[:24], "png", 5, 3, False),
        "/too-short.png": (small_png[:23], "png", None, None, False),
        "/thumbnail.jpeg": (with_thumbnail, "jpeg", 30, 20, False),
        "/a.jpg/just-enough": (photo[:dimensions_end], "jpeg", 30, 20, True),
        "/too-short.jpg": (photo[: dimensions_end - 1], "jpeg", None, None, False),
        "/phone.heif": (b"\0\0\0\x18ftypheic", "heic", None, None, False),
        "/page.png": (b"<html>", "unknown", None, None, False),
        "/empty.jpg": (b"", "unknown", None, None, False),
    }
    probes_df = image_file_probe(
        spark,
        write_image_files_table(
            tmp_path, {path: content for path, (content, *_) in files.items()}
        ),
    )
    actual = collect_by_key(
        probes_df,
        "file_path",
        "size_bytes",
        "image_format",
        "width",
        "height",
        "misnamed",
    )
    assert actual == {
        path: (len(content), *expected) for path, (content, *expected) in files.items()
    }


@pytest.mark.parametrize("per_wave", [5, 1000])
def test_crop_preserves_exact_pixel_values(sprawling_spark, tmp_path, per_wave):
    cases = {
        "rgb": (noise(61, 40, 3), RGB, {}),
        "simple-filters": (noise(61, 40, 3), RGB, {"filters": 3}),
        "interlaced": (noise(21, 19, 4), RGBA, {"interlaced": True}),
        "interlaced-copy": (noise(21, 19, 4), RGBA, {"interlaced": True}),
        "interlaced-grey": (noise(9, 30, 1), GREY, {"interlaced": True}),
        "rgba": (noise(30, 50, 4), RGBA, {}),
        "grey": (noise(25, 25, 1), GREY, {}),
        "gamma": (noise(9, 9, 3), RGB, {"gAMA": struct.pack(">I", 100_000)}),
        "grey-with-key": (noise(9, 9, 1), GREY, {"tRNS": b"\0\x07"}),
        "rgb-with-key": (noise(9, 9, 3), RGB, {"tRNS": bytes(6)}),
        "dot": (noise(1, 1, 3), RGB, {}),
        "row": (noise(1, 300, 3), RGB, {}),
        "column": (noise(300, 1, 1), GREY, {}),
    }
    data_dir = write_image_files_table(
        tmp_path,
        {
            name: png(pixels, colour_type, **options)
            for name, (pixels, colour_type, options) in cases.items()
        },
    )
    with mock.patch.object(pictures, "PICTURES_PER_WAVE", per_wave):
        crops_df = image_crop_pixels(sprawling_spark, data_dir)
    expected_crops = {
        name: cut(pixels).take([0, 1, 2], axis=2, mode="wrap")
        for name, (pixels, _, _) in cases.items()
    }
    actual = collect_by_key(
        crops_df,
        "file_path",
        "crop_height",
        "crop_width",
        "red_sum",
        "green_sum",
        "blue_sum",
    )
    assert actual == {
        name: (*crop.shape[:2], *crop.sum(axis=(0, 1)))
        for name, crop in expected_crops.items()
    }


def test_prepared_jpegs_match_crop_and_invalid_files_are_quarantined(spark, tmp_path):
    colour = make_gradient_image(90, 70)
    grey = colour[..., :1]
    valid_png = png(colour, RGB)
    valid_cases = {
        "png": (valid_png, colour),
        "jpeg": (jpeg(colour), colour),
        "palette": (
            png(grey, PALETTE, PLTE=np.arange(256, dtype=np.uint8).repeat(3).tobytes()),
            grey,
        ),
        "deep": (png((colour * np.uint16(256)).astype(">u2"), RGB), colour),
        "deep-grey": (png((grey * np.uint16(256)).astype(">u2"), GREY), grey),
        "deep-grey-alpha": (
            png((colour[..., :2] * np.uint16(256)).astype(">u2"), GREY_ALPHA),
            grey,
        ),
    }
    invalid_cases = {
        "cut-png": (valid_png[:-12], "cut_short"),
        "cut-jpeg": (jpeg(colour)[:-2], "cut_short"),
        "garbled": (valid_png[:41] + bytes(20) + valid_png[61:], "damaged"),
        "too-few-rows": (valid_png[:23] + b"\xff" + valid_png[24:], "damaged"),
        "no-width": (valid_png[:16] + bytes(4) + valid_png[20:], "damaged"),
        "no-height": (valid_png[:20] + bytes(4) + valid_png[24:], "damaged"),
        "no-scan": (jpeg(colour).partition(b"\xff\xc4")[0] + b"\xff\xd9", "damaged"),
        "giant": (valid_png[:16] + b"\x7f" * 8 + valid_png[24:], "damaged"),
        "giant-palette": (
            valid_png[:16] + b"\x7f" * 8 + b"\x08\x03" + valid_png[26:],
            "beyond_decoder",
        ),
        "empty": (b"", "other_format"),
    }
    data_dir = write_image_files_table(
        tmp_path,
        {name: content for name, (content, _) in (valid_cases | invalid_cases).items()},
    )
    red_sums = collect_by_key(
        image_crop_pixels(spark, data_dir, str(tmp_path)), "file_path", "red_sum"
    )
    assert red_sums == dict.fromkeys(valid_cases) | {"png": cut(grey).sum()}
    quarantine = collect_by_key(
        spark.read.parquet(f"{tmp_path}/undecodable"), "file_path", "problem"
    )
    assert quarantine == {name: reason for name, (_, reason) in invalid_cases.items()}

    jpegs = collect_by_key(
        spark.read.parquet(f"{tmp_path}/prepared_images"), "file_path", "jpeg_bytes"
    )
    prepared = decode_with_spark(spark, tmp_path / "jpegs", jpegs)
    for name, (_, pixels) in valid_cases.items():
        assert prepared[name].shape[:2] == cut(pixels).shape[:2]
        assert np.abs(prepared[name] - cut(pixels)).mean() < 1.5, name


def test_png_decoder_matches_spark_on_8_bit_rgb(spark, sample_dir, tmp_path):
    files = (
        read_table(spark, sample_dir, "image_files").toArrow()["file_bytes"].to_pylist()
    )
    complete_rgb_pngs = [
        content
        for content in files
        if content[24:26] == b"\x08\x02" and content[-8:-4] == b"IEND"
    ]
    pngs = {
        str(i): content
        for i, content in enumerate([png(noise(40, 30, 3), RGB), *complete_rgb_pngs])
    }
    expected = decode_with_spark(spark, tmp_path / "pngs", pngs)
    for name, content in pngs.items():
        strips = list(decode_png_strips(content, strip_bytes=expected[name].size // 3))
        assert np.array_equal(np.concatenate(strips), expected[name])


def test_large_png_is_cropped_in_bounded_memory(spark, tmp_path):
    side_length = 16_000
    compressor = zlib.compressobj(1)
    idat = (
        b"".join(
            compressor.compress(b"\0" + bytes([row % 251]) * side_length)
            for row in range(side_length)
        )
        + compressor.flush()
    )
    content = png(
        noise(1, 1, 1),
        GREY,
        IHDR=struct.pack(">IIBB3x", side_length, side_length, 8, GREY),
    ).partition(b"IDAT")[0][:-4]
    content += struct.pack(">I4s", len(idat), b"IDAT") + idat
    content += struct.pack(">II", zlib.crc32(b"IDAT" + idat), 0) + PNG_END
    channel_sum = 11_840 * sum(row % 251 for row in range(216, 216 + 14_800))
    crops_df = image_crop_pixels(
        spark, write_image_files_table(tmp_path, {"huge": content}), str(tmp_path)
    )
    assert crops_df.collect() == [
        ("huge", 11_840, 14_800, 2080, 216, channel_sum, channel_sum, channel_sum)
    ]
    assert parse_jpeg_header(
        spark.read.parquet(f"{tmp_path}/prepared_images").first().jpeg_bytes
    ) == (11_840, 14_800, True)

    tracemalloc.start()
    crop_and_encode(decode_png_strips(content), 11_840, 1500, 2080, 216)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < side_length * side_length


def test_whole_frame_option_skips_cropping(spark, tmp_path):
    pixels = noise(30, 50, 3)
    uncropped_df = image_crop_pixels(
        spark,
        write_image_files_table(tmp_path, {"a": png(pixels, RGB)}),
        whole_frame=True,
    )
    assert uncropped_df.collect() == [("a", 50, 30, 0, 0, *pixels.sum(axis=(0, 1)))]


def test_edge_case_images_round_trip_through_jpeg(spark, tmp_path):
    checkerboard = (np.indices((17, 33, 3))[:2].sum(axis=0) % 2 * 255).astype(np.uint8)
    images = {
        "noise": noise(40, 41, 3),
        "dot": noise(1, 1, 3),
        "chequered": checkerboard,
        "black": 0 * checkerboard,
    }
    images["blocks"] = checkerboard.repeat(8, axis=0).repeat(8, axis=1)
    images["bands"] = np.concatenate(
        [np.zeros((600, 300, 3), np.uint8), noise(4001, 300, 3)]
    )
    decoded = decode_with_spark(
        spark,
        tmp_path / "jpegs",
        {name: jpeg(pixels) for name, pixels in images.items()},
    )
    for name, pixels in images.items():
        assert np.abs(decoded[name] - pixels).mean() < 5, name


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert image_file_probe(spark, empty_dir).isEmpty()
    assert image_crop_pixels(spark, empty_dir).isEmpty()
