"""Decode basic PNG images by decompressing and unfiltering their scanlines."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

# Samples per pixel by colour type: greyscale, RGB and RGBA.
CHANNELS = {0: 1, 2: 3, 6: 4}

STRIP_BYTES = 16 << 20

# PNG scanline filter types: Sub, Up, Average and Paeth. Type 0 means the scanline is unfiltered.
_LEFT, _ABOVE, _MEAN, _NEAREST = 1, 2, 3, 4


class CorruptImageError(ValueError):
    """Raised when image data is invalid or inconsistent with its header."""


def decode_png_strips(
    content: bytes, strip_bytes: int = STRIP_BYTES
) -> Iterator[np.ndarray]:
    """Decode an 8-bit, non-indexed, non-interlaced PNG into top-to-bottom strips of shape (rows, width, channels)."""
    width, height, _, colour_type = struct.unpack_from(">IIBB", content, 16)
    if not width or not height:
        raise CorruptImageError("The picture has no pixels.")
    row_bytes = 1 + width * CHANNELS[colour_type]
    decompressor = zlib.decompressobj()
    compressed = b"".join(_iter_idat_chunks(content))
    strip = None
    for start_row in range(
        0, height, rows_per_strip := max(1, strip_bytes // row_bytes)
    ):
        size = min(rows_per_strip, height - start_row) * row_bytes
        try:
            scanlines = np.frombuffer(
                decompressor.decompress(compressed, size), np.uint8, size
            ).reshape(-1, row_bytes)
        except (zlib.error, ValueError) as exc:
            raise CorruptImageError("Rows are garbled or missing.") from exc
        compressed = decompressor.unconsumed_tail
        residuals = scanlines[:, 1:].reshape(len(scanlines), width, -1)
        previous_row = np.zeros_like(residuals[:1]) if strip is None else strip[-1:]
        strip = _unfilter_scanlines(
            np.append(0, scanlines[:, 0]), np.concatenate([previous_row, residuals])
        )[1:]
        yield strip


def _iter_idat_chunks(content: bytes) -> Iterator[bytes]:
    offset = 8
    while offset + 8 <= len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        if chunk_type == b"IDAT":
            yield content[offset + 8 : offset + 8 + length]
        offset += length + 12


def _unfilter_scanlines(filter_types: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    if filter_types.max() > _NEAREST:
        raise CorruptImageError("A row is of an unknown kind.")
    if filter_types.max() <= _ABOVE:
        residuals[filter_types == _LEFT] = residuals[filter_types == _LEFT].cumsum(
            axis=1, dtype=np.uint8
        )
        for row in np.flatnonzero(filter_types == _ABOVE):
            residuals[row] += residuals[row - 1]
        return residuals

    # A pixel may depend on both its left and upper neighbours, so process one anti-diagonal at a time.
    # After zero-padding the top and left, an anti-diagonal has stride `width` in the flattened array.
    height, width, channels = residuals.shape
    pixels = np.pad(residuals, [(1, 0), (1, 0), (0, 0)]).reshape(-1, channels)
    masks = [
        (filter_types == filter_type)[:, None]
        for filter_type in (_LEFT, _ABOVE, _MEAN, _NEAREST)
    ]
    for diagonal in range(height + width - 1):
        rows = slice(max(0, diagonal - width + 1), min(height, diagonal + 1))
        corner, above, left = (
            pixels[diagonal + shift :: width][rows].astype(np.int16)
            for shift in (0, 1, width + 1)
        )
        dist_left = abs(above - corner)
        dist_above = abs(left - corner)
        dist_corner = abs(left + above - 2 * corner)
        paeth = np.where(dist_above <= dist_corner, above, corner)
        paeth = np.where(dist_left <= np.minimum(dist_above, dist_corner), left, paeth)
        predictor = sum(
            mask[rows] * value
            for mask, value in zip(masks, (left, above, (left + above) >> 1, paeth))
        )
        pixels[diagonal + width + 2 :: width][rows] += predictor.astype(np.uint8)
    return pixels.reshape(height + 1, width + 1, channels)[1:, 1:]
