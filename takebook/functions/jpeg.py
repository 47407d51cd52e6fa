"""Baseline JPEG encoder (ITU-T T.81), needed because Spark can decode images but not encode them."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np

# JPEG stores each dimension in 16 bits.
MAX_SIDE = 65535

_BAND_BLOCKS = 2048

# Converts RGB to luma (Y) and chroma (Cb, Cr).
_RGB_TO_YCBCR = np.float32(
    [[0.299, 0.587, 0.114], [-0.168736, -0.331264, 0.5], [0.5, -0.418688, -0.081312]]
)

# Number of Huffman codes of each length from 1 to 16, for the DC and AC coefficients.
_DC_CODE_COUNTS = (0, 1, 5, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0)
_AC_CODE_COUNTS = (0, 2, 1, 3, 3, 2, 4, 3, 5, 5, 4, 4, 0, 0, 1, 125)
_ZRL_SYMBOL = 0xF0
_DC_SYMBOLS = np.arange(12)
_AC_SYMBOLS = np.array(
    [0, *(16 * run + size for run in range(16) for size in range(1, 11)), _ZRL_SYMBOL]
)

_DOWN, _ACROSS = np.divmod(np.arange(64), 8)
_ZIGZAG = np.lexsort((np.where((_DOWN + _ACROSS) % 2, _DOWN, _ACROSS), _DOWN + _ACROSS))
_QUANTIZATION_TABLE = (3 + _DOWN + _ACROSS)[_ZIGZAG]
_DCT_BASIS = (
    np.cos(np.outer(np.arange(8), np.arange(1, 16, 2)) * np.pi / 16)
    / np.where(np.arange(8), 2, 8**0.5)[:, None]
)
_SCALED_DCT_MATRIX = np.float32(
    np.kron(_DCT_BASIS, _DCT_BASIS)[_ZIGZAG].T / _QUANTIZATION_TABLE
)


def encode_jpeg(strips: Iterable[np.ndarray], width: int, height: int) -> bytes:
    """Encode top-to-bottom RGB strips of shape (rows, width, 3) as a high-quality JPEG without chroma subsampling.

    The image is encoded in bands separated by restart markers, so only one band is processed at a time.
    """
    blocks_per_row = -(-width // 8)
    block_rows_per_band = max(1, _BAND_BLOCKS // blocks_per_row)
    scan, rankings = bytearray(), None
    for band_index, band in enumerate(_iter_bands(strips, 8 * block_rows_per_band)):
        symbols, is_dc, amplitude_bits = _run_length_encode(
            _compute_quantized_dct(band)
        )
        rankings = rankings or (
            _rank_by_frequency(symbols[is_dc], _DC_SYMBOLS),
            _rank_by_frequency(symbols[~is_dc], _AC_SYMBOLS),
        )
        scan += bytes([0xFF, 0xD0 + (band_index - 1) % 8] if band_index else [])
        scan += _huffman_encode(symbols, is_dc, amplitude_bits, rankings).replace(
            b"\xff", b"\xff\0"
        )
    segments = {
        0xE0: b"JFIF\0\1\1\0\0\1\0\1\0\0",
        0xDB: bytes([0, *_QUANTIZATION_TABLE]),
        0xC0: struct.pack(">BHHB", 8, height, width, 3) + b"\1\x11\0\2\x11\0\3\x11\0",
        0xC4: bytes(
            [0x00, *_DC_CODE_COUNTS, *rankings[0], 0x10, *_AC_CODE_COUNTS, *rankings[1]]
        ),
        0xDD: struct.pack(">H", blocks_per_row * block_rows_per_band),
        0xDA: b"\3\1\0\2\0\3\0\0\x3f\0",
    }
    header = b"".join(
        struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body
        for marker, body in segments.items()
    )
    return b"\xff\xd8" + header + scan + b"\xff\xd9"


def _iter_bands(strips: Iterable[np.ndarray], band_height: int) -> Iterator[np.ndarray]:
    """Rechunk image strips into bands of `band_height` rows. The last band may be shorter."""
    buffer = ()
    for strip in strips:
        buffer = np.concatenate([buffer, strip]) if len(buffer) else strip
        while len(buffer) >= band_height:
            yield buffer[:band_height]
            buffer = buffer[band_height:]
    if len(buffer):
        yield buffer


def _compute_quantized_dct(rgb: np.ndarray) -> np.ndarray:
    """Compute the quantized DCT coefficients of each 8x8 block per channel, delta-encoding the DC coefficients."""
    padded = np.pad(
        rgb, [(0, -side % 8) for side in rgb.shape[:2]] + [(0, 0)], mode="edge"
    )
    ycbcr = padded.reshape(-1, 3) @ _RGB_TO_YCBCR.T - np.float32([128, 0, 0])
    blocks = (
        ycbcr.reshape(len(padded) // 8, 8, -1, 8, 3)
        .transpose(0, 2, 4, 1, 3)
        .reshape(-1, 64)
    )
    coefficients = np.rint(blocks @ _SCALED_DCT_MATRIX).astype(np.int32)
    coefficients[3:, 0] -= coefficients[:-3, 0].copy()
    return coefficients


def _run_length_encode(
    coefficients: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode coefficients, returning (zero run, size) symbols, a DC mask and the amplitude bits."""
    # Emit each block's first and last coefficients even when zero, as the DC value and the end-of-block symbol.
    indices = np.flatnonzero((coefficients != 0) | (np.arange(64) % 63 == 0))
    values = coefficients.ravel()[indices]
    zero_runs = np.where(values != 0, np.diff(indices, prepend=-1) - 1, 0)
    zrl_indices = np.repeat(np.arange(len(zero_runs)), zero_runs // 16)
    symbols = np.insert(
        zero_runs % 16 * 16 + np.frexp(values)[1], zrl_indices, _ZRL_SYMBOL
    )
    amplitude_bits = np.insert(values - (values < 0), zrl_indices, 0) & (
        (1 << symbols % 16) - 1
    )
    return symbols, np.insert(indices % 64 == 0, zrl_indices, False), amplitude_bits


def _rank_by_frequency(symbols: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Sort `alphabet` by descending frequency in `symbols`, so the most common get the shortest codes."""
    return alphabet[
        np.argsort(-np.bincount(symbols, minlength=256)[alphabet], kind="stable")
    ]


def _huffman_encode(
    symbols: np.ndarray,
    is_dc: np.ndarray,
    codewords: np.ndarray,
    rankings: tuple[np.ndarray, ...],
) -> bytes:
    """Prepend Huffman codes to the amplitude bits in `codewords` in place, then pack into bytes padded with ones."""
    bit_lengths = symbols % 16
    rank_by_symbol = np.zeros(256, np.int64)
    for counts, ranking, mask in zip(
        (_DC_CODE_COUNTS, _AC_CODE_COUNTS), rankings, (is_dc, ~is_dc)
    ):
        code_lengths = np.repeat(np.arange(1, 17), counts)
        codes = (np.cumsum(1 << (16 - code_lengths)) >> (16 - code_lengths)) - 1
        rank_by_symbol[ranking] = np.arange(len(ranking))
        ranks = rank_by_symbol[symbols[mask]]
        codewords[mask] |= codes[ranks] << bit_lengths[mask]
        bit_lengths[mask] += code_lengths[ranks]
    bits = np.unpackbits(codewords.astype(">u4").view(np.uint8)).reshape(-1, 32)[
        np.arange(32) >= 32 - bit_lengths[:, None]
    ]
    return np.packbits(np.pad(bits, (0, -len(bits) % 8), constant_values=1)).tobytes()
