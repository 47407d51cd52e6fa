"""Header parsing, cropping and JPEG encoding for portrait image files.

Plain PNGs (non-interlaced 8-bit grey, RGB or RGBA) are decoded directly from the table. Other images use
Spark's image data source, which only reads files, so they are first staged in a scratch directory.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    length,
    lit,
    overlay,
    pmod,
    sha2,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from takebook.functions.columns import struct_of
from takebook.functions.framing import portrait_crop
from takebook.functions.jpeg import MAX_SIDE, encode_jpeg
from takebook.functions.paths import base_name
from takebook.functions.pictures import (
    PNG_INTERLACE_POS,
    PNG_BIT_DEPTH_POS,
    has_extension_mismatch,
    detect_image_format,
    parse_image_header,
)
from takebook.functions.png import CHANNELS, CorruptImageError, decode_png_strips
from takebook.functions.text import first_matching_label
from takebook.operators.lookup import estimate_input_bytes, join_lookup
from takebook.operators.spread import repartition_by_key
from takebook.registry import job
from takebook.session import get_shuffle_partitions
from takebook.sources.run_tree import write_files
from takebook.sources.sinks import write_table
from takebook.sources.storage import list_names, resolve_output_folder, passing_folder
from takebook.sources.tables import read_table

# Approximate batch size for Spark's image data source, which lists its files in a single process.
PICTURES_PER_WAVE = 500_000

# Spark's image data source fails on images with this many samples. Plain PNGs bypass it and have no limit.
SPARK_DECODER_MAX_SAMPLES = 10**9

# Scans with fewer bytes per task than this have too few partitions for CPU-heavy decoding and are repartitioned.
_BYTES_PER_TASK = 8 << 20

# Bit depth and colour type of the PNGs whose samples are summed: 8-bit grey, RGB and RGBA.
_8BIT_PIXEL_FORMATS = [bytes([8, colour_type]) for colour_type in CHANNELS]

# Spark keeps only the low byte of a 16-bit grey sample. Relabelling it as two 8-bit samples puts the high byte first.
_GREY16_TO_8BIT_FORMAT = {b"\x10\x00": b"\x08\x04", b"\x10\x04": b"\x08\x06"}
_GREY_SUFFIX = "-grey"

CROP_BOX_COLUMNS = ("crop_width", "crop_height", "crop_x", "crop_y")
COLOURS = ("red", "green", "blue")

# File name suffixes indicating which crop boxes are requested for a staged file.
_CROP_MARK, _WHOLE_MARK = "-crop", "-whole"

_COLOUR_SUM_COLUMNS = tuple(f"{colour}_sum" for colour in COLOURS)
_CROP_SCHEMA = pa.schema(
    {"name": pa.string()}
    | dict.fromkeys(CROP_BOX_COLUMNS, pa.int32())
    | dict.fromkeys(_COLOUR_SUM_COLUMNS, pa.int64())
    | {"is_crop": pa.bool_(), "is_whole": pa.bool_(), "jpeg_bytes": pa.binary()}
)


def with_header(image_files: DataFrame) -> DataFrame:
    """Add each file's `image_format` and parsed `header` struct."""
    content = col("file_bytes")
    with_format = image_files.withColumn("image_format", detect_image_format(content))
    return with_format.withColumn(
        "header", parse_image_header(content, col("image_format"))
    )


def read_decoded_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `name`, `width`, `height` and pixel `data` (BGR order) of each decodable image in `folder`."""
    decoded = spark.read.format("image").option("dropInvalid", True).load(folder)
    return decoded.select(
        base_name(col("image.origin")).alias("name"),
        "image.width",
        "image.height",
        "image.data",
    )


def _has_pixel_format(*pixel_formats: bytes) -> Column:
    """Return whether a file is a PNG with one of the given (bit depth, colour type) pairs."""
    return (detect_image_format(col("file_bytes")) == "png") & substring(
        "file_bytes", PNG_BIT_DEPTH_POS, 2
    ).isin(*pixel_formats)


def _is_plain_png() -> Column:
    return _has_pixel_format(*_8BIT_PIXEL_FORMATS) & (
        substring("file_bytes", PNG_INTERLACE_POS, 1) == b"\0"
    )


def _decode_error() -> Column:
    """Return why a file cannot be decoded, or null if decoding can be attempted. Requires `with_header` columns."""
    pixel_count = col("header.width").cast("double") * col("header.height")
    sample_count = pixel_count * when(col("image_format") == "png", 4).otherwise(3)
    return first_matching_label(
        other_format=~col("image_format").isin("png", "jpeg"),
        cut_short=~col("header.has_end").eqNullSafe(True),
        beyond_decoder=~_is_plain_png() & (sample_count >= SPARK_DECODER_MAX_SAMPLES),
    )


def crop_and_encode(
    strips: Iterable[np.ndarray], width: int, height: int, left: int, top: int
) -> dict:
    """Return a crop's per-channel sums and JPEG bytes. The bytes are None if a dimension exceeds the JPEG limit."""
    channel_sums = np.zeros(3, np.int64)

    def iter_cropped_strips() -> Iterator[np.ndarray]:
        row_offset = 0
        for strip in strips:
            cropped = strip[
                max(top - row_offset, 0) : max(top + height - row_offset, 0),
                left : left + width,
                :3,
            ]
            row_offset += len(strip)
            channel_sums[:] += cropped.sum(axis=0, dtype=np.int64).sum(axis=0)
            yield np.broadcast_to(cropped, (len(cropped), width, 3))

    cropped_strips = iter_cropped_strips()
    jpeg = (
        encode_jpeg(cropped_strips, width, height)
        if max(width, height) <= MAX_SIDE
        else None
    )
    deque(cropped_strips, maxlen=0)
    return dict(zip(_COLOUR_SUM_COLUMNS, channel_sums.tolist()), jpeg_bytes=jpeg)


def _compute_crops(
    pictures: DataFrame, get_strips: Callable[[dict], Iterable[np.ndarray]]
) -> DataFrame:
    """Return one row per distinct crop box requested in an image's `marks`, skipping corrupt images."""

    def crop_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crops = []
            for picture in filter(
                lambda picture: picture["data"] and picture["crop_width"],
                batch.to_pylist(),
            ):
                with suppress(CorruptImageError):
                    crops.append(
                        picture
                        | crop_and_encode(
                            get_strips(picture),
                            *(picture[name] for name in CROP_BOX_COLUMNS),
                        )
                    )
            yield pa.RecordBatch.from_pylist(crops, _CROP_SCHEMA)

    crop_box = struct_of(
        **dict(zip(CROP_BOX_COLUMNS, portrait_crop(col("width"), col("height"))))
    )
    full_frame_box = struct_of(
        **dict(zip(CROP_BOX_COLUMNS, ["width", "height", lit(0), lit(0)]))
    )
    requested_boxes = (
        when(col("marks").contains(suffix), box)
        for suffix, box in ((_CROP_MARK, crop_box), (_WHOLE_MARK, full_frame_box))
    )
    boxes = pictures.withColumn(
        "box", explode(array_distinct(array_compact(array(*requested_boxes))))
    )
    flagged = boxes.withColumns(
        {"is_crop": col("box") == crop_box, "is_whole": col("box") == full_frame_box}
    )
    return (
        flagged.select("*", "box.*")
        .drop("box")
        .mapInArrow(crop_batches, from_arrow_schema(_CROP_SCHEMA))
    )


def _crop_plain_pngs(files: DataFrame) -> DataFrame:
    plain_pngs = files.where(_is_plain_png())
    if estimate_input_bytes(files) < _BYTES_PER_TASK * get_shuffle_partitions(
        files.sparkSession
    ):
        plain_pngs = repartition_by_key(plain_pngs, "file_path")
    decodable_bytes = when(_decode_error().isNull(), col("file_bytes")).alias("data")
    pictures = with_header(plain_pngs).select(
        "file_path", "header.width", "header.height", "marks", decodable_bytes
    )
    crops = _compute_crops(
        pictures.withColumnRenamed("file_path", "name"),
        lambda picture: decode_png_strips(picture["data"]),
    )
    return crops.withColumnRenamed("name", "file_path").withColumn(
        "is_exact", lit(True)
    )


def _stage_files(files: DataFrame, root: str) -> DataFrame:
    """Stage files that need Spark's decoder under a content-hash `file_name`. Return all files with any `problem`."""
    num_batches = max(math.ceil(files.count() / PICTURES_PER_WAVE), 1)
    content = col("file_bytes")
    needs_staging = _decode_error().isNull() & ~_is_plain_png()
    staged_name = concat_ws(
        "",
        sha2(content, 256),
        "marks",
        when(_has_pixel_format(*_GREY16_TO_8BIT_FORMAT), _GREY_SUFFIX),
    )
    relabelled = (
        when(
            _has_pixel_format(source_format),
            overlay(content, lit(target_format), PNG_BIT_DEPTH_POS),
        )
        for source_format, target_format in _GREY16_TO_8BIT_FORMAT.items()
    )
    staging_rows = with_header(files).select(
        "file_path",
        "image_format",
        _decode_error().alias("problem"),
        _has_pixel_format(*_8BIT_PIXEL_FORMATS).alias("is_exact"),
        array(pmod(xxhash64(content), lit(num_batches)).cast("string")).alias(
            "folders"
        ),
        when(needs_staging, staged_name).alias("file_name"),
        when(needs_staging, coalesce(*relabelled, content)).alias("content"),
    )
    return write_files(staging_rows, root)


def _get_decoded_strips(picture: dict) -> list[np.ndarray]:
    rgb = np.frombuffer(picture["data"], np.uint8).reshape(
        picture["height"], picture["width"], -1
    )[..., 2::-1]
    return [rgb[..., :1] if picture["name"].endswith(_GREY_SUFFIX) else rgb]


def _crop_staged_images(files: DataFrame, scratch_dir: str) -> DataFrame:
    """Decode and crop staged images in batches. Duplicates share one staged file and are decoded once."""
    spark = files.sparkSession
    batch_ids = list_names(spark, f"{scratch_dir}/waves")
    for batch_id in batch_ids:
        decoded = read_decoded_images(
            spark, f"{scratch_dir}/waves/{batch_id}"
        ).coalesce(get_shuffle_partitions(spark))
        write_table(
            _compute_crops(
                decoded.withColumn("marks", col("name")), _get_decoded_strips
            ),
            f"{scratch_dir}/cuts/{batch_id}",
        )
    crops = spark.read.schema(from_arrow_schema(_CROP_SCHEMA)).parquet(
        *(f"{scratch_dir}/cuts/{batch_id}" for batch_id in batch_ids)
    )
    file_mapping = files.select("file_path", col("file_name").alias("name"), "is_exact")
    return join_lookup(
        file_mapping, crops, "name", spread_by="file_path", how="inner"
    ).drop("name")


def crop_images(
    files: DataFrame, needs_crop: Column, needs_full_frame: Column, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Encode the portrait crop of files matching `needs_crop` and the full frame of those matching `needs_full_frame`.

    Returns two DataFrames, both of which read from `scratch_dir`. The first has one row per decodable `file_path`
    and distinct crop box, with `CROP_BOX_COLUMNS`, `is_crop`, `is_whole`, `jpeg_bytes` and per-channel sums of the
    decoded samples. These match the stored samples where `is_exact` is true. The second lists every file with its
    `image_format` and the `problem` to report if it is absent from the first.
    """
    tagged_files = files.withColumn(
        "marks",
        concat_ws(
            "", when(needs_crop, _CROP_MARK), when(needs_full_frame, _WHOLE_MARK)
        ),
    )
    manifest = write_table(
        _stage_files(tagged_files, f"{scratch_dir}/waves"), f"{scratch_dir}/files"
    )
    crops = _crop_plain_pngs(tagged_files).unionByName(
        _crop_staged_images(manifest, scratch_dir)
    )
    return crops, manifest.select("file_path", "image_format", "problem").fillna(
        {"problem": "damaged"}
    )


@job
def image_file_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each image's format and dimensions from its header and flag mismatched file extensions."""
    return with_header(read_table(spark, data_dir, "image_files")).select(
        "file_path",
        "image_format",
        "header.width",
        "header.height",
        length("file_bytes").cast("bigint").alias("size_bytes"),
        has_extension_mismatch(col("file_path"), col("image_format")).alias("misnamed"),
    )


@job
def image_crop_pixels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    whole_frame: bool = False,
) -> DataFrame:
    """Encode the portrait crop of every valid PNG and JPEG as a JPEG, or the full frame if `whole_frame` is set.

    Per-channel sums allow exact verification of the crop and are reported for 8-bit grey, RGB and RGBA PNGs.
    Writes `prepared_images`, including the JPEG bytes, and the quarantine table `undecodable`.
    """
    folder = resolve_output_folder(spark, output_dir, "image_crop_pixels")
    files = read_table(spark, data_dir, "image_files")
    with passing_folder(spark, "pictures") as scratch_dir:
        crops, diagnostics = crop_images(
            files, lit(not whole_frame), lit(whole_frame), scratch_dir
        )
        channel_sums = (
            when(col("is_exact"), col(name)).alias(name) for name in _COLOUR_SUM_COLUMNS
        )
        prepared_images = write_table(
            crops.select("file_path", *CROP_BOX_COLUMNS, *channel_sums, "jpeg_bytes"),
            f"{folder}/prepared_images",
        )
        write_table(
            diagnostics.join(prepared_images, "file_path", "left_anti"),
            f"{folder}/undecodable",
        )
    return prepared_images.drop("jpeg_bytes")
