"""Portrait transcoding for accepted requests, deduplicated by source file and crop box."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, isnull, sha2, struct, when

from takebook.functions.options import is_set
from takebook.operators.lookup import join_lookup
from takebook.plans.media.pictures import CROP_BOX_COLUMNS, COLOURS, crop_images
from takebook.plans.preflight.validation import accepted, read_validated_requests
from takebook.registry import job
from takebook.sources.sinks import write_table
from takebook.sources.storage import (
    ScratchWorkspace,
    resolve_output_folder,
    passing_folder,
)
from takebook.sources.tables import read_table


@job
def portrait_transcode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each accepted request's portrait as a JPEG, once per source file and crop box.

    Images are cropped unless `no_auto_crop` is set, using the file's actual dimensions rather than probe results.
    Writes `portraits` (JPEGs keyed by `portrait_id`), `request_portraits` (the portrait ID for each request)
    and the quarantine table `unusable_portraits`.
    """
    folder = resolve_output_folder(spark, output_dir, "portrait_transcode")
    request_columns = [
        "request_id",
        col("image_path").alias("file_path"),
        is_set("no_auto_crop").alias("whole"),
    ]
    with ScratchWorkspace(spark, "portraits") as workspace, passing_folder(
        spark, "pictures"
    ) as scratch_dir:
        requests = workspace.store(
            accepted(read_validated_requests(spark, data_dir)).select(*request_columns)
        )
        count_exprs = count_if(~col("whole")).alias("cropping"), count_if(
            "whole"
        ).alias("keeping")
        request_counts = workspace.store(
            requests.groupBy("file_path").agg(*count_exprs)
        )
        sources = read_table(spark, data_dir, "source_files").join(
            request_counts, "file_path"
        )
        crops, diagnostics = crop_images(
            sources, col("cropping") > 0, col("keeping") > 0, scratch_dir
        )
        crops_with_id = crops.withColumn(
            "portrait_id", sha2(concat_ws(" ", *CROP_BOX_COLUMNS, "file_path"), 256)
        )
        portraits = write_table(crops_with_id, f"{folder}/portraits")

        unmatched = request_counts.join(portraits, "file_path", "left_anti").join(
            diagnostics, "file_path", "left"
        )
        unusable = unmatched.select("file_path", "image_format", "problem").fillna(
            {"problem": "missing"}
        )
        unusable = write_table(unusable, f"{folder}/unusable_portraits")

        source_results = _portraits_by_source(portraits, request_counts).unionByName(
            unusable, allowMissingColumns=True
        )
        request_results = join_lookup(
            requests, source_results, "file_path", spread_by="request_id"
        )
        selected_portrait = when(col("whole"), col("kept")).otherwise(col("cropped"))
        outcome = when(isnull("problem"), "encoded").when(
            col("problem") == "missing", "missing"
        )
        request_portraits = request_results.withColumn(
            "chosen", selected_portrait
        ).select(
            "request_id",
            col("file_path").alias("source_image"),
            outcome.otherwise("undecodable").alias("outcome"),
            "chosen.*",
        )
        return write_table(request_portraits, f"{folder}/request_portraits").drop(
            "portrait_id"
        )


def _portraits_by_source(portraits: DataFrame, request_counts: DataFrame) -> DataFrame:
    """Return each source's `cropped` and full-frame (`kept`) portraits, which are identical for very small images."""
    area = col("crop_width").cast("bigint") * col("crop_height")
    num_requests = col("is_crop").cast("int") * col("cropping") + col("is_whole").cast(
        "int"
    ) * col("keeping")
    channel_means = (
        (col(f"{colour}_sum") / area).alias(f"{colour}_mean") for colour in COLOURS
    )
    portrait = struct(
        *CROP_BOX_COLUMNS,
        *channel_means,
        num_requests.alias("request_count"),
        "portrait_id",
    )
    return (
        portraits.join(request_counts, "file_path")
        .groupBy("file_path")
        .agg(
            F.max(when(col("is_crop"), portrait)).alias("cropped"),
            F.max(when(col("is_whole"), portrait)).alias("kept"),
        )
    )
