"""Prepared image and video metadata per request, using probe measurements and falling back to planned values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from takebook.functions.columns import struct_of
from takebook.functions.framing import closest_ratio
from takebook.functions.probes import VIDEO_PROBE_SCHEMA, image_probe, video_probe
from takebook.functions.quality import triggered_warnings, warning_codes
from takebook.functions.strict_json import with_parsed_object
from takebook.operators.latest import latest_value_where
from takebook.plans.preflight.probes import PROBE_ORDER
from takebook.plans.preflight.requests import MEDIA_KINDS
from takebook.plans.preflight.validation import accepted, read_validated_requests
from takebook.registry import job
from takebook.sources.tables import read_table

# Typical deviation introduced by encoding: pixels for width and height, seconds for duration.
ENCODER_PIXEL_TOLERANCE = 4.0
ENCODER_SECONDS_TOLERANCE = 0.25


def get_measured_media(prepared_probes_df: DataFrame) -> DataFrame:
    """Return `measured_image` and `measured_video` structs per request, each null unless its latest probe is valid."""
    probe_result = struct("exit_code", "tool_output")
    latest_probes_df = prepared_probes_df.groupBy("request_id").agg(
        *(
            latest_value_where(
                col("media_kind") == kind, probe_result, PROBE_ORDER
            ).alias(kind)
            for kind in MEDIA_KINDS
        )
    )
    return with_parsed_object(
        latest_probes_df, "document", col("video.tool_output"), VIDEO_PROBE_SCHEMA
    ).select(
        "request_id",
        image_probe(col("image.exit_code"), col("image.tool_output")).alias(
            "measured_image"
        ),
        video_probe(col("video.exit_code"), col("document")).alias("measured_video"),
    )


def _measurement_columns(image: Column, video: Column) -> dict[str, Column]:
    return {
        "image_width": image["width"],
        "image_height": image["height"],
        "video_width": video["width"],
        "video_height": video["height"],
        "video_seconds": video["duration_seconds"],
    }


def _assess_media(validated_df: DataFrame, image: Column, video: Column) -> DataFrame:
    """Add `image` and `video` as the prepared media, along with their metrics, `output_ratio` and `warning_codes`."""
    nearest_ratio = closest_ratio(col("video_width"), col("video_height"))["ratio"]
    metrics_df = validated_df.withColumns(
        {
            "prepared_image": image,
            "prepared_video": video,
            **_measurement_columns(image, video),
        }
    )
    return metrics_df.withColumns(
        {
            "output_ratio": coalesce("ratio_override", nearest_ratio),
            "warning_codes": warning_codes(),
        }
    )


def with_planned_media(validated_df: DataFrame) -> DataFrame:
    """Assess validated requests using only planned values, as if nothing had been encoded yet."""
    return _assess_media(validated_df, col("planned_image"), col("planned_video"))


def with_prepared_media(
    validated_df: DataFrame, prepared_probes_df: DataFrame
) -> DataFrame:
    """Assess validated requests using measured values where available, falling back to planned values."""
    joined_df = validated_df.join(
        get_measured_media(prepared_probes_df), "request_id", "left"
    )
    image, video = (
        coalesce(f"measured_{kind}", f"planned_{kind}") for kind in ("image", "video")
    )
    return _assess_media(joined_df, image, video)


def read_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all requests in `data_dir`, including rejected ones, and apply `with_prepared_media`."""
    return with_prepared_media(
        read_validated_requests(spark, data_dir),
        read_table(spark, data_dir, "prepared_probes"),
    )


@job
def prepared_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and prepared image and video metadata for each accepted request."""
    source_dimensions = (
        col(f"{kind}_probe.{dimension}").alias(f"source_{kind}_{dimension}")
        for kind in ("image", "video")
        for dimension in ("width", "height")
    )
    return accepted(read_prepared(spark, data_dir)).select(
        "request_id",
        *source_dimensions,
        isnotnull("measured_image").alias("image_measured"),
        "image_width",
        "image_height",
        "prepared_image.image_format",
        isnotnull("measured_video").alias("video_measured"),
        "video_width",
        "video_height",
        "video_seconds",
    )


@job
def quality_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quality warning on the prepared media of each accepted request."""
    warnings_df = accepted(read_prepared(spark, data_dir)).select(
        "request_id", posexplode(triggered_warnings())
    )
    return warnings_df.select(
        "request_id", (col("pos") + 1).alias("warning_no"), "col.code", "col.message"
    )


@job
def plan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prepared media measurements that differ from the plan by more than the encoder tolerance."""
    planned = _measurement_columns(col("planned_image"), col("planned_video"))
    measured = _measurement_columns(col("measured_image"), col("measured_video"))
    is_rotated = (measured["video_width"] == planned["video_height"]) & (
        measured["video_height"] == planned["video_width"]
    )

    def build_comparison(field_name: str) -> Column:
        return struct_of(
            field_name=lit(field_name),
            planned_value=planned[field_name].cast("double"),
            measured_value=measured[field_name].cast("double"),
            is_turned=(
                is_rotated.eqNullSafe(True)
                if field_name in ("video_width", "video_height")
                else lit(False)
            ),
            usual_shift=lit(
                ENCODER_SECONDS_TOLERANCE
                if field_name == "video_seconds"
                else ENCODER_PIXEL_TOLERANCE
            ),
        )

    return (
        accepted(read_prepared(spark, data_dir))
        .select("request_id", inline(array(*map(build_comparison, planned))))
        .filter(
            F.abs(col("measured_value") - col("planned_value")) > col("usual_shift")
        )
        .drop("usual_shift")
    )
