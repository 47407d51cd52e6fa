"""Predict the service's execution time for a clip, as a basis for setting timeouts."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
)

from takebook.functions.framing import AUTO_TRIM_SECONDS, clamp
from takebook.functions.times import utc_date
from takebook.operators.filters import filter_without_pushdown
from takebook.operators.lookup import join_lookup
from takebook.plans.generation.tasks import (
    SUCCEEDED,
    build_creation_hot_key_stats,
    compute_task_phases,
)
from takebook.plans.models.odds import clipped_log_ratio
from takebook.plans.preflight.prepared import get_measured_media
from takebook.registry import job
from takebook.sources.storage import materialize
from takebook.sources.tables import read_table

_REFERENCE_PIXELS = 1080 * 1920

# Minimal regularisation to keep the fit well defined when all clips have the same size.
_L2_REG_PARAM = 1e-4


def _clip_features() -> Column:
    """Build features that approximate execution time as fixed overhead plus a power law in duration and pixel count."""
    clip = col("measured_video")
    log_duration = clipped_log_ratio(
        clip["duration_seconds"], AUTO_TRIM_SECONDS, reach=12
    )
    log_pixels = clipped_log_ratio(
        clip["width"].cast("double") * clip["height"], _REFERENCE_PIXELS, reach=16
    )
    return array(log_duration, greatest(log_duration, lit(0.0)), log_pixels)


def _read_training_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read successful tasks that have both an execution time and complete measurements of the prepared clip."""
    calls = read_table(spark, data_dir, "service_calls")
    tasks = compute_task_phases(calls, read_table(spark, data_dir, "task_polls"))
    timed_tasks = tasks.filter(
        (col("final_status") == SUCCEEDED) & isnotnull("working_seconds")
    )
    measurements = get_measured_media(
        read_table(spark, data_dir, "prepared_probes").filter(
            col("media_kind") == "video"
        )
    )
    has_required_fields = least(
        *(
            isnotnull(f"measured_video.{name}")
            for name in ("width", "height", "duration_seconds")
        )
    )
    clips = filter_without_pushdown(measurements, has_required_fields).select(
        "request_id", _clip_features().alias("features")
    )
    return join_lookup(
        timed_tasks,
        clips,
        "request_id",
        spread_by="task_id",
        how="inner",
        census=build_creation_hot_key_stats(calls),
    )


@job
def task_duration_model(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 7, 22)
) -> DataFrame:
    """Return the predicted and actual execution time of each successful task since `learn_before`.

    The model is trained on log-transformed times of earlier tasks to limit the effect of outliers such as
    stuck tasks. Predictions are clamped to the training range, or are 0 if there is no training data.
    """
    is_earlier = (utc_date("created_at") < learn_before).alias("is_earlier")
    timed_tasks = _read_training_tasks(spark, data_dir).select(
        "task_id", "working_seconds", is_earlier, "features"
    )
    materialized = materialize(timed_tasks, "tasks")
    tasks = materialized.withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": log1p("working_seconds"),
        }
    )
    training_df = tasks.filter("is_earlier")
    scoring_df = tasks.filter(~col("is_earlier"))
    min_seconds, max_seconds = training_df.agg(
        F.min("working_seconds"), F.max("working_seconds")
    ).first()
    if min_seconds == max_seconds:
        predicted = lit(max_seconds or 0.0)
    else:
        scoring_df = (
            GeneralizedLinearRegression(family="gaussian", regParam=_L2_REG_PARAM)
            .fit(training_df)
            .transform(scoring_df)
        )
        predicted = clamp(expm1("prediction"), lit(min_seconds), lit(max_seconds))
    return scoring_df.select(
        "task_id", "working_seconds", predicted.alias("predicted_seconds")
    )
