"""Binary classification from a run's preflight features.

The model is a logistic regression on a small feature set. Training takes a few passes regardless of
archive size, and the coefficients are interpretable and independent of how the data is partitioned.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, ln, lower

from takebook.functions.framing import AUTO_TRIM_SECONDS, clamp, closest_ratio
from takebook.functions.quality import (
    MAX_CLIP_SECONDS,
    METRIC_COLUMNS,
    MIN_CLIP_SECONDS,
    MIN_IMAGE_WIDTH,
    warning_rules,
)
from takebook.sources.storage import materialize

# Fields of an archived run from which its features are derived.
FEATURE_SOURCE_FIELDS = (
    *METRIC_COLUMNS,
    "ratio",
    "auto_crop_applied",
    "auto_trim_applied",
    "source_format",
    "frame_rate",
)

# Precision of the zero-mean Gaussian prior on the coefficients (L2 regularisation). Only matters for small archives.
_PRIOR_PRECISION = 1.0


def clipped_log_ratio(value: Column, baseline: float, reach: float) -> Column:
    """Return ln(`value` / `baseline`) with the ratio clipped to [1 / `reach`, `reach`], or 0 if it is null."""
    return coalesce(ln(clamp(value / baseline, lit(1 / reach), lit(reach))), lit(0.0))


def feature_columns() -> dict[str, Column]:
    """Return feature expressions by name, derived from `FEATURE_SOURCE_FIELDS`. Missing values default to 0."""
    seconds = col("video_seconds")
    rules = warning_rules()
    flags = {
        "clip_too_short": seconds < MIN_CLIP_SECONDS,
        "clip_too_long": seconds > MAX_CLIP_SECONDS,
        "landscape": rules["landscape"],
        "small_image": rules["small_image"],
        "wide_image": rules["wide_image"],
        "auto_crop": col("auto_crop_applied"),
        "auto_trim": col("auto_trim_applied"),
        "converted_image": lower("source_format").isin("heic", "heif"),
        "unfitting_ratio": col("ratio")
        != closest_ratio(col("video_width"), col("video_height"))["ratio"],
    }
    return {
        **{name: flag.eqNullSafe(True).cast("double") for name, flag in flags.items()},
        "image_size": clipped_log_ratio(col("image_width"), MIN_IMAGE_WIDTH, reach=4),
        "clip_length": clipped_log_ratio(seconds, AUTO_TRIM_SECONDS, reach=8),
        "frame_rate": clipped_log_ratio(col("frame_rate"), 30, reach=2),
    }


def fit_logistic_regression(
    examples: DataFrame, label: Column
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression for `label`. Adds one all-zero example per class, so empty input predicts 0.5."""
    features = feature_columns()
    labelled = examples.select(
        label.cast("double").alias("label"), array(*features.values()).alias("features")
    )
    pseudo_examples = examples.sparkSession.range(0, 2, numPartitions=1).select(
        "id", lit([0.0] * len(features))
    )
    training_df = materialize(labelled.union(pseudo_examples), "examples")
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_PRIOR_PRECISION / training_df.count()
    )
    return regression.fit(
        training_df.withColumn("features", array_to_vector(col("features")))
    )


def with_probability(
    df: DataFrame, model: GeneralizedLinearRegressionModel, output_column: str
) -> DataFrame:
    """Score each row with `model` and add the predicted probability as `output_column`."""
    features_df = df.withColumn(
        "features", array_to_vector(array(*feature_columns().values()))
    )
    return (
        model.transform(features_df)
        .withColumnRenamed("prediction", output_column)
        .drop("features")
    )
