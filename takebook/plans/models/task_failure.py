"""Predict which queued requests are likely to fail at the service, using a model trained on archived runs."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from takebook import layout
from takebook.plans.archive.runs import read_entries, runs
from takebook.plans.models.odds import (
    FEATURE_SOURCE_FIELDS,
    fit_logistic_regression,
    with_probability,
)
from takebook.plans.preflight.prepared import read_prepared
from takebook.plans.preflight.validation import accepted
from takebook.registry import job
from takebook.sources.storage import resolve_output_folder


def fit_failure_model(
    spark: SparkSession, data_dir: str
) -> GeneralizedLinearRegressionModel:
    """Train on archived runs that succeeded or failed. Reused folders with both outcomes are excluded as ambiguous."""
    archived_runs = runs(
        read_entries(
            spark, data_dir, layout.PREFLIGHT, layout.TASK, layout.TASK_FAILED
        ),
        *FEATURE_SOURCE_FIELDS,
    )
    training_df = archived_runs.filter(
        col("has_preflight") & (col("has_task") != col("has_task_failed"))
    )
    return fit_logistic_regression(training_df, col("has_task_failed"))


@job
def task_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_model: str | None = None,
) -> DataFrame:
    """Predict each accepted request's task failure probability, for review before credits are spent.

    Trains on the archive and writes `model`. If a `stored_model` path is given, scores with that model instead.
    """
    if stored_model:
        model = GeneralizedLinearRegressionModel.load(stored_model)
    else:
        model = fit_failure_model(spark, data_dir)
        model.write().overwrite().save(
            f"{resolve_output_folder(spark, output_dir, 'task_failure_model')}/model"
        )
    archive_column_mapping = {
        "ratio": col("output_ratio"),
        "source_format": col("image_probe.image_format"),
        "frame_rate": col("video_probe.frame_rate"),
    }
    queued = accepted(read_prepared(spark, data_dir)).withColumns(
        archive_column_mapping
    )
    return with_probability(queued, model, "failure_probability").select(
        "request_id", "failure_probability"
    )
