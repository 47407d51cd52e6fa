"""Predict which results reviewers are likely to accept, so they can be reviewed first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from takebook import layout
from takebook.functions.checklist import ACCEPTED, UNREVIEWED
from takebook.functions.times import utc_date
from takebook.plans.archive.reviews import aggregate_runs_with_reviews
from takebook.plans.archive.runs import read_entries
from takebook.plans.models.odds import (
    FEATURE_SOURCE_FIELDS,
    fit_logistic_regression,
    with_probability,
)
from takebook.registry import job
from takebook.sources.storage import materialize


@job
def review_acceptance_model(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 5, 1)
) -> DataFrame:
    """Return the acceptance probability and actual verdict, if any, of each successful run since `learn_before`.

    The model is trained only on the preflight features and verdicts of earlier runs.
    """
    entries = read_entries(
        spark, data_dir, layout.PREFLIGHT, layout.TASK, layout.REVIEW
    )
    runs_with_reviews = aggregate_runs_with_reviews(
        entries, "created_at", *FEATURE_SOURCE_FIELDS
    )
    successful_runs = runs_with_reviews.filter(
        col("has_task") & isnotnull("created_at")
    ).select(
        "run_id",
        (utc_date("created_at") < learn_before).alias("is_earlier"),
        when(col("verdict") != UNREVIEWED, col("verdict") == ACCEPTED).alias(
            "accepted"
        ),
        *FEATURE_SOURCE_FIELDS,
    )
    successful_runs = materialize(successful_runs, "results")
    model = fit_logistic_regression(
        successful_runs.filter(col("is_earlier") & isnotnull("accepted")),
        col("accepted"),
    )
    scored = with_probability(
        successful_runs.filter(~col("is_earlier")), model, "accept_probability"
    )
    return scored.select("run_id", "accepted", "accept_probability")
