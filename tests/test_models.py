"""Tests that evaluate the ML models on held-out data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from takebook.definitions import build_relation_sql
from takebook.plans.models.review_acceptance import review_acceptance_model
from takebook.plans.models.task_duration import task_duration_model
from takebook.plans.models.task_failure import task_failure_model
from tests.compare import collect_by_key, run_sql
from tests.rows import (
    make_call,
    make_entry,
    make_media_tables,
    poll,
    make_probe,
    request,
    make_video_probe_output,
    write_tables,
)


def roc_auc(labels_and_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([score for label, score in labels_and_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_failure_model_trained_on_archive_predicts_queue_failures(
    spark, large_sample_dir
):
    scores = collect_by_key(
        task_failure_model(spark, large_sample_dir), "request_id", "failure_probability"
    )
    tasks = run_sql(build_relation_sql("task_deadlines"), large_sample_dir).to_pylist()
    finished_tasks = [
        task for task in tasks if task["final_status"] and task["request_id"] in scores
    ]
    labels_and_scores = [
        (task["final_status"] != "SUCCEEDED", scores[task["request_id"]])
        for task in finished_tasks
    ]
    failure_rate, mean_score = np.mean(labels_and_scores, axis=0)
    assert roc_auc(labels_and_scores) >= 0.72
    assert abs(failure_rate - mean_score) <= 0.08


def test_saved_model_scores_without_training_data(spark, odd_dir, tmp_path):
    scores = collect_by_key(
        task_failure_model(spark, odd_dir, str(tmp_path)),
        "request_id",
        "failure_probability",
    )
    assert scores.keys() == set(
        run_sql(build_relation_sql("prepared_media"), odd_dir)["request_id"].to_pylist()
    )
    assert all(0 < score < 1 for score in scores.values())
    rescored_df = task_failure_model(spark, odd_dir, stored_model=f"{tmp_path}/model")
    assert collect_by_key(rescored_df, "request_id", "failure_probability") == scores

    queue_dir = write_tables(
        tmp_path / "queue", run_requests=[request(1)], **make_media_tables()
    )
    assert task_failure_model(spark, queue_dir).first().failure_probability == 0.5
    assert (
        task_failure_model(spark, queue_dir, stored_model=f"{tmp_path}/model")
        .first()
        .failure_probability
        != 0.5
    )


def test_acceptance_model_predicts_holdout_regardless_of_partitioning(
    spark, sprawling_spark, large_sample_dir
):
    predictions = collect_by_key(
        review_acceptance_model(spark, large_sample_dir),
        "run_id",
        "accepted",
        "accept_probability",
    )
    assert roc_auc(list(predictions.values())) >= 0.72
    rerun_scores = collect_by_key(
        review_acceptance_model(sprawling_spark, large_sample_dir),
        "run_id",
        "accept_probability",
    )
    assert rerun_scores == pytest.approx(
        {run_id: score for run_id, (_, score) in predictions.items()}, abs=1e-9
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    rows, accepted_review = [], "## Acceptance checks\n- [x]"
    for run_id, created_at in {
        "april": "2025-04-30T23:59:59.999Z",
        "may": "2025-05-01T00:00:00.000Z",
    }.items():
        files = {
            "preflight.json": {"createdAt": created_at},
            "task.json": {},
            "review.md": accepted_review,
        }
        rows += [make_entry(run_id, name, content) for name, content in files.items()]
    archive_dir = write_tables(tmp_path, run_files=rows)
    untrained_df = review_acceptance_model(spark, archive_dir, date(2025, 4, 30))
    assert collect_by_key(untrained_df, "run_id", "accepted", "accept_probability") == {
        "april": (True, 0.5),
        "may": (True, 0.5),
    }
    (prediction,) = review_acceptance_model(spark, archive_dir).collect()
    assert prediction.run_id == "may" and 0.5 < prediction.accept_probability < 1


def test_duration_model_outperforms_median_baseline(spark, large_sample_dir):
    rows = collect_by_key(
        task_duration_model(spark, large_sample_dir),
        "task_id",
        "working_seconds",
        "predicted_seconds",
    )
    actual, predicted = np.array(list(rows.values())).T
    median = run_sql(
        build_relation_sql("earlier_median_working_time"), large_sample_dir
    )["seconds"][0].as_py()
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(median - actual).mean()


@pytest.mark.parametrize(
    ("earlier_minutes", "lowest", "highest"),
    [([], 0, 0), ([2], 120, 120), ([0, 1, 3], 0, 180)],
)
def test_duration_model_handles_small_training_sets(
    spark, tmp_path, earlier_minutes, lowest, highest
):
    tasks = [(0, minutes, make_video_probe_output()) for minutes in earlier_minutes] + [
        (40_000, 1, make_video_probe_output(0, -5, "0"))
    ]
    calls, polls, probes = [], [], []
    for request_id, (start, minutes, probe_output) in enumerate(tasks):
        calls.append(
            make_call(request_id, "create_task", start, task_id=str(request_id))
        )
        polls += [
            poll(str(request_id), "RUNNING", start),
            poll(str(request_id), "SUCCEEDED", start + minutes),
        ]
        probes.append(
            make_probe(probe_output, request_id=request_id, media_kind="video")
        )
    data_dir = write_tables(
        tmp_path, service_calls=calls, task_polls=polls, prepared_probes=probes
    )
    (prediction,) = task_duration_model(spark, data_dir).collect()
    assert lowest <= prediction.predicted_seconds <= highest
