"""Tests for every generation outcome and its output records and directories. Error payloads are synthetic."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest
from takebook.plans.generation.calls import upload_uris
from takebook.plans.generation.capacity import task_concurrency, timeout_what_if
from takebook.plans.generation.folders import run_folder_write
from takebook.plans.generation.outcomes import (
    generation_resume,
    generation_run,
    review_checklists,
)
from tests.compare import collect_by_key, read_output_records, read_output_text
from tests.rows import make_call, make_media_tables, poll, request, write_tables

URL = "https://files.example/out.mp4"
DENIED_ERROR = {
    "name": "DeniedError",
    "message": "no credit",
    "status": 403,
    "error": {"code": 7},
    "stack": "at upload",
}
EXPECTED_OUTCOMES = {
    1: "request_failed",
    2: "succeeded",
    3: "task_failed",
    4: "preflight_only",
    5: "no_key",
    6: "pending",
    7: "pending",
    8: "timed_out",
    9: "timed_out",
    10: "timed_out",
    11: "no_output_url",
    12: "download_failed",
    13: "request_failed",
    14: "task_failed",
}


@pytest.fixture(scope="module")
def logs(tmp_path_factory) -> str:
    """Write the input tables. Requests 1 to 3 share the run folder `latest`; the rest use folders named by ID."""
    overrides = {
        4: {"preflight_only": True},
        5: {"has_api_key": None},
        9: {"timeout_minutes": "0.5"},
    }
    requests = [
        request(
            i, i, output_dir=f"runs/{'latest' if i <= 3 else i}", **overrides.get(i, {})
        )
        for i in EXPECTED_OUTCOMES
    ]
    calls = [
        make_call(
            1,
            "upload_image",
            http_status=403,
            error_json=json.dumps(DENIED_ERROR | {"dropped": 1}),
        ),
        make_call(2, "upload_image", 0, error_json='"a first try that failed"'),
        make_call(2, "download", 20),
        make_call(7, "upload_image"),
        make_call(12, "download", 20, http_status=404),
        make_call(
            13, "upload_image", response_json='{"uri": "", "serviceUri": "up://unused"}'
        ),
    ]
    for request_id in (2, 3, 8, 9, 10, 11, 12, 14):
        calls += [
            make_call(request_id, "upload_image"),
            make_call(request_id, "upload_video"),
        ]
        calls += [make_call(request_id, "create_task", task_id=f"t{request_id}")]
    polls = [
        poll("t2", "SUCCEEDED", 16, output=[{"url": URL}], usage=None),
        poll("t3", "FAILED", failure="no face"),
        poll("t3", "SUCCEEDED", 3, output=[URL]),
        poll("t8", "RUNNING"),
        poll("t9", "SUCCEEDED", output=URL),
        poll("t10", "CANCELLED", 16.001),
        poll("t11", "SUCCEEDED", output=[]),
        poll("t12", "SUCCEEDED", output=[URL]),
        poll("t14", "CANCELLED") | {"task_json": "<html>"},
    ]
    tables = {
        "run_requests": [*requests, request(99, ratio="1:1")],
        "service_calls": calls * 2,
        "task_polls": polls,
    }
    return write_tables(
        tmp_path_factory.mktemp("logs"), **tables, **make_media_tables()
    )


def read_files_recursively(root: Path) -> dict[str, str]:
    return {
        str(file.relative_to(root)): file.read_text("utf-8")
        for file in root.rglob("*")
        if file.is_file()
    }


def test_generation_run_writes_outcome_records_idempotently(spark, logs, tmp_path):
    generation_run(spark, logs, str(tmp_path))
    assert (
        collect_by_key(
            generation_run(spark, logs, str(tmp_path)), "request_id", "outcome"
        )
        == EXPECTED_OUTCOMES
    )

    def read_records(table: str) -> list[tuple]:
        records = read_output_records(tmp_path / table)
        return sorted(
            (record.pop("requestId"), record.pop("runDir"), record)
            for record in records
        )

    assert [
        request_id for request_id, _, _ in read_records("preflight_records")
    ] == list(EXPECTED_OUTCOMES)
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/rejects"), "request_id", "reject_reason"
    ) == {99: "bad_ratio"}
    completed_task = {
        "id": "t2",
        "status": "SUCCEEDED",
        "output": [{"url": URL}],
        "usage": None,
    }
    expected_success = {
        "taskId": "t2",
        "outputUrl": URL,
        "completedTask": completed_task,
    }
    assert read_records("success_records") == [
        (2, "/studio/runs/latest", expected_success)
    ]
    denied_error, missing_uri_error = (
        record for _, _, record in read_records("request_failures")
    )
    assert denied_error == DENIED_ERROR
    assert missing_uri_error.keys() == DENIED_ERROR.keys()
    assert "no URI" in missing_uri_error["message"]
    assert [record["failedTask"] for _, _, record in read_records("task_failures")] == [
        {"id": "t3", "status": "FAILED", "failure": "no face"},
        {"id": "t14", "status": "CANCELLED", "answer": "<html>"},
    ]
    assert read_output_text(tmp_path / "checklists").count("# Review Checklist") == 2


def test_resume_does_not_create_duplicate_tasks(spark, logs, tmp_path):
    generation_resume(spark, logs, str(tmp_path))
    generation_resume(spark, logs, str(tmp_path))
    work_list = collect_by_key(
        spark.read.parquet(f"{tmp_path}/work_list"),
        "request_id",
        "next_action",
        "task_id",
        "image_uri",
    )
    assert work_list == {
        6: ("upload_image", None, None),
        7: ("upload_video", None, "up://upload_image"),
        8: ("poll", "t8", "up://upload_image"),
        9: ("download", "t9", "up://upload_image"),
        10: ("close", "t10", "up://upload_image"),
        12: ("download", "t12", "up://upload_image"),
    }


def test_responses_without_uri_are_quarantined(spark, logs, tmp_path):
    upload_uris(spark, logs, str(tmp_path))
    responses = collect_by_key(
        spark.read.parquet(f"{tmp_path}/answers_without_uri"),
        "request_id",
        "response_json",
    )
    assert responses == {13: '{"uri": "", "serviceUri": "up://unused"}'}


def test_checklists_show_task_details_or_that_service_was_not_called(
    spark, logs, tmp_path
):
    checklists = collect_by_key(
        review_checklists(spark, logs, str(tmp_path)), "request_id", "review_md"
    )
    assert (
        f"\n\n## Service\n- Task id: `t2`\n- Output URL: {URL}\n\n## Acceptance checks\n"
        in checklists[2]
    )
    assert (
        "- Auto trim: `true`\n\n## Service\n- The service was not called in this run.\n\n"
        in checklists[4]
    )
    assert all(
        text in read_output_text(tmp_path / "checklists")
        for text in checklists.values()
    )


def test_timeout_what_if_counts_outcomes_per_candidate(spark, logs):
    scenarios_df = timeout_what_if(spark, logs, candidates=[15, 1, 16, 1])
    actual = collect_by_key(
        scenarios_df, "timeout_minutes", "in_time", "lost_successes", "never_finished"
    )
    assert actual == {1: (5, 1, 1), 15: (6, 0, 1), 16: (7, 0, 1)}


def test_adjacent_task_intervals_are_not_concurrent(spark, tmp_path):
    intervals = {
        "a": (0, 5),
        "b": (5, 10),
        "backwards": (7, 6),
        "across": (50, 58),
        "abandoned": (57, 500),
    }
    calls = [
        make_call(1, "create_task", start, task_id=task_id)
        for task_id, (start, _) in intervals.items()
    ]
    polls = [poll(task_id, "FAILED", end) for task_id, (_, end) in intervals.items()]
    hourly_rows = sorted(
        task_concurrency(
            spark, write_tables(tmp_path, service_calls=calls, task_polls=polls)
        ).collect()
    )
    assert [(row.peak_open, row.task_count) for row in hourly_rows] == [(1, 3), (2, 2)]
    assert sum(row.open_seconds for row in hourly_rows) == pytest.approx(
        (5 + 5 + 8 + 15) * 60
    )


def test_shared_run_folder_retains_files_not_overwritten_by_later_requests(
    spark, logs, tmp_path
):
    manifest_df = run_folder_write(spark, logs, str(tmp_path))
    shared_folder_df = manifest_df.filter("run_dir = '/studio/runs/latest'")
    assert collect_by_key(
        shared_folder_df, "file_name", "request_id", "writer_count", "left_over"
    ) == {
        "preflight.json": (3, 3, False),
        "request.failed.json": (1, 1, True),
        "task.json": (2, 1, True),
        "review.md": (2, 1, True),
        "task.failed.json": (3, 1, False),
    }
    files = read_files_recursively(tmp_path / "tree")
    assert files.keys() == {
        f"{row.run_dir[1:]}/{row.file_name}" for row in manifest_df.collect()
    }
    for name in filter(lambda name: name.endswith(".json"), files):
        pretty_json = json.dumps(json.loads(files[name]), indent=2) + "\n"
        if name.endswith("preflight.json"):
            key_or_brace = r'(?m)^ *(?:"\w+"(?= ?:)|[{}])'
            assert re.findall(key_or_brace, files[name]) == re.findall(
                key_or_brace, pretty_json
            ) and files[name].endswith("}\n")
        else:
            assert files[name] == pretty_json

    (tmp_path / "tree/studio/runs/latest/task.json").unlink()
    run_folder_write(spark, logs, str(tmp_path))
    assert read_files_recursively(tmp_path / "tree") == files


def test_run_folder_write_prevents_path_traversal_and_collisions(spark, tmp_path):
    folders = [
        "../../../../up",
        "/",
        "a",
        "a/preflight.json",
        "a%2Fb",
        "a\\b",
        "é" * 300,
        "é" * 301,
        "deep/" * 900,
    ]
    requests = [
        request(request_id, output_dir=folder)
        for request_id, folder in enumerate(folders)
    ]
    run_folder_write(
        spark,
        write_tables(tmp_path / "data", run_requests=requests, **make_media_tables()),
        f"{tmp_path}/out",
    )
    assert len(list((tmp_path / "out/tree").rglob("preflight.json"))) == len(folders)
    assert len(list(tmp_path.rglob("preflight.json"))) == len(folders)
