"""Tests that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from time import sleep

import pytest

from takebook.plans.preflight.validation import read_sources, request_validation
from takebook.sources.tables import read_table
from takebook.streaming.requests import (
    BucketedSources,
    stream_preflight,
    stream_work_sessions,
)
from takebook.streaming.runner import Pace
from takebook.streaming.runs import stream_run_status
from takebook.streaming.service import (
    stream_service_errors,
    stream_task_deadlines,
    stream_task_state,
)
from tests.compare import assert_matches_reference_sql, collect_by_key
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    VIDEO,
    add_rows,
    at,
    make_call,
    make_media_tables,
    poll,
    request,
    write_tables,
)

STREAMED_TABLES = {
    stream_preflight: ["run_requests"],
    stream_work_sessions: ["run_requests"],
    stream_run_status: ["run_files"],
    stream_task_state: ["task_polls"],
    stream_service_errors: ["service_calls"],
    stream_task_deadlines: ["service_calls", "task_polls"],
}


@pytest.mark.parametrize("stream", STREAMED_TABLES)
@pytest.mark.parametrize(
    "lost",
    [["commits/*0*"], ["commits/*0*", "_done/*"]],
    ids=["after_writing", "while_writing"],
)
def test_recovers_from_mid_batch_crash_without_data_loss_or_duplicates(
    spark, tmp_path, stream, lost
):
    tables = generate_edge_case_tables(seed=1 + len(lost))
    table_names = STREAMED_TABLES[stream]
    output_dir = tmp_path / "output"
    data_dir = write_tables(
        tmp_path / "data", **tables | {name: tables[name][::3] for name in table_names}
    )
    stream(spark, data_dir, str(output_dir))
    # Simulate a crash by deleting the first batch's commit markers.
    commit_markers = [
        marker for pattern in lost for marker in output_dir.rglob(pattern)
    ]
    assert commit_markers
    for marker in commit_markers:
        marker.unlink()

    for name in table_names:
        add_rows(data_dir, name, tables[name][1::3])
        add_rows(data_dir, name, tables[name][2::3])
    assert_matches_reference_sql(
        stream(spark, data_dir, str(output_dir), Pace(files_per_batch=1)),
        stream.__name__,
        data_dir,
    )


def test_batch_job_in_same_output_dir_preserves_stream_rejects(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", run_requests=[request(1)])
    stream_preflight(spark, data_dir, str(tmp_path))
    request_validation(spark, data_dir, str(tmp_path))
    resumed_df = stream_preflight(spark, data_dir, str(tmp_path))
    assert collect_by_key(resumed_df, "request_id", "reject_reason") == {
        1: "video_not_found"
    }


def test_source_lookup_prunes_partitions_not_referenced_by_batch(
    spark, tmp_path, capsys
):
    media_tables = make_media_tables(
        videos={f"/take-{index}": "{}" for index in range(100)}
    )
    data_dir = write_tables(tmp_path, run_requests=[request(1)], **media_tables)
    videos_df, _ = BucketedSources(read_sources(spark, data_dir), 16).named_by(
        read_table(spark, data_dir, "run_requests")
    )
    assert [row.video_path for row in videos_df.collect()] == [VIDEO]
    videos_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*\(shelf#\d+ = \d+\)", capsys.readouterr().out
    )


def test_late_request_merges_two_sessions(spark, tmp_path):
    def append_and_collect_sessions(*minutes: int) -> dict:
        add_rows(
            tmp_path, "run_requests", [request(minute, minute) for minute in minutes]
        )
        sessions_df = stream_work_sessions(spark, str(tmp_path), f"{tmp_path}/output")
        return collect_by_key(
            sessions_df, "session_start", "session_end", "request_count"
        )

    assert append_and_collect_sessions(0, 60, 91) == {
        at(0): (at(0), 1),
        at(60): (at(60), 1),
        at(91): (at(91), 1),
    }
    assert append_and_collect_sessions(30, 60) == {
        at(0): (at(60), 3),
        at(91): (at(91), 1),
    }
    assert append_and_collect_sessions(-30, 61) == {at(-30): (at(91), 6)}


def test_late_rows_update_task_deadline_status(spark, tmp_path):
    def append_and_collect_statuses(table_name: str, *rows: dict) -> dict:
        add_rows(tmp_path, table_name, list(rows))
        return collect_by_key(
            stream_task_deadlines(spark, str(tmp_path), f"{tmp_path}/output"),
            "task_id",
            "final_status",
        )

    write_tables(
        tmp_path, task_polls=[poll("t", "FAILED", 5), poll("t", "CANCELLED", 26)]
    )
    assert append_and_collect_statuses(
        "service_calls", make_call(1, "create_task", 10, task_id="t")
    ) == {"t": None}
    assert append_and_collect_statuses("task_polls", poll("t", "SUCCEEDED", 25)) == {
        "t": "SUCCEEDED"
    }
    assert append_and_collect_statuses(
        "service_calls", make_call(1, "create_task", 5, task_id="t")
    ) == {"t": "FAILED"}


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path, task_polls=[poll("t", "RUNNING", progress=0.5)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_task_state,
            spark,
            data_dir,
            pace=Pace(watch_every="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_rows(
                data_dir,
                "task_polls",
                [poll("t", "FAILED", 3), poll("t", "RUNNING", 4)],
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_by_key(
        future.result(), "task_id", "task_status", "max_progress"
    ) == {"t": ("FAILED", 0.5)}
