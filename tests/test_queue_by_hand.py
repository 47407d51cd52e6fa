"""Tests for request queue and service log jobs, using hand-computed expected results and synthetic errors."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta

from takebook.plans.generation.calls import error_envelopes
from takebook.plans.generation.spending import request_funnel, service_usage
from takebook.plans.generation.tasks import task_deadlines, task_output_urls
from takebook.plans.media.library import probe_backlog, unused_media
from takebook.plans.preflight.requests import run_id_assign
from takebook.plans.preflight.validation import reject_messages
from takebook.streaming.service import stream_service_errors
from tests.compare import collect_by_key, collect_unique_rows
from tests.rows import (
    IMAGE,
    VIDEO,
    at,
    make_call,
    listed,
    make_media_tables,
    poll,
    make_probe,
    request,
    make_video_probe_output,
    write_tables,
)


def test_funnel_stage_counts_only_requests_that_passed_previous_stage(spark, tmp_path):
    requests = [request(request_id) for request_id in range(1, 6)] + [
        request(6, preflight_only=True),
        request(7, 24 * 60),
    ]
    calls = [
        make_call(request_id, kind)
        for request_id in (1, 2, 3, 4, 6, 99)
        for kind in ("upload_image", "upload_video")
    ]
    calls += [
        make_call(5, "upload_image"),
        make_call(5, "upload_video", error_json="{}"),
    ]
    calls += [
        make_call(request_id, "create_task", task_id=str(request_id))
        for request_id in (1, 2, 3, 5, 6)
    ]
    calls += [
        make_call(4, "create_task", 2, task_id="1"),
        make_call(2, "download", http_status=300),
    ]
    calls += [make_call(request_id, "download") for request_id in (1, 3, 5)]
    polls = [
        poll("3", "FAILED"),
        *(poll(task_id, "SUCCEEDED", 500) for task_id in "12356"),
    ]
    data_dir = write_tables(
        tmp_path, run_requests=requests * 2, service_calls=calls, task_polls=polls
    )
    funnel_df = request_funnel(spark, data_dir)
    assert collect_unique_rows(funnel_df) == {
        (date(2025, 7, 1), 6, 5, 4, 3, 2, 1),
        (date(2025, 7, 2), 1, 1, 0, 0, 0, 0),
    }


def test_error_payloads_are_normalized_to_envelope_schema(spark, tmp_path):
    complete_error = (
        '{"name": "Busy", "message": "", "status": 429, "stack": "at x", "error": [0]}'
    )
    mistyped_error = (
        '{"name": 1, "message": null, "status": 4.0, "stack": [], "error": null}'
    )
    expected = {
        complete_error: ("Busy", "", 429, "at x", True, "[0]"),
        mistyped_error: ("Error", mistyped_error, None, None, False, None),
        '"a \\"quoted\\" text"': ("Error", 'a "quoted" text', None, None, False, None),
        "socket hang up": ("Error", "socket hang up", None, None, False, None),
    }
    calls = [
        make_call(index, "download", http_status=500, error_json=payload)
        for index, payload in enumerate([*expected, None])
    ]
    envelopes_df = error_envelopes(
        spark, write_tables(tmp_path, service_calls=calls * 2)
    )
    assert collect_by_key(envelopes_df, *envelopes_df.columns[1:]) == dict(
        enumerate(expected.values())
    )


def test_output_url_is_first_url_of_first_terminal_poll(spark, tmp_path):
    cases = [
        ([" a ", "b"], "string_list", " a "),
        ([{"url": "c"}], "object_list", "c"),
        ("d", "string", "d"),
        ("", "string", None),
        ([None, "e"], "none", None),
        ([{"url": 1}], "none", None),
        ({"url": "f"}, "none", None),
    ]
    polls = [
        poll(json.dumps(output), "SUCCEEDED", output=output) for output, _, _ in cases
    ]
    polls += [
        poll('"d"', "SUCCEEDED", 3, output="later"),
        poll("x", "CANCELLED"),
        poll("x", "SUCCEEDED", output="g"),
    ]
    urls_df = task_output_urls(spark, write_tables(tmp_path, task_polls=polls))
    actual = collect_by_key(urls_df, "task_id", "output_shape", "output_url")
    assert actual == {json.dumps(output): (shape, url) for output, shape, url in cases}


def test_task_finishing_exactly_at_deadline_does_not_time_out(spark, tmp_path):
    raw_timeouts = {1: " 2.5 ", 2: "", 3: "-1", 4: None}
    requests = [
        request(request_id, timeout_minutes=timeout)
        for request_id, timeout in raw_timeouts.items()
    ]
    calls = [
        make_call(request_id, "create_task", 1, task_id=str(request_id))
        for request_id in range(1, 6)
    ]
    polls = [
        poll("1", "SUCCEEDED", 3.5),
        poll("2", "FAILED", 1.5),
        poll("3", "CANCELLED", 0),
        poll("4", "RUNNING"),
    ]
    tables = {
        "run_requests": requests,
        "service_calls": calls,
        "task_polls": [*polls, poll("5", "SUCCEEDED", 17)],
    }
    deadlines_df = task_deadlines(spark, write_tables(tmp_path, **tables))
    assert collect_by_key(
        deadlines_df,
        "task_id",
        "timeout_minutes",
        "final_status",
        "elapsed_seconds",
        "timed_out",
    ) == {
        "1": (2.5, "SUCCEEDED", 150, False),
        "2": (0, "FAILED", 30, True),
        "3": (15, "CANCELLED", -60, False),
        "4": (15, None, None, True),
        "5": (15, "SUCCEEDED", 960, True),
    }


def test_run_id_uses_timestamp_and_label_unless_output_dir_is_set(spark, tmp_path):
    requests = [
        request(1, run_label="Ab É--x_!", output_dir=""),
        request(2, run_label="?!"),
        request(3, output_dir="a/../runs//latest/"),
        request(4, output_dir="/studio/runs/latest", work_dir="/elsewhere"),
    ]
    iso_timestamp = "2025-07-01T09:05:07.120Z"
    timestamp_slug = "2025-07-01T09-05-07-120Z"
    assert collect_unique_rows(
        run_id_assign(spark, write_tables(tmp_path, run_requests=requests * 2))
    ) == {
        (
            1,
            iso_timestamp,
            f"{timestamp_slug}-ab---x_",
            f"/studio/runs/{timestamp_slug}-ab---x_",
            1,
        ),
        (2, iso_timestamp, timestamp_slug, f"/studio/runs/{timestamp_slug}", 1),
        (3, iso_timestamp, "latest", "/studio/runs/latest", 2),
        (4, iso_timestamp, "latest", "/studio/runs/latest", 2),
    }


def test_reports_probe_backlog_and_unreferenced_media(spark, tmp_path):
    requests = [
        request(1, 5),
        request(2, 3, video_arg="takes/./talk.mp4", image_arg=VIDEO),
    ]
    requests += [
        request(3, video_arg="/fresh", image_arg="/unlisted"),
        request(4, video_arg="", image_arg=None),
    ]
    unused_files = [listed("/studio/cast/a", 3, -7), listed("/studio/cast/b", 4, -5)]
    unused_files += [listed("/studio/cast/old/c"), listed("d")]
    probes_ending_in_failure = [
        make_probe("", file_path=VIDEO),
        make_probe("", exit_code=1, file_path=VIDEO),
    ]
    data_dir = write_tables(
        tmp_path,
        run_requests=requests * 2,
        media_files=[
            listed(VIDEO),
            listed(IMAGE, minute=-9),
            listed("/fresh", minute=-10),
            *unused_files,
        ],
        video_probes=[*probes_ending_in_failure, make_probe(None, file_path="/fresh")],
        image_probes=[make_probe("", file_path=IMAGE)],
    )
    assert collect_unique_rows(probe_backlog(spark, data_dir)) == {
        (VIDEO, "video", "failed", 2, at(3)),
        (VIDEO, "image", "never_probed", 1, at(3)),
        (IMAGE, "image", "stale", 1, at(5)),
    }
    assert collect_unique_rows(unused_media(spark, data_dir)) == {
        ("/studio/cast", 3, 2, 7, at(-7)),
        ("/studio/cast/old", 1, 1, 1000, at(-100)),
        ("", 2, 1, 1000, at(-100)),
    }


def test_call_is_counted_in_four_sliding_one_hour_windows(spark, tmp_path):
    base_time = datetime(2025, 7, 1, 9, tzinfo=UTC)
    slide_interval = timedelta(minutes=15)
    calls = [
        make_call(1, "download", called_at=base_time, http_status=403, error_json="{}"),
        make_call(
            2,
            "download",
            called_at=base_time + slide_interval - timedelta(microseconds=1),
            http_status=None,
        ),
        make_call(
            3, "download", called_at=base_time + 3 * slide_interval, http_status=429
        ),
    ]
    expected = {-3: (2, 1, 1, 0, 0.5), 0: (3, 1, 1, 1, 1 / 3), 1: (1, 0, 0, 1, 0.0)}
    expected |= {-2: expected[-3], -1: expected[-3], 2: expected[1], 3: expected[1]}
    rates_df = stream_service_errors(
        spark, write_tables(tmp_path, service_calls=calls * 2)
    )
    assert collect_unique_rows(rates_df) == {
        (base_time + offset * slide_interval, "download", *row)
        for offset, row in expected.items()
    }


def test_reject_message_identifies_invalid_option_or_file(spark, tmp_path):
    media_tables = make_media_tables(
        videos={"/mute.mp4": '{"streams": []}'}, images={"/odd.jpg": ""}
    )
    media_tables["image_probes"].append(
        make_probe(None, exit_code=13, file_path="/odd.jpg", tool_error=" denied\n")
    )
    cases = [
        ({"image_arg": ""}, "--image is required.", None),
        (
            {"video_arg": "../it's.mp4"},
            "The video file does not exist: /it's.mp4",
            None,
        ),
        ({"video_arg": "/mute.mp4"}, "No video stream found in /mute.mp4", None),
        (
            {"image_arg": "/odd.jpg"},
            "The image file cannot be read: /odd.jpg",
            " denied\n",
        ),
        (
            {"timeout_minutes": " soon"},
            "--timeoutMinutes must be a non-negative number.",
            " soon",
        ),
        (
            {"trim_start": "10"},
            "Prepared video duration must be greater than zero.",
            None,
        ),
    ]
    requests = [
        request(request_id, **overrides)
        for request_id, (overrides, _, _) in enumerate(cases)
    ]
    messages_df = reject_messages(
        spark,
        write_tables(
            tmp_path, run_requests=[*requests, request(9)] * 2, **media_tables
        ),
    )
    assert collect_by_key(messages_df, "request_id", "message", "detail") == {
        request_id: case[1:] for request_id, case in enumerate(cases)
    }


def test_service_usage_attributes_submitted_seconds_to_exactly_one_outcome(
    spark, tmp_path
):
    probe_outputs = [make_video_probe_output(duration=seconds) for seconds in "1248"]
    probes = [
        make_probe(output, request_id=request_id, media_kind="video")
        for request_id, output in enumerate(probe_outputs)
    ]
    request_id_by_task = {
        "fetched": 0,
        "open": 1,
        "left": 2,
        "failed": 3,
        "again": 3,
        "unmeasured": 4,
        "stranger": 9,
    }
    calls = [
        make_call(request_id, "create_task", task_id=task_id)
        for task_id, request_id in request_id_by_task.items()
    ]
    calls += [
        make_call(7, "download", task_id="fetched"),
        make_call(2, "download", task_id="left", http_status=403),
    ]
    polls = [poll("fetched", "FAILED"), poll("left", "SUCCEEDED", 900)]
    polls += [poll("failed", "FAILED"), poll("again", "CANCELLED")]
    tables = {
        "prepared_probes": probes,
        "service_calls": calls * 2,
        "task_polls": polls,
    }
    usage_df = service_usage(
        spark,
        write_tables(tmp_path, run_requests=list(map(request, range(5))), **tables),
    )
    assert collect_unique_rows(usage_df) == {
        ("/studio", 6, 1, 23, 1, 2, 4, 16, 22 / 23),
        ("unknown", 1, 1, 0, 0, 0, 0, 0, None),
    }
