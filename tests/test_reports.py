"""Tests for report jobs, using hand-computed expected results and synthetic errors."""

from __future__ import annotations

from datetime import UTC, date, datetime

from takebook import layout
from takebook.plans.archive.files import payload_field_census, storage_usage
from takebook.plans.archive.reviews import review_issue_ranking
from takebook.plans.archive.trends import daily_run_status, warning_impact
from takebook.plans.generation.capacity import service_outages
from takebook.plans.generation.spending import duplicate_submissions
from takebook.plans.generation.tasks import task_phase_times
from takebook.plans.media.library import library_readiness, probe_at_request_time
from tests.compare import collect_by_key
from tests.rows import (
    IMAGE,
    make_call,
    make_entry,
    poll,
    make_probe,
    request,
    make_video_probe_output,
    write_tables,
)


def test_outages_end_at_idle_hour_and_exclude_access_denied_errors(spark, tmp_path):
    statuses_by_hour = {
        0: [500, 429, 200, 200],
        1: [None, 503, 200],
        3: [500] * 3,
        4: [500] * 2,
        5: [403] * 3,
    }
    calls = [
        make_call(
            request_id,
            "download",
            60 * hour,
            http_status=status,
            error_json=None if status == 200 else "{}",
        )
        for hour, statuses in statuses_by_hour.items()
        for request_id, status in enumerate(statuses)
    ]
    outages_df = service_outages(spark, write_tables(tmp_path, service_calls=calls * 2))
    first_start, first_end, second_start, second_end = (
        datetime(2025, 7, 1, hour, tzinfo=UTC) for hour in (9, 11, 12, 13)
    )
    actual = collect_by_key(
        outages_df,
        "outage_start",
        "outage_end",
        "call_count",
        "fault_count",
        "requests_hit",
    )
    assert actual == {
        first_start: (first_end, 7, 4, 2),
        second_start: (second_end, 3, 3, 3),
    }


def test_phase_times_ignore_polls_after_terminal_status(spark, tmp_path):
    statuses = [None, "RUNNING", "RUNNING", "FAILED", "THROTTLED", "SUCCEEDED"]
    polls = [
        poll("polled", status, minute)
        for minute, status in enumerate(statuses, start=2)
    ]
    calls = [
        make_call(1, "create_task", 1, task_id=task_id)
        for task_id in ("polled", "forgotten")
    ]
    phases_df = task_phase_times(
        spark, write_tables(tmp_path, service_calls=calls, task_polls=polls * 2)
    )
    actual = collect_by_key(
        phases_df,
        "task_id",
        "poll_count",
        "was_throttled",
        "waiting_seconds",
        "working_seconds",
    )
    assert actual == {
        "polled": (4, False, 120, 120),
        "forgotten": (0, False, None, None),
    }


def test_duplicate_submissions_match_on_resolved_paths_and_raw_options(spark, tmp_path):
    requests = [
        request(1),
        request(2, image_arg="cast/./face.jpg", no_auto_crop=False),
        request(3, ratio=""),
    ]
    submissions = [(1, "a"), (3, "b"), (2, "c"), (1, "d")]
    calls = [
        make_call(request_id, "create_task", minute, task_id=task_id)
        for minute, (request_id, task_id) in enumerate(submissions)
    ]
    duplicates_df = duplicate_submissions(
        spark, write_tables(tmp_path, run_requests=requests, service_calls=calls)
    )
    actual = collect_by_key(
        duplicates_df, "task_id", "repeat_no", "first_task_id", "gap_seconds"
    )
    assert actual == {"c": (1, "a", 120), "d": (2, "a", 60)}


def test_as_of_lookup_includes_probe_at_exact_request_time(spark, tmp_path):
    first, second, last = (
        make_probe(output, 10 * index, file_path=IMAGE)
        for index, output in enumerate(["a", None, "a"])
    )
    probes = [
        first,
        second,
        last,
        make_probe("failed", 11, exit_code=1, file_path=IMAGE),
    ]
    requests = [request(minute, minute) for minute in (-1, 0, 12, 21)]
    as_of_df = probe_at_request_time(
        spark, write_tables(tmp_path, run_requests=requests, image_probes=probes * 2)
    )
    assert collect_by_key(
        as_of_df,
        "request_id",
        "probe_id",
        "age_seconds",
        "later_probes",
        "changed_since",
    ) == {
        -1: (None, None, 3, None),
        0: (first["probe_id"], 0, 2, False),
        12: (second["probe_id"], 120, 1, True),
        21: (last["probe_id"], 60, 0, False),
    }


def test_median_frame_rate_skips_unknown_rates(spark, tmp_path):
    rates_by_codec = {
        "even": ["24/1", "25/1", "30/1", "60/1", "0/0"],
        "odd": ["24/1", "60/1", "60/1"],
        "none": ["0/0"],
    }
    probes = [
        make_probe(
            make_video_probe_output(codec_name=codec, avg_frame_rate=rate),
            file_path=f"/{codec}/{index}",
        )
        for codec in rates_by_codec
        for index, rate in enumerate(rates_by_codec[codec])
    ]
    readiness_df = library_readiness(spark, write_tables(tmp_path, video_probes=probes))
    actual = collect_by_key(readiness_df, "codec", "file_count", "median_frame_rate")
    assert actual == {"even": (5, 27.5), "odd": (3, 60), "none": (1, None)}


def test_rolling_7_day_success_rate_and_warning_lift(spark, tmp_path):
    runs_by_day = {
        1: (layout.TASK, []),
        7: (layout.TASK_FAILED, ["Short. 1s", "Short. 2s"]),
        8: (layout.TASK_FAILED, []),
    }
    rows = []
    for day, (result_file, warnings) in runs_by_day.items():
        record = {"createdAt": f"2025-01-0{day}T00:00:00.000Z", "warnings": warnings}
        rows += [
            make_entry(str(day), layout.PREFLIGHT, record),
            make_entry(str(day), result_file, {}),
        ]
    data_dir = write_tables(tmp_path, run_files=rows)
    rates = collect_by_key(
        daily_run_status(spark, data_dir), "run_date", "success_rate_7d"
    )
    assert rates == {date(2025, 1, 1): 1, date(2025, 1, 7): 0.5, date(2025, 1, 8): 0}
    impact = collect_by_key(
        warning_impact(spark, data_dir), "warning_kind", "run_count", "lift"
    )
    assert impact == {"Short": (1, 1.5), "(none)": (2, 0.75)}


def test_tied_issues_share_a_rank(spark, tmp_path):
    topics_per_review = [["Mouth", "Mouth", "Angle"], ["Mouth", "Angle", "Light"]]
    reviews = [
        "## Failure notes" + "".join(f"\n- {topic}: bad" for topic in topics)
        for topics in topics_per_review
    ]
    data_dir = write_tables(
        tmp_path,
        run_files=[make_entry(review, layout.REVIEW, review) for review in reviews],
    )
    ranking = collect_by_key(
        review_issue_ranking(spark, data_dir), "issue", "issue_rank", "review_share"
    )
    assert ranking == {"Mouth": (1, 1), "Angle": (1, 1), "Light": (3, 0.5)}


def test_storage_usage_and_field_profile_use_only_latest_file_versions(spark, tmp_path):
    rows = [
        make_entry("a", layout.TASK, {"old": 1}, size_bytes=100),
        make_entry(
            "a",
            layout.TASK,
            {"x.y": 1, "x": {"y": 2.5, "z": {"deep": 1}}},
            1,
            size_bytes=5,
        ),
        make_entry("a", "ql/face.png", size_bytes=None),
        make_entry("b", layout.TASK, {"x": None}, size_bytes=2),
    ]
    data_dir = write_tables(tmp_path, run_files=rows)
    totals_df = storage_usage(spark, data_dir).filter("file_month = 'all'")
    usage = collect_by_key(
        totals_df,
        "file_kind",
        "file_count",
        "run_count",
        "total_bytes",
        "largest_bytes",
    )
    assert usage == {
        "record": (2, 2, 7, 5),
        "preview": (1, 1, 0, None),
        "all": (3, 2, 7, 5),
    }
    field_stats = payload_field_census(spark, data_dir).collect()
    field_shares = {
        (row.field_path, row.json_type): row.record_share for row in field_stats
    }
    assert field_shares == dict.fromkeys(
        [("x", "object"), ("x", "null"), ("x.y", "number"), ("x.z", "object")], 0.5
    )
