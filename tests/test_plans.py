"""Tests for the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest

from takebook.registry import all_jobs


@pytest.fixture
def plan_of(sprawling_spark, odd_dir, capsys):
    def explain_job(job_name: str) -> str:
        all_jobs()[job_name](sprawling_spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "record_presence",
        "run_summary",
        "run_integrity_audit",
        "nearest_ratio",
        "error_envelopes",
    ],
)
def test_plan_has_single_scan_shuffle_and_json_parse(plan_of, name):
    plan = plan_of(name)
    assert (
        steps(plan).count("Scan"),
        steps(plan).count("Exchange"),
        plan.count("from_json"),
    ) == (1, 1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "quality_warnings",
        "request_funnel",
        "task_phase_times",
        "best_attempt_per_take",
        "probe_backlog",
    ],
)
def test_large_tables_avoid_broadcast_cartesian_single_partition_and_python_udfs(
    plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|InArrow", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "bulky_column"),
    [
        ("storage_usage", "file_text"),
        ("task_deadlines", "_json"),
        ("probe_backlog", "tool_output"),
    ],
)
def test_unused_large_columns_are_pruned(plan_of, name, bulky_column):
    assert bulky_column not in plan_of(name)


def test_filters_are_pushed_down_to_file_scan(plan_of):
    assert "EqualTo(file_name,review.md)" in plan_of("review_verdicts")
    assert "EqualTo(call_kind,create_task)" in plan_of("timeout_what_if")


def test_review_sample_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of("review_queue_sample"))
