"""Tests for record selection and catalog job output on hand-built archives. Malformed text is synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import date
from unittest import mock

import pytest

from takebook import layout
from takebook.plans.archive.advice import (
    change_effects,
    next_attempt_plan,
    portrait_scorecard,
)
from takebook.plans.archive.catalog import (
    CorruptRecordsError,
    catalog_compaction,
    corrupt_records,
    run_catalog,
)
from takebook.plans.archive.families import run_lineage
from takebook.plans.archive.refresh import filter_by_sync_month, catalog_refresh
from takebook.plans.archive.reviews import review_verdicts
from takebook.plans.archive.takes import take_coverage
from takebook.plans.archive.trends import run_status_history
from takebook.plans.archive.viewer import (
    newest_runs,
    run_api_payload,
    run_list_export,
    run_select,
)
from takebook.sources.batch_tables import KeyedTable
from takebook.sources.tables import read_table
from tests.compare import (
    assert_matches_reference_sql,
    collect_by_key,
    read_output_records,
)
from tests.rows import add_rows, at, make_entry, write_tables

MINUTES_PER_MONTH = 31 * 24 * 60


def make_attempt(
    run_id: str, take: str, start: float, duration: float, outcome: str | None = None
) -> list[dict]:
    """Build the archive rows for one run.

    The run succeeds unless `outcome` is 'dry' or 'failed'; ' ' or 'x' also sets its single review checkbox.
    The take lasts 60 seconds if its name contains "60", otherwise 12.
    """
    record = {
        "createdAt": "2025-01-01T00:00:00.000Z",
        "sourceVideo": take,
        "sourceImage": "face",
        "preparation": {"trimStartSeconds": start, "trimDurationSeconds": duration},
        "video": {"source": {"duration": 60 if "60" in take else 12}},
    }
    review = (
        f"## Acceptance checks\n- [{outcome}] Mouth\n## Next step\n- [x] Go on"
        if outcome in (" ", "x")
        else None
    )
    result = make_entry(
        run_id,
        {"dry": None, "failed": layout.TASK_FAILED}.get(outcome, layout.TASK),
        {},
    )
    return [
        make_entry(run_id, layout.PREFLIGHT, record),
        result,
        make_entry(run_id, layout.REVIEW, review),
    ]


def write_archive(data_dir, attempts: list[tuple]) -> str:
    rows = [
        row
        for index, attempt in enumerate(attempts)
        for row in make_attempt(f"{index:02d}", *attempt)
    ]
    return write_tables(data_dir, run_files=rows)


def test_status_and_payload_for_every_record_combination(spark, tmp_path):
    combos = [
        combo
        for size in range(5)
        for combo in itertools.combinations(layout.RECORD_FILES, size)
    ]
    files = itertools.product(combos, layout.RECORD_FILES.items())
    rows = [
        make_entry(str(combo), name, {"is": kind} if kind in combo else "{")
        for combo, (kind, name) in files
    ]
    data_dir = write_tables(tmp_path, run_files=rows)
    statuses = collect_by_key(run_catalog(spark, data_dir), "run_id", "status")
    payloads = collect_by_key(
        run_api_payload(spark, data_dir), "run_id", "payload_text"
    )
    for combo in combos:
        expected_kind = next(
            (
                kind
                for kind in ("task", "request_failed", "task_failed")
                if kind in combo
            ),
            None,
        )
        assert statuses[str(combo)] == {
            "task": "succeeded",
            None: "preflight_only",
        }.get(expected_kind, "failed")
        assert json.loads(payloads[str(combo)]).get("is") == expected_kind


def test_pretty_printing_preserves_payload_values(spark, odd_dir):
    payloads_df = run_api_payload(spark, odd_dir)
    assert_matches_reference_sql(
        payloads_df.drop("payload_pretty"), "shown_payloads", odd_dir
    )
    for text, pretty in collect_by_key(
        payloads_df, "run_id", "payload_text", "payload_pretty"
    ).values():
        assert pretty == json.dumps(
            json.loads(text), indent=2, ensure_ascii=text.isascii()
        )


def test_corrupt_record_is_quarantined_and_run_stays_in_catalog(spark, tmp_path):
    valid_entry = make_entry("a", layout.TASK, {"taskId": "old"})
    payload = '{"unknown": [1, null]}'
    preflight = make_entry(
        "a",
        layout.PREFLIGHT,
        {"image": {"source": {"width": 5, "height": "5"}}, "warnings": ["w"]},
    )
    rows = [
        valid_entry,
        make_entry("a", layout.TASK, '{"taskId": "ne', 1),
        make_entry("a", layout.TASK_FAILED, payload),
        preflight,
    ]
    data_dir = write_tables(tmp_path / "data", run_files=rows)
    assert collect_by_key(
        run_catalog(spark, data_dir, str(tmp_path)), "run_id", "status", "task_id"
    ) == {"a": ("failed", None)}
    catalog_row = spark.read.parquet(f"{tmp_path}/catalog").first()
    assert (catalog_row.image.source.width, catalog_row.image.source.height) == (
        5,
        None,
    )
    assert (catalog_row.warnings, catalog_row.task_failed_payload) == (["w"], payload)
    quarantine = collect_by_key(
        spark.read.parquet(f"{tmp_path}/corrupt_records"),
        "file_text",
        "problem",
        "restore_entry_id",
    )
    assert quarantine == {'{"taskId": "ne': ("malformed", valid_entry["entry_id"])}

    with pytest.raises(CorruptRecordsError, match="1 record files"):
        corrupt_records(spark, data_dir, strict=True)
    add_rows(data_dir, "run_files", [make_entry("a", layout.TASK, {}, 2)])
    assert corrupt_records(spark, data_dir, strict=True).isEmpty()


@mock.patch("takebook.plans.archive.viewer.RUNS_PER_FILE", 2)
def test_run_list_is_exported_in_order_and_supports_pagination(
    sprawling_spark, tmp_path
):
    run_ids = ["b", "a", "_x", "B", "2025-02", "2025-01", "-x"]
    rows = [make_entry(run_id, None) for run_id in run_ids] + [
        make_entry("a", layout.TASK, {"x": None}),
        make_entry("a", "output.mp4"),
    ]
    data_dir = write_tables(tmp_path / "data", run_files=rows)
    ranks = collect_by_key(
        run_list_export(sprawling_spark, data_dir, str(tmp_path)),
        "run_id",
        "locale_rank",
    )
    assert sorted(run_ids, key=ranks.get) == [
        "B",
        "b",
        "a",
        "2025-02",
        "2025-01",
        "-x",
        "_x",
    ]
    empty_run, succeeded_run, *_ = exported_runs = read_output_records(
        tmp_path / "run_list"
    )
    assert [run["run_id"] for run in exported_runs] == run_ids
    assert (empty_run["warnings"], empty_run["ratio"], empty_run["task"]) == (
        [],
        None,
        None,
    )
    assert empty_run["files"] == dict.fromkeys(layout.ARTIFACTS)
    assert (succeeded_run["task"], succeeded_run["files"]["output_video"]) == (
        {"x": None},
        "/runs/a/output.mp4",
    )

    assert [
        run.run_id
        for run in newest_runs(sprawling_spark, data_dir, 3, below="a").collect()
    ] == run_ids[2:5]
    selected_runs = collect_by_key(
        run_select(sprawling_spark, data_dir, ["a", "A", ""]),
        "asked_id",
        "run_id",
        "is_match",
    )
    assert selected_runs == {"a": ("a", True), "A": ("b", False), "": ("b", False)}


def test_recompaction_moves_reused_folder_to_new_day_partition(spark, tmp_path):
    first, second = ({"createdAt": f"2025-01-0{day}T23:59:59.999Z"} for day in (1, 2))
    data_dir = write_tables(
        tmp_path / "data",
        run_files=[
            make_entry("latest", layout.PREFLIGHT, first),
            make_entry("bare", None),
        ],
    )
    catalog_compaction(spark, data_dir, str(tmp_path))
    add_rows(data_dir, "run_files", [make_entry("latest", layout.PREFLIGHT, second, 1)])
    counts_by_day = collect_by_key(
        catalog_compaction(spark, data_dir, str(tmp_path)), "created_day", "run_count"
    )
    assert counts_by_day == {"2025-01-02": 1, "unknown": 1}
    assert {partition.name for partition in tmp_path.glob("catalog_by_day/*=*")} == {
        f"created_day={day}" for day in counts_by_day
    }


def test_refresh_resumes_from_first_incomplete_batch(spark, odd_dir, tmp_path):
    original_upsert = KeyedTable.upsert
    batch_labels = []

    def fail_on_third_upsert(table, df, label):
        if table.path.endswith("refreshed_catalog"):
            batch_labels.append(label)
            if len(batch_labels) == 3:
                raise InterruptedError
        original_upsert(table, df, label)

    with mock.patch.object(KeyedTable, "upsert", fail_on_third_upsert):
        with pytest.raises(Exception, match="InterruptedError"):
            catalog_refresh(spark, odd_dir, str(tmp_path))
        catalog_refresh(spark, odd_dir, str(tmp_path))
        assert_matches_reference_sql(
            catalog_refresh(spark, odd_dir, str(tmp_path)), "catalog_refresh", odd_dir
        )
    assert batch_labels == sorted([*set(batch_labels), batch_labels[2]])


def test_refresh_writes_only_affected_runs_and_accepts_late_rows(spark, tmp_path):
    rows = [
        make_entry("a", layout.TASK, {}, 5),
        make_entry("b", None),
        make_entry("b", layout.TASK_FAILED, {}, MINUTES_PER_MONTH),
    ]
    data_dir = write_tables(tmp_path / "data", run_files=rows)
    catalog_refresh(spark, data_dir, str(tmp_path))

    add_rows(
        data_dir,
        "run_files",
        [make_entry("a", layout.TASK, "", 1, synced_at=at(2 * MINUTES_PER_MONTH))],
    )
    refreshed = collect_by_key(
        catalog_refresh(spark, data_dir, str(tmp_path)),
        "run_id",
        "status",
        "last_month",
    )
    assert refreshed == {
        "a": ("succeeded", date(2025, 9, 1)),
        "b": ("failed", date(2025, 8, 1)),
    }
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/refreshed_catalog/*2025-09*"),
        "run_id",
        "file_count",
    ) == {"a": 1}

    add_rows(data_dir, "run_files", [make_entry("b", "notes.txt")])
    assert_matches_reference_sql(
        catalog_refresh(spark, data_dir, str(tmp_path)), "catalog_refresh", data_dir
    )


def test_refresh_reads_only_new_files_and_pushes_down_month_filter(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path / "data", run_files=[make_entry("a", layout.TASK, {})]
    )
    filter_by_sync_month(
        read_table(spark, data_dir, "run_files"), date(2025, 12, 1)
    ).explain("formatted")
    assert "LessThan(synced_at,2026-01-01" in capsys.readouterr().out

    catalog_refresh(spark, data_dir, str(tmp_path))
    for processed_file in tmp_path.glob("data/run_files.parquet/*.parquet"):
        processed_file.write_bytes(b"unreadable from now on")
    assert collect_by_key(
        catalog_refresh(spark, data_dir, str(tmp_path)), "run_id", "file_count"
    ) == {"a": 1}
    add_rows(data_dir, "run_files", [make_entry("a", "notes.txt")])
    assert collect_by_key(
        catalog_refresh(spark, data_dir, str(tmp_path)), "status", "file_count"
    ) == {"succeeded": 2}


def test_corrupt_overwrite_reverts_status_until_repaired(spark, tmp_path):
    writes = [
        (None, None),
        (layout.TASK_FAILED, {}),
        *((layout.TASK, text) for text in ("{}", "{}", "{", "{}")),
    ]
    data_dir = write_tables(
        tmp_path,
        run_files=[
            make_entry("a", *write, minute) for minute, write in enumerate(writes)
        ],
    )
    assert collect_by_key(
        run_status_history(spark, data_dir),
        "period_no",
        "status",
        "valid_from",
        "valid_to",
    ) == {
        1: ("preflight_only", at(0), at(1)),
        2: ("failed", at(1), at(2)),
        3: ("succeeded", at(2), at(4)),
        4: ("failed", at(4), at(5)),
        5: ("succeeded", at(5), None),
    }


def test_large_checklist_is_parsed_completely(spark, tmp_path):
    text = "## Acceptance checks\r\n" + "- [x] fine\r\n" * 200_000
    text += " ## Failure notes\n- Mouth:" + " " * 100_000 + "soft"
    verdicts_df = review_verdicts(
        spark, write_tables(tmp_path, run_files=[make_entry("a", layout.REVIEW, text)])
    )
    assert collect_by_key(
        verdicts_df, "run_id", "checks_passed", "note_count", "verdict"
    ) == {"a": (200_000, 1, "accepted")}


def test_coverage_merges_overlapping_and_adjacent_intervals(spark, tmp_path):
    intervals = [
        (0, 10),
        (1, 1),
        (3, 1),
        (10, 1),
        (10, 1),
        (11.5, 1),
        (-1, 50),
        (11, 0),
    ]
    rows = [
        row
        for index, interval in enumerate(intervals)
        for row in make_attempt(str(index), "take", *interval)
    ]
    coverage_df = take_coverage(spark, write_tables(tmp_path, run_files=rows))
    actual = collect_by_key(
        coverage_df, "stretch_no", "from_seconds", "to_seconds", "run_count"
    )
    assert actual == {1: (0, 11, 5), 2: (11.5, 12.5, 1)}


def test_next_attempt_plan_recommends_single_change(spark, tmp_path):
    attempts = [
        ("long", 1, 9, " "),
        ("room behind", 0, 5, " "),
        ("room behind", 2, 5),
        ("room ahead", 6, 5, " "),
        ("used up", 0, 12, " "),
        ("used up", 3.5, 5, " "),
        ("done", 0, 5, "x"),
        ("done", 0, 9, " "),
        ("unseen", 0, 9),
        ("both ends of 60", 0, 5, " "),
        ("both ends of 60", 55, 5, " "),
        ("gap behind of 60", 55, 5, " "),
        ("gap behind of 60", 8, 5, " "),
        ("middle known", 3.5, 5, " "),
        ("middle known", 0, 12, " "),
    ]
    plans_df = next_attempt_plan(spark, write_archive(tmp_path, attempts))
    assert collect_by_key(
        plans_df,
        "source_video",
        "change",
        "trim_start_seconds",
        "trim_duration_seconds",
        "source_image",
    ) == {
        "long": ("shorter_clip", 3, 5, "face"),
        "room behind": ("other_timing", 7, 5, "face"),
        "room ahead": ("other_timing", 1, 5, "face"),
        "used up": ("other_portrait", 3.5, 5, None),
        "both ends of 60": ("other_timing", 50, 5, "face"),
        "gap behind of 60": ("other_timing", 13, 5, "face"),
        "middle known": ("other_portrait", 0, 12, None),
    }


def test_change_effects_count_only_retries_after_bad_result(spark, tmp_path):
    attempts = [
        (0, 9, " "),
        (0, 9, " "),
        (2, 5, "dry"),
        (2, 5, "x"),
        (3, 5, " "),
        (4, 5),
    ]
    data_dir = write_archive(tmp_path, [("take", *attempt) for attempt in attempts])
    effects = collect_by_key(
        change_effects(spark, data_dir),
        "changes",
        "retry_count",
        "judged_count",
        "good_rate",
    )
    assert effects == {"": (1, 1, 0), "trim": (2, 1, 1)}
    scores = collect_by_key(
        portrait_scorecard(spark, data_dir),
        "source_image",
        "judged_count",
        "good_rate",
        "assured_rate",
    )
    assert scores == {"face": (4, 0.25, pytest.approx(0.0456 * 0.5655, abs=1e-4))}


@pytest.mark.parametrize(("last", "good_rate"), [(None, None), ("x", 0.9)])
def test_unreviewed_results_do_not_lower_portrait_score(
    spark, tmp_path, last, good_rate
):
    data_dir = write_archive(
        tmp_path, [("take", 0, 5, outcome) for outcome in ["failed", *[None] * 8, last]]
    )
    scores = collect_by_key(
        portrait_scorecard(spark, data_dir), "source_image", "success_rate", "good_rate"
    )
    assert scores == {"face": (0.9, good_rate)}


def test_lineage_ignores_parent_folder_reused_later(spark, tmp_path):
    sources = {
        "root": ("latest", "none"),
        "child": ("latest", "root"),
        "latest": ("child", "root"),
    }
    rows = []
    for day, (run_id, (video, image)) in enumerate(sources.items(), start=1):
        record = {
            "sourceVideo": f"/runs/{video}/output.mp4",
            "sourceImage": f"/w/runs/{image}/face.jpg",
        }
        rows.append(
            make_entry(
                run_id,
                layout.PREFLIGHT,
                record | {"createdAt": f"2025-01-0{day}T00:00:00.000Z"},
            )
        )
    lineage = collect_by_key(
        run_lineage(spark, write_tables(tmp_path, run_files=rows)),
        "run_id",
        "parent_run_id",
        "depth",
    )
    assert lineage == {"root": (None, 0), "child": ("root", 1), "latest": ("child", 2)}
