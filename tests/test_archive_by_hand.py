"""Tests for archive jobs on small inputs with hand-computed expected results. Errors and malformed text are synthetic."""

from __future__ import annotations

import hashlib
import json
import re

import pytest

from takebook import layout
from takebook.layout import (
    OUTPUT_VIDEO,
    PREFLIGHT,
    PREPARED_IMAGE,
    PREPARED_VIDEO,
    REQUEST_FAILED,
    TASK,
    TASK_FAILED,
)
from takebook.plans.archive.audits import (
    preflight_rule_audit,
    run_integrity_audit,
    stalled_runs,
)
from takebook.plans.archive.catalog import record_presence, run_catalog
from takebook.plans.archive.families import asset_families
from takebook.plans.archive.files import artifact_manifest, payload_field_census
from takebook.plans.archive.reviews import acceptance_by_setting, review_queue_sample
from takebook.plans.archive.takes import attempt_changes, best_attempt_per_take
from takebook.plans.archive.trends import failure_causes
from takebook.plans.archive.viewer import (
    run_detail,
    run_list_export,
    run_summary,
    run_warnings,
)
from takebook.session import PREFERRED_SETTINGS, REQUIRED_SETTINGS
from takebook.streaming.runs import stream_run_status
from tests.compare import collect_by_key, collect_unique_rows, read_output_records
from tests.rows import at, make_entry, write_tables


@pytest.fixture
def archive(tmp_path):
    """Return a factory that writes a data directory with every given row duplicated."""
    return lambda *rows: write_tables(tmp_path / "data", run_files=list(rows) * 2)


def review(run_id: str, marks: str, note: str = "") -> dict:
    checkboxes = "".join(f"- [{mark}] Check\n" for mark in marks)
    return make_entry(
        run_id,
        layout.REVIEW,
        f"## Acceptance checks\n{checkboxes}## Failure notes\n- Mouth:{note}",
    )


def result(run_id: str, **preflight_fields) -> list[dict]:
    return [
        make_entry(run_id, PREFLIGHT, preflight_fields),
        make_entry(run_id, TASK, {}),
        make_entry(run_id, OUTPUT_VIDEO),
    ]


def day(day_of_month: int) -> str:
    return f"2025-01-{day_of_month:02d}T00:00:00.000Z"


def test_stalled_runs_report_furthest_stage(spark, archive):
    data_dir = archive(
        make_entry("dry", PREFLIGHT, {"preflightOnly": True}),
        make_entry("failed", TASK_FAILED, {}),
        make_entry("quoted", PREFLIGHT, {"preflightOnly": "true"}, size_bytes=3),
        make_entry("fetched", OUTPUT_VIDEO, size_bytes=0),
        make_entry("fetched", TASK, "{", 2, size_bytes=1),
        make_entry("cut", PREPARED_VIDEO, size_bytes=50),
        make_entry("cut", PREPARED_VIDEO, minute=1, size_bytes=5),
        make_entry("cut", PREPARED_IMAGE, size_bytes=None),
        make_entry("cut", "ql/face.png", size_bytes=2),
        make_entry("cropped", PREPARED_IMAGE),
        make_entry("converted", layout.NORMALIZED_IMAGE),
        make_entry("bare", None, minute=7, size_bytes=4096),
    )
    assert collect_unique_rows(stalled_runs(spark, data_dir)) == {
        ("quoted", "preflight", at(0), 3),
        ("fetched", "downloaded", at(2), 1),
        ("cut", "video_prepared", at(1), 7),
        ("cropped", "image_prepared", at(0), 1),
        ("converted", "image_normalized", at(0), 1),
        ("bare", "folder_only", at(7), 0),
    }


def test_integrity_audit_reports_one_finding_per_inconsistency(spark, archive):
    def make_prepared_run(
        run_id: str, image_bytes: int | None, minute: int = 0
    ) -> list[dict]:
        record = {kind: {"prepared": {"sizeBytes": 9}} for kind in ("image", "video")}
        files = [
            make_entry(run_id, PREPARED_IMAGE, size_bytes=image_bytes),
            make_entry(run_id, PREPARED_VIDEO, size_bytes=9),
        ]
        return [make_entry(run_id, PREFLIGHT, record, minute), *files]

    data_dir = archive(
        *make_prepared_run("sound", None),
        make_entry("sound", TASK, {}),
        make_entry("sound", OUTPUT_VIDEO),
        *make_prepared_run("emptied", 0),
        *make_prepared_run("reused", 9, minute=1),
        make_entry("reused", TASK, {}),
        make_entry("reused", TASK_FAILED, {}),
        make_entry("orphan", REQUEST_FAILED, {}),
        make_entry("orphan", OUTPUT_VIDEO),
        make_entry("half", PREFLIGHT, {}),
        make_entry("half", PREPARED_IMAGE),
    )
    assert collect_unique_rows(run_integrity_audit(spark, data_dir)) == {
        ("emptied", "prepared_size_differs"),
        ("emptied", "empty_artifact"),
        ("reused", "success_without_output"),
        ("reused", "success_and_failure"),
        ("reused", "stale_result"),
        ("orphan", "result_without_preflight"),
        ("orphan", "output_without_success"),
        ("half", "prepared_file_missing"),
    }


def test_preflight_audit_validates_stored_results_against_current_rules(spark, archive):
    def make_preflight(
        run_id: str, video: tuple, image: tuple, **stored_fields
    ) -> dict:
        probe_fields = ["width", "height", "duration"]
        probes = {
            "video": dict(zip(probe_fields, video)),
            "image": dict(zip(probe_fields, image)),
        }
        return make_entry(
            run_id,
            PREFLIGHT,
            {kind: {"prepared": probe} for kind, probe in probes.items()}
            | stored_fields,
        )

    data_dir = archive(
        make_preflight(
            "on the limits", (500, 500, 30), (990, 1100), ratio="960:960", warnings=[]
        ),
        make_preflight(
            "all four",
            (1920, 1080, 2.9),
            (800, 800),
            ratio="720:1280",
            warnings=["one"],
        ),
        make_preflight("unknown", (0, "720"), (), ratio="960:960", warnings=["old"]),
        make_preflight("flat", (), (950, 0)),
    )
    assert collect_unique_rows(preflight_rule_audit(spark, data_dir)) == {
        ("all four", "warning_count", "1", "4"),
        ("all four", "ratio", "720:1280", "1280:720"),
        ("unknown", "warning_count", "1", "0"),
        ("flat", "warning_count", "0", "1"),
    }


def test_acceptance_is_aggregated_over_all_grouping_sets(spark, archive):
    data_dir = archive(
        make_entry(
            "a",
            PREFLIGHT,
            {
                "ratio": "960:960",
                "preparation": {"autoCropApplied": True, "autoTrimApplied": 1},
            },
        ),
        make_entry(
            "b", PREFLIGHT, {"ratio": "1:1", "preparation": {"autoCropApplied": True}}
        ),
        review("a", "xX"),
        review("b", "x "),
        review("unseen", "  "),
    )
    metrics_by_ratio = {
        "960:960": (1, 1, 1.0),
        "unknown": (1, 0, 0.0),
        "all": (2, 1, 0.5),
    }
    assert collect_unique_rows(acceptance_by_setting(spark, data_dir)) == {
        (ratio, crop, trim, *metrics)
        for ratio, metrics in metrics_by_ratio.items()
        for crop in ("true", "all")
        for trim in ("unknown", "all")
    }


def test_review_queue_is_sampled_by_run_id_hash(spark, archive):
    run_ids = [f"run-é{number}" for number in range(25)]
    data_dir = archive(
        *(row for run_id in run_ids for row in result(run_id, ratio="960:960")),
        review(run_ids[0], "  "),
        *result("odd", ratio=1),
        *result("seen"),
        review("seen", " ", note=" soft"),
        make_entry("no video", TASK, {}),
    )
    sampled_ids = sorted(
        run_ids, key=lambda run_id: hashlib.sha256(run_id.encode()).digest()
    )[:20]
    expected = {
        (run_id, "960:960", rank, 25, 1.25)
        for rank, run_id in enumerate(sampled_ids, start=1)
    }
    assert collect_unique_rows(review_queue_sample(spark, data_dir)) == expected | {
        ("odd", "unknown", 1, 1, 1.0)
    }


def test_changes_are_detected_between_consecutive_attempts(spark, archive):
    base_record = {
        "sourceVideo": "take",
        "sourceImage": "face",
        "preparation": {"trimStartSeconds": 1},
    }
    data_dir = archive(
        make_entry("z", PREFLIGHT, base_record | {"createdAt": day(1)}),
        make_entry("z", TASK_FAILED, {}),
        make_entry(
            "a",
            PREFLIGHT,
            base_record
            | {
                "createdAt": day(2),
                "preparation": {"trimStartSeconds": 1.0},
                "ratio": 7,
            },
        ),
        *result(
            "b",
            sourceVideo="take",
            createdAt=day(2),
            preparation={"autoCropApplied": False},
            ratio="",
        ),
        make_entry(
            "undated",
            PREFLIGHT,
            base_record | {"createdAt": "2025-02-30T00:00:00.000Z"},
        ),
    )
    assert collect_unique_rows(attempt_changes(spark, data_dir)) == {
        ("z", "take", 1, "failed", None, None, None, None),
        ("a", "take", 2, "preflight_only", "z", "failed", "", 0),
        (
            "b",
            "take",
            3,
            "succeeded",
            "a",
            "preflight_only",
            "image,crop,trim,ratio",
            4,
        ),
    }


def test_best_attempt_is_ranked_by_checks_warnings_time_and_id(spark, archive):
    data_dir = archive(
        *result("a", sourceVideo="checks", warnings=["w"]),
        review("a", "x "),
        *result("b", sourceVideo="checks"),
        *result("c", sourceVideo="warnings"),
        *result("d", sourceVideo="warnings", warnings=[None], createdAt=day(9)),
        *result("e", sourceVideo="time", createdAt=day(1)),
        *result("f", sourceVideo="time", createdAt="soon"),
        *result("g", sourceVideo="id"),
        *result("h", sourceVideo="id"),
        make_entry("i", PREFLIGHT, {"sourceVideo": "id"}),
        make_entry("j", PREFLIGHT, {"sourceVideo": "never sent"}),
    )
    assert collect_unique_rows(best_attempt_per_take(spark, data_dir)) == {
        ("checks", "a", 1, 1, 2, 2),
        ("warnings", "c", 0, 0, 2, 2),
        ("time", "e", 0, 0, 2, 2),
        ("id", "h", 0, 0, 3, 2),
    }


def test_failures_are_grouped_by_message_with_numbers_masked(spark, archive):
    data_dir = archive(
        make_entry(
            "b",
            REQUEST_FAILED,
            {"status": 429, "name": "Busy", "message": "Wait 30.5s"},
            1,
        ),
        make_entry("b", TASK, {}),
        make_entry("a", REQUEST_FAILED, {"status": 429, "message": "Wait 7.25s"}, 2),
        make_entry("c", REQUEST_FAILED, {"status": "429", "name": ""}),
        make_entry(
            "a",
            TASK_FAILED,
            {"failureCode": None, "status": "FAILED", "failure": "Frame ٣"},
        ),
        make_entry("d", TASK_FAILED, {"failure": 5}),
        make_entry("e", TASK_FAILED, []),
        make_entry(None, TASK_FAILED, {}),
    )
    assert collect_unique_rows(failure_causes(spark, data_dir)) == {
        ("request", "429", "Wait #.#s", 2, at(1), at(2), "a"),
        ("request", "", "", 1, at(0), at(0), "c"),
        ("task", "FAILED", "Frame ٣", 1, at(0), at(0), "a"),
        ("task", "unknown", "", 1, at(0), at(0), "d"),
    }


VIEWER_PREFLIGHT = {
    "ratio": "",
    "sourceVideo": 5,
    "sourceImage": 'f"ace',
    "warnings": ["twice", 3, "twice"],
    "preparation": {
        "trimStartSeconds": 1.2,
        "trimDurationSeconds": 5.0,
        "autoCropApplied": True,
        "autoTrimApplied": 1,
    },
}
LABELS = [
    "Ratio",
    "Source video",
    "Source image",
    "Prepared trim",
    "Auto crop",
    "Auto trim",
]
EXPECTED_SUMMARIES = {
    "a": ["", "—", 'f"ace', "1.2s for 5s", "true", "false"],
    "bare": [*"————", "false", "false"],
}


def test_summaries_and_warnings_have_placeholders(spark, archive):
    data_dir = archive(
        make_entry("a", PREFLIGHT, {"warnings": ["old"]}),
        make_entry("a", PREFLIGHT, VIEWER_PREFLIGHT),
        make_entry("bare", None),
    )
    assert collect_unique_rows(run_summary(spark, data_dir)) == {
        (run_id, index + 1, LABELS[index], value)
        for run_id in EXPECTED_SUMMARIES
        for index, value in enumerate(EXPECTED_SUMMARIES[run_id])
    }
    assert collect_unique_rows(run_warnings(spark, data_dir)) == {
        ("a", 1, "twice", False),
        ("a", 2, None, False),
        ("a", 3, "twice", False),
        ("bare", 0, "No warnings.", True),
    }


def test_run_detail_includes_raw_record_and_pushes_down_run_filter(
    spark, archive, capsys
):
    data_dir = archive(
        make_entry("a", PREFLIGHT, VIEWER_PREFLIGHT | {"model": "left out"}),
        make_entry("a", TASK_FAILED, '{"x": [1.50, null]} '),
        make_entry("a", TASK, "{"),
        make_entry("a", OUTPUT_VIDEO),
        make_entry("bare", PREFLIGHT, {"warnings": None}),
    )
    details_df = run_detail(spark, data_dir, ["a", "A"])
    matched, fallback = (
        details_df.filter(details_df.asked_id == requested_id).first()
        for requested_id in "aA"
    )
    assert matched.summary_text == "\n".join(
        map(": ".join, zip(LABELS, EXPECTED_SUMMARIES["a"]))
    )
    assert (matched.status_label, matched.created_text) == (
        "Failed",
        "Unknown timestamp",
    )
    assert (matched.warnings_text, fallback.warnings_text) == (
        "twice\ntwice",
        "No warnings.",
    )
    assert (matched.output_video_link, matched.payload_text) == (
        "/runs/a/output.mp4",
        '{"x": [1.50, null]} ',
    )
    null_fields = dict.fromkeys(
        [
            "createdAt",
            "preparedVideo",
            "preparedImage",
            "video",
            "image",
            "task",
            "requestFailed",
        ]
    )
    links = dict.fromkeys(
        ["preparedImage", "normalizedImage", "preparedVideo", "review"]
    )
    links["outputVideo"] = "/runs/a/output.mp4"
    extra_fields = {"id": "a", "status": "failed", "taskFailed": {"x": [1.5, None]}}
    assert json.loads(
        matched.run_json
    ) == VIEWER_PREFLIGHT | null_fields | extra_fields | {"files": links}
    assert matched.run_json.startswith('{\n  "id": "a",\n')
    assert (fallback.run_id, json.loads(fallback.run_json)["warnings"]) == ("bare", [])
    details_df.explain("formatted")
    assert re.search(r"PushedFilters: .*In\(run_folder", capsys.readouterr().out)


def test_manifest_resolves_slot_by_name_and_content_type_by_extension(spark, archive):
    expected = {
        OUTPUT_VIDEO: ("output_video", "video/mp4"),
        "ql/output.mp4": (None, "video/mp4"),
        "Review.MD": (None, "text/markdown; charset=utf-8"),
        "ql/.png": (None, "application/octet-stream"),
        "a.png/b": (None, "application/octet-stream"),
    }
    versions = [
        make_entry("r 1", name, minute=minute, size_bytes=minute)
        for name in expected
        for minute in (2, 1)
    ]
    actual = collect_unique_rows(
        artifact_manifest(
            spark,
            archive(*versions, make_entry("r 1", None), make_entry(None, "stray.png")),
        )
    )
    assert actual == {
        ("r 1", name, slot, f"/runs/r 1/{name}", content_type, 2, at(2))
        for name, (slot, content_type) in expected.items()
    }


def test_asset_families_connect_paths_shared_as_video_or_image(spark, archive):
    edges = [
        ("v1", "f1"),
        ("v1", "f1"),
        ("v2", "f1"),
        ("f2", "v2"),
        ("same", "same"),
        ("v1", None),
    ]
    rows = [
        make_entry(str(index), PREFLIGHT, {"sourceVideo": video, "sourceImage": image})
        for index, (video, image) in enumerate(edges)
    ]
    overwritten = make_entry(
        "4", PREFLIGHT, {"sourceVideo": "same", "sourceImage": "f1"}, -1
    )
    expected = {(path, "f1", 4, 4) for path in ("v1", "v2", "f1", "f2")} | {
        ("same", "same", 1, 1)
    }
    assert (
        collect_unique_rows(asset_families(spark, archive(*rows, overwritten)))
        == expected
    )


def bare_session(spark):
    """Create a session without any of the library's settings, like one supplied by an external caller."""
    session = spark.newSession()
    for config_key in REQUIRED_SETTINGS | PREFERRED_SETTINGS:
        session.conf.unset(config_key)
    return session


def test_stream_tracks_latest_versions_with_rocksdb_state_in_unconfigured_session(
    spark, archive, tmp_path
):
    data_dir = archive(
        make_entry("a", TASK, "{", 3),
        make_entry("a", TASK, {}, 1),
        make_entry("a", TASK_FAILED, {}),
        make_entry("a", OUTPUT_VIDEO),
        make_entry("b", PREFLIGHT, {}),
        make_entry("b", TASK, {}),
        make_entry("b", None, minute=9),
        make_entry("c", None),
    )
    assert collect_unique_rows(
        stream_run_status(bare_session(spark), data_dir, f"{tmp_path}/out")
    ) == {
        ("a", False, False, False, True, "failed", True, at(3)),
        ("b", True, True, False, False, "succeeded", False, at(9)),
        ("c", False, False, False, False, "preflight_only", False, at(0)),
    }
    assert "RocksDB" in (tmp_path / "out/run_status/_checkpoint/offsets/0").read_text()


def test_jobs_parse_duplicate_json_keys_consistently_in_unconfigured_session(
    spark, archive, tmp_path
):
    data_dir = archive(make_entry("a", TASK, '{"taskId":"123","x":1,"x":2}'))
    for job in (record_presence, run_catalog):
        assert collect_by_key(
            job(bare_session(spark), data_dir), "run_id", "status"
        ) == {"a": "succeeded"}
    run_list_export(bare_session(spark), data_dir, str(tmp_path))
    assert read_output_records(tmp_path / "run_list")[0]["task"] == {
        "taskId": "123",
        "x": 2,
    }
    field_stats_df = payload_field_census(bare_session(spark), data_dir)
    assert collect_by_key(field_stats_df, "field_path", "record_share") == {
        "taskId": 1,
        "x": 1,
    }
