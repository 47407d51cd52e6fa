"""Preflight tests on a small request queue, covering validation failures and exact output content."""

from __future__ import annotations

import pytest

from takebook.plans.preflight.batch import preflight_batch, preflight_report
from takebook.plans.preflight.prepared import plan_drift, prepared_media
from takebook.plans.preflight.probes import (
    crop_plan,
    image_probe_ingest,
    video_probe_ingest,
)
from takebook.plans.preflight.validation import request_validation
from tests.compare import collect_by_key, read_output_records, read_output_text
from tests.rows import (
    IMAGE,
    VIDEO,
    make_image_probe_output,
    make_media_tables,
    make_probe,
    request,
    make_video_probe_output,
    write_tables,
)

PHONE_IMAGE = "/studio/cast/phone.HEIC"

# Invalid inputs keyed by reject reason, in the order the validation rules are checked.
INVALID_INPUT_CASES = {
    "video_required": {"video_arg": ""},
    "image_required": {"image_arg": None},
    "video_not_found": {"video_arg": "talk.mp4"},
    "image_not_found": {"image_arg": IMAGE.upper()},
    "video_unreadable": {"video_arg": "/silent.mp4"},
    "image_unreadable": {"image_arg": "/blank.jpg"},
    "bad_start": {"trim_start": "-1"},
    "bad_duration": {"trim_duration": "5s"},
    "bad_timeout": {"timeout_minutes": "soon"},
    "empty_clip": {"trim_start": "10"},
    "bad_ratio": {"ratio": "9:16"},
}

EXPECTED_REPORT = """\
Preflight complete.
Source video: 1080x1920, 10.00s, 29.97 fps
Prepared video: 1920x1080, 2.13s
Source image: 3024x4032, heic
Prepared image: 1332x1665, jpeg
Ratio: 1280:720
Auto crop: true
Auto trim: false
Warnings:
- Reference video should be between 3 and 30 seconds. Current duration: 2.13s.
- Reference video is landscape. A vertical talking-head clip usually works better for this test.
"""


@pytest.fixture(scope="module")
def queue(tmp_path_factory) -> str:
    """Requests 1 and 2 are valid. From ID 100, each combines one `INVALID_INPUT_CASES` entry with all later ones."""
    invalid_requests, overrides = [], {}
    for index, invalid_input in reversed(list(enumerate(INVALID_INPUT_CASES.values()))):
        overrides |= invalid_input
        invalid_requests.append(request(100 + index, **overrides))
    dry_run = request(
        2,
        image_arg="./cast//phone.HEIC",
        run_label="Try 2",
        trim_duration="2",
        preflight_only=True,
    )
    return write_tables(
        tmp_path_factory.mktemp("queue"),
        run_requests=[request(1), dry_run, dry_run, *invalid_requests],
        prepared_probes=[
            make_probe(
                make_image_probe_output(10, 10), 1, request_id=1, media_kind="image"
            ),
            make_probe(None, 2, exit_code=1, request_id=1, media_kind="image"),
            make_probe(
                make_video_probe_output(1920, 1080, "2.125", "77", codec_name="h264"),
                request_id=2,
                media_kind="video",
            ),
        ],
        **make_media_tables(
            videos={"/silent.mp4": '{"streams": []}'},
            images={
                "/blank.jpg": make_image_probe_output("<nil>"),
                PHONE_IMAGE: make_image_probe_output(3024, 4032, "heic"),
            },
        ),
    )


def test_rejects_report_first_failed_rule_and_keep_raw_values(spark, queue, tmp_path):
    expected_reasons = dict(enumerate(INVALID_INPUT_CASES, start=100))
    validation_df = request_validation(spark, queue, str(tmp_path))
    assert (
        collect_by_key(validation_df, "request_id", "reject_reason")
        == {1: None, 2: None} | expected_reasons
    )
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/accepted"), "request_id", "image_path"
    ) == {1: IMAGE, 2: PHONE_IMAGE}
    rejects = collect_by_key(
        spark.read.parquet(f"{tmp_path}/rejects"),
        "request_id",
        "reject_reason",
        "trim_duration",
        "ratio",
    )
    assert rejects.keys() == expected_reasons.keys()
    assert rejects[107] == ("bad_duration", "5s", "9:16")


@pytest.mark.parametrize(
    ("ingest", "expected"),
    [
        (video_probe_ingest, {"/silent.mp4": ("no_stream", '{"streams": []}')}),
        (
            image_probe_ingest,
            {"/blank.jpg": ("no_size", make_image_probe_output("<nil>"))},
        ),
    ],
)
def test_invalid_probes_are_quarantined_with_raw_output(
    spark, queue, tmp_path, ingest, expected
):
    ingest(spark, queue, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/rejected_probes")
    assert (
        collect_by_key(quarantine_df, "file_path", "reject_reason", "tool_output")
        == expected
    )


def test_only_converted_images_are_downscaled_before_cropping(spark, queue):
    frames = collect_by_key(
        crop_plan(spark, queue),
        "file_path",
        "frame_width",
        "frame_height",
        "crop_x",
        "crop_y",
    )
    assert frames == {
        IMAGE: (2000, 3050, 260, 216),
        PHONE_IMAGE: (1800, 2400, 234, 132),
    }


def test_failed_probe_falls_back_to_planned_values_not_older_probe(spark, queue):
    actual = collect_by_key(
        prepared_media(spark, queue),
        "request_id",
        "image_measured",
        "image_width",
        "video_seconds",
    )
    assert actual == {1: (False, 1480, 5), 2: (False, 1332, 2.125)}


def test_plan_drift_flags_rotation_but_tolerates_small_duration_difference(
    spark, queue
):
    drift = collect_by_key(
        plan_drift(spark, queue),
        "field_name",
        "planned_value",
        "measured_value",
        "is_turned",
    )
    assert drift == {
        "video_width": (1080, 1920, True),
        "video_height": (1920, 1080, True),
    }


def test_dry_run_report_matches_expected_text(spark, queue, tmp_path):
    lines = collect_by_key(
        preflight_report(spark, queue, str(tmp_path)), "line_no", "line"
    )
    assert lines == dict(enumerate(EXPECTED_REPORT.splitlines(), start=1))
    assert (
        read_output_text(tmp_path / "reports")
        == f"==> request 2 <==\n{EXPECTED_REPORT}"
    )


def test_each_request_is_written_or_quarantined_exactly_once_after_rerun(
    spark, queue, tmp_path
):
    preflight_batch(spark, queue, str(tmp_path))
    preflight_batch(spark, queue, str(tmp_path), model="next_model")
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == len(INVALID_INPUT_CASES)
    assert read_output_text(tmp_path / "reports").endswith(EXPECTED_REPORT)
    assert read_output_text(tmp_path / "checklists").count("# Review Checklist") == 1

    default_run, dry_run = sorted(
        read_output_records(tmp_path / "preflight_records"),
        key=lambda record: record["requestId"],
    )
    assert (
        default_run["ratio"],
        default_run["preparation"]["trimStartSeconds"],
        default_run["warnings"],
    ) == ("720:1280", 2.5, [])
    run_dir = "/studio/runs/2025-07-01T09-05-07-120Z-try-2"
    image_path = f"{run_dir}/prepared-image.jpg"
    video_path = f"{run_dir}/prepared-video.mp4"
    assert dry_run == {
        "requestId": 2,
        "runDir": run_dir,
        "createdAt": "2025-07-01T09:05:07.120Z",
        "sourceVideo": VIDEO,
        "sourceImage": PHONE_IMAGE,
        "preparedImage": image_path,
        "preparedVideo": video_path,
        "preflightOnly": True,
        "model": "next_model",
        "ratio": "1280:720",
        "preparation": {
            "autoCropApplied": True,
            "autoTrimApplied": False,
            "normalizedImageInput": f"{run_dir}/normalized-image.png",
            "trimStartSeconds": 0,
            "trimDurationSeconds": 2,
        },
        "image": {
            "source": dict(
                path=PHONE_IMAGE, width=3024, height=4032, format="heic", sizeBytes=1000
            ),
            "prepared": dict(
                path=image_path, width=1332, height=1665, format="jpeg", sizeBytes=None
            ),
        },
        "video": {
            "source": dict(
                path=VIDEO,
                width=1080,
                height=1920,
                codec="hevc",
                duration=10,
                sizeBytes=2000,
                frameRate=29.97,
            ),
            "prepared": dict(
                path=video_path,
                width=1920,
                height=1080,
                codec="h264",
                duration=2.125,
                sizeBytes=77,
                frameRate=29.97,
            ),
        },
        "warnings": [
            line.removeprefix("- ") for line in EXPECTED_REPORT.splitlines()[-2:]
        ],
    }
