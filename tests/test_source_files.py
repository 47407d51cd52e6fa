"""Tests for jobs that read the binary content of requested source files, using synthetic videos and images."""

from __future__ import annotations

import struct

import pytest

from takebook.plans.media.portraits import portrait_transcode
from takebook.plans.media.probing import source_probe
from takebook.plans.preflight.probes import video_probe_ingest
from takebook.plans.preflight.replay import quarantine_replay
from takebook.sources.tables import read_table
from tests.compare import collect_by_key, read_output_records
from tests.rows import (
    make_image_probe_output,
    listed,
    make_media_tables,
    make_probe,
    request,
    write_tables,
)
from tests.test_pictures import (
    RGB,
    cut,
    decode_with_spark,
    jpeg,
    noise,
    png,
    make_gradient_image,
)


def box(box_type: bytes, *payloads: bytes) -> bytes:
    return struct.pack(">I4s", 8 + sum(map(len, payloads)), box_type) + b"".join(
        payloads
    )


def build_time_header_box(
    box_type: bytes, timescale: int, ticks: int, wide: bool
) -> bytes:
    return box(
        box_type, struct.pack(">B19xIQ" if wide else ">B11xII", wide, timescale, ticks)
    )


def build_track_box(
    handler_type: bytes, codec_tag: bytes, ticks: int = 240_240, wide: bool = False
) -> bytes:
    sample_description = box(
        b"stsd", struct.pack(">4xI", 1), box(codec_tag, struct.pack(">24xHH", 108, 192))
    )
    time_to_sample = box(b"stts", struct.pack(">4x5I", 2, 200, 1000, 40, 1006))
    headers = build_time_header_box(b"mdhd", 30_000, ticks, wide), box(
        b"hdlr", bytes(8), handler_type
    )
    return box(
        b"trak",
        box(
            b"mdia",
            *headers,
            box(b"minf", box(b"stbl", sample_description, time_to_sample)),
        ),
    )


def build_movie_box(*tracks: bytes, wide: bool = False) -> bytes:
    return box(b"moov", build_time_header_box(b"mvhd", 600, 4805, wide), *tracks)


HEAD = box(b"ftyp", b"isom")
SAMPLES = struct.pack(">I4sQ", 1, b"mdat", 116) + bytes(100)
SAMPLE_MP4 = (
    HEAD
    + SAMPLES
    + build_movie_box(
        build_track_box(b"soun", b"mp4a"), build_track_box(b"vide", b"avc1")
    )
)


def store(
    base_dir, requests: list[dict], files: dict[str, bytes | None], **tables: list[dict]
) -> str:
    tables = make_media_tables() | tables
    tables["media_files"] += map(
        listed, files.keys() - {row["file_path"] for row in tables["media_files"]}
    )
    source_rows = [
        {"file_path": path, "file_bytes": content}
        for path, content in files.items()
        if content is not None
    ]
    return write_tables(
        base_dir / "data", run_requests=requests * 2, source_files=source_rows, **tables
    )


def test_source_probe_inspects_backlog_content_and_writes_separate_logs(
    spark, tmp_path
):
    null_metadata = (None,) * 5
    faststart_mp4 = (
        HEAD
        + build_movie_box(
            build_track_box(b"vide", b"jpeg", ticks=0, wide=True), wide=True
        )
        + SAMPLES
    )
    videos = {
        "/a.webm": (SAMPLE_MP4, "probed", 108, 192, "h264", 8.008333, 29.97),
        "/cut-samples": (
            faststart_mp4[:-9],
            "probed",
            108,
            192,
            "mjpeg",
            8.008333,
            None,
        ),
        "/cut-header": (SAMPLE_MP4[:-1], "unreadable", *null_metadata),
        "/sound": (
            HEAD + build_movie_box(build_track_box(b"soun", b"mp4a")),
            "unreadable",
            *null_metadata,
        ),
        "/picture.mp4": (jpeg(make_gradient_image(8, 8)), "unreadable", *null_metadata),
        "/gone": (None, "missing", *null_metadata),
    }
    images = {
        "/pixelWidth: 1.png": (
            jpeg(make_gradient_image(20, 30)),
            "probed",
            30,
            20,
            "jpeg",
            None,
            None,
        ),
        "/movie.jpg": (SAMPLE_MP4, "unreadable", *null_metadata),
        "/empty": (b"", "unreadable", *null_metadata),
    }
    requests = [request(index, video_arg=path) for index, path in enumerate(videos)]
    requests += [
        request(-index, image_arg=path) for index, path in enumerate(images, start=1)
    ]
    future_dated_probe = make_probe(None, 10**8, exit_code=1, file_path="/a.webm")
    contents = {path: case[0] for path, case in (videos | images).items()}
    data_dir = store(
        tmp_path,
        requests,
        contents,
        video_probes=[*make_media_tables()["video_probes"], future_dated_probe],
    )
    for _ in range(2):
        result_df = source_probe(spark, data_dir, f"{tmp_path}/logs")
    assert collect_by_key(result_df, "file_path", *result_df.columns[2:]) == {
        path: case[1:] for path, case in (videos | images).items()
    }

    probe_log = collect_by_key(
        read_table(spark, f"{tmp_path}/logs", "video_probes"), "probe_id", "exit_code"
    )
    assert (read_table(spark, data_dir, "video_probes").count(), len(probe_log)) == (
        2,
        2 + len(videos),
    )
    ingested = collect_by_key(
        video_probe_ingest(spark, f"{tmp_path}/logs"),
        "file_path",
        "reject_reason",
        "frame_rate",
    )
    assert (ingested["/a.webm"], ingested["/gone"]) == (
        (None, 29.97),
        ("probe_failed", None),
    )


def test_quarantine_replay_releases_requests_once_sources_are_readable(spark, tmp_path):
    requests = [
        request(1, video_arg="/new.mp4", output_dir="/runs/first"),
        request(2, video_arg="/new.mp4", ratio="1:1"),
        request(3, image_arg="/broken.jpg"),
        request(4, ratio="1:1"),
        request(5),
    ]
    data_dir = store(
        tmp_path, requests, {"/new.mp4": SAMPLE_MP4, "/broken.jpg": b"<html>"}
    )
    for _ in range(2):
        result_df = quarantine_replay(spark, data_dir, str(tmp_path))
    assert collect_by_key(
        result_df, *result_df.columns[:5], "trim_start_seconds", "ratio"
    ) == {
        1: (
            "video_unreadable",
            None,
            True,
            "first",
            pytest.approx(1.5041665),
            "720:1280",
        ),
        2: ("video_unreadable", "bad_ratio", False, None, None, None),
        3: ("image_unreadable", "image_unreadable", False, None, None, None),
    }
    assert [
        record["sourceVideo"]
        for record in read_output_records(tmp_path / "released_records")
    ] == ["/new.mp4"]
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/still_rejected"), "request_id", "ratio"
    ) == {2: "1:1", 3: None}


def test_portraits_are_deduplicated_by_source_and_crop(sprawling_spark, tmp_path):
    image = make_gradient_image(90, 70)
    files = {
        "/a.jpg": png(image, RGB),
        "/b.png": jpeg(image),
        "/dot": png(noise(1, 1, 3), RGB),
    }
    files["/cut"] = jpeg(image)[:-2]
    cases = [
        ("/a.jpg", False),
        ("/a.jpg", None),
        ("/a.jpg", True),
        ("/b.png", True),
        ("/b.png", False),
    ]
    cases += [("/dot", True), ("/dot", False), ("/cut", False), ("/gone", False)]
    requests = [
        request(request_id, image_arg=path, no_auto_crop=no_auto_crop)
        for request_id, (path, no_auto_crop) in enumerate(cases)
    ]
    media_tables = make_media_tables(
        images={path: make_image_probe_output() for path, _ in cases}
    )
    data_dir = store(
        tmp_path,
        [*requests, request(99, image_arg="/a.jpg", ratio="?")],
        files,
        **media_tables,
    )
    result_df = portrait_transcode(sprawling_spark, data_dir, str(tmp_path))
    assert result_df.orderBy("request_id").select(
        "outcome", "crop_width", "crop_x", "request_count"
    ).collect() == [
        *[("encoded", 52, 9, 2)] * 2,
        *[("encoded", 70, 0, 1)] * 2,
        ("encoded", 52, 9, 1),
        *[("encoded", 1, 0, 2)] * 2,
        ("undecodable", None, None, None),
        ("missing", None, None, None),
    ]
    channel_means = collect_by_key(
        result_df, "request_id", "red_mean", "green_mean", "blue_mean"
    )
    for request_id, expected_image in {
        0: cut(image),
        2: image,
        3: image,
        4: cut(image),
    }.items():
        assert channel_means[request_id] == pytest.approx(
            tuple(expected_image.mean(axis=(0, 1))), rel=0.01
        )

    portraits = collect_by_key(
        sprawling_spark.read.parquet(f"{tmp_path}/portraits"),
        "portrait_id",
        "jpeg_bytes",
    )
    portrait_ids = collect_by_key(
        sprawling_spark.read.parquet(f"{tmp_path}/request_portraits"),
        "request_id",
        "portrait_id",
    )
    assert len(portraits) == 5 and decode_with_spark(
        sprawling_spark, tmp_path / "jpegs", portraits
    )[portrait_ids[4]].shape == (65, 52, 3)
    quarantine = collect_by_key(
        sprawling_spark.read.parquet(f"{tmp_path}/unusable_portraits"),
        "file_path",
        "problem",
    )
    assert quarantine == {"/cut": "cut_short", "/gone": "missing"}
