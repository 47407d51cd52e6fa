"""Tests for the command-line interface."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

from takebook.cli import build_parser, run
from takebook.registry import all_jobs
from tests.compare import collect_by_key

PROJECT_ROOT = Path(__file__).parents[1]


def test_every_job_is_listed_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = (PROJECT_ROOT / "README.md").read_text("utf-8")
    assert [
        name
        for name in all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_save_does_not_overwrite_existing_directory(spark, sample_dir, tmp_path):
    argv = [
        "timeout_what_if",
        sample_dir,
        "--candidates",
        "1",
        "7",
        "--save",
        f"{tmp_path}/r",
    ]
    options = build_parser().parse_args(argv)
    run(spark, options)
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/r"), "timeout_minutes", "in_time"
    ).keys() == {1, 7}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(spark, options)


def test_job_runs_in_subprocess(sample_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "takebook",
        "video_probe_ingest",
        sample_dir,
        "--output-dir",
        str(tmp_path),
    ]
    stdout = subprocess.run(
        command,
        cwd=PROJECT_ROOT,
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    ).stdout
    assert "frame_rate" in stdout
    assert {folder.name for folder in tmp_path.iterdir()} == {
        "probes",
        "rejected_probes",
    }
