"""Row factories for the input tables, with defaults for columns that a test does not set. All data is synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from takebook.sources.tables import SCHEMAS, table_path

START = datetime(2025, 7, 1, 9, 5, 7, 120_999, tzinfo=UTC)
VIDEO = "/studio/takes/talk.mp4"
IMAGE = "/studio/cast/face.jpg"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = itertools.count(1)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def add_rows(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table atomically, so that a running stream never reads a partial file."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"part-{next(_ids):09d}.parquet")


def write_tables(data_dir: Path, parts: int = 1, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name, part in itertools.product(SCHEMAS, range(parts)):
        add_rows(data_dir, table_name, tables.get(table_name, [])[part::parts])
    return str(data_dir)


def request(request_id: int, minute: float = 0, **typed) -> dict:
    defaults = {
        "work_dir": "/studio",
        "video_arg": VIDEO,
        "image_arg": IMAGE,
        "has_api_key": True,
    }
    return {"request_id": request_id, "requested_at": at(minute)} | defaults | typed


def listed(file_path: str, size_bytes: int = 1000, minute: float = -100) -> dict:
    return {"file_path": file_path, "size_bytes": size_bytes, "modified_at": at(minute)}


def make_video_probe_output(
    width=1080, height=1920, duration="10.0", size="2000", **stream_fields
) -> str:
    defaults = {
        "codec_name": "hevc",
        "r_frame_rate": "30/1",
        "avg_frame_rate": "30000/1001",
    }
    streams = [{"width": width, "height": height} | defaults | stream_fields]
    return json.dumps(
        {"streams": streams, "format": {"duration": duration, "size": size}}
    )


def make_image_probe_output(width=2000, height=3050, image_format="jpeg") -> str:
    return f"/some/file\n  pixelWidth: {width}\n  pixelHeight: {height}\n  format: {image_format}\n"


def make_probe(
    tool_output: str | None, minute: float = -10, exit_code: int = 0, **key_columns
) -> dict:
    """Build a row for any probe log. `key_columns` holds either `file_path`, or `request_id` and `media_kind`."""
    return dict(
        key_columns,
        probe_id=next(_ids),
        probed_at=at(minute),
        exit_code=exit_code,
        tool_output=tool_output,
    )


def make_media_tables(
    videos: dict[str, str] | None = None, images: dict[str, str] | None = None
) -> dict[str, list[dict]]:
    """Build the three media tables for the default video and image, plus any given as {path: probe output}."""
    videos, images = {VIDEO: make_video_probe_output()} | (videos or {}), {
        IMAGE: make_image_probe_output()
    } | (images or {})
    return {
        "media_files": [listed(path) for path in videos | images],
        "video_probes": [
            make_probe(output, file_path=path) for path, output in videos.items()
        ],
        "image_probes": [
            make_probe(output, file_path=path) for path, output in images.items()
        ],
    }


def make_call(request_id: int, call_kind: str, minute: float = 1, **values) -> dict:
    response_json = (
        json.dumps({"uri": f"up://{call_kind}"})
        if call_kind.startswith("upload")
        else None
    )
    defaults = {
        "called_at": at(minute),
        "http_status": 200,
        "response_json": response_json,
    }
    return (
        {"call_id": next(_ids), "request_id": request_id, "call_kind": call_kind}
        | defaults
        | values
    )


def poll(
    task_id: str, task_status: str | None, minute: float = 2, **task_fields
) -> dict:
    task_json = json.dumps({"id": task_id, "status": task_status} | task_fields)
    poll_columns = {
        "polled_at": at(minute),
        "received_at": at(minute),
        "task_status": task_status,
        "task_json": task_json,
    }
    return {"poll_id": next(_ids), "task_id": task_id} | poll_columns


def make_entry(
    run_folder: str | None,
    file_name: str | None,
    content: object = None,
    minute: float = 0,
    **values,
) -> dict:
    """Build a row for one version of an archived file. `content` is serialized as JSON unless it is a string or None."""
    text = (
        content
        if content is None or isinstance(content, str)
        else json.dumps(content, indent=2)
    )
    defaults = {
        "size_bytes": len(text or "?"),
        "modified_at": at(minute),
        "synced_at": at(minute),
        "file_text": text,
    }
    return (
        {"entry_id": next(_ids), "run_folder": run_folder, "file_name": file_name}
        | defaults
        | values
    )
