"""Run folder layout: file names and JSON record schemas."""

from __future__ import annotations

from pyspark.sql.types import ArrayType

from takebook.functions.strict_json import (
    ANY,
    FLAG,
    INT,
    LONG,
    NUMBER,
    TEXT,
    object_schema,
)

# JSON record files by kind. All except preflight are results of service calls.
PREFLIGHT = "preflight.json"
TASK = "task.json"
REQUEST_FAILED = "request.failed.json"
TASK_FAILED = "task.failed.json"
RECORD_FILES = {
    "preflight": PREFLIGHT,
    "task": TASK,
    "request_failed": REQUEST_FAILED,
    "task_failed": TASK_FAILED,
}
RESULT_KINDS = ("task", "request_failed", "task_failed")
RESULT_FILES = (TASK, REQUEST_FAILED, TASK_FAILED)

# Artifact files by type, and the preview subfolder.
PREPARED_IMAGE = "prepared-image.jpg"
NORMALIZED_IMAGE = "normalized-image.png"
PREPARED_VIDEO = "prepared-video.mp4"
OUTPUT_VIDEO = "output.mp4"
REVIEW = "review.md"
ARTIFACTS = {
    "prepared_image": PREPARED_IMAGE,
    "normalized_image": NORMALIZED_IMAGE,
    "prepared_video": PREPARED_VIDEO,
    "output_video": OUTPUT_VIDEO,
    "review": REVIEW,
}
PREVIEW_FOLDER = "ql/"

_IMAGE_SCHEMA = object_schema(
    path=TEXT, width=INT, height=INT, format=TEXT, sizeBytes=LONG
)
_VIDEO_SCHEMA = object_schema(
    path=TEXT,
    width=INT,
    height=INT,
    codec=TEXT,
    duration=NUMBER,
    sizeBytes=LONG,
    frameRate=NUMBER,
)

PREFLIGHT_SCHEMA = object_schema(
    createdAt=TEXT,
    sourceVideo=TEXT,
    sourceImage=TEXT,
    preparedImage=TEXT,
    preparedVideo=TEXT,
    preflightOnly=FLAG,
    model=TEXT,
    ratio=TEXT,
    preparation=object_schema(
        autoCropApplied=FLAG,
        autoTrimApplied=FLAG,
        normalizedImageInput=TEXT,
        trimStartSeconds=NUMBER,
        trimDurationSeconds=NUMBER,
    ),
    image=object_schema(source=_IMAGE_SCHEMA, prepared=_IMAGE_SCHEMA),
    video=object_schema(source=_VIDEO_SCHEMA, prepared=_VIDEO_SCHEMA),
    warnings=ArrayType(TEXT),
)
TASK_SCHEMA = object_schema(taskId=TEXT, outputUrl=TEXT, completedTask=ANY)
