"""Resolve file paths and classify files by extension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    split,
    substring_index,
    when,
)

from takebook.functions.text import map_lookup

# Images with these extensions are converted to PNG before they are cropped.
NORMALIZED_EXTENSIONS = (".heic", ".heif")

# Content types used to serve run files, keyed by extension.
CONTENT_TYPES = {
    ".css": "text/css; charset=utf-8",
    ".html": "text/html; charset=utf-8",
    ".jpeg": "image/jpeg",
    ".jpg": "image/jpeg",
    ".js": "application/javascript; charset=utf-8",
    ".json": "application/json; charset=utf-8",
    ".md": "text/markdown; charset=utf-8",
    ".mp4": "video/mp4",
    ".png": "image/png",
}
DEFAULT_CONTENT_TYPE = "application/octet-stream"

_ALREADY_RESOLVED = r"(?s)^/(?!\.{0,2}(?:/|\z))(?!.*/\.{0,2}(?:/|\z))"


def resolve_path(work_dir: Column, argument: Column) -> Column:
    """Resolve `argument` against `work_dir` to an absolute path. Return null if `argument` is null or empty.

    Empty, '.' and '..' segments are normalized lexically. Most paths have none and skip the `aggregate` call.
    """
    path = when(argument.startswith("/"), argument).when(
        argument != "", concat(work_dir, lit("/"), argument)
    )
    segments = array_remove(array_remove(split(path, "/"), ""), ".")
    resolved = aggregate(
        segments,
        lit(""),
        lambda acc, segment: when(segment == "..", parent_folder(acc)).otherwise(
            concat_ws("/", acc, segment)
        ),
        lambda acc: when(acc == "", "/").otherwise(acc),
    )
    return when(path.rlike(_ALREADY_RESOLVED), path).otherwise(resolved)


def parent_folder(path: Column) -> Column:
    """Return the part of `path` before the last '/', or '' if there is none."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def base_name(path: Column) -> Column:
    """Return the part of `path` after the last '/'."""
    return substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Return the lowercase ASCII extension including the dot, or ''. A file name's leading dot does not count."""
    return lower(regexp_extract(path, r"[^/](\.[A-Za-z0-9]+)\z", 1))


def needs_normalizing(path: Column) -> Column:
    """Return whether an image must be converted before cropping; false for a null path."""
    return coalesce(extension(path).isin(*NORMALIZED_EXTENSIONS), lit(False))


def content_type(path: Column) -> Column:
    """Look up the content type for the extension of `path`."""
    return coalesce(
        map_lookup(extension(path), CONTENT_TYPES), lit(DEFAULT_CONTENT_TYPE)
    )
