"""Parse the generation service's response and error payloads, which come in several shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_variant_get, when

from takebook.functions.columns import struct_of
from takebook.functions.strict_json import (
    ANY,
    INT,
    NUMBER,
    TEXT,
    as_type,
    is_present,
    object_schema,
    parse_string,
)
from takebook.functions.text import null_if_empty

# These schemas cover only the fields that are read. Payloads may contain additional fields.
UPLOAD_SCHEMA = object_schema(uri=ANY, serviceUri=TEXT)
ERROR_SCHEMA = object_schema(name=TEXT, message=TEXT, status=INT, error=ANY, stack=TEXT)
POLL_SCHEMA = object_schema(
    status=TEXT, progress=NUMBER, output=ANY, failure=TEXT, failureCode=TEXT
)

# JSON path to the result URL in a completed task's output, keyed by output shape.
OUTPUT_SHAPES = {"string_list": "$[0]", "object_list": "$[0].url", "string": "$"}

DEFAULT_ERROR_NAME = "Error"


def upload_uri(response: Column, raw_payload: Column) -> Column:
    """Extract the URI from an upload response, trying a bare string, `uri`, then `serviceUri`; null if empty.

    `response` is `raw_payload` parsed with `UPLOAD_SCHEMA`.
    """
    return null_if_empty(
        when(response.isNull(), parse_string(raw_payload))
        .when(is_present(response["uri"]), as_type(response["uri"], TEXT))
        .otherwise(response["serviceUri"])
    )


def upload_uri_source(response: Column) -> Column:
    """Return the source that `upload_uri` uses for this response: 'string', 'uri' or 'serviceUri'."""
    return (
        when(response.isNull(), "string")
        .when(is_present(response["uri"]), "uri")
        .otherwise("serviceUri")
    )


def _extract_urls_by_shape(output: Column) -> dict[str, Column]:
    return {
        shape: as_type(try_variant_get(output, path, "variant"), TEXT)
        for shape, path in OUTPUT_SHAPES.items()
    }


def output_url(output: Column) -> Column:
    """Return the URL in a task's output, or null if it is missing or empty."""
    return null_if_empty(coalesce(*_extract_urls_by_shape(output).values()))


def output_shape(output: Column) -> Column:
    """Return the `OUTPUT_SHAPES` key that matches a task's output, or 'none'."""
    shapes = (
        when(url.isNotNull(), shape)
        for shape, url in _extract_urls_by_shape(output).items()
    )
    return coalesce(*shapes, lit("none"))


def error_envelope(error: Column, raw_payload: Column) -> Column:
    """Normalize an error to a struct of `name`, `message`, `status`, `error` (VARIANT) and `stack`.

    `error` is `raw_payload` parsed with `ERROR_SCHEMA`. A missing message falls back to the full
    payload so that no information is lost.
    """
    return struct_of(
        name=coalesce(error["name"], lit(DEFAULT_ERROR_NAME)),
        message=coalesce(error["message"], parse_string(raw_payload), raw_payload),
        status=error["status"],
        error=when(is_present(error["error"]), error["error"]),
        stack=error["stack"],
    )
