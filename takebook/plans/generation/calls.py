"""Parse upload responses and errors from individual service calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, to_json, when

from takebook.functions.payloads import (
    ERROR_SCHEMA,
    UPLOAD_SCHEMA,
    error_envelope,
    upload_uri,
    upload_uri_source,
)
from takebook.functions.strict_json import with_parsed_object
from takebook.registry import job
from takebook.sources.sinks import write_table
from takebook.sources.storage import resolve_output_folder
from takebook.sources.tables import read_table

# Call kinds, in the order a request makes them.
UPLOAD_IMAGE = "upload_image"
UPLOAD_VIDEO = "upload_video"
CREATE_TASK = "create_task"
DOWNLOAD = "download"
CALL_KINDS = (UPLOAD_IMAGE, UPLOAD_VIDEO, CREATE_TASK, DOWNLOAD)

CALL_ORDER = ("called_at", "call_id")

HTTP_DENIED = 403
HTTP_THROTTLED = 429
HTTP_SERVER_ERROR = 500


def is_http_success(status: Column) -> Column:
    """Return whether the HTTP status is 2xx; false if there was no response."""
    return coalesce(status.between(200, 299), lit(False))


def is_answered_upload() -> Column:
    """Return whether a call is an upload that completed without an error."""
    return col("call_kind").isin(UPLOAD_IMAGE, UPLOAD_VIDEO) & isnull("error_json")


def with_upload_uri(calls: DataFrame) -> DataFrame:
    """Add `upload_uri` and `uri_source`; both are null unless the call is an upload that returned a URI."""
    response_json = when(is_answered_upload(), col("response_json"))
    # Skip bare strings: they are common, and each would incur an exception in the JSON object parser.
    object_candidate = when(response_json.contains("{"), response_json)
    return (
        with_parsed_object(calls, "answer", object_candidate, UPLOAD_SCHEMA)
        .withColumn("upload_uri", upload_uri(col("answer"), response_json))
        .withColumn(
            "uri_source",
            when(isnotnull("upload_uri"), upload_uri_source(col("answer"))),
        )
    )


def with_error_envelope(df: DataFrame) -> DataFrame:
    """Add an `envelope` struct parsed from `error_json`."""
    error_json = col("error_json")
    parsed_df = with_parsed_object(df, "envelope", error_json, ERROR_SCHEMA)
    return parsed_df.withColumn("envelope", error_envelope(col("envelope"), error_json))


@job
def upload_uris(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the URI, and its location in the response, for each upload that completed without an error.

    Writes `uploads` and the quarantine table `answers_without_uri`.
    """
    output_folder = resolve_output_folder(spark, output_dir, "upload_uris")
    uploads = (
        read_table(spark, data_dir, "service_calls")
        .filter(is_answered_upload())
        .dropDuplicates(["call_id"])
    )
    id_columns = ["call_id", "request_id", "call_kind"]
    response_without_uri = when(isnull("upload_uri"), col("response_json")).alias(
        "response_json"
    )
    parsed_uploads = with_upload_uri(uploads).select(
        *id_columns, "upload_uri", "uri_source", response_without_uri
    )
    written_uploads = write_table(parsed_uploads, f"{output_folder}/uploads")
    uploads_without_uri = written_uploads.filter(isnull("upload_uri")).select(
        *id_columns, "response_json"
    )
    write_table(uploads_without_uri, f"{output_folder}/answers_without_uri")
    return written_uploads.drop("response_json")


@job
def error_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each failed call's error, regardless of its format, to the five-field failure record schema."""
    failed_calls = (
        read_table(spark, data_dir, "service_calls")
        .filter(isnotnull("error_json"))
        .dropDuplicates(["call_id"])
    )
    return with_error_envelope(failed_calls).select(
        "call_id",
        "request_id",
        *(
            col(f"envelope.{field}").alias(f"error_{field}")
            for field in ("name", "message", "status", "stack")
        ),
        isnotnull("envelope.error").alias("has_detail"),
        to_json("envelope.error").alias("error_detail"),
    )
