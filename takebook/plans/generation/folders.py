"""Write each request's records and checklist as files in its run folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    inline,
    lit,
    ltrim,
    split,
    struct,
    to_json,
    when,
)

from takebook import layout
from takebook.functions.indent import indent_json
from takebook.functions.text import concat_text
from takebook.operators.latest import latest_value_where
from takebook.plans.generation.calls import with_error_envelope
from takebook.plans.generation.outcomes import (
    RECORD_FILES,
    REVIEWED_OUTCOMES,
    read_outcomes,
    result_records,
    review_text,
)
from takebook.plans.preflight.documents import DEFAULT_MODEL, preflight_record
from takebook.plans.preflight.prepared import read_prepared
from takebook.plans.preflight.requests import with_run_folder
from takebook.plans.preflight.validation import accepted
from takebook.registry import job
from takebook.sources.run_tree import write_files
from takebook.sources.sinks import JSON_OPTIONS, write_table
from takebook.sources.storage import resolve_output_folder

_WRITE_ORDER = ("requested_at", "request_id")


def resolve_folder_contents(outcomes: DataFrame, model: str) -> DataFrame:
    """Resolve the final `text` of each file in each run folder, using last-write-wins in request order."""
    contents = {
        layout.PREFLIGHT: to_json(
            preflight_record(model), JSON_OPTIONS | {"pretty": "true"}
        )
    }
    write_conditions = {layout.PREFLIGHT: lit(True)}
    for outcome, record in result_records().items():
        contents[RECORD_FILES[outcome]] = to_json(record, JSON_OPTIONS)
        write_conditions[RECORD_FILES[outcome]] = col("outcome") == outcome
    contents[layout.REVIEW], write_conditions[layout.REVIEW] = review_text(), col(
        "outcome"
    ).isin(*REVIEWED_OUTCOMES)
    texts = array(
        *(
            when(write_conditions[file_name], text)
            for file_name, text in contents.items()
        )
    )

    def get_latest_version(index: int, file_name: str) -> Column:
        text = col("texts")[index]
        version = latest_value_where(
            text.isNotNull(), struct("request_id", text.alias("text")), _WRITE_ORDER
        )
        return struct(
            lit(file_name).alias("file_name"),
            version.alias("version"),
            count(text).alias("writer_count"),
        )

    folders = (
        with_error_envelope(outcomes)
        .select("run_dir", *_WRITE_ORDER, texts.alias("texts"))
        .groupBy("run_dir")
        .agg(
            array(
                *(
                    get_latest_version(index, file_name)
                    for index, file_name in enumerate(contents)
                )
            ).alias("files"),
            F.max(struct(*_WRITE_ORDER))["request_id"].alias("last_request"),
        )
    )
    files = folders.select("run_dir", "last_request", inline("files")).filter(
        col("writer_count") > 0
    )
    is_stale = col("version.request_id") != col("last_request")
    return files.select(
        "run_dir",
        "file_name",
        "version.request_id",
        "writer_count",
        is_stale.alias("left_over"),
        "version.text",
    )


@job
def run_folder_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Write the files of all accepted requests to their run folders and return a manifest of each file's last writer.

    In a shared folder, a later request overwrites only the files it produces; the others are flagged
    as `left_over`. Writes the folders under `tree` and the manifest as `written_files`.
    """
    output_folder = resolve_output_folder(spark, output_dir, "run_folder_write")
    outcomes = read_outcomes(spark, data_dir, accepted(read_prepared(spark, data_dir)))
    # Spark pretty-prints the preflight record, but leaves the service's schemaless payloads on one line.
    payload = when(col("file_name").isin(*layout.RESULT_FILES), col("text"))
    formatted_record = concat_text(coalesce(indent_json(payload), ltrim("text")), "\n")
    files = resolve_folder_contents(with_run_folder(outcomes), model).withColumns(
        {
            "folders": array_remove(split("run_dir", "/"), ""),
            "content": when(col("file_name") == layout.REVIEW, col("text"))
            .otherwise(formatted_record)
            .cast("binary"),
        }
    )
    return write_table(
        write_files(files.drop("text"), f"{output_folder}/tree"),
        f"{output_folder}/written_files",
    )
