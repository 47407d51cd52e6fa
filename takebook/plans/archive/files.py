"""File-level archive reports: artifact manifest, storage usage and record schema profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    md5,
    schema_of_variant,
    transform,
    try_parse_json,
)

from takebook import layout
from takebook.functions.columns import struct_of
from takebook.functions.paths import content_type
from takebook.functions.status import build_file_url
from takebook.functions.strict_json import json_type, members
from takebook.functions.text import first_matching_label, concat_text, map_lookup
from takebook.functions.times import utc_month
from takebook.operators.filters import filter_without_pushdown
from takebook.plans.archive.runs import (
    get_latest_files,
    matches_file_names,
    read_entries,
    with_record_fields,
)
from takebook.registry import job
from takebook.sources.storage import materialize


@job
def artifact_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest version of each run's files with its artifact slot (if any), URL and content type."""
    file_name_col = col("file_name")
    slot_by_file_name = {
        file_name: slot for slot, file_name in layout.ARTIFACTS.items()
    }
    return get_latest_files(read_entries(spark, data_dir), "size_bytes").select(
        "run_id",
        "file_name",
        map_lookup(file_name_col, slot_by_file_name).alias("slot"),
        build_file_url(col("run_id"), file_name_col).alias("link"),
        content_type(file_name_col).alias("content_type"),
        "size_bytes",
        "modified_at",
    )


@job
def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize storage used by the latest file versions by month and kind, with subtotals labeled 'all'."""
    file_kind = first_matching_label(
        output=matches_file_names(layout.OUTPUT_VIDEO),
        prepared=matches_file_names(
            layout.PREPARED_IMAGE, layout.NORMALIZED_IMAGE, layout.PREPARED_VIDEO
        ),
        record=matches_file_names(*layout.RECORD_FILES.values()),
        review=matches_file_names(layout.REVIEW),
        preview=col("file_name").startswith(layout.PREVIEW_FOLDER),
    ).otherwise("other")
    dimensions = {"file_month": utc_month("modified_at"), "file_kind": file_kind}
    return (
        get_latest_files(read_entries(spark, data_dir), "size_bytes")
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            count("*").alias("file_count"),
            count_distinct("run_id").alias("run_count"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
        )
        .fillna("all", list(dimensions))
    )


def _variant_field_types(record: Column) -> Column:
    """Return the distinct field paths and JSON types in the top two levels of a VARIANT object."""

    def describe_field(path: Column, value: Column) -> Column:
        return struct_of(field_path=path, json_type=json_type(value))

    def describe_with_children(parent: Column) -> Column:
        children = transform(
            members(parent.value),
            lambda child: describe_field(
                concat_text(parent.key, ".", child.key), child.value
            ),
        )
        return array_append(
            coalesce(children, array()), describe_field(parent.key, parent.value)
        )

    return array_distinct(flatten(transform(members(record), describe_with_children)))


@job
def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types found in the stored records, two levels deep.

    Payloads have no fixed schema, so this report is how schema drift in service responses is detected.
    """
    latest_files = get_latest_files(
        read_entries(spark, data_dir, *layout.RECORD_FILES.values()), "file_text"
    )
    records = filter_without_pushdown(
        with_record_fields(latest_files), col("is_record")
    )
    payload = try_parse_json("file_text")
    # Most records share a schema, so only one sample per schema is flattened.
    schema_samples = records.groupBy("file_name", md5(schema_of_variant(payload))).agg(
        any_value("file_text").alias("file_text"), count("*").alias("count")
    )
    # Also count each record under a null field to compute the totals in the same pass.
    fields = schema_samples.withColumn(
        "field", explode(array_append(_variant_field_types(payload), None))
    )
    field_counts = materialize(
        fields.groupBy("file_name", "field").agg(F.sum("count").alias("count")),
        "fields",
    )
    record_totals = field_counts.filter(isnull("field")).select(
        "file_name", col("count").alias("records")
    )
    return (
        field_counts.filter(isnotnull("field"))
        .join(broadcast(record_totals), "file_name")
        .select(
            "file_name",
            "field.*",
            col("count").alias("record_count"),
            (col("count") / col("records")).alias("record_share"),
        )
    )
