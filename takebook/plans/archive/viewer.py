"""Run viewer datasets: the run list, the selected run, and its summary, warnings and payload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collate,
    concat_ws,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    posexplode_outer,
    stack,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from takebook import layout
from takebook.functions.columns import alias_columns, struct_of
from takebook.functions.indent import indent_json, indent_text
from takebook.functions.options import is_set
from takebook.functions.status import (
    NO_PAYLOAD,
    NO_VALUE,
    NO_WARNINGS,
    created_text,
    status_label,
    format_trim_range,
)
from takebook.functions.text import first_matching_label, concat_text
from takebook.functions.times import format_utc
from takebook.operators.numbering import numbered
from takebook.plans.archive.catalog import build_catalog, artifact_link, record_text
from takebook.plans.archive.runs import mask_other_files, read_entries, runs
from takebook.registry import job
from takebook.session import get_shuffle_partitions
from takebook.sources.sinks import JSON_OPTIONS, write_records
from takebook.sources.storage import resolve_output_folder

DEFAULT_REQUESTED_IDS = ("latest", "LATEST", "no-such-run", "")

# Target number of runs per exported file. The file count is capped at the number of shuffle partitions.
RUNS_PER_FILE = 1000

# Payload files by kind, in priority order. The first one present in a run is displayed.
PAYLOAD_FILES = {
    "success": layout.TASK,
    "request_failed": layout.REQUEST_FAILED,
    "task_failed": layout.TASK_FAILED,
}

# Fields of a run's raw record: those copied from its preflight record, its payloads, and its links.
COPIED_FIELDS = (
    "createdAt",
    "ratio",
    "warnings",
    "sourceVideo",
    "sourceImage",
    "preparedVideo",
    "preparedImage",
    "preparation",
    "video",
    "image",
)
PAYLOAD_FIELDS = {
    "task": "success",
    "requestFailed": "request_failed",
    "taskFailed": "task_failed",
}
LINK_FIELDS = {
    "preparedImage": "prepared_image_link",
    "normalizedImage": "normalized_image_link",
    "preparedVideo": "prepared_video_link",
    "outputVideo": "output_video_link",
    "review": "review_link",
}

_SUMMARY_FIELDS = (
    "ratio",
    "source_video",
    "source_image",
    "trim_start_seconds",
    "trim_duration_seconds",
    "auto_crop_applied",
    "auto_trim_applied",
)


def rank_run_ids_descending(run_ids: DataFrame) -> tuple[DataFrame, int]:
    """Rank distinct run ids in descending code point and Unicode collation order; return the ranks and row count."""
    locale_ranked, _ = numbered(
        run_ids.orderBy(desc(collate("run_id", "UNICODE")), desc("run_id")),
        "locale_rank",
    )
    return numbered(locale_ranked.orderBy(desc("run_id")), "list_rank")


def _list_labels() -> list[Column]:
    return alias_columns(
        {
            "status_label": status_label(col("status")),
            "created_text": created_text(col("created_at")),
        }
    )


@job
def run_list_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full run list with display labels, by descending id (newest first, as ids are timestamped).

    Writes `run_list` as JSON lines with every field the viewer displays. Reading its files by name gives list order.
    """
    entries = read_entries(spark, data_dir)
    ranks, run_count = rank_run_ids_descending(entries.select("run_id").distinct())
    # Ranks are contiguous, so they map to partition ids. A global sort would compute the catalog twice to sample bounds.
    num_files = min(get_shuffle_partitions(spark), run_count // RUNS_PER_FILE + 1)
    partition_id = (col("list_rank") * num_files / (run_count + 1)).cast("int")
    ranked_catalog = (
        build_catalog(entries)
        .join(ranks, "run_id")
        .repartitionById(num_files, partition_id)
    )
    export_df = ranked_catalog.sortWithinPartitions("list_rank").select(
        "run_id",
        "list_rank",
        "locale_rank",
        *_list_labels(),
        "status",
        format_utc(col("created_at")).alias("created_at"),
        "ratio",
        coalesce("warnings", array()).alias("warnings"),
        "source_video",
        "source_image",
        "prepared_video",
        "prepared_image",
        "preparation",
        "video",
        "image",
        *(
            try_parse_json(f"{kind}_payload").alias(kind)
            for kind in layout.RESULT_KINDS
        ),
        struct(
            *(col(f"{artifact}_link").alias(artifact) for artifact in layout.ARTIFACTS)
        ).alias("files"),
    )
    path = f"{resolve_output_folder(spark, output_dir, 'run_list_export')}/run_list"
    write_records(export_df, path)
    summary_df = export_df.select(
        "run_id", "list_rank", "locale_rank", "status_label", "created_text"
    )
    return spark.read.schema(summary_df.schema).json(path)


@job
def newest_runs(
    spark: SparkSession, data_dir: str, page_size: int = 50, below: str | None = None
) -> DataFrame:
    """Return one page of runs by descending id. `below` is the pagination cursor: the last id of the previous page.

    The page is selected from the ids alone, so only the records of runs on that page are parsed.
    """
    entries = read_entries(spark, data_dir)
    run_ids = (
        entries.select("run_id")
        if below is None
        else entries.filter(col("run_id") < below).select("run_id")
    )
    page_ids = [
        row.run_id for row in run_ids.distinct().orderBy(desc("run_id")).take(page_size)
    ]
    page_runs = runs(entries.filter(col("run_id").isin(page_ids)), "created_at")
    return (
        page_runs.select("run_id", *_list_labels())
        .orderBy(desc("run_id"))
        .limit(page_size)
    )


def _read_viewer_entries(
    spark: SparkSession, data_dir: str, asked_ids: Sequence[str]
) -> DataFrame:
    """Read the entries of the requested runs and the newest run, pushing the filter down to the scan."""
    entries = read_entries(spark, data_dir)
    newest_id = entries.agg(F.max("run_id")).first()[0]
    return entries.filter(col("run_id").isin(*asked_ids, newest_id))


def _resolve_requested_runs(
    asked_ids: Sequence[str], candidates: DataFrame
) -> DataFrame:
    """Resolve each `asked_id` to the candidate with that `run_id` (flagged `is_match`), falling back to the newest."""
    is_match = ((col("asked_id") == col("run_id")) & (col("asked_id") != "")).alias(
        "is_match"
    )
    return (
        candidates.withColumn(
            "asked_id", explode(lit(list(asked_ids)).cast("array<string>"))
        )
        .groupBy("asked_id")
        .agg(
            max_by(
                struct(is_match, *candidates.columns), struct(is_match, "run_id")
            ).alias("best")
        )
        .select("asked_id", "best.*")
    )


@job
def run_select(
    spark: SparkSession, data_dir: str, asked_ids: Sequence[str] = DEFAULT_REQUESTED_IDS
) -> DataFrame:
    """Return the run for each requested id, falling back to the newest run if the id is unknown or empty."""
    entries = _read_viewer_entries(spark, data_dir, asked_ids)
    candidates = runs(
        entries, "warning_count", output_video_link=artifact_link(layout.OUTPUT_VIDEO)
    )
    return _resolve_requested_runs(
        asked_ids,
        candidates.select("run_id", "status", "warning_count", "output_video_link"),
    )


def _summary_items() -> dict[str, Column]:
    """Map each run summary label to its value, using a dash for nulls."""
    items = {
        "Ratio": col("ratio"),
        "Source video": col("source_video"),
        "Source image": col("source_image"),
        "Prepared trim": format_trim_range(
            col("trim_start_seconds"), col("trim_duration_seconds")
        ),
        "Auto crop": is_set("auto_crop_applied").cast("string"),
        "Auto trim": is_set("auto_trim_applied").cast("string"),
    }
    return {label: coalesce(value, lit(NO_VALUE)) for label, value in items.items()}


@job
def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six labelled summary lines of each run, using a dash for missing values."""
    items = _summary_items()
    stack_args = (
        arg
        for line_no, (label, value) in enumerate(items.items(), start=1)
        for arg in (lit(line_no), lit(label), value)
    )
    runs_df = runs(
        mask_other_files(read_entries(spark, data_dir), layout.PREFLIGHT),
        *_SUMMARY_FIELDS,
    )
    return runs_df.select(
        "run_id",
        stack(lit(len(items)), *stack_args).alias(
            "line_no", "item_label", "item_value"
        ),
    )


@job
def run_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's stored warnings in order, or one placeholder row if it has none."""
    entries = mask_other_files(read_entries(spark, data_dir), layout.PREFLIGHT)
    exploded_warnings = runs(entries, "warnings").select(
        "run_id", posexplode_outer("warnings")
    )
    return exploded_warnings.select(
        "run_id",
        coalesce(col("pos") + 1, lit(0)).alias("warning_no"),
        when(isnull("pos"), NO_WARNINGS).otherwise(col("col")).alias("message"),
        isnull("pos").alias("is_clean"),
    )


@job
def run_api_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service payload to display for each run, both raw and pretty-printed."""
    entries = mask_other_files(read_entries(spark, data_dir), *layout.RESULT_FILES)
    runs_df = runs(entries, **_payloads())
    payload_kind = first_matching_label(
        **{kind: isnotnull(kind) for kind in PAYLOAD_FILES}
    ).otherwise("none")
    pretty_json = coalesce(
        indent_json(coalesce(*PAYLOAD_FILES)), lit(indent_text(NO_PAYLOAD))
    )
    return runs_df.select(
        "run_id",
        payload_kind.alias("payload_kind"),
        _payload_text(),
        pretty_json.alias("payload_pretty"),
    )


def _payloads() -> dict[str, Column]:
    return {kind: record_text(file_name) for kind, file_name in PAYLOAD_FILES.items()}


def _payload_text() -> Column:
    return coalesce(*PAYLOAD_FILES, lit(NO_PAYLOAD)).alias("payload_text")


def _raw_record() -> Column:
    """Serialize a run as one JSON object, preserving the original types of its record fields."""
    fields = {
        "id": to_json(col("run_id").cast("variant")),
        "status": to_json(col("status").cast("variant")),
    }
    for name in COPIED_FIELDS:
        fields[name] = to_json(
            try_variant_get(try_parse_json("preflight"), f"$.{name}", "variant")
        )
    fields["warnings"] = coalesce(nullif(fields["warnings"], lit("null")), lit("[]"))
    fields |= {name: col(kind) for name, kind in PAYLOAD_FIELDS.items()}
    fields["files"] = to_json(struct_of(**LINK_FIELDS), JSON_OPTIONS)
    serialized_fields = (
        concat_text(f'"{name}":', coalesce(value, lit("null")))
        for name, value in fields.items()
    )
    return indent_json(concat_text("{", concat_ws(",", *serialized_fields), "}"))


@job
def run_detail(
    spark: SparkSession, data_dir: str, asked_ids: Sequence[str] = DEFAULT_REQUESTED_IDS
) -> DataFrame:
    """Return the detail page and raw record for each requested id, resolving ids as `run_select` does."""
    links = {
        f"{artifact}_link": artifact_link(file_name)
        for artifact, file_name in layout.ARTIFACTS.items()
    }
    record_texts = {"preflight": record_text(layout.PREFLIGHT), **_payloads()}
    entries = _read_viewer_entries(spark, data_dir, asked_ids)
    summary = concat_ws(
        "\n",
        *(
            concat_text(f"{label}: ", value)
            for label, value in _summary_items().items()
        ),
    )
    warnings = when(array_size("warnings") > 0, array_join("warnings", "\n")).otherwise(
        NO_WARNINGS
    )
    detail_pages = runs(
        entries, "created_at", "warnings", *_SUMMARY_FIELDS, **links, **record_texts
    ).select(
        "run_id",
        *_list_labels(),
        "output_video_link",
        "prepared_video_link",
        "prepared_image_link",
        summary.alias("summary_text"),
        warnings.alias("warnings_text"),
        _payload_text(),
        _raw_record().alias("run_json"),
    )
    return _resolve_requested_runs(asked_ids, detail_pages).drop("is_match")
