"""Incremental refresh of the stored catalog from newly synced files.

A checkpointed file stream tracks the archive table's processed files, so each refresh reads only new ones. Their rows
are applied in one batch per sync month. Alongside the catalog, `file_states` stores one narrow row per run and file.
Each batch is merged with the state of the affected runs only, using just min and max aggregates, so a late-arriving
old version never overwrites a newer one and replaying a batch is idempotent.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, trunc, unix_date, when

from takebook import layout
from takebook.functions.status import run_status
from takebook.functions.times import utc_date
from takebook.operators.lookup import join_lookup
from takebook.plans.archive.runs import (
    VERSION_ORDER,
    select_run_entries,
    aggregate_runs,
    matches_file_names,
    with_record_fields,
)
from takebook.registry import job
from takebook.sources.batch_tables import KeyedTable
from takebook.sources.sinks import write_table, write_concurrently
from takebook.sources.storage import resolve_output_folder, passing_folder
from takebook.sources.tables import stream_table
from takebook.streaming.runner import Pace, for_each_batch

_CATALOG_FIELDS = ("created_at", "ratio")
_FILE_KEYS = ["run_id", "file_name"]

# Read all new files in a single micro-batch so that their months are applied in order.
_SINGLE_BATCH_TRIGGER = Pace(files_per_batch=2**31 - 1)


def _sync_month() -> Column:
    return trunc(utc_date("synced_at"), "month")


def filter_by_sync_month(versions: DataFrame, month: date) -> DataFrame:
    """Return the versions synced in `month`, using a range filter to allow predicate pushdown."""
    start = datetime.combine(month, time(), UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return versions.filter((col("synced_at") >= start) & (col("synced_at") < end))


def file_states(versions: DataFrame) -> DataFrame:
    """Convert each version to a file state row that can be merged with `max`.

    After merging, `current` is the file's latest version and `first` is the latest from its earliest sync month.
    """
    negated_sync_month = (-unix_date(_sync_month())).alias("earliness")
    return versions.select(
        *_FILE_KEYS,
        struct(*VERSION_ORDER, "is_record", *_CATALOG_FIELDS).alias("current"),
        struct(
            negated_sync_month,
            *VERSION_ORDER,
            "is_record",
            _sync_month().alias("month"),
        ).alias("first"),
        _sync_month().alias("last_month"),
    )


def build_catalog_rows(states: DataFrame) -> DataFrame:
    """Build one catalog row per run. Expects one state row per run and file."""
    first_month = col("first.month")
    initial_result_flags = (
        F.min(
            when(
                matches_file_names(layout.RECORD_FILES[kind]) & col("first.is_record"),
                first_month,
            )
        )
        == F.min(first_month)
        for kind in layout.RESULT_KINDS
    )
    aggregates = {
        "file_count": count("file_name"),
        "first_month": F.min(first_month),
        "last_month": F.max("last_month"),
        "first_status": run_status(*initial_result_flags),
    }
    runs_df = aggregate_runs(
        states.select("*", "current.*"), *_CATALOG_FIELDS, **aggregates
    )
    return runs_df.select("run_id", "status", *_CATALOG_FIELDS, *aggregates)


def _merge_file_states(
    state_table: KeyedTable, new_versions: DataFrame, min_run_id: str
) -> DataFrame:
    """Return the merged state of all files of the runs in `new_versions`, flagging incoming files as `changed`."""

    def filter_affected_runs(stored: DataFrame) -> DataFrame:
        # Run IDs start with a timestamp, so this lower bound lets the scan skip older data.
        recent = stored.filter(col("run_id") >= min_run_id)
        return join_lookup(
            recent,
            new_versions.select("run_id").distinct(),
            "run_id",
            spread_by="file_name",
            how="left_semi",
        )

    existing_states = state_table.read(filter_affected_runs).withColumn(
        "changed", lit(False)
    )
    states = existing_states.unionByName(
        file_states(new_versions).withColumn("changed", lit(True))
    )
    return states.groupBy(*_FILE_KEYS).agg(
        *(F.max(name).alias(name) for name in states.drop(*_FILE_KEYS).columns)
    )


@job
def catalog_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly synced files into the stored catalog month by month, resuming from the last checkpoint.

    Maintains the `refreshed_catalog` and `file_states` tables.
    """
    output_folder = resolve_output_folder(spark, output_dir, "catalog_refresh")
    entries = select_run_entries(
        stream_table(
            spark, data_dir, "run_files", _SINGLE_BATCH_TRIGGER.files_per_batch
        )
    )
    parsed = with_record_fields(entries, *_CATALOG_FIELDS).select(
        *_FILE_KEYS, *VERSION_ORDER, "synced_at", "is_record", *_CATALOG_FIELDS
    )
    state_table = KeyedTable(
        spark, f"{output_folder}/file_states", file_states(parsed).schema, _FILE_KEYS
    )
    catalog_table = KeyedTable(
        spark,
        f"{output_folder}/refreshed_catalog",
        build_catalog_rows(file_states(parsed)).schema,
        ["run_id"],
    )

    def upsert_month(
        new_versions: DataFrame, min_run_id: str, batch_label: str
    ) -> None:
        with passing_folder(spark, "states") as staging_dir:
            states = write_table(
                _merge_file_states(state_table, new_versions, min_run_id), staging_dir
            )
            write_concurrently(
                spark,
                lambda: state_table.upsert(states.filter("changed"), batch_label),
                lambda: catalog_table.upsert(build_catalog_rows(states), batch_label),
            )

    def process_batch(versions: DataFrame, batch_id: str) -> None:
        for month, min_run_id in sorted(
            versions.groupBy(_sync_month()).agg(F.min("run_id")).collect()
        ):
            batch_label = f"{batch_id}-{month.isoformat()}"
            if not (state_table.has(batch_label) and catalog_table.has(batch_label)):
                upsert_month(
                    filter_by_sync_month(versions, month), min_run_id, batch_label
                )

    for_each_batch(
        spark,
        parsed,
        process_batch,
        f"{catalog_table.path}/_checkpoint",
        _SINGLE_BATCH_TRIGGER,
    )
    return catalog_table.read()
