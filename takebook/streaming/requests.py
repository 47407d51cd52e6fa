"""Streaming preflight validation and sessionization of incoming requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from takebook.functions.columns import struct_of
from takebook.functions.options import is_set
from takebook.functions.times import (
    MICROS_PER_MINUTE,
    timestamp_literal,
    floor_to_period,
    micros_between,
)
from takebook.plans.preflight.prepared import with_planned_media
from takebook.plans.preflight.requests import MEDIA_KINDS, with_paths
from takebook.plans.preflight.validation import (
    MediaSources,
    accepted,
    validate_requests,
    read_sources,
    get_rejected_requests,
)
from takebook.registry import job
from takebook.sources.batch_tables import AppendTable, KeyedTable
from takebook.sources.sinks import write_table, write_concurrently
from takebook.sources.storage import (
    new_scratch_path,
    resolve_output_folder,
    passing_folder,
)
from takebook.sources.tables import SCHEMAS, read_table, stream_table
from takebook.streaming.runner import Pace, for_each_batch

PLAN_SCHEMA = (
    "request_id bigint, image_width int, image_height int, trim_start_seconds double, trim_duration_seconds double, "
    "ratio string, warning_codes string"
)
REJECT_SCHEMA = f"{SCHEMAS['run_requests']}, reject_reason string, message string"

# Target number of source files per hash bucket. Buckets grow past the target once their count reaches the cap.
FILES_PER_SHELF, MAX_SHELVES = 20_000, 8192

# A session ends when the gap between two requests from the same working directory exceeds this.
SESSION_GAP = 30 * MICROS_PER_MINUTE

_SESSION_COUNTS = ("request_count", "dry_run_count", "manual_trim_count")


def _stream_deduplicated_requests(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    return stream_table(
        spark, data_dir, "run_requests", pace.files_per_batch
    ).dropDuplicates(["request_id"])


class BucketedSources:
    """Media sources partitioned into buckets by path hash, so that a batch scans only the buckets it needs."""

    def __init__(self, sources: MediaSources, num_buckets: int):
        spark = sources.videos.sparkSession
        self._shelves = num_buckets

        def write_buckets(kind: str, files: DataFrame) -> DataFrame:
            bucketed_files = files.withColumn("shelf", self._shelf(kind)).hint(
                "rebalance", "shelf"
            )
            return write_table(
                bucketed_files, new_scratch_path(spark, kind), partition_by="shelf"
            )

        self._stored = write_concurrently(
            spark,
            *(partial(write_buckets, *args) for args in zip(MEDIA_KINDS, sources)),
        )

    def _shelf(self, kind: str) -> Column:
        return pmod(F.hash(f"{kind}_path"), lit(self._shelves))

    def named_by(self, requests: DataFrame) -> MediaSources:
        """Return the sources referenced by at least one request."""
        paths = with_paths(requests)
        required_buckets = paths.agg(
            *(collect_set(self._shelf(kind)) for kind in MEDIA_KINDS)
        ).first()

        def filter_referenced(
            kind: str, files: DataFrame, bucket_ids: list[int]
        ) -> DataFrame:
            candidates = files.filter(col("shelf").isin(bucket_ids)).drop("shelf")
            join_key = f"{kind}_path"
            return candidates.join(
                paths.select(join_key).distinct(), join_key, "left_semi"
            )

        return MediaSources(
            *map(filter_referenced, MEDIA_KINDS, self._stored, required_buckets)
        )


@job
def stream_preflight(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Compute the plan or reject reason for each incoming request, before any encoding or billing.

    Uses a snapshot of the media store and its probes taken at startup. Writes `streamed_plans` and `streamed_rejects`.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_preflight")
    plans = AppendTable(
        spark, f"{folder}/streamed_plans", StructType.fromDDL(PLAN_SCHEMA)
    )
    rejects = AppendTable(
        spark, f"{folder}/streamed_rejects", StructType.fromDDL(REJECT_SCHEMA)
    )
    num_buckets = min(
        read_table(spark, data_dir, "media_files").count() // FILES_PER_SHELF + 1,
        MAX_SHELVES,
    )
    sources = BucketedSources(read_sources(spark, data_dir), num_buckets)

    def validate_batch(requests: DataFrame, label: str) -> None:
        validated = with_planned_media(
            validate_requests(requests, sources.named_by(requests))
        )
        plan = struct_of(
            **{name: name for name in plans.schema.names} | {"ratio": "output_ratio"}
        )
        with passing_folder(spark, "checked") as scratch_path:
            validated = write_table(
                validated.select(*rejects.schema.names, plan.alias("plan")),
                scratch_path,
            )
            plans.append(accepted(validated).select("plan.*"), label)
            rejects.append(get_rejected_requests(validated), label)

    for_each_batch(
        spark,
        _stream_deduplicated_requests(spark, data_dir, pace),
        validate_batch,
        f"{plans.path}/_checkpoint",
        pace,
    )
    return (
        rejects.read()
        .select("request_id", "reject_reason")
        .unionByName(plans.read(), allowMissingColumns=True)
    )


def _aggregate_request_windows(requests: DataFrame) -> DataFrame:
    """Aggregate requests by working directory into 30-minute tumbling windows, which cannot span two sessions."""
    conditions: tuple[Column, ...] = (
        lit(True),
        is_set("preflight_only"),
        isnotnull("trim_start") | isnotnull("trim_duration"),
    )
    return (
        requests.groupBy(
            "work_dir",
            floor_to_period(unix_micros("requested_at"), SESSION_GAP).alias(
                "half_hour"
            ),
        )
        .agg(
            F.min("requested_at").alias("session_start"),
            F.max("requested_at").alias("session_end"),
            *(
                count_if(condition).alias(name)
                for name, condition in zip(_SESSION_COUNTS, conditions)
            ),
        )
        .drop("half_hour")
    )


def _merge_sessions(sessions: KeyedTable, requests: DataFrame, label: str) -> None:
    """Merge new requests into the stored sessions, deleting any session that is merged into an earlier one."""
    cutoff_micros = requests.agg(
        F.min(unix_micros("requested_at")) - SESSION_GAP
    ).first()[0]

    def filter_merge_candidates(stored_sessions: DataFrame) -> DataFrame:
        recent_sessions = stored_sessions.filter(
            col("session_end") >= timestamp_literal(cutoff_micros)
        )
        return recent_sessions.join(
            requests.select("work_dir").distinct(), "work_dir", "left_semi"
        )

    existing_sessions = sessions.read(filter_merge_candidates).withColumn(
        "is_new", lit(False)
    )
    # Each work_dir has at most 96 intervals per day regardless of request volume, so the window is safe from skew.
    window = W.partitionBy("work_dir").orderBy("session_start", "is_new")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(W.unboundedPreceding, -1)
    )
    starts_session = coalesce(
        micros_between(max_previous_end, "session_start") > SESSION_GAP, lit(True)
    )
    intervals = (
        existing_sessions.unionByName(
            _aggregate_request_windows(requests).withColumn("is_new", lit(True))
        )
        .withColumn("opening", when(starts_session, col("session_start")))
        .withColumn("opening", F.max("opening").over(window))
    )
    updated_sessions = (
        intervals.groupBy("work_dir", col("opening").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            bool_or("is_new").alias("is_new"),
            *(F.sum(name).alias(name) for name in _SESSION_COUNTS),
        )
        .filter("is_new")
    )
    superseded_sessions = intervals.filter(
        ~col("is_new") & (col("session_start") != col("opening"))
    )
    sessions.upsert(updated_sessions, label, removed=superseded_sessions)


@job
def stream_work_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize requests by working directory. A late request may merge two existing sessions.

    Writes `sessions`.
    """
    requests = _stream_deduplicated_requests(spark, data_dir, pace).select(
        "work_dir", "requested_at", "preflight_only", "trim_start", "trim_duration"
    )
    path = (
        f"{resolve_output_folder(spark, output_dir, 'stream_work_sessions')}/sessions"
    )
    sessions = KeyedTable(
        spark,
        path,
        _aggregate_request_windows(requests).schema,
        ["work_dir", "session_start"],
    )
    for_each_batch(
        spark,
        requests,
        lambda *batch: _merge_sessions(sessions, *batch),
        f"{path}/_checkpoint",
        pace,
    )
    return sessions.read()
