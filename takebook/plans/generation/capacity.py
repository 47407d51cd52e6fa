"""Service performance metrics: concurrency, latency, outages, and the impact of alternative timeouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from takebook.functions.columns import struct_of
from takebook.functions.options import DEFAULT_TIMEOUT_MINUTES
from takebook.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_to_period,
    micros_between,
)
from takebook.operators.lookup import join_lookup
from takebook.operators.running import before, with_running_aggregates
from takebook.plans.generation.calls import HTTP_SERVER_ERROR, HTTP_THROTTLED
from takebook.plans.generation.tasks import SUCCEEDED, read_tasks
from takebook.registry import job
from takebook.sources.storage import materialize
from takebook.sources.tables import read_table

TIMEOUT_CANDIDATE_MINUTES = (2, 5, 10, 15, 20, 30, 60)
LATENCY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# An hour with fewer calls is too small a sample to count as an outage.
MIN_CALLS_IN_BAD_HOUR = 3


def _latency_micros() -> Column:
    """Return microseconds from creation to completion, clamped to 0 for clock skew; null if unfinished."""
    return when(
        isnotnull("finished_at"),
        greatest(micros_between("created_at", "finished_at"), lit(0)),
    )


@job
def task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak of concurrently awaited tasks, for quota sizing. Clients wait at most 15 minutes.

    The running sum of start and end events is computed in two stages: within each second, then across the
    seconds of an hour. This limits window partitions to a million rows regardless of load.
    """
    start_micros = unix_micros("created_at")
    end_micros = least(
        unix_micros("finished_at"),
        start_micros + DEFAULT_TIMEOUT_MINUTES * MICROS_PER_MINUTE,
    )
    intervals = (
        read_tasks(spark, data_dir)
        .select(start_micros.alias("opened"), end_micros.alias("closed"))
        .filter("opened < closed")
    )
    hour_starts = sequence(
        floor_to_period(col("opened"), MICROS_PER_HOUR),
        col("closed") - 1,
        lit(MICROS_PER_HOUR),
    )
    start_event = struct_of(at=greatest("opened", "hour"), step=lit(1))
    end_event = struct_of(
        at=least("closed", col("hour") + MICROS_PER_HOUR), step=lit(-1)
    )
    concurrency_deltas = (
        intervals.withColumn("hour", explode(hour_starts))
        .select("hour", inline(array(start_event, end_event)))
        .groupBy("hour", "at")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("openings"))
        .withColumn("second", floor_to_period(col("at"), MICROS_PER_SECOND))
    )
    per_second_stats = (
        concurrency_deltas.withColumn(
            "rise", F.sum("step").over(W.partitionBy("hour", "second").orderBy("at"))
        )
        .groupBy("hour", "second")
        .agg(
            F.max("rise").alias("rise"),
            F.sum("step").alias("step"),
            F.sum("openings").alias("openings"),
            F.sum(col("step").cast("decimal(20)") * (col("hour") - col("at"))).alias(
                "open_micros"
            ),
        )
    )
    prior_concurrency = F.sum("step").over(
        W.partitionBy("hour").orderBy("second")
    ) - col("step")
    return (
        per_second_stats.withColumn("peak", prior_concurrency + col("rise"))
        .groupBy("hour")
        .agg(
            F.max("peak").alias("peak_open"),
            F.sum("openings").alias("task_count"),
            (F.sum("open_micros").cast("double") / MICROS_PER_SECOND).alias(
                "open_seconds"
            ),
        )
        .select(
            timestamp_micros("hour").alias("hour_start"),
            "peak_open",
            "task_count",
            "open_seconds",
        )
    )


@job
def timeout_what_if(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[int] = TIMEOUT_CANDIDATE_MINUTES,
) -> DataFrame:
    """Compute on-time completions, lost successes and mean client wait for each candidate timeout, in minutes."""

    def build_timeout_metrics(minutes: int) -> Column:
        within_timeout = col("latency") <= minutes * MICROS_PER_MINUTE
        return struct_of(
            timeout_minutes=lit(minutes),
            task_count=count("*"),
            in_time=count_if(within_timeout),
            lost_successes=count_if(
                ~within_timeout & (col("final_status") == SUCCEEDED)
            ),
            never_finished=count_if(isnull("latency")),
            mean_wait_seconds=avg(least("latency", lit(minutes * MICROS_PER_MINUTE)))
            / MICROS_PER_SECOND,
        )

    tasks = read_tasks(spark, data_dir).withColumn("latency", _latency_micros())
    return tasks.agg(
        array(*map(build_timeout_metrics, sorted(set(candidates)))).alias("effects")
    ).select(inline("effects"))


@job
def approx_task_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles of successful tasks by UTC hour of creation; hour -1 is the overall rollup."""
    succeeded_tasks = read_tasks(spark, data_dir).filter(
        col("final_status") == SUCCEEDED
    )
    hour_of_day = pmod(
        floor_to_period(unix_micros("created_at"), MICROS_PER_HOUR) / MICROS_PER_HOUR,
        lit(24),
    ).cast("int")
    quantiles = percentile_approx(
        "latency", list(LATENCY_QUANTILES.values()), accuracy=10_000
    )
    return (
        succeeded_tasks.select(
            hour_of_day.alias("created_hour"),
            (_latency_micros() / MICROS_PER_SECOND).alias("latency"),
        )
        .rollup("created_hour")
        .agg(
            count("*").alias("task_count"),
            F.max("latency").alias("max_seconds"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
        .fillna({"created_hour": -1})
    )


@job
def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive hours in which at least half of the calls failed with a service-side error."""
    status = col("http_status")
    is_service_fault = (
        status.isNull() | (status == HTTP_THROTTLED) | (status >= HTTP_SERVER_ERROR)
    )
    calls = read_table(spark, data_dir, "service_calls").select(
        "call_id",
        "request_id",
        floor_to_period(unix_micros("called_at"), MICROS_PER_HOUR).alias("hour"),
        (isnotnull("error_json") & is_service_fault).alias("is_fault"),
    )
    hourly_counts = (
        calls.dropDuplicates(["call_id"])
        .groupBy("hour")
        .agg(count("*").alias("calls"), count_if("is_fault").alias("faults"))
    )
    is_outage_hour = (col("calls") >= MIN_CALLS_IN_BAD_HOUR) & (
        2 * col("faults") >= col("calls")
    )
    # Gaps and islands: the hour minus the number of earlier outage hours is constant across consecutive hours.
    numbered_hours = with_running_aggregates(
        hourly_counts.filter(is_outage_hour),
        [],
        ["hour"],
        earlier=before(F.sum, lit(1)),
    )
    outage_hours = materialize(
        numbered_hours.withColumn(
            "outage", col("hour") - col("earlier") * MICROS_PER_HOUR
        ),
        "bad_hours",
    )
    affected_requests = calls.filter("is_fault").select("hour", "request_id").distinct()
    affected_request_counts = (
        join_lookup(
            affected_requests, outage_hours, "hour", spread_by="request_id", how="inner"
        )
        .groupBy("outage")
        .agg(count_distinct("request_id").alias("requests_hit"))
    )
    outages = outage_hours.groupBy("outage").agg(
        timestamp_micros(F.min("hour")).alias("outage_start"),
        timestamp_micros(F.max("hour") + MICROS_PER_HOUR).alias("outage_end"),
        F.sum("calls").alias("call_count"),
        F.sum("faults").alias("fault_count"),
    )
    return outages.join(affected_request_counts, "outage").drop("outage")
