"""Run streaming queries into tables with exactly-once semantics across restarts.

Spark checkpoints the input and state of every micro-batch and replays an unfinished one with the same
batch id. The tables commit each id only once. No stream sets a watermark, because logs arrive days
late and a dropped row would leave a status permanently wrong; state grows with the number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from takebook.sources.batch_tables import KeyedTable
from takebook.sources.storage import passing_folder


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    By default the stream processes all available files and stops, which suits scheduled runs. Set
    `watch_every` to an interval such as '1 minute' to poll for new files until the stream is stopped.
    """

    files_per_batch: int = 1000
    watch_every: str | None = None


def upsert_stream(
    spark: SparkSession, changes: DataFrame, keys: Sequence[str], path: str, pace: Pace
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into the table at `path`, and return that table."""
    table = KeyedTable(spark, path, changes.schema, keys)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, label)

    _run(changes, upsert_batch, f"{path}/_checkpoint", pace)
    return table.read()


def for_each_batch(
    spark: SparkSession,
    changes: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    pace: Pace,
) -> None:
    """Call `handler` with each micro-batch and its label. The batch is materialized so it can be read repeatedly."""

    def materialize_and_process(batch_df: DataFrame, label: str) -> None:
        with passing_folder(spark, "batch") as folder:
            batch_df.write.parquet(folder)
            handler(spark.read.schema(batch_df.schema).parquet(folder), label)

    _run(changes, materialize_and_process, checkpoint, pace)


def _run(
    changes: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    pace: Pace,
) -> None:
    trigger = (
        {"processingTime": pace.watch_every}
        if pace.watch_every
        else {"availableNow": True}
    )
    writer = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    writer.foreachBatch(
        lambda df, batch_id: handler(df, f"batch-{batch_id:012d}")
    ).start().awaitTermination()
