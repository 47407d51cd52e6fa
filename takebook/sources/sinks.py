"""Writers for job output tables. Each write overwrites the table from any previous execution."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

JSON_OPTIONS = {"ignoreNullFields": "false"}


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` as Parquet and read it back so that downstream steps do not recompute it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_records(records: DataFrame, path: str) -> None:
    """Write records as JSON Lines, preserving null fields."""
    records.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def write_texts(texts: DataFrame, path: str) -> None:
    """Write a single column as UTF-8 text files. A value is never split across files."""
    texts.write.mode("overwrite").text(path)


def write_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run independent writes concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]
