"""Utilities for limiting the memory usage of Python workers.

Spark reuses its Python workers, and their allocators retain the memory that tasks have freed. Unless it is
released, every idle worker stays at its peak memory usage across the stages of a pipeline.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless a size is already configured. Both the JVM and Python copy each batch."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 4_000_000)


def release_memory() -> None:
    """Release freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def frugal(task: _Task) -> _Task:
    """Wrap a function that Spark runs on a partition or large group so that it calls `release_memory` when done."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper
