"""Scratch space on the cluster's shared storage, and file system helpers for jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from takebook.session import is_local, setting
from takebook.sources.sinks import write_table

_PROCESS_ID = uuid.uuid4().hex[:12]

# Scratch roots used by this process. It must not delete any others.
_owned_scratch_roots: set[str] = set()


def scratch_root(spark: SparkSession) -> str:
    """This process's own folder inside the shared folder that `spark.checkpoint.dir` names.

    Only a local session may do without that setting; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return (
        f"{(checkpoint_dir or _get_temp_folder()).rstrip('/')}/takebook-{_PROCESS_ID}"
    )


@cache
def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="takebook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a new scratch folder."""
    root = scratch_root(spark)
    _owned_scratch_roots.add(root)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return the job's output folder: `output_dir` if given, otherwise a new scratch path."""
    return str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, job)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a scratch table, which truncates lineage and survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


class ScratchWorkspace:
    """Context manager for a multi-step job's scratch tables. Tables not passed to `keep` are deleted on exit.

    Disk usage therefore scales with the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._tables: dict[str, DataFrame | None] = {}

    def __enter__(self) -> ScratchWorkspace:
        return self

    def __exit__(self, *_) -> None:
        self._remove(list(self._tables))

    def store(self, rows: DataFrame, replacing: Iterable[DataFrame] = ()) -> DataFrame:
        """Materialize `rows`, then clean up the shuffle files and the tables in `replacing`."""
        folder = new_scratch_path(self._spark, self._label)
        self._tables[folder] = None
        with setting(
            self._spark,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ):
            self._tables[folder] = table = write_table(rows, folder)
        for superseded in replacing:
            self._remove(self._folders_of(superseded))
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a stored table after the context exits, until `release_scratch` is called."""
        for folder in self._folders_of(table):
            del self._tables[folder]
        return table

    def _folders_of(self, table: DataFrame) -> list[str]:
        """Return the folders backing `table`, or an empty list if this workspace does not manage it."""
        return [
            folder
            for folder, stored_table in self._tables.items()
            if stored_table is table
        ]

    def _remove(self, folders: list[str]) -> None:
        for folder in folders:
            del self._tables[folder]
            remove_own_folder(self._spark, folder)


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a temporary scratch folder and delete it on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        remove_own_folder(spark, folder)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders. DataFrames that still read from them become unusable."""
    while _owned_scratch_roots:
        remove_own_folder(spark, _owned_scratch_roots.pop())


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. The caller must have named and created it in this process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI so that it resolves to the same location on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. This is atomic on every file system and object store."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
