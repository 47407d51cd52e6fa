"""Parquet tables that commit each labelled batch exactly once.

Each batch is written to a folder and committed by creating an empty marker file of the same name under `_done`, so
an interrupted write leaves the table unchanged. Labels must be strictly increasing; a batch whose label is not
greater than the last committed one is skipped as a replay.

When there are too many folders, the newest are compacted. An older folder is included only once the newer ones total
at least half its size, so a row is rewritten a logarithmic number of times and small changes never rewrite a large
table. Folders replaced by compaction are deleted if this process wrote them; `superseded` lists those left by earlier
processes. A table supports one writer at a time, and DataFrames read before a compaction must be re-read after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from takebook.operators.latest import get_latest_records
from takebook.sources.storage import (
    get_folder_size,
    list_names,
    remove_own_folder,
    touch,
)

MAX_FOLDERS = 24


class _BatchFolder(NamedTuple):
    """A folder holding batch numbers `first` through `last`, with the label of the last batch."""

    last: int
    first: int
    label: str

    def __str__(self) -> str:
        return f"{self.last:09d}-{self.first:09d}-{self.label}"


class _BatchStore:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        max_folders: int = MAX_FOLDERS,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stored_schema = schema
        self._max_folders = max_folders
        self._written_here: set[_BatchFolder] = set()
        self._in_use: list[_BatchFolder] = []
        for folder in sorted(self._marked()):
            self._put_to_use(folder)

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        return bool(self._in_use) and label <= self._in_use[-1].label

    def superseded(self) -> list[str]:
        """List folders from earlier processes that compaction has replaced. They are unused and safe to delete."""
        return [
            f"{self.path}/{folder}"
            for folder in sorted(self._marked())
            if folder not in self._in_use
        ]

    def _marked(self) -> Iterator[_BatchFolder]:
        for last, first, label in (
            name.split("-", 2) for name in list_names(self.spark, f"{self.path}/_done")
        ):
            yield _BatchFolder(int(last), int(first), label)

    def _put_to_use(self, folder: _BatchFolder) -> None:
        self._in_use = [
            *(existing for existing in self._in_use if existing.last < folder.first),
            folder,
        ]

    def _next_number(self) -> int:
        return self._in_use[-1].last + 1 if self._in_use else 0

    def _rows_of(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _add(
        self,
        rows: DataFrame,
        label: str,
        compact: Callable[[DataFrame, bool], DataFrame],
    ) -> None:
        """Commit a batch, merging in any folders that are due for compaction.

        `compact` receives the merged rows and whether they cover the whole table.
        """
        if self.has(label):
            return
        to_compact = self._due_for_merging()
        if to_compact:
            rows = compact(
                self._rows_of(to_compact).unionByName(rows), to_compact == self._in_use
            )
        folder = _BatchFolder(
            self._next_number(),
            to_compact[0].first if to_compact else self._next_number(),
            label,
        )
        rows.write.mode("overwrite").parquet(f"{self.path}/{folder}")
        touch(self.spark, f"{self.path}/_done/{folder}")
        self._put_to_use(folder)
        for owned_folder in self._written_here.intersection(to_compact):
            remove_own_folder(self.spark, f"{self.path}/{owned_folder}")
            remove_own_folder(self.spark, f"{self.path}/_done/{owned_folder}")
        self._written_here = self._written_here.difference(to_compact) | {folder}

    def _due_for_merging(self) -> list[_BatchFolder]:
        to_compact, total_size = [], 0
        for folder in reversed(
            self._in_use if len(self._in_use) >= self._max_folders else []
        ):
            size = get_folder_size(self.spark, f"{self.path}/{folder}")
            if to_compact and size > 2 * total_size:
                break
            to_compact = [folder, *to_compact]
            total_size = total_size + size
        return to_compact


class AppendTable(_BatchStore):
    """An append-only table."""

    def append(self, rows: DataFrame, label: str) -> None:
        """Append a batch unless it has already been committed."""
        self._add(rows, label, lambda merged_df, _: merged_df.hint("rebalance"))

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._rows_of(self._in_use)


class KeyedTable(_BatchStore):
    """A merge-on-read table with one row per key, where each batch writes only the changed rows.

    Reads return each key's row from the latest batch that contains it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_folders: int = MAX_FOLDERS,
    ):
        super().__init__(spark, path, schema, max_folders)
        self.keys = keys
        self._stored_schema = (
            StructType(list(schema)).add("_removed", "boolean").add("_batch", "integer")
        )

    def upsert(
        self, rows: DataFrame, label: str, removed: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete the `removed` rows, unless this batch has already been committed."""
        changes = rows.select(*self.schema.names, lit(False).alias("_removed"))
        if removed is not None:
            changes = changes.union(removed.select(*self.schema.names, lit(True)))
        self._add(
            changes.withColumn("_batch", lit(self._next_number())), label, self._latest
        )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda versions: versions
    ) -> DataFrame:
        """Return the current snapshot of the table.

        `prefilter` may filter the stored row versions before they are merged. If it retains any version
        of a key, it must retain the latest one.
        """
        versions = prefilter(self._rows_of(self._in_use))
        snapshot = (
            self._latest(versions, True)
            if len(self._in_use) > 1
            else versions.filter(~col("_removed"))
        )
        return snapshot.select(*self.schema.names)

    def _latest(self, versions: DataFrame, drop_tombstones: bool) -> DataFrame:
        """Return the latest version of each key. Tombstones must be retained while older folders exist."""
        latest = get_latest_records(
            versions, self.keys, ["_batch"], versions.drop(*self.keys, "_batch").columns
        )
        return latest.filter(~col("_removed")) if drop_tombstones else latest
