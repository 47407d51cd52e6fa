"""Tests for scratch storage and tables with idempotent batch writes."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql.types import StructType

from takebook.sources import batch_tables, storage
from takebook.sources.batch_tables import AppendTable, KeyedTable
from tests.compare import collect_by_key

SCHEMA = StructType().add("key", "string").add("value", "integer")


def test_scratch_uses_shared_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "other-job").mkdir()
    with mock.patch.object(spark.conf, "get", return_value=str(tmp_path)):
        materialized_df = storage.materialize(spark.range(3), "numbers")
        assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
        storage.release_scratch(spark)
    assert [directory.name for directory in tmp_path.iterdir()] == ["other-job"]


def test_workspace_deletes_intermediate_tables_unless_retained(spark, tmp_path):
    def count_tables() -> int:
        return len(list(tmp_path.glob("*/steps-*")))

    with mock.patch.object(storage, "scratch_root", return_value=f"{tmp_path}/own"):
        external_df = storage.materialize(spark.range(3), "foreign")
        with storage.ScratchWorkspace(spark, "steps") as workspace:
            first_df = workspace.store(external_df, replacing=[external_df])
            second_df = workspace.store(first_df.distinct(), replacing=[first_df])
            assert count_tables() == 1
            retained_df = workspace.keep(workspace.store(second_df))
    assert (count_tables(), retained_df.count(), external_df.count()) == (1, 3, 3)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_root(cluster_spark)


def test_append_skips_already_committed_batch(spark, tmp_path):
    assert AppendTable(spark, str(tmp_path), SCHEMA).read().isEmpty()
    for batch_id in ("first", "second", "first"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(
            spark.createDataFrame([(batch_id, 1)], SCHEMA), batch_id
        )
    assert collect_by_key(
        AppendTable(spark, str(tmp_path), SCHEMA).read(), "key", "value"
    ) == {"first": 1, "second": 1}


@pytest.mark.parametrize("kind", [AppendTable, KeyedTable])
def test_compaction_limits_directory_count_without_rewriting_large_batch(
    spark, tmp_path, kind
):
    table = kind(
        spark, str(tmp_path), SCHEMA, *[["key"]] * (kind is KeyedTable), max_folders=12
    )
    write_batch, file_sizes = table.upsert if kind is KeyedTable else table.append, {}
    write_batch(
        spark.range(200_000).selectExpr("md5(string(id)) AS key", "0 AS value"), "00"
    )
    for batch_id in range(1, 53):
        write_batch(
            spark.sql(f"SELECT md5('{batch_id}') AS key, {batch_id} AS value"),
            f"{batch_id:02d}",
        )
        file_sizes |= {
            file: file.stat().st_size for file in tmp_path.glob("*/*.parquet")
        }
    initial_bytes = sum(
        size for file, size in file_sizes.items() if file.parent.name.endswith("-00")
    )
    assert sum(file_sizes.values()) < 1.05 * initial_bytes
    assert (
        len(list(tmp_path.glob("0*"))) == len(list(tmp_path.glob("_done/0*"))) <= 12
        and table.superseded() == []
    )
    totals = table.read().selectExpr("count(*)", "sum(value)").first()
    assert totals == (200_000 + 52 * (kind is AppendTable), sum(range(53)))


def test_superseded_directories_from_previous_process_are_listed_not_deleted(
    spark, tmp_path
):
    for batch_id in "abc":
        table = AppendTable(spark, str(tmp_path), SCHEMA, max_folders=2)
        table.append(spark.sql(f"SELECT '{batch_id}' AS key, 1 AS value"), batch_id)
    assert table.read().count() == 3
    assert [
        spark.read.parquet(directory).first().key for directory in table.superseded()
    ] == ["a", "b"]


@pytest.mark.parametrize("max_folders", [2, 24])
def test_upsert_updates_and_deletes_rows(spark, tmp_path, max_folders):
    expected = {}
    batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"b": None}, ["a"]),
        ({None: 3}, []),
        ({"a": 4}, ["b"]),
        ({}, []),
    ]
    for batch_id, (updates, deleted_keys) in enumerate(batches):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders)
        deletes_df = spark.createDataFrame([(key, 0) for key in deleted_keys], SCHEMA)
        table.upsert(
            spark.createDataFrame(updates.items(), SCHEMA), str(batch_id), deletes_df
        )
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key not in deleted_keys
        }
        assert collect_by_key(table.read(), "key", "value") == expected


def test_batch_without_commit_marker_is_ignored(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])

    with mock.patch.object(
        batch_tables, "touch", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        open_table().upsert(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), "only")
    assert open_table().read().isEmpty()
    open_table().upsert(spark.createDataFrame([("a", 2)], SCHEMA), "only")
    assert collect_by_key(open_table().read(), "key", "value") == {"a": 2}
