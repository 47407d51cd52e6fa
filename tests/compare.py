"""Helpers for collecting job output and comparing it with the reference SQL run in DuckDB."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from takebook.definitions import build_relation_sql
from takebook.sources.tables import SCHEMAS, table_path

# JSON columns, which are compared ignoring whitespace and key order.
JSON_COLUMNS = {"error_detail"}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def _to_naive_utc(table: pa.Table) -> pa.Table:
    def normalize_field(field: pa.Field) -> pa.Field:
        return pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )

    return table.cast(pa.schema(map(normalize_field, table.schema)))


def _sorted_rows(table: pa.Table) -> list[dict]:
    rows = table.to_pylist()
    for name in JSON_COLUMNS.intersection(table.column_names):
        for row in rows:
            row[name] = row[name] and json.dumps(json.loads(row[name]), sort_keys=True)
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(rows, key=lambda row: [repr(row[name]) for name in sort_columns])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-14)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = _to_naive_utc(actual)
    expected = _to_naive_utc(expected)
    assert actual.schema == expected.schema
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_reference_sql(result: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(build_relation_sql(name), data_dir))


def collect_by_key(result: DataFrame, key: str, *value_columns: str) -> dict:
    """Map each `key` to its value, or to a tuple if several columns are given. Keys must be unique."""
    rows = result.select(key, *value_columns).toArrow().to_pylist()
    values_by_key = {row[key]: operator.itemgetter(*value_columns)(row) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def collect_unique_rows(result: DataFrame) -> set[tuple]:
    """Collect all rows as a set of tuples, asserting that there are no duplicates."""
    rows = [tuple(row.values()) for row in result.toArrow().to_pylist()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def evaluate_rule(
    spark: SparkSession, rule: Callable[..., Column], types: str, inputs: Iterable
) -> dict:
    """Map each input to the result of `rule`. An input is a value or tuple matching the comma-separated `types`."""
    inputs, columns = list(inputs), [
        f"input_{i} {data_type}" for i, data_type in enumerate(types.split(","))
    ]
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], ",".join(columns)
    )
    outputs = df.coalesce(1).select(rule(*map(df.__getitem__, df.columns))).collect()
    return {
        input_value: output
        for input_value, (output,) in zip(inputs, outputs, strict=True)
    }


def read_output_text(folder: Path) -> str:
    """Concatenate the text of all Spark part files in a folder, ordered by file name."""
    return "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))


def read_output_records(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_output_text(folder).split("\n") if line]
