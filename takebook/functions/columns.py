"""Helpers for aliasing columns, building structs and reusing subexpressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, struct, transform


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def struct_of(**fields: Column | str) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(alias_columns(fields))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Spark would otherwise inline it at every reference."""
    return transform(array(value), func)[0]
