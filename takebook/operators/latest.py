"""Deduplicate a log to one row per key.

These use aggregations rather than windows: with map-side partial aggregation, a key with millions
of versions shuffles only one row per task. Duplicate rows do not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct, when


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the `order` columns and `value_cols` of the latest row for each key, as sorted by `order`."""
    return _select_row_per_key(max_by, df, keys, order, value_cols)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Like `get_latest_records`, but return the earliest row for each key."""
    return _select_row_per_key(min_by, df, keys, order, value_cols)


def latest_value_where(
    condition: Column, value: Column | str, order: Sequence[str]
) -> Column:
    """Aggregate a group to the `value` of its latest row matching `condition`, or null if none matches."""
    return max_by(value, when(condition, struct(*order)))


def _select_row_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    selected_row = agg_func(struct(*order, *value_cols), struct(*order))
    return df.groupBy(*keys).agg(selected_row.alias("_row")).select(*keys, "_row.*")
