"""Filters on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `where`, but prevent predicate pushdown. Use for conditions on parsed values.

    Spark pushes a plain filter towards the scan by inlining the expressions it depends on, which
    parses each text several times. A generator that emits zero or one rows is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
