"""Parse and normalize user-supplied request options."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    when,
)

from takebook.functions.text import null_if_empty, strip
from takebook.functions.times import format_utc

# Client-side task timeout, used when the request does not specify one.
DEFAULT_TIMEOUT_MINUTES = 15

_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH-mm-ss-SSS'Z'"


def non_negative_number(text: Column) -> Column:
    """Parse a non-negative number, treating blank text as 0. Return null for null or invalid input."""
    trimmed = strip(text)
    number = when(trimmed == "", 0.0).when(
        trimmed.rlike(_DECIMAL), trimmed.try_cast("double")
    )
    return when((number >= 0) & (number < math.inf), F.abs(number))


def sanitize_label(label: Column) -> Column:
    """Slugify a label to lowercase letters, digits, '_' and '-', with no leading or trailing '-'."""
    return btrim(regexp_replace(lower(label), "[^a-z0-9_-]+", "-"), lit("-"))


def run_slug(requested_at: Column, label: Column) -> Column:
    """Build a run name from the timestamp, so names sort chronologically, and the sanitized label if non-empty."""
    return concat_ws(
        "-",
        format_utc(requested_at, _TIMESTAMP_FORMAT),
        null_if_empty(sanitize_label(label)),
    )


def is_set(flag_col: str) -> Column:
    """Return whether `flag_col` is true, treating null as unset."""
    return col(flag_col).eqNullSafe(True)
