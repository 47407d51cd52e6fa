"""String column helpers for trimming, labelling, concatenation and number formatting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    concat_ws,
    create_map,
    format_number,
    format_string,
    get,
    greatest,
    lit,
    nullif,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring_index,
    translate,
    try_element_at,
    when,
)

from takebook.functions.columns import evaluate_once

WHITESPACE = " \t\r\n"


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs, CR and LF from `text`."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, returning null if any column is null."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def map_lookup(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `text` in `mapping`, returning null if the key is missing."""
    return try_element_at(
        create_map(*(lit(item) for entry in mapping.items() for item in entry)), text
    )


def first_matching_label(**conditions: Column) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def matching_labels(**conditions: Column) -> list[Column]:
    """Return one column per condition, holding its label when true and null otherwise."""
    return [when(condition, label) for label, condition in conditions.items()]


def two_decimals(number: Column) -> Column:
    """Format a double to two decimals, rounding its exact value half up: 1.005 gives '1.00', 0.125 gives '0.13'.

    `format_number` uses the exact binary value but rounds ties to even. Only multiples of 1/8 can be
    ties, and those have few enough digits for `round` to handle exactly.
    """
    ties_rounded = when(number % 0.125 == 0, F.round(number, 2)).otherwise(number)
    return translate(format_number(ties_rounded, 2), ",", "")


def shortest_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, without an exponent or trailing '.0'."""
    number_str = number.cast("string")
    sign = when(number < 0, "-").otherwise("")
    plain_decimal = concat(
        sign, evaluate_once(_shortest_scientific(F.abs(number)), _scientific_to_decimal)
    )
    return when(number_str.contains("E"), plain_decimal).otherwise(
        regexp_replace(number_str, r"\.0$", "")
    )


def _shortest_scientific(magnitude: Column) -> Column:
    """Format a positive double like 1.50e+20, without the extra digits the JVM may emit for large values."""
    *rounded, full_precision = (
        format_string(f"%.{precision - 1}e", magnitude) for precision in (15, 16, 17)
    )
    candidates = array(
        *rounded, regexp_replace(full_precision, r"\de", "e"), full_precision
    )
    return get(
        F.filter(candidates, lambda text: text.try_cast("double") == magnitude), 0
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    n_int_digits = substring_index(scientific, "e", -1).cast("int") + 1
    int_part = when(n_int_digits > 0, rpad(digits, n_int_digits, "0")).otherwise("0")
    frac_part = concat(
        repeat(lit("0"), -n_int_digits),
        substr(digits, greatest(n_int_digits + 1, lit(1))),
    )
    return concat_ws(".", int_part, when(frac_part != "", frac_part))
