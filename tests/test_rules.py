"""Tests for scalar functions, checked against hand-computed examples and Python reference results."""

from __future__ import annotations

import itertools
import json
import math
import posixpath
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, struct

from takebook.functions import (
    framing,
    options,
    paths,
    probes,
    quality,
    status,
    text,
    times,
)
from takebook.functions.indent import indent_text
from tests.compare import evaluate_rule, collect_by_key


def test_resolve_path_matches_posixpath(spark):
    segments = itertools.product(["", ".", "..", "...", "a", ".b", "c\n"], repeat=4)
    cases = list(itertools.product(["/", "/w/x"], map("/".join, segments)))
    expected = {
        case: "/" + posixpath.normpath(posixpath.join(*case)).lstrip("/")
        for case in cases
    }
    expected |= {("/w", ""): None, ("/w", None): None, ("/w", " ~/É "): "/w/ ~/É "}
    assert (
        evaluate_rule(spark, paths.resolve_path, "string, string", expected) == expected
    )


def test_needs_normalizing_matches_only_heic_and_heif_extensions(spark):
    expected = dict.fromkeys(["/a.heic", "/a.b.HeIf", "/..heic"], True)
    expected |= dict.fromkeys(
        ["/.heic", "/a.heic/b", "/a.heic.jpg", "/a.heic\n", "/a.heİc", None], False
    )
    assert evaluate_rule(spark, paths.needs_normalizing, "string", expected) == expected


def test_content_types(spark):
    expected = {
        "ql/a.JPEG": "image/jpeg",
        "x.tar.mp4": "video/mp4",
        "review.md": "text/markdown; charset=utf-8",
    }
    expected |= dict.fromkeys(
        [".png", "a/.png", "a.png/b", "README", "a."], "application/octet-stream"
    )
    assert evaluate_rule(spark, paths.content_type, "string", expected) == expected


def test_parses_non_negative_numbers(spark):
    expected = {
        "": 0,
        " \t": 0,
        "+2": 2,
        ".5": 0.5,
        "4.": 4,
        "1e1": 10,
        "-0": 0,
        " 1.25\r\n": 1.25,
    }
    expected |= dict.fromkeys(
        [
            None,
            "-1",
            "5f",
            "5d",
            "1,5",
            "NaN",
            "Infinity",
            "1e999",
            "0x10",
            ".",
            "e1",
            "１",
        ]
    )
    actual = evaluate_rule(spark, options.non_negative_number, "string", expected)
    assert actual == expected
    assert math.copysign(1, actual["-0"]) == 1


def test_run_slug_uses_utc_regardless_of_session_time_zone(sprawling_spark):
    prefix = "2025-07-01T09-05-07-120Z"
    expected = {
        None: prefix,
        "": prefix,
        "--!": prefix,
        "Ab É--x_!": f"{prefix}-ab---x_",
        "../Try 2": f"{prefix}-try-2",
    }
    timestamp_col = lit("2025-07-01T09:05:07.120999Z").cast("timestamp")
    assert (
        evaluate_rule(
            sprawling_spark,
            lambda label: options.run_slug(timestamp_col, label),
            "string",
            expected,
        )
        == expected
    )


def test_parse_iso_accepts_only_valid_timestamps_in_exact_format(sprawling_spark):
    valid = [
        "2025-01-31T09:05:07.123Z",
        "2024-02-29T23:59:59.999Z",
        "1969-12-31T23:59:59.001Z",
    ]
    invalid = [
        "2025-02-29T00:00:00.000Z",
        "2025-01-01T24:00:00.000Z",
        "2025-01-01T00:00:00Z",
        valid[0] + "\n",
        "",
    ]
    actual = evaluate_rule(
        sprawling_spark,
        lambda col: times.format_utc(times.parse_iso(col)),
        "string",
        valid + invalid,
    )
    assert actual == dict(zip(valid, valid)) | dict.fromkeys(invalid)


def test_frame_rates(spark):
    expected = {
        ("30000/1001", "30/1"): 29.97,
        ("", "25/1"): 25,
        (None, "1/16"): 0.063,
        ("24/1/7", None): 24,
    }
    expected |= {
        (avg_rate, "30/1"): None for avg_rate in ("0/0", "30", "30/", "N/A", "-1/1")
    } | {("/2", None): 0}
    assert (
        evaluate_rule(spark, probes.frame_rate, "string, string", expected) == expected
    )


def test_portrait_crop_is_non_empty_and_within_image_bounds(spark):
    sizes = itertools.product([1, 2, 3, 25, 1000, 1525, 4032, 2**31 - 1], repeat=2)
    crops = evaluate_rule(
        spark,
        lambda *dims: array(*framing.portrait_crop(*dims)),
        "int, int",
        [*sizes, (None, 5)],
    )
    assert crops.pop((None, 5)) == [None] * 4
    assert crops[1000, 1525] == [740, 925, 130, 108]
    assert crops[4032, 1000] == [800, 1000, 1616, 0]
    assert crops[25, 1000] == [19, 24, 3, 176]
    for (width, height), (crop_width, crop_height, left, top) in crops.items():
        assert 0 <= left < left + crop_width <= width
        assert 0 <= top < top + crop_height <= height


def test_compute_trim_range(spark):
    expected = {
        (10.0, None, None, False): (True, 2.5, 5),
        (6.0, None, None, False): (False, 0, 6),
        (10.0, None, None, True): (False, 0, 10),
        (10.0, 0.0, None, False): (False, 0, 10),
        (10.0, 12.0, None, False): (False, 12, 0),
        (10.0, 8.0, 5.0, False): (False, 8, 5),
        (None, None, None, False): (False, 0, None),
        (None, None, 4.0, False): (False, 0, 4),
    }
    input_types = "double, double, double, boolean"
    assert (
        evaluate_rule(
            spark,
            lambda *cols: struct(*framing.compute_trim_range(*cols)),
            input_types,
            expected,
        )
        == expected
    )


def test_closest_ratio(spark):
    expected = {
        (1080, 1920): "720:1280",
        (7, 7): "960:960",
        (640, 480): "1104:832",
        (3, 4): "832:1104",
    }
    expected |= {(9999, 1): "1584:672"} | dict.fromkeys(
        [(1920, 1080), (0, 5), (5, 0), (-3, -4), (None, 1)], "1280:720"
    )
    assert (
        evaluate_rule(
            spark,
            lambda *dims: framing.closest_ratio(*dims).ratio,
            "int, int",
            expected,
        )
        == expected
    )


def test_boundary_and_null_values_produce_no_warnings(spark):
    expected = {
        (990, 1100, 500, 500, 3.0): "",
        (900, 1100, 499, 500, 30.0): "",
        (None, None, None, None, None): "",
        (899, None, None, 1, 30.01): "duration,small_image",
        (991, 1100, 501, 500, 5.0): "landscape,wide_image",
        (1000, 0, 1, 1, 5.0): "small_image",
        (1099, 1099, 2, 1, 2.99): "duration,landscape,small_image,wide_image",
    }
    df = spark.createDataFrame(
        [(*case, index) for index, case in enumerate(expected)],
        [*quality.METRIC_COLUMNS, "place"],
    )
    actual = collect_by_key(
        df.withColumn("codes", quality.warning_codes()), "place", "codes"
    )
    assert actual == dict(enumerate(expected.values()))


def test_two_decimals_rounds_exact_value_half_up(spark):
    numbers = [thousandths / 1000 for thousandths in range(0, 4000, 5)] + [
        1234567.125,
        1e15,
    ]
    expected = {
        number: str(Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for number in numbers
    }
    assert (expected[1.005], expected[0.125]) == ("1.00", "0.13")
    assert evaluate_rule(spark, text.two_decimals, "double", numbers) == expected


def test_shortest_decimal_avoids_scientific_notation(spark):
    rng = random.Random(1)
    numbers = [
        round(rng.uniform(-9, 9), rng.randrange(17)) * 10.0 ** rng.randint(-25, 25)
        for _ in range(2000)
    ]
    numbers = [number for number in numbers if number] + [
        0.0,
        5.0,
        0.1 + 0.2,
        1e7,
        2e23,
        1e23,
        1e-3,
        9e-4,
    ]
    for number, actual in evaluate_rule(
        spark, text.shortest_decimal, "double", numbers
    ).items():
        expected = format(Decimal(repr(number)).normalize(), "f")
        # Above 2^53, several equally short decimals round-trip to the same double, so accept any of them.
        is_equivalent = float(actual) == number and len(actual.rstrip("0")) == len(
            expected.rstrip("0")
        )
        assert actual == expected or (
            abs(number) > 2**53 and is_equivalent and len(actual) == len(expected)
        )


def test_status_label_passes_through_unrecognized_status(spark):
    expected = {
        "preflight_only": "Preflight only",
        "failed": "Failed",
        "paused": "paused",
        None: "Unknown",
    }
    assert evaluate_rule(spark, status.status_label, "string", expected) == expected


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children)
    | st.dictionaries(st.text('a:,"\\{}[] é\n'), children),
    max_leaves=12,
)


@settings(database=None, deadline=None)
@given(JSON_VALUES, st.sampled_from([None, 0, 7]))
def test_indent_text_matches_json_dumps(value, indent):
    serialized = json.dumps(value, indent=indent, ensure_ascii=False)
    assert indent_text(serialized) == json.dumps(value, indent=2, ensure_ascii=False)
