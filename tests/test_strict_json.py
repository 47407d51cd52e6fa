"""Tests for strict JSON parsing, checked against Python's parser. The malformed inputs are synthetic."""

from __future__ import annotations

import itertools
import json
import random

from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, StructType

from takebook.functions.strict_json import (
    FLAG,
    INT,
    LONG,
    NUMBER,
    TEXT,
    prune_schema,
    object_schema,
    object_problem,
    with_parsed_object,
)
from tests.compare import evaluate_rule, collect_by_key

INNER_SCHEMA = object_schema(text=TEXT, number=NUMBER)
SCHEMA = object_schema(
    text=TEXT,
    flag=FLAG,
    int=INT,
    long=LONG,
    inner=INNER_SCHEMA,
    texts=ArrayType(TEXT),
    many=ArrayType(INNER_SCHEMA),
)
JSON_LITERALS = [
    *(
        "null",
        "true",
        "0",
        "-7",
        "7.0",
        "1e2",
        "2.5E-3",
        "2147483648",
        "9223372036854775808",
        "[]",
        "{}",
        "[[1]]",
    ),
    *(
        '""',
        '"7"',
        '"true"',
        '"NaN"',
        '"{}"',
        '"\\"a\\n7"',
        '"\\u00e9😀"',
        '["a",1,null,{}]',
        '{"Text":"a"}',
    ),
    *(
        '{"text":5,"number":"5"}',
        '{"text":"a","number":5}',
        '[3,{"text":"a"},[],{"number":0.1}]',
    ),
]


def conform_to_type(value: object, data_type: DataType) -> object:
    if isinstance(data_type, StructType):
        fields = data_type.fields if isinstance(value, dict) else None
        return fields and {
            field.name: conform_to_type(value.get(field.name), field.dataType)
            for field in fields
        }
    if isinstance(data_type, ArrayType):
        return (
            [conform_to_type(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    if data_type in (INT, LONG):
        bound = 2**31 if data_type == INT else 2**63
        return value if type(value) is int and -bound <= value < bound else None
    if data_type == NUMBER:
        return float(value) if type(value) in (int, float) else None
    return value if type(value) is {TEXT: str, FLAG: bool}[data_type] else None


def assert_matches_python_parser(spark, json_strings: set[str]) -> None:
    def parse_with_python(text: str) -> object:
        try:
            return conform_to_type(json.loads(text, parse_constant=int), SCHEMA)
        except ValueError:
            return None

    df = spark.createDataFrame([(text,) for text in json_strings], "source string")
    actual = collect_by_key(
        with_parsed_object(df, "value", col("source"), SCHEMA), "source", "value"
    )
    assert actual == {text: parse_with_python(text) for text in json_strings}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    field_pairs = itertools.permutations(SCHEMA.names, 2)
    json_strings = {
        f'{{"{field}":{value},"{other_field}":3}}'
        for field, other_field in field_pairs
        for value in JSON_LITERALS
    }
    assert_matches_python_parser(spark, json_strings.union(JSON_LITERALS))


def test_malformed_json_parses_to_null(spark):
    valid_json = '{"text": "a\\tb", "skipped": [1.5e3, "x\\u00e9", {"y": null}], "inner": {"number": -0.5}, "flag": false}'
    rng = random.Random(1)
    json_strings = {valid_json[:length] for length in range(len(valid_json) + 1)}
    for _ in range(2000):
        index = rng.randrange(len(valid_json) + 1)
        json_strings.add(
            valid_json[:index]
            + rng.choice([*"{}[],:\"'\\/0.e-+ \n\0x", ""])
            + valid_json[index + rng.randrange(2) :]
        )
    suffixes = [
        ",{}",
        ',{"_seal":0}',
        '],"values":[{}',
        "]}",
        " // note",
        "\ufeff",
        "\r\n\t ",
    ]
    assert_matches_python_parser(
        spark,
        {
            *json_strings,
            *(valid_json + suffix for suffix in suffixes),
            "\ufeff{}",
            '{"a":NaN}',
            "{a:1}",
        },
    )


def test_duplicate_key_keeps_last_value(spark):
    assert_matches_python_parser(
        spark, {'{"text":"a","text":"b"}', '{"int":1,"int":"x","flag":true}'}
    )


def test_classifies_object_parse_failures(spark):
    expected = {None: "unread", "": "empty", " \t\r\n": "empty"}
    expected |= dict.fromkeys(["null", "[]", " 1 ", '"{}"'], "not_object")
    expected |= dict.fromkeys(
        ["{", '{"a":1,}', "{} x", "1,2", "1 2", "\0"], "malformed"
    )
    assert evaluate_rule(spark, object_problem, "string", expected) == expected


def test_prune_schema_keeps_only_requested_fields():
    assert prune_schema(SCHEMA, ["inner.number", "flag"]) == object_schema(
        flag=FLAG, inner=object_schema(number=NUMBER)
    )
    assert prune_schema(SCHEMA, ["inner.number", "inner"]) == object_schema(
        inner=INNER_SCHEMA
    )
