"""Strict JSON parsing: input that is not exactly one JSON value yields null, as do fields of the wrong type.

Spark's parsers are more permissive: they ignore trailing content and coerce numbers to strings.
To detect trailing content, the input is parsed in an array between two sentinels. These hold the input's own
hash, so it cannot forge them, and they only end up in the expected positions if it is a single value. If a field
may have been coerced, the input is reparsed as VARIANT, which preserves the JSON type of every value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from takebook.functions.columns import evaluate_once
from takebook.functions.text import WHITESPACE, concat_text, strip, map_lookup

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
NUMBER = DoubleType()
ANY = VariantType()

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
_VARIANT_TYPE_NAMES = {TEXT: "STRING", FLAG: "BOOLEAN", INT: "BIGINT", LONG: "BIGINT"}
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
_JSON_STRING_PATTERN = rf'^[{WHITESPACE}]*+"(?:[^"\\]++|\\.)*+"[{WHITESPACE}]*+\z'

# Matches, at the start of any line, what `from_json` produces when it coerces another type to a string.
_STRINGIFIED_VALUE_PATTERN = r'(?md)^(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*+)$)'


def object_schema(**fields: DataType) -> StructType:
    """Build the schema of a JSON object from field names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune `schema` to the fields at the dotted `paths`, so the parser skips all other fields."""
    split_paths = [path.partition(".") for path in paths]
    fields = {}
    for field in schema:
        subpaths = [subpath for name, _, subpath in split_paths if name == field.name]
        if subpaths:
            fields[field.name] = (
                prune_schema(field.dataType, subpaths)
                if all(subpaths)
                else field.dataType
            )
    return object_schema(**fields)


def with_parsed_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse `text` into the struct column `output_col`, which is null unless `text` is exactly one JSON object.

    Most rows need a single `from_json` pass. The slower VARIANT fallback only runs on records flagged as
    corrupt and on those with a string field that may have been coerced from another type.
    """
    sentinel_schema = StructType([*schema, StructField("_seal", LONG)])
    start_sentinel, value, end_sentinel = (get("_parsed.values", i) for i in range(3))
    is_single_value = (array_size("_parsed.values") == 3) & (
        start_sentinel["_seal"] == end_sentinel["_seal"]
    )
    maybe_coerced = concat_ws("\n", *_iter_string_leaves(value, schema)).rlike(
        _STRINGIFIED_VALUE_PATTERN
    )
    needs_fallback = isnotnull("_parsed.unread") | maybe_coerced
    output_struct = when(
        isnotnull("_value"),
        struct([f"_value.{field_name}" for field_name in schema.names]),
    )
    return (
        df.withColumn("_parsed", _parse_with_sentinels(text, sentinel_schema))
        .withColumn(
            "_value",
            when(needs_fallback, _parse_via_variant(text, sentinel_schema)).when(
                is_single_value, value
            ),
        )
        .select(*df.columns, output_struct.alias(output_col))
    )


def _parse_with_sentinels(text: Column, schema: StructType) -> Column:
    """Parse `text` between sentinels into a struct with a `values` array; `unread` is set on syntax or type errors."""
    sentinel = concat_text('{"_seal":', xxhash64(text), "}")
    wrapped = concat_text('{"values":[', sentinel, ",", text, ",", sentinel, "]}")
    return from_json(
        wrapped,
        object_schema(values=ArrayType(schema), unread=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def _parse_via_variant(text: Column, schema: StructType) -> Column:
    return evaluate_once(
        parse_value(text).try_cast(_with_variant_leaves(schema)),
        lambda parsed: as_type(parsed, schema),
    )


def _iter_string_leaves(value: Column, data_type: DataType) -> Iterator[Column]:
    """Recursively yield the string fields of `value`. A field inside an array is yielded as an array of strings."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_leaves(value[field.name], field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _iter_string_leaves(value, data_type.elementType)
    elif data_type == TEXT:
        yield value


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return object_schema(
            **{field.name: _with_variant_leaves(field.dataType) for field in data_type}
        )
    return (
        ArrayType(_with_variant_leaves(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else ANY
    )


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast a VARIANT, or a struct or array of VARIANTs, to `data_type`. Leaves of the wrong type become null."""
    if isinstance(data_type, StructType):
        fields = [
            as_type(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(fields))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda element: as_type(element, data_type.elementType))
    if data_type == ANY:
        return value
    actual_type = schema_of_variant(value)
    type_matches = (
        ~actual_type.isin("STRING", "BOOLEAN")
        if data_type == NUMBER
        else actual_type == _VARIANT_TYPE_NAMES[data_type]
    )
    return when(type_matches, value.try_cast(data_type.simpleString()))


def parse_value(text: Column) -> Column:
    """Parse `text` as a VARIANT, returning null unless it is exactly one JSON value."""
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat_text("[", text, ",", sentinel, "]"))
    return when(
        try_variant_get(wrapped, "$[1]", "bigint") == sentinel, try_parse_json(text)
    )


def parse_string(text: Column) -> Column:
    """Decode `text` if it is exactly one JSON string; otherwise return null."""
    return try_parse_json(when(text.rlike(_JSON_STRING_PATTERN), text)).cast("string")


def members(value: Column) -> Column:
    """Return the entries of a VARIANT object as an array of (`key`, `value`) structs, or null for non-objects."""
    return map_entries(value.try_cast("map<string,variant>"))


def is_present(value: Column) -> Column:
    """Check that a VARIANT is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    spark_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    return coalesce(map_lookup(spark_type, _JSON_TYPES), lit("number"))


def object_problem(text: Column) -> Column:
    """Classify why `text` failed to parse as a JSON object: 'unread', 'empty', 'not_object' or 'malformed'."""
    return (
        when(text.isNull(), "unread")
        .when(strip(text) == "", "empty")
        .when(parse_value(text).isNotNull(), "not_object")
        .otherwise("malformed")
    )
