"""Pretty-print JSON, which Spark's `to_json` cannot do for payloads without a fixed schema."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|\{\s*\}|\[\s*\]|[^\s"{}\[\],:]+|\S')


def indent_text(text: str) -> str:
    """Format valid JSON with one member per line and a two-space indent. Values are preserved verbatim."""
    parts, line_prefix = [], "\n"
    for token in _TOKEN.findall(text):
        if token in ("{", "["):
            line_prefix += "  "
            parts.append(token + line_prefix)
        elif token in ("}", "]"):
            line_prefix = line_prefix[:-2]
            parts.append(line_prefix + token)
        elif token == ",":
            parts.append(token + line_prefix)
        elif token == ":":
            parts.append(": ")
        else:
            parts.append(token[0] + token[-1] if token[0] in "{[" else token)
    return "".join(parts)


def _indent_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and indent_text(text) for text in texts.to_pylist()], pa.string()
    )


def indent_json(text: Column) -> Column:
    """Apply `indent_text` to a column of valid JSON strings."""
    return arrow_udf(_indent_batch, "string")(text)
