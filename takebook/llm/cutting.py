"""Remove byte spans from document text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    length,
    octet_length,
    struct,
    when,
)

from takebook.llm.arrays import to_list_array, merge_spans, segment_ids
from takebook.llm.corpus import documents, text_bytes


def build_span_removal_report(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Report each document's `n_bytes`, merged `removed` spans, their total size `n_removed`, and `kept` bytes.

    `spans_df` has `doc_id` and the byte offsets `start` and `end`. Spans may overlap or split a multibyte character.
    """
    joined_df, spans_col = _with_spans(
        documents(docs_df.select("doc_id", "text")), spans_df
    )
    result_df = joined_df.select(
        "doc_id",
        octet_length(text_bytes()).alias("size"),
        _remove_spans_from_text(spans_col, False).alias("cut"),
    )
    return result_df.select(
        "doc_id",
        col("size").cast("bigint").alias("n_bytes"),
        (col("size") - octet_length("cut.kept")).cast("bigint").alias("n_removed"),
        "cut.removed",
        "cut.kept",
    )


def remove_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove the given spans from each document, dropping documents whose entire text is removed.

    Partially covered characters are removed completely, so the text remains valid UTF-8.
    """
    joined_df, spans_col = _with_spans(documents(docs_df), spans_df)
    remaining_text = when(
        length("text") > 0,
        _remove_spans_from_text(spans_col, True)["kept"].cast("string"),
    ).otherwise(col("text"))
    return (
        joined_df.withColumn("text", remaining_text)
        .filter(spans_col.isNull() | (col("text") != ""))
        .drop(spans_col)
    )


def _with_spans(docs_df: DataFrame, spans_df: DataFrame) -> tuple[DataFrame, Column]:
    """Left join each document's spans under a non-colliding column name. Return the DataFrame and that column."""
    col_name = "spans".rjust(max(map(len, docs_df.columns)) + 1, "_")
    grouped_spans_df = spans_df.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias(col_name)
    )
    doc_columns = (
        col("`{}`".format(column.replace("`", "``"))) for column in docs_df.columns
    )
    return docs_df.join(grouped_spans_df, "doc_id", "left").select(
        *doc_columns, col_name
    ), col(col_name)


def _remove_spans_from_text(spans_col: Column, drop_partial_chars: bool) -> Column:
    @arrow_udf("kept binary, removed array<struct<start: bigint, end: bigint>>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        # Pack the row index into the upper 32 bits so the spans of all rows can be merged in one call.
        row_prefixes = segment_ids(spans.value_lengths().fill_null(0).to_numpy()) << 32
        starts, ends = merge_spans(
            *(
                row_prefixes + endpoints.to_numpy()
                for endpoints in spans.flatten().flatten()
            )
        )
        offsets = np.searchsorted(starts, np.arange(len(texts) + 1) << 32)
        starts, ends = starts & 0xFFFFFFFF, ends & 0xFFFFFFFF

        output_texts = texts.to_pylist()
        for row_idx in np.flatnonzero(np.diff(offsets)):
            span_slice = slice(offsets[row_idx], offsets[row_idx + 1])
            parts = [
                output_texts[row_idx][start:end]
                for start, end in zip(
                    [0, *ends[span_slice]], [*starts[span_slice], None]
                )
            ]
            output_texts[row_idx] = b"".join(
                part.decode(errors="ignore").encode() if drop_partial_chars else part
                for part in parts
            )
        removed_spans = to_list_array(
            offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        )
        return pa.StructArray.from_arrays(
            [pa.array(output_texts, pa.binary()), removed_spans], ["kept", "removed"]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and run it twice.
    return remove_spans_udf.asNondeterministic()(text_bytes(), spans_col)
