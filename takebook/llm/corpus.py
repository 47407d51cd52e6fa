"""Deduplication, normalization and sampling of input documents for the operators."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from takebook.llm.memory import release_memory, use_small_batches


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Return the row with the greatest `order_col` for each non-null `key_col`.

    Checks the keys for duplicates first, to avoid shuffling full rows when they are already unique.
    """
    keyed_df = df.filter(isnotnull(key_col))
    if (
        keyed_df.select(key_col)
        .groupBy(key_col)
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        return keyed_df
    struct_df = keyed_df.select(key_col, order_col, struct("*").alias("row"))
    deduped_df = struct_df.groupBy(key_col).agg(
        max_by("row", struct(order_col, col("row").cast("string"))).alias("row")
    )
    return deduped_df.select("row.*")


def documents(docs_df: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id`, keeping all columns."""
    use_small_batches(docs_df.sparkSession)
    return deduplicate_by_key(docs_df, "doc_id", "text")


def text_bytes(text: Column | str = "text") -> Column:
    """Encode text as valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(coalesce(text, lit(""))).cast("binary")


def document_bytes(docs_df: DataFrame) -> DataFrame:
    """Return deduplicated documents with only `doc_id` and `text`, the latter as UTF-8 bytes."""
    return documents(docs_df.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"), text_bytes().alias("text")
    )


def total_bytes(texts_df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def ticket(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def hash_sample(df: DataFrame, sample_key: Column, sample_size: int) -> pa.Table:
    """Collect about `sample_size` rows, or all if fewer, with the lowest `sample_key` (a hash from `ticket`)."""
    candidates_df = df.filter(sample_key < (2 * sample_size + 20) / max(df.count(), 1))
    return candidates_df.orderBy(sample_key).limit(sample_size).toArrow()


class LabelledSample(NamedTuple):
    """Training texts with their labels encoded as indices into the sorted `classes`."""

    texts: pa.Array
    targets: np.ndarray
    classes: list


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Sample up to `max_rows` untruncated documents with their labels, totalling at most `max_bytes`.

    `labels_df` has columns `doc_id` and `label`. Null labels are ignored, and a document with several labels gets
    the greatest. If the documents exceed the limits, classes are sampled about equally using a hash of `doc_id`.
    """
    texts_df = document_bytes(docs_df)
    doc_labels_df = (
        labels_df.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels_df = doc_labels_df.join(texts_df.select("doc_id"), "doc_id")
    class_counts_df = (
        matched_labels_df.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(max_rows)
    )
    # Approximate each document's rank in a random ordering of its class, so most rows can be dropped before sorting.
    approx_rank = ticket("doc_id") * col("count")
    doc_sizes_df = texts_df.select("doc_id", octet_length("text").alias("size")).join(
        doc_labels_df, "doc_id"
    )
    candidates = (
        doc_sizes_df.filter(col("size") <= max_bytes)
        .join(broadcast(class_counts_df), "label")
        .filter(approx_rank < 2 * max_rows)
        .orderBy(approx_rank, "doc_id")
        .limit(max_rows)
        .toArrow()
    )
    selected = candidates.filter(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    if not selected.num_rows:
        return LabelledSample(pa.array([], pa.binary()), np.zeros(0, np.int64), [])
    selected_df = broadcast(
        docs_df.sparkSession.createDataFrame(selected.select(["doc_id", "label"]))
    )
    sample_table = texts_df.join(selected_df, "doc_id").toArrow().sort_by("doc_id")
    classes, targets = np.unique(sample_table["label"].to_numpy(), return_inverse=True)
    sample = LabelledSample(
        sample_table["text"].combine_chunks(), targets, classes.tolist()
    )
    del sample_table
    release_memory()
    return sample
