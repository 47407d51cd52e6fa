"""Queries that run each operator on the full tables in a data directory, using production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from takebook.llm import quality, toxicity
from takebook.llm.corpus import documents
from takebook.llm.cutting import build_span_removal_report
from takebook.llm.decontamination import measure_contamination
from takebook.llm.jaccard import near_duplicate_groups
from takebook.llm.language import train_language
from takebook.llm.neighbours import nearest_neighbours
from takebook.llm.packing import pack
from takebook.llm.sentence_dedup import find_repeated_sentences
from takebook.llm.sharding import assign_shards, shared_line_links
from takebook.llm.suffix_dedup import find_repeated_spans
from takebook.llm.tokens import tokenize_into_chunks
from takebook.sources.storage import materialize
from takebook.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 16


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(read(spark, data_dir, "documents").select("doc_id", "text"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _is_label_held_out() -> Column:
    return _in_fold(1, 3)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load one column of `labels` as `label`, excluding the third of the documents held out for testing."""
    return (
        read(spark, data_dir, "labels")
        .filter(~_is_label_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its prediction at threshold 0.7, and the flagged sentences."""
    docs = _read_texts(spark, data_dir)
    model = toxicity.train_toxicity(
        docs, load_training_labels(spark, data_dir, "toxic")
    )
    scored = docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )
    return _select_predictions(scored, toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its prediction at threshold 0.5."""
    docs = _read_texts(spark, data_dir)
    model = quality.train_quality(
        docs, load_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(
        docs.select("doc_id", model.score("text").alias("score")), quality.THRESHOLD
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the `lang` column of an 80% training split."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    labels = (
        read(spark, data_dir, "documents")
        .filter(~is_held_out)
        .select("doc_id", col("lang").alias("label"))
    )
    scored = docs.select(
        "doc_id", train_language(docs, labels).predict("text").alias("found")
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose four-word shingles have a Jaccard index of at least 0.85."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), width=4, percent=85
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed per document when only the first occurrence of each 100-byte substring is kept."""
    docs = read(spark, data_dir, "documents")
    report = build_span_removal_report(docs, find_repeated_spans(docs, min_bytes=100))
    return report.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _span_count(),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_sentences_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each `text` without duplicate sentence spans, along with the number of bytes and spans removed."""
    docs = read(spark, data_dir, "documents")
    report = build_span_removal_report(docs, find_repeated_sentences(docs))
    return report.select(
        "doc_id",
        col("kept").cast("string").alias("text"),
        "n_bytes",
        "n_removed",
        _span_count(),
    )


def _span_count() -> Column:
    return size("removed").cast("bigint").alias("n_spans")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with a benchmark item, and which items match."""
    contamination = measure_contamination(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("bigint").alias("n_near_items"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `plan_sequences` on all documents."""
    return plan_sequences(read(spark, data_dir, "documents"))


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's placement in 1024-token sequences, its token id checksum and its partition's lower bound.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_chunks(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    chunks = materialize(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"), "pieces"
    )
    return chunks.join(
        pack(chunks, SEQUENCE_TOKENS).drop("length"), ["doc_id", "piece"]
    ).select(
        *chunks.columns,
        "sequence_id",
        "offset",
        "partition",
        "partition_sequences",
        "partition_lower_bound",
    )


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours by inner product of each embedding whose id is divisible by 20."""
    return nearest_neighbours(
        read(spark, data_dir, "embeddings"), col("vec_id") % 20 == 0, k=20
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating those with identical text or shared lines.

    Assignments depend on the whole corpus rather than on the id alone, so `grown_shard` (the assignment after
    adding one shard) is null.
    """
    docs = read(spark, data_dir, "documents")
    assignments = assign_shards(docs, shared_line_links(docs), SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
