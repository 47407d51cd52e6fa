"""Turn raw documents into packed training sequences. Usage: spark-submit corpus_pipeline.py DATA OUTPUT.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last
preserve the document schema. Nulls, duplicate rows and extra columns are handled as described in
`takebook.llm`; documents without text pass every filter and are packed as a single end-of-document token.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from takebook.llm.decontamination import remove_contaminated
from takebook.llm.jaccard import remove_near_duplicates
from takebook.llm.queries import plan_sequences, read, load_training_labels
from takebook.llm.suffix_dedup import remove_repeated_spans
from takebook.llm.toxicity import remove_toxic, train_toxicity
from takebook.session import build_session
from takebook.sources.storage import ScratchWorkspace, release_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on labelled documents outside the test fold and drop documents scoring 0.7 or more."""
    return remove_toxic(
        docs, train_toxicity(docs, load_training_labels(spark, sf_dir, "toxic"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return remove_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier, and update `n_chars`.

    Documents that consist entirely of repeated spans are dropped.
    """
    deduped_docs = remove_repeated_spans(docs, min_bytes=100)
    if "n_chars" not in docs.columns:
        return deduped_docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_docs.withColumn("n_chars", coalesce(length, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1024-token sequence."""
    return plan_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read(spark, sf_dir, "documents")
    with ScratchWorkspace(spark, "pipeline") as workspace:
        for _, stage in STAGES:
            docs = workspace.store(stage(spark, docs, sf_dir), replacing=[docs])
        return workspace.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the packing plan")
    args = parser.parse_args()
    with build_session() as spark:
        try:
            run(spark, args.data_dir).write.parquet(args.output_dir)
        finally:
            release_scratch(spark)


if __name__ == "__main__":
    main()
