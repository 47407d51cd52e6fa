"""Test the pipeline and production queries on data directories seeded with known cases. The insult is synthetic."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql.functions import avg, col, length, lit

import corpus_pipeline
from takebook.llm import queries
from tests.llm.corpora import collect_by_doc_id, generate_text, make_docs_df

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def write_data_dir(
    spark, data_dir, texts: dict, toxic_ids: set, benchmark_items: list[str]
) -> str:
    tables = {
        "documents": make_docs_df(spark, texts).withColumns(
            {"lang": lit("aa"), "n_chars": length("text").cast("bigint")}
        ),
        "labels": spark.createDataFrame(
            [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in texts],
            "doc_id bigint, quality int, toxic int",
        ),
        "benchmark": spark.createDataFrame(
            list(enumerate(benchmark_items)), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(15)
    texts = {doc_id: generate_text(rng, 120) for doc_id in range(120)}
    toxic_ids = set(range(0, 120, 4))
    passage = generate_text(rng, 55)
    benchmark_item = generate_text(rng, 12)
    texts |= {doc_id: f"{texts[doc_id]} Grumblesnot." for doc_id in toxic_ids}
    texts |= {
        201: texts[1],
        202: texts[2] + " The end.",
        203: f"{generate_text(rng, 90)}|{passage}",
        205: passage,
        207: None,
    }
    texts |= {
        204: f"{passage}#{generate_text(rng, 90)}",
        206: f"{generate_text(rng, 90)} {benchmark_item}",
        208: "",
    }
    data_dir = write_data_dir(spark, tmp_path, texts, toxic_ids, [benchmark_item])

    docs = source_df = queries.read(spark, data_dir, "documents")
    remaining_ids = set(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {201, 202}, {205}, {206}]
    ):
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining_ids - removed_ids,
        )
        assert (
            docs.schema == source_df.schema
            and collect_by_doc_id(docs, "text").keys() == remaining_ids
        )
    texts[204] = texts[204].removeprefix(passage)
    assert collect_by_doc_id(docs, "text") == {
        doc_id: texts[doc_id] for doc_id in remaining_ids
    }
    assert docs.filter(length("text") != col("n_chars")).isEmpty()
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == remaining_ids


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, {}, set(), [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("query", "answer", "truth", "least"),
    [
        (queries.toxicity_scores, "predicted", "toxic", 0.95),
        (queries.quality_scores, "predicted", "quality", 0.97),
        (queries.language_predictions, "lang_pred", "lang", 0.97),
    ],
)
def test_held_out_accuracy_on_sample_tables(
    spark, sample_dir, query, answer, truth, least
):
    labels_df = queries.read(
        spark, sample_dir, "documents" if truth == "lang" else "labels"
    )
    held_out_df = query(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    assert (
        held_out_df.agg(avg((col(answer) == col(truth)).cast("int"))).first()[0]
        >= least
    )
