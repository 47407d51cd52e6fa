"""Test the toxicity, quality and language models on held-out documents. All words are synthetic, including insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from takebook.llm.corpus import labelled_sample
from takebook.llm.language import (
    _compute_gradients,
    _convolve,
    fit_language,
    train_language,
)
from takebook.llm.learning import softmax
from takebook.llm.quality import train_quality
from takebook.llm.subwords import subword_features
from takebook.llm.toxicity import remove_toxic, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    make_docs_df,
)

INSULTS = ["grumblesnot", "dunderflop", "Quäckhead"]
LANGUAGES = {
    "aa": "ka lo mi nu pe",
    "bb": "ka ol im sch pe",
    "cc": "да ко ми ну",
    "dd": "字 文 语 ka",
}


def make_labels_df(spark, labels: dict, label_type: str = "int"):
    """Build a DataFrame of two thirds of the labels, plus a duplicate row, null labels and an unknown document ID."""
    rows = [(doc_id, label) for doc_id, label in labels.items() if doc_id % 3]
    rows += [*rows[:1], (1, None), (None, None), (-5, None)]
    return spark.createDataFrame(rows, f"doc_id bigint, label {label_type}")


def with_edge_case_texts(texts: list[str]) -> dict:
    return dict(enumerate([*texts, *EDGE_CASE_TEXTS]))


def test_detects_toxic_sentences_from_document_labels(spark):
    rng, texts, toxic_sentences = random.Random(5), [], {}
    for doc_id in range(400):
        sentences = [
            generate_text(rng, 8).replace(".", "").replace("\n", " ") + "!"
            for _ in range(rng.randint(2, 12))
        ]
        if doc_id % 5 == 0:
            toxic_sentences[doc_id] = f"{rng.choice(INSULTS)}, {sentences.pop()}"
            sentences.insert(rng.randrange(len(sentences) + 1), toxic_sentences[doc_id])
        texts.append(" ".join(sentences))
    long_text, toxic_sentences[401] = (
        generate_text(rng, 200_000) + " Ka." * 300_000,
        "GRUMBLESNOT.",
    )
    texts = with_edge_case_texts([*texts, long_text, f"{long_text} GRUMBLESNOT."])
    docs = make_docs_df(spark, texts)
    model = train_toxicity(
        docs,
        make_labels_df(
            spark, {doc_id: int(doc_id in toxic_sentences) for doc_id in range(400)}
        ),
    )

    results = collect_by_doc_id(
        make_docs_df(spark, texts, awkward=False).select(
            "doc_id", model.assess("text").alias("found")
        ),
        "found",
    )
    assert {
        doc_id for doc_id, (score, _) in results.items() if score >= 0.7
    } == toxic_sentences.keys()
    assert all(0 <= score <= 1 for score, _ in results.values()) and results[402] == (
        0.0,
        [],
    )
    spans = {
        doc_id: [
            texts[doc_id].encode()[start:end].decode()
            for start, end, _ in results[doc_id].offending
        ]
        for doc_id in results
    }
    assert spans == {
        doc_id: [toxic_sentences[doc_id]] if doc_id in toxic_sentences else []
        for doc_id in texts
    }
    filtered_df = remove_toxic(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and collect_by_doc_id(filtered_df, "score").keys()
        == texts.keys() - toxic_sentences.keys()
    )


def test_quality_model_separates_low_quality_text_from_prose(spark):
    rng = random.Random(6)
    transforms = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 60,
        *[lambda text: text] * 4,
    ]
    texts = with_edge_case_texts(
        [
            transforms[doc_id % 7](generate_text(rng, rng.randint(20, 200)))
            for doc_id in range(300)
        ]
    )
    labels = {doc_id: int(doc_id % 7 >= 3) for doc_id in range(300)}
    model = train_quality(make_docs_df(spark, texts), make_labels_df(spark, labels))
    texts |= {-1: generate_text(rng, 400_000), -2: "x" * 100_000}
    scores = collect_by_doc_id(
        make_docs_df(spark, texts, awkward=False).select(
            "doc_id", model.score("text").alias("score")
        ),
        "score",
    )
    assert {doc_id: int(scores[doc_id] >= 0.5) for doc_id in labels} == labels
    assert all(0 <= score <= 1 for score in scores.values())
    assert (scores[300], scores[301], scores[302]) == (0, 0, 0)


def test_identifies_language_from_full_text(spark):
    rng = random.Random(7)
    labels = {doc_id: rng.choice(list(LANGUAGES)) for doc_id in range(200)}
    texts = with_edge_case_texts(
        [
            generate_text(rng, rng.randint(12, 150), LANGUAGES[lang])
            for lang in labels.values()
        ]
    )
    model = train_language(
        make_docs_df(spark, texts),
        make_labels_df(spark, labels | {200: "aa", 202: "aa"}, "string"),
    )
    texts |= {
        -1: generate_text(rng, 2000, LANGUAGES["cc"])
        + generate_text(rng, 400_000, LANGUAGES["bb"]),
        -2: "12 + 34 = 46 🙂",
    }
    predictions = collect_by_doc_id(
        make_docs_df(spark, texts, awkward=False).select(
            "doc_id", model.predict("text").alias("found")
        ),
        "found",
    )
    assert {doc_id: predictions[doc_id].lang for doc_id in [*labels, -1]} == labels | {
        -1: "bb"
    }
    assert all(0 <= score <= 1 for _, score in predictions.values())
    non_alpha_ids = {
        doc_id
        for doc_id, text in texts.items()
        if not any(map(str.isalpha, text or ""))
    }
    assert {
        doc_id
        for doc_id, prediction in predictions.items()
        if prediction == ("und", 0.0)
    } == non_alpha_ids


def test_gradients_match_finite_differences():
    model = fit_language(
        pa.array([b"ab"]), np.array([0]), ["aa", "bb"], filters=3, steps=0
    )
    batch = np.random.default_rng(1).integers(0, 255, (20, 6))
    targets = np.array([0, 1, 1, 0, 1, 0])
    model.filters[:] = [filter_bank.astype(np.float64) for filter_bank in model.filters]

    def compute_loss() -> float:
        pooled = np.hstack(
            [_convolve(filter_bank, batch).max(axis=0) for filter_bank in model.filters]
        ).clip(0)
        return -np.log(
            softmax(pooled @ model.output + model.bias)[np.arange(6), targets]
        ).mean()

    for filter_bank, gradient in zip(
        model.filters, _compute_gradients(model, batch, targets)
    ):
        base_loss = compute_loss()
        perturbation = np.random.default_rng(2).normal(0, 1e-8, filter_bank.shape)
        filter_bank += perturbation
        assert (compute_loss() - base_loss) / (
            gradient * perturbation
        ).sum() == pytest.approx(1, rel=1e-3)


def test_subword_features_include_word_and_character_ngrams():
    hashes, offsets = subword_features(pa.array(["né", "néz", "a"]), range(3, 5))
    assert np.diff(offsets).tolist() == [1 + 2 + 1, 1 + 3 + 2, 1 + 1]
    assert len(set(hashes[: offsets[1]]) & set(hashes[offsets[1] : offsets[2]])) == 1


def test_labelled_sample_respects_limits_and_balances_classes(spark):
    docs = make_docs_df(spark, {doc_id: "x" * 10 for doc_id in range(3000)})
    labels = make_labels_df(
        spark, {doc_id: int(doc_id % 20 == 0) for doc_id in range(3000)}
    )
    assert len(labelled_sample(docs, labels, max_rows=50, max_bytes=10**6).texts) == 50
    sample = labelled_sample(docs, labels, max_rows=500, max_bytes=1000)
    assert len(sample.texts) == 100 and 35 < sample.targets.sum() < 65


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_models_predict_without_usable_training_data(spark, texts):
    docs = make_docs_df(spark, texts)
    labels = make_labels_df(spark, {1: 1, 2: 0})
    predictions_df = make_docs_df(spark, {1: "some words"}, awkward=False).select(
        train_toxicity(docs, labels).assess("text")["score"] < 0.7,
        train_quality(docs, labels).score("text"),
        train_language(docs, make_labels_df(spark, {1: "aa"}, "string")).predict(
            "text"
        )["lang"],
    )
    assert remove_toxic(docs, train_toxicity(docs, labels)).count() == len(texts)
    assert predictions_df.first() == (True, 0.5, "aa" if texts else "und")
