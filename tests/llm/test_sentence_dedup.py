"""Test sentence span deduplication against a sequential scan of the corpus."""

from __future__ import annotations

import random
import re

import pytest

from takebook.llm.cutting import build_span_removal_report
from takebook.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    find_repeated_sentences,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    assign_doc_ids,
    generate_text,
    make_docs_df,
)


def split_sentences(data: bytes) -> list[bytes]:
    sentences = [b""]
    for word, whitespace in re.findall(rb"(\S+)(\s*)", data):
        sentences[-1] += word + whitespace
        if b"\n" in whitespace or re.search(rb"""[.!?]["')\]]?$""", word):
            sentences.append(b"")
    return list(filter(None, sentences))


def brute_force_sentence_dedup(texts: dict, rule: SpanRule) -> dict:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        sentences, removed_indices = split_sentences(data), set()
        for start in range(len(sentences)):
            span = ()
            for sentence in sentences[start:]:
                span += (tuple(sentence.lower().split()),)
                num_words = sum(map(len, span))
                if num_words >= rule.enough_words or (
                    len(span) >= rule.sentences and num_words >= rule.min_words
                ):
                    removed_indices.update(
                        range(start, start + len(span)) if span in seen else []
                    )
                    seen.add(span)
                    break
        retained_sentences = [
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        ]
        expected[doc_id] = data[: len(data) - len(data.lstrip())] + b"".join(
            retained_sentences
        )
    return expected


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(3, 1, 10**6), SpanRule(1, 1, 1)])
def test_sentence_dedup_matches_brute_force(sprawling_spark, rule):
    rng = random.Random(11)
    passages = [generate_text(rng, num_words) for num_words in (15, 60, 200)]
    texts = [
        f" {generate_text(rng, 30)} {rng.choice(passages)}\n\n{generate_text(rng, 30)}"
        for _ in range(60)
    ]
    texts += [
        passages[2].upper().replace(" ", "  "),
        passages[1] + " ",
        'He said "Go!" (Why?) No. ' * 40,
        "a. " * 3000,
    ]
    texts = assign_doc_ids([*texts, *EDGE_CASE_TEXTS])
    docs = make_docs_df(sprawling_spark, texts)
    assert collect_by_doc_id(
        build_span_removal_report(docs, find_repeated_sentences(docs, rule)), "kept"
    ) == brute_force_sentence_dedup(texts, rule)


def test_removes_duplicate_passages_and_keeps_short_phrases(spark):
    passage = generate_text(random.Random(12), 60)
    phrase = "Yes. No. Thanks."
    docs = make_docs_df(
        spark,
        {
            1: f"{passage} One. {phrase}",
            2: f"Two. {phrase} {passage} Bye.",
            3: passage,
            4: None,
        },
    )
    deduped_df = remove_repeated_sentences(docs)
    assert deduped_df.columns == docs.columns
    assert collect_by_doc_id(deduped_df, "text") == {
        1: f"{passage} One. {phrase}",
        2: f"Two. {phrase} Bye.",
        4: None,
    }


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_tables_without_sentences(spark, texts):
    assert find_repeated_sentences(make_docs_df(spark, texts)).collect() == []
