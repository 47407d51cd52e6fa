"""Toxic sentence detection from document-level labels, using multiple-instance learning.

A sentence's toxicity probability is a logistic function of the weights of its words and their character n-grams.
A document is toxic if any sentence is, so its score is the noisy-or, 1 - prod(1 - p). Fitting that score to the
document labels trains the sentence model, which then identifies the toxic sentences. Weights are non-negative,
so surrounding an insult with benign text cannot lower the score. The leak probability (toxic without any evidence)
is applied once per document, so benign text cannot accumulate into a toxic score either.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from takebook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    batch_slices,
    segment_sums,
    concat_ranges,
    run_start_mask,
)
from takebook.llm.corpus import documents, labelled_sample, text_bytes
from takebook.llm.learning import Adam
from takebook.llm.memory import release_memory
from takebook.llm.subwords import subword_features
from takebook.llm.texts import ALPHANUMERIC, TextBlock, Spans, blocks, build_vocabulary

THRESHOLD = 0.7

_NGRAM_SIZES = range(4, 7)

# Feature selection: the maximum number of features, and how much more frequent each must be in toxic documents.
_CANDIDATES, _LEAST_ENRICHMENT = 8192, 3.0

# An L2 penalty shrinks features whose evidence could be due to chance. Two more penalties scale with the number of
# toxic documents: L1 drops redundant features, and L2 distributes a word's weight across its n-grams.
_CHANCE_EVIDENCE = 4.0
_L1_PER_DOCUMENT = 0.005
_L2_PER_DOCUMENT = 0.0001

# Log-odds of toxicity without any evidence. Fixed, because a learned bias keeps falling until rare words dominate.
_BIAS = -8.0

# Sentence dropout at each step stops a document's most obvious insult from explaining away the others. Dropped
# sentences still contribute a capped hazard, so benign words do not gain weight when the only insult is dropped.
_DROPOUT, _HIDDEN_HAZARD = 0.25, 0.03

_TRAINING_STEPS = 300
_TRAINING_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model in which the `weights` of hashed `features` add to the log-odds of toxicity."""

    features: np.ndarray
    weights: np.ndarray

    def assess(self, text: Column | str, sentence_threshold: float = 0.5) -> Column:
        """Return a struct of the text's `score` and its `offending` sentences, each a byte span with its own score.

        Null or blank text has no sentences and scores 0.
        """

        @arrow_udf(
            "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
        )
        def assess_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._assess(block, sentence_threshold) for block in blocks(texts)]
            )

        return assess_texts(text_bytes(text))

    def _assess(self, block: TextBlock, sentence_threshold: float) -> pa.StructArray:
        bags = _SentenceBags.of(block)
        (sentence_idx, feature_idx), (starts, ends, offsets) = (
            _find_feature_occurrences(bags, self.features),
            bags.sentences,
        )
        weight_sums = np.bincount(sentence_idx, self.weights[feature_idx], len(starts))
        hazards, doc_hazards = _compute_hazards(weight_sums, offsets)
        probs = -np.expm1(-hazards)
        doc_starts = np.repeat(block.bounds[:-1], np.diff(offsets))
        toxic_idx = np.flatnonzero(probs >= sentence_threshold)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts, probs], ["start", "end", "score"]
        )
        offending = to_list_array(
            np.searchsorted(toxic_idx, offsets), spans.take(toxic_idx)
        )
        return pa.StructArray.from_arrays(
            [1 - np.exp(-doc_hazards), offending], ["score", "offending"]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a model on a `labelled_sample` of at most `max_rows` and `max_bytes`, where label 1 means toxic.

    If the sample has no toxic examples, the model flags nothing.
    """
    sample = labelled_sample(docs, labels, max_rows, max_bytes)
    model = fit_toxicity(sample.texts, (np.array(sample.classes) == 1)[sample.targets])
    release_memory()
    return model


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose toxicity score is below `threshold`."""
    return documents(docs).filter(model.assess("text")["score"] < threshold)


def fit_toxicity(texts: pa.Array, toxic_mask: np.ndarray) -> ToxicityModel:
    """Maximise the noisy-or likelihood of the document labels using projected gradient descent."""
    if not toxic_mask.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    features, llr = _select_candidate_features(
        *_count_document_frequencies(texts, toxic_mask)
    )
    sentence_idx, feature_idx, offsets = _find_sentences_with_features(texts, features)

    l1_penalty = _L1_PER_DOCUMENT * toxic_mask.sum() / llr
    l2_penalty = _L2_PER_DOCUMENT * toxic_mask.sum() + (_CHANCE_EVIDENCE / llr) ** 4
    weights = np.zeros(len(features))
    rng = np.random.default_rng(0)
    optimizer = Adam([weights], rate=0.5, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        keep_mask = rng.random(offsets[-1]) >= _DROPOUT
        weight_sums = np.bincount(sentence_idx, weights[feature_idx])
        kept_hazards, dropped_hazards = (
            _compute_hazards(weight_sums * mask, offsets)[1]
            for mask in (keep_mask, ~keep_mask)
        )
        doc_grad = np.where(
            toxic_mask,
            -1
            / np.expm1(
                np.clip(
                    kept_hazards + np.minimum(dropped_hazards, _HIDDEN_HAZARD),
                    1e-30,
                    50,
                )
            ),
            1,
        )
        sentence_grad = (
            keep_mask
            * np.repeat(doc_grad, np.diff(offsets))
            / (1 + np.exp(-_BIAS - weight_sums))
        )
        optimizer.step(
            [
                np.bincount(feature_idx, sentence_grad[sentence_idx], len(features))
                + l1_penalty
                + l2_penalty * weights
            ]
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def _compute_hazards(
    weight_sums: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's hazard, -log(1 - p), from its summed weights, and each document's total hazard."""
    leak = np.logaddexp(0, _BIAS)
    hazards = np.logaddexp(0, _BIAS + weight_sums) - leak
    return hazards, segment_sums(hazards, offsets) + leak * (np.diff(offsets) > 0)


class _SentenceBags(NamedTuple):
    """Ragged arrays mapping documents to sentences, sentences to vocabulary indices, and words to features."""

    sentences: Spans
    words: np.ndarray
    word_bounds: np.ndarray
    features: np.ndarray
    feature_bounds: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> _SentenceBags:
        sentences = block.sentences()
        words = block.words(ALPHANUMERIC)
        vocab, word_ids = build_vocabulary(block.lowered().data, words)
        word_bounds = np.searchsorted(
            words.starts, np.append(sentences.starts, len(block.data))
        )
        return cls(sentences, word_ids, word_bounds, *_extract_word_features(vocab))


def _extract_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return subword_features(pc.utf8_lower(words.cast(pa.large_string())), _NGRAM_SIZES)


def _count_document_frequencies(
    texts: pa.Array, toxic_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and each word's document frequency in clean (row 0) and toxic (row 1) documents."""
    block_counts = []
    for block in blocks(texts, _TRAINING_BLOCK_BYTES):
        words = block.words(ALPHANUMERIC)
        vocab, word_ids = build_vocabulary(block.lowered().data, words)
        counts = np.zeros((2, len(vocab)), np.int32)
        for is_toxic, (start, end) in zip(
            toxic_mask[block.rows], pairwise(words.bounds)
        ):
            counts[int(is_toxic), word_ids[start:end]] += 1
        block_counts.append(
            pa.table({"word": vocab, "good": counts[0], "bad": counts[1]})
        )
    totals = (
        pa.concat_tables(block_counts)
        .group_by("word", use_threads=False)
        .aggregate([("good", "sum"), ("bad", "sum")])
    )
    return totals["word"].combine_chunks(), np.array(
        [totals["good_sum"], totals["bad_sum"]], np.float64
    )


def _select_candidate_features(
    words: pa.Array, doc_freqs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most overrepresented in toxic documents and their log-likelihood ratios."""
    release_memory()
    features = np.sort(_extract_word_features(words.filter(doc_freqs[1] > 0))[0])
    features = features[run_start_mask(features)]
    clean_counts, toxic_counts = np.zeros((2, len(features)))
    for batch in (
        batch_slices(pc.binary_length(words).to_numpy(), 1 << 17)
        if len(features)
        else []
    ):
        hashes, offsets = _extract_word_features(words[batch])
        feature_idx = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        for counts, freqs in zip((clean_counts, toxic_counts), doc_freqs[:, batch]):
            np.add.at(
                counts,
                feature_idx,
                np.repeat(freqs, np.diff(offsets)) * (features[feature_idx] == hashes),
            )

    base_rate = (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2)
    is_enriched = toxic_counts / base_rate > _LEAST_ENRICHMENT * clean_counts / (
        1 - base_rate
    )
    features = features[is_enriched]
    clean_counts = clean_counts[is_enriched]
    toxic_counts = toxic_counts[is_enriched]
    toxic_rate = np.minimum(toxic_counts / (toxic_counts + clean_counts), 1 - 1e-9)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    top_idx = np.argsort(-llr, kind="stable")[:_CANDIDATES]
    return features[top_idx], llr[top_idx]


def _find_sentences_with_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return `_find_feature_occurrences` for all texts, plus document offsets, indexing only sentences that match."""
    block_results, sentence_count = [], 0
    for block in blocks(texts, _TRAINING_BLOCK_BYTES):
        bags = _SentenceBags.of(block)
        sentence_idx, feature_idx = _find_feature_occurrences(bags, features)
        matched, sentence_idx = np.unique(sentence_idx, return_inverse=True)
        block_results.append(
            (
                sentence_count + sentence_idx,
                feature_idx,
                np.diff(np.searchsorted(matched, bags.sentences.bounds)),
            )
        )
        sentence_count += len(matched)
    sentence_idx, feature_idx, counts = map(np.concatenate, zip(*block_results))
    return sentence_idx, feature_idx, sizes_to_offsets(counts)


def _find_feature_occurrences(
    bags: _SentenceBags, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and `features` index of each match. Repeated words count once per sentence."""
    feature_idx = (
        pc.index_in(pa.array(bags.features), pa.array(features))
        .fill_null(len(features))
        .to_numpy()
    )
    matched_features = np.flatnonzero(feature_idx < len(features))
    offsets = np.searchsorted(matched_features, bags.feature_bounds)
    matched_tokens = np.flatnonzero((np.diff(offsets) > 0)[bags.words])
    packed_pairs = np.sort(
        (np.searchsorted(bags.word_bounds, matched_tokens, side="right") - 1) << 32
        | bags.words[matched_tokens]
    )
    sentence_idx, word_ids = np.divmod(
        packed_pairs[run_start_mask(packed_pairs)], 1 << 32
    )
    counts = np.diff(offsets)[word_ids]
    return (
        np.repeat(sentence_idx, counts),
        feature_idx[matched_features][concat_ranges(offsets[word_ids], counts)],
    )
