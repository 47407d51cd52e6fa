"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Each word and each of its character n-grams is hashed to a row of an embedding table. A document is represented by
the mean of its embeddings, which a softmax layer maps to class probabilities. Case and punctuation are preserved
because they are strong signals of low quality. Mean pooling cannot detect repetition, so words that repeat earlier
text are replaced with a marker token, whose embedding is learned like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from takebook.llm.arrays import (
    splitmix64,
    segment_ids,
    segment_sums,
    concat_ranges,
    run_start_mask,
)
from takebook.llm.corpus import labelled_sample, text_bytes
from takebook.llm.learning import softmax
from takebook.llm.subwords import subword_features
from takebook.llm.texts import NOT_SPACE, TextBlock, blocks, build_vocabulary

THRESHOLD = 0.5

_NGRAM_SIZES = range(3, 6)
_ROW_BITS = 19
_REPEAT_MARKER = b"\0\1\2\3\4\5"

# Small samples are trained for extra epochs to reach about this many steps.
_MIN_STEPS = 4000


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature `embeddings`, plus the `output` layer and `bias` for the low- and high-quality classes."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null or blank text scores 0."""
        # Mean pooling and the output layer are both linear, so tasks only need the precomputed per-feature logits.
        feature_logits = self.embeddings @ self.output
        bias = self.bias

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        _score_block(block, feature_logits, bias)
                        for block in blocks(texts)
                    ]
                )
            )

        return score_texts(text_bytes(text))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 12 << 20,
) -> QualityModel:
    """Train a model on a `labelled_sample` capped at `max_rows` and `max_bytes`. Label 1 means high quality.

    With no training examples, every text that contains words scores 0.5.
    """
    sample = labelled_sample(docs, labels, max_rows, max_bytes)
    return fit_quality(sample.texts, (np.array(sample.classes) == 1)[sample.targets])


def fit_quality(
    texts: pa.Array,
    labels: np.ndarray,
    dimensions: int = 8,
    epochs: int = 6,
    learning_rate: float = 0.3,
) -> QualityModel:
    """Fit a model with SGD on cross-entropy loss, one document per step, decaying the learning rate to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _ROW_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    examples = [
        (*bag, int(label))
        for bag, label in zip(_iter_feature_bags(texts), labels)
        if len(bag[0])
    ]
    total_epochs = max(epochs, _MIN_STEPS // len(examples)) if examples else 0
    order = [
        example_idx
        for _ in range(total_epochs)
        for example_idx in rng.permutation(len(examples))
    ]
    for step, example_idx in enumerate(order):
        feature_ids, weights, label = examples[example_idx]
        vectors = embeddings.take(feature_ids, axis=0)
        hidden = weights @ vectors
        error = softmax(hidden @ output + bias)
        error[label] -= 1
        error *= learning_rate * (1 - step / len(order))
        # Normalize the update so that the mean embedding moves equally far for long and short documents.
        embeddings[feature_ids] = vectors - np.outer(
            weights / (weights @ weights), output @ error
        )
        output -= np.outer(hidden / (1 + hidden @ hidden), error)
        bias -= error
    return QualityModel(embeddings, output, bias)


def _extract_features(block: TextBlock) -> tuple[np.ndarray, ...]:
    """Return the word ids of each text and the feature ids of each vocabulary word, both with segment bounds."""
    words = block.words(NOT_SPACE)
    vocab, word_ids = build_vocabulary(block.data, words)
    word_ids[_find_repeated_trigrams(word_ids, words.bounds)] = len(vocab)
    vocab_with_marker = pa.concat_arrays(
        [vocab, pa.array([_REPEAT_MARKER], vocab.type)]
    )
    hashes, feature_bounds = subword_features(vocab_with_marker, _NGRAM_SIZES)
    return (
        word_ids,
        words.bounds,
        (hashes >> (64 - _ROW_BITS)).astype(np.int32),
        feature_bounds,
    )


def _find_repeated_trigrams(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the positions of words that end a trigram seen earlier in the same text."""
    trigram_hashes = segment_ids(np.diff(bounds)).astype(np.uint64)
    for lag in range(3):
        trigram_hashes = splitmix64(trigram_hashes) + np.roll(word_ids, lag).astype(
            np.uint64
        )
    trigram_ends = np.flatnonzero(concat_ranges(0, np.diff(bounds)) >= 2)
    trigram_ids = (
        pa.array(trigram_hashes[trigram_ends]).dictionary_encode().indices.to_numpy()
    )
    return trigram_ends[~run_start_mask(np.maximum.accumulate(trigram_ids))]


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct feature ids of each text and their mean-pooling weights."""
    for block in blocks(texts):
        word_ids, word_bounds, feature_ids, feature_bounds = _extract_features(block)
        features_per_word = np.diff(feature_bounds)
        for start, end in pairwise(word_bounds):
            doc_words = word_ids[start:end]
            unique_ids, counts = np.unique(
                feature_ids[
                    concat_ranges(
                        feature_bounds[doc_words], features_per_word[doc_words]
                    )
                ],
                return_counts=True,
            )
            yield unique_ids, (counts / counts.sum()).astype(np.float32)


def _score_block(
    block: TextBlock, feature_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    word_ids, word_bounds, feature_ids, feature_bounds = _extract_features(block)
    word_logits = segment_sums(
        feature_logits.take(feature_ids, axis=0).astype(np.float64), feature_bounds
    )
    logit_sums = segment_sums(word_logits.take(word_ids, axis=0), word_bounds)
    feature_counts = segment_sums(np.diff(feature_bounds)[word_ids], word_bounds)
    return np.where(
        feature_counts > 0,
        softmax(logit_sums / np.maximum(feature_counts, 1)[:, None] + bias)[:, 1],
        0.0,
    )
