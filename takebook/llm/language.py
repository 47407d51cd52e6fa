"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows. The one-hot encoded bytes of a window are convolved with filters of
several widths, max-pooled and classified by a softmax layer. A text's probabilities are the mean over all its
windows, weighted by byte length, so a quotation in another language does not dominate the prediction.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, rlike, when

from takebook.functions.columns import struct_of
from takebook.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
)
from takebook.llm.corpus import labelled_sample, text_bytes
from takebook.llm.learning import Adam, softmax
from takebook.llm.texts import TextBlock, blocks

UNDETERMINED = "und"

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)

# Short windows are padded with a byte that never occurs in UTF-8.
_PADDING_BYTE = 0xFF

# Windows per batch, small enough for the activations to fit in the CPU cache.
_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    """Model weights: a bank of `filters` per width, shaped (width, byte, filter), and a softmax over `languages`."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language, `lang`, and its probability, `score`. Ties break by name.

        The result is "und" with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        unknown = struct_of(lang=lit(UNDETERMINED), score=lit(0.0))
        if not self.languages:
            return unknown

        @arrow_udf("lang string, score double")
        def predict_texts(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [self.probabilities(block) for block in blocks(texts)]
            )
            predictions = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, np.minimum(probs.max(axis=1), 1)], ["lang", "score"]
            )

        return when(
            rlike(text, lit(r"\p{L}")), predict_texts(text_bytes(text))
        ).otherwise(unknown)

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per language."""
        windows = _ByteWindows.of(block)
        pooled = np.empty((len(windows.starts), len(self.output)), np.float32)
        for start in range(0, len(pooled), _BATCH_SIZE):
            rows = slice(start, start + _BATCH_SIZE)
            batch = windows.batch(windows.starts[rows], windows.lengths[rows])
            pooled[rows] = np.hstack(
                [_convolve(bank, batch).max(axis=0) for bank in self.filters]
            )
        weighted = (
            softmax(np.maximum(pooled, 0) @ self.output + self.bias)
            * windows.lengths[:, None]
        )
        return (
            segment_sums(weighted, windows.bounds)
            / np.maximum(segment_sums(windows.lengths, windows.bounds), 1)[:, None]
        )


def train_language(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 16 << 20,
    filters: int = 16,
) -> LanguageModel:
    """Train a model with `filters` filters per width on a `labelled_sample` capped at `max_rows` and `max_bytes`."""
    return fit_language(*labelled_sample(docs, labels, max_rows, max_bytes), filters)


def fit_language(
    texts: pa.Array,
    targets: np.ndarray,
    languages: list[str],
    filters: int = 16,
    steps: int = 1000,
) -> LanguageModel:
    """Train on mini-batches of windows from random documents, truncating about half to generalize to short texts."""
    rng = np.random.default_rng(0)
    num_features = filters * len(FILTER_WIDTHS)
    filter_banks = [
        rng.normal(0, 0.1, (width, 256, filters)).astype(np.float32)
        for width in FILTER_WIDTHS
    ]
    output_weights = rng.normal(
        0, num_features**-0.5, (num_features, len(languages))
    ).astype(np.float32)
    model = LanguageModel(
        languages, filter_banks, output_weights, np.zeros(len(languages), np.float32)
    )
    if not languages:
        return model

    windows = _ByteWindows.of(next(blocks(texts, 2 * texts.nbytes)))
    optimizer = Adam(
        [*filter_banks, output_weights, model.bias], rate=0.03, steps=steps
    )
    for _ in range(steps):
        doc_indices = rng.integers(len(texts), size=_BATCH_SIZE)
        rows = rng.integers(
            windows.bounds[doc_indices], windows.bounds[doc_indices + 1]
        )
        lengths = np.minimum(
            windows.lengths[rows], rng.integers(4, 2 * WINDOW_BYTES, _BATCH_SIZE)
        )
        optimizer.step(
            _compute_gradients(
                model,
                windows.batch(windows.starts[rows], lengths),
                targets[doc_indices],
            )
        )
    return model


class _ByteWindows(NamedTuple):
    """Sliding byte windows, at least one per text. Windows overlap so that every filter covers every position."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> _ByteWindows:
        overlap = max(FILTER_WIDTHS) - 1
        sizes = np.diff(block.bounds) - 1
        window_counts = np.maximum(1, -(-(sizes - overlap) // (WINDOW_BYTES - overlap)))
        text_idx = segment_ids(window_counts)
        offsets = concat_ranges(0, window_counts) * (WINDOW_BYTES - overlap)
        data = sliding_window_view(
            np.frombuffer(block.lowered().data + bytes(WINDOW_BYTES), np.uint8),
            WINDOW_BYTES,
        )
        lengths = np.minimum(sizes[text_idx] - offsets, WINDOW_BYTES)
        return cls(
            data,
            block.bounds[text_idx] + offsets,
            lengths,
            sizes_to_offsets(window_counts),
        )

    def batch(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the padded bytes of the given windows, shaped (position, window)."""
        valid_mask = np.arange(WINDOW_BYTES)[:, None] < lengths
        return np.where(valid_mask, self.data[starts].T, _PADDING_BYTE).astype(
            np.intp, order="C"
        )


def _convolve(filter_bank: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Return the convolution, shaped (position, window, filter). For one-hot bytes this is a sum of row lookups."""
    num_positions = len(batch) - len(filter_bank) + 1
    activations = filter_bank[0].take(batch[:num_positions], axis=0)
    for offset in range(1, len(filter_bank)):
        activations += filter_bank[offset].take(
            batch[offset : offset + num_positions], axis=0
        )
    return activations


def _compute_gradients(
    model: LanguageModel, batch: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the mean cross-entropy loss for each filter bank, the output weights and the bias."""
    activations = [_convolve(bank, batch) for bank in model.filters]
    pooled = np.maximum(
        np.hstack([activation.max(axis=0) for activation in activations]), 0
    )
    window_idx = np.arange(len(targets))
    logit_grads = softmax(pooled @ model.output + model.bias)
    logit_grads[window_idx, targets] -= 1
    logit_grads /= len(targets)

    filter_grads = [np.zeros_like(bank) for bank in model.filters]
    pooled_grads = np.hsplit(
        (logit_grads @ model.output.T) * (pooled > 0), len(model.filters)
    )
    for filter_grad, activation, pooled_grad in zip(
        filter_grads, activations, pooled_grads
    ):
        # Max pooling only propagates the gradient to the bytes at each filter's maximum activation.
        max_idx = activation.argmax(axis=0)
        for offset, grad in enumerate(filter_grad):
            np.add.at(
                grad,
                (
                    batch[max_idx + offset, window_idx[:, None]],
                    np.arange(max_idx.shape[1]),
                ),
                pooled_grad,
            )
    return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]
