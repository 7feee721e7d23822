"""A small convolutional text classifier (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

Each word vector is the sum of the embeddings of the word's hash and its prefix hashes, so inflected forms
share parameters. Filters of several widths are convolved over the full text. K-max pooling keeps each filter's
top activations, which distinguishes one isolated word from several, and feeds a logistic output layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from blotter.llm.words import Words, counts_to_offsets, iter_batch_slices

HASH_BITS = 24
PREFIX_BYTES = (4, 5, 6, 7)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
POOLING_K = 3

# Only discriminative or frequent hash buckets get an embedding. All others share a zero row with the padding.
MAX_DISCRIMINATIVE_BUCKETS = 50_000
MAX_FREQUENT_BUCKETS = 500
# The weight of a bucket's log-count ratio ramps from 0 at this G statistic to 1 at twice this value.
MIN_G_STATISTIC = 15.0
# Cap on the number of distinct words per text that count towards the same prefix.
MAX_OCCURRENCES = 4

BATCH_SIZE = 32
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.001

_ROUNDING_TOLERANCE = 1e-5


@dataclass
class TextCnn:
    """CNN parameters. `buckets[i]` maps to `embeddings[i + 1]`; filter banks have shape (width, DIMENSIONS, filters)."""

    buckets: np.ndarray
    embeddings: np.ndarray
    banks: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def row_table(self) -> np.ndarray:
        """Build the lookup table from hash bucket to embedding row."""
        table = np.zeros(1 << HASH_BITS, np.uint16)
        table[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return table

    def probabilities(self, texts: pa.Array, row_table: np.ndarray) -> np.ndarray:
        logits = np.empty(len(texts))
        for batch_slice in iter_batch_slices(texts):
            rows, offsets = _padded_rows(texts[batch_slice], row_table)
            logits[batch_slice] = np.tensordot(
                _k_max_pool(self._responses(rows)[1], offsets)[0], self.weights
            )
        return _sigmoid(logits + self.bias)

    def _responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word vectors and each filter's activation at every start position."""
        n_positions = rows.shape[1]
        vectors = np.zeros((n_positions + max(WIDTHS), DIMENSIONS), np.float32)
        for feature_rows in rows:
            vectors[:n_positions] += self.embeddings.take(feature_rows, axis=0)
        activations = [
            sum(
                tap.T @ vectors[shift : shift + n_positions].T
                for shift, tap in enumerate(bank)
            )
            for bank in self.banks
        ]
        return vectors, np.concatenate(activations)

    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.banks, self.weights, self.bias]

    def gradients(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss. Only words in windows selected by pooling get a gradient."""
        rows = np.concatenate(examples, axis=1)
        offsets = counts_to_offsets([example.shape[1] for example in examples])
        vectors, activations = self._responses(rows)
        pooled, positions = _k_max_pool(activations, offsets)
        grad_logits = (
            _sigmoid(np.tensordot(pooled, self.weights) + self.bias) - labels
        ) / len(labels)

        grad_embeddings = np.zeros_like(self.embeddings)
        grad_banks = []
        grad_pooled = np.multiply.outer(grad_logits, self.weights) * (pooled > 0)
        for bank, starts, grad_bank_output in zip(
            self.banks,
            *(np.dsplit(array, len(WIDTHS)) for array in (positions, grad_pooled)),
        ):
            # Windows that run past the last text wrap around to the padding before the first.
            window_indices = np.add.outer(np.arange(len(bank)), starts) % rows.shape[1]
            grad_banks.append(
                np.einsum("wtkfd,tkf->wdf", vectors[window_indices], grad_bank_output)
            )
            np.add.at(
                grad_embeddings,
                rows[:, window_indices],
                np.einsum("wdf,tkf->wtkfd", bank, grad_bank_output)[None],
            )
        grad_embeddings[0] = 0
        return [
            grad_embeddings,
            *grad_banks,
            np.tensordot(grad_logits, pooled, 1),
            grad_logits.sum(keepdims=True),
        ]


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0) -> TextCnn:
    """Train with mini-batch Adam. If either class is missing, the model predicts the smoothed positive rate."""
    rng = np.random.default_rng(seed)
    buckets, log_ratios = _select_buckets(texts, labels)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.03, shape).astype(np.float32)

    prior_log_odds = np.log([(labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)])
    banks = [init_weights(width, DIMENSIONS, FILTERS_PER_WIDTH) for width in WIDTHS]
    weights = np.zeros((POOLING_K, len(WIDTHS) * FILTERS_PER_WIDTH))
    model = TextCnn(
        buckets,
        init_weights(len(buckets) + 1, DIMENSIONS),
        banks,
        weights,
        prior_log_odds,
    )
    # With random initialization, max pooling rarely selects the one relevant word in a long text. Initialize one
    # embedding dimension to the log-count ratio, and the first filter of each width to average it (Li et al., 2017).
    model.embeddings[0] = 0
    model.embeddings[1:, 0] = log_ratios
    for bank in banks:
        bank[:, 0, 0] = 1 / len(bank)
    if len(set(labels.tolist())) < 2:
        return model

    row_table, examples = model.row_table(), []
    for batch_slice in iter_batch_slices(texts):
        rows, offsets = _padded_rows(texts[batch_slice], row_table)
        examples += np.hsplit(rows, offsets[1:-1])
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in model.parameters()
    ]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        gradients = model.gradients(
            [examples[index] for index in batch_indices], labels[batch_indices]
        )
        for param, gradient, (first_moment, second_moment) in zip(
            model.parameters(), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            lr = (
                EMBEDDING_LEARNING_RATE if param is model.embeddings else LEARNING_RATE
            ) * min(1, 2 - 2 * step / steps)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _k_max_pool(
    activations: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k distinct activations and their positions, each with shape (texts, POOLING_K, filters)."""
    shape = (len(offsets) - 1, POOLING_K, len(activations))
    filters = np.arange(len(activations))
    pooled = np.zeros(shape, np.float32)
    positions = np.zeros(shape, np.intp)
    for text_index, (start, stop) in enumerate(pairwise(offsets)):
        candidates = activations[:, start:stop]
        for rank in range(POOLING_K):
            if rank:
                candidates = candidates * (
                    candidates
                    < pooled[text_index, rank - 1, :, None] - _ROUNDING_TOLERANCE
                )
            argmax = candidates.argmax(axis=1)
            pooled[text_index, rank], positions[text_index, rank] = (
                candidates[filters, argmax],
                start + argmax,
            )
    return pooled, positions


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets with shape (features, words) and the word offsets of each text."""
    words = Words.of_letters(texts)
    hashes = np.stack([words.hashes(), *words.prefix_hashes(PREFIX_BYTES)])
    return (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64), words.bounds


def _padded_rows(
    texts: pa.Array, row_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return embedding row indices, left-padded per text, and the text offsets.

    The padding separates texts and guarantees every filter an activation of 0.
    """
    buckets, offsets = _hash_features(texts)
    rows = np.insert(
        row_table.take(buckets), np.repeat(offsets[:-1], max(WIDTHS)), 0, axis=1
    )
    return rows, offsets + max(WIDTHS) * np.arange(len(offsets))


def _select_buckets(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets to embed and their scaled log-count ratios between classes (0 if not discriminative)."""
    occurrences = np.zeros(
        (1 << HASH_BITS, 2), np.min_scalar_type(MAX_OCCURRENCES * len(labels))
    )
    for batch_slice in iter_batch_slices(texts):
        buckets, offsets = _hash_features(texts[batch_slice])
        pairs = (
            np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << HASH_BITS
            | buckets
        )
        pairs, n_words = np.unique(
            pairs[:, np.unique(pairs[0], return_index=True)[1]], return_counts=True
        )
        text_indices, bucket_indices = np.divmod(pairs, 1 << HASH_BITS)
        n_words = np.minimum(n_words, MAX_OCCURRENCES).astype(occurrences.dtype)
        np.add.at(
            occurrences.reshape(-1),
            2 * bucket_indices + labels[batch_slice][text_indices],
            n_words,
        )
    buckets = np.flatnonzero(occurrences[:, 0] + occurrences[:, 1] > 1)
    counts = occurrences[buckets].astype(float)

    class_priors = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    g_stats = 2 * (
        counts * np.log((counts + 1e-9) / np.outer(counts.sum(axis=1), class_priors))
    ).sum(axis=1)
    rates = counts / class_priors + 1
    log_ratios = np.log(rates[:, 1] / rates[:, 0]) * np.clip(
        g_stats / MIN_G_STATISTIC - 1, 0, 1
    )

    discriminative = np.argsort(-g_stats, kind="stable")[
        : min(MAX_DISCRIMINATIVE_BUCKETS, np.count_nonzero(log_ratios))
    ]
    selected = np.union1d(
        discriminative,
        np.argsort(-counts.sum(axis=1), kind="stable")[:MAX_FREQUENT_BUCKETS],
    )
    return buckets[selected], log_ratios[selected] / len(PREFIX_BYTES)
