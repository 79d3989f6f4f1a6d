"""A small convolutional text classifier in NumPy (Kim, 2014).

Each word vector is the sum of two hashed embeddings, one for the word and one for its stem. Convolution filters of
several widths are applied to the vectors, followed by global max pooling and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from linekin.llm import words

NUM_BUCKETS = 1 << 22
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

_STEM_BYTES = 5
_WORDS_PER_CHUNK = 4096
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# All filters are padded to the maximum kernel width. This mask selects each filter's active weights.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < EMBEDDING_DIM * np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)

_MIN_HOLDERS, _MIN_MARKED_HOLDERS = 2, 3
_CHANCE_MARGIN = 1.5
_BATCH_SIZE = 32
_DENSE_RATE, _EMBEDDING_RATE = 0.004, 0.005
# Assumed label noise rate. Without it, the model would overfit to the rare words in mislabelled texts.
_LABEL_NOISE = 0.05


class ConvNet(NamedTuple):
    """Model parameters. ``embeddings[n + 1]`` embeds ``buckets[n]``; row 0 is zero, for padding and unknown buckets."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def row_numbers(self) -> np.ndarray:
        """Return a lookup array that maps each hash bucket to its row in ``embeddings``."""
        bucket_to_row = np.zeros(NUM_BUCKETS, np.int32)
        bucket_to_row[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return bucket_to_row


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's word and stem buckets, and the text boundaries. Padding (bucket 0) separates the texts."""
    tokens = words.split_words(pc.utf8_lower(texts), keep_punctuation=False)
    hashes = np.column_stack([tokens.hashes(), words.mix64(tokens.hashes(_STEM_BYTES))])
    sizes = np.diff(tokens.bounds)
    bounds = words.sizes_to_bounds(sizes + _MAX_KERNEL_WIDTH - 1)
    buckets = np.zeros((bounds[-1], 2), np.int32)
    buckets[words.concat_ranges(bounds[:-1] + _MAX_KERNEL_WIDTH - 1, sizes)] = (
        hashes % np.uint64(NUM_BUCKETS - 1) + np.uint64(1)
    )
    return buckets, bounds


def predict(
    model: ConvNet, embedding_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the probability of label 1 for each text, given the embedding row indices of its words."""
    pooled, _ = _max_pool(model, _pad_rows(embedding_ids), bounds)
    return _forward_head(model, pooled)[1]


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ConvNet:
    """Train on encoded texts by backpropagation, using Adam for the dense parameters and SGD for the embeddings.

    SGD updates a word in proportion to how often max pooling selects it, so rare words stay near their initial values.
    Training is skipped unless both classes are present, and the untrained model scores every text near 0.
    """
    rng = np.random.default_rng(seed)
    if len(set(labels)) < 2:
        return _init_net(np.empty(0, np.int32), np.empty(0), rng)
    model = _init_net(*_compute_bucket_evidence(texts, labels), rng)
    bucket_to_row = model.row_numbers()
    dense_params = model[2:]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in dense_params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=_BATCH_SIZE)
        embedding_ids = bucket_to_row[np.concatenate([texts[i] for i in batch])]
        bounds = words.sizes_to_bounds([len(texts[i]) for i in batch])
        active_ids, embedding_grads, dense_grads = gradients(
            model, embedding_ids, bounds, labels[batch]
        )
        lr_decay = 1 - (step - 1) / steps
        np.subtract.at(
            model.embeddings, active_ids, lr_decay * _EMBEDDING_RATE * embedding_grads
        )
        model.embeddings[0] = 0
        for param, grad, m, v in zip(
            dense_params, dense_grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= (
                lr_decay
                * _DENSE_RATE
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-3)
            )
    return model


def gradients(
    model: ConvNet, embedding_ids: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Compute the gradients of ``loss``.

    Return the embedding ids in each filter's argmax window, their gradients and the dense parameter gradients.
    """
    embedding_ids = _pad_rows(embedding_ids)
    pooled, positions = _max_pool(model, embedding_ids, bounds)
    hidden, scores = _forward_head(model, pooled)
    active_ids = embedding_ids[positions[:, :, None] + np.arange(_MAX_KERNEL_WIDTH)]
    windows = model.embeddings[active_ids].sum(axis=3).reshape(*positions.shape, -1)

    logit_grads = (
        (1 - 2 * labels)
        * (1 - 2 * _LABEL_NOISE)
        * scores
        * (1 - scores)
        / _likelihoods(scores, labels)
    )
    pooled_grads = np.outer(logit_grads, model.weights) * (hidden > 0)
    filter_grads = np.einsum("tf,tfw->fw", pooled_grads, windows) * _KERNEL_MASK
    word_grads = (pooled_grads[:, :, None] * model.filters).reshape(-1, EMBEDDING_DIM)
    dense_grads = [
        filter_grads,
        pooled_grads.sum(axis=0),
        logit_grads @ hidden,
        logit_grads.sum(keepdims=True),
    ]
    return active_ids.ravel(), np.repeat(word_grads, 2, axis=0), dense_grads


def loss(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the negative log-likelihood of the labels, adjusted for label noise."""
    return -np.log(_likelihoods(scores, labels)).sum()


def _likelihoods(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * np.where(
        labels == 1, scores, 1 - scores
    )


def _pad_rows(embedding_ids: np.ndarray) -> np.ndarray:
    return np.pad(embedding_ids, ((0, _MAX_KERNEL_WIDTH - 1), (0, 0)))


def _max_pool(
    model: ConvNet, embedding_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum activation and its position per text and filter. Chunking bounds memory use for long texts."""
    shape = len(bounds) - 1, len(model.filters)
    pooled = np.full(shape, -np.inf)
    positions = np.zeros(shape, np.int64)
    filter_ids = np.arange(len(model.filters))
    for start in range(0, bounds[-1], _WORDS_PER_CHUNK):
        activations = (
            model.filters
            @ _embed_windows(
                model,
                embedding_ids[start : start + _WORDS_PER_CHUNK + _MAX_KERNEL_WIDTH - 1],
            ).T
        )
        chunk_bounds = np.clip(bounds - start, 0, activations.shape[1])
        for i in np.flatnonzero(np.diff(chunk_bounds)):
            argmax = chunk_bounds[i] + activations[
                :, chunk_bounds[i] : chunk_bounds[i + 1]
            ].argmax(axis=1)
            positions[i] = np.where(
                activations[filter_ids, argmax] > pooled[i],
                start + argmax,
                positions[i],
            )
            pooled[i] = np.maximum(pooled[i], activations[filter_ids, argmax])
    return pooled, positions


def _embed_windows(model: ConvNet, embedding_ids: np.ndarray) -> np.ndarray:
    vectors = model.embeddings.take(
        embedding_ids[:, 0], axis=0
    ) + model.embeddings.take(embedding_ids[:, 1], axis=0)
    return np.ascontiguousarray(
        sliding_window_view(vectors.ravel(), _MAX_KERNEL_WIDTH * EMBEDDING_DIM)[
            ::EMBEDDING_DIM
        ]
    )


def _forward_head(model: ConvNet, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled + model.filter_biases, 0)
    return hidden, _sigmoid(hidden @ model.weights + model.bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _compute_bucket_evidence(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that meet the minimum document frequency, each with a 0 to 1 evidence score for label 1.

    The score measures how far a bucket's positive rate exceeds the base rate, discounted unless the likelihood ratio
    is well above chance given the number of buckets tested. Occurrences are deduplicated by text and preceding word,
    so a word gains weight from appearing in different contexts but not from repeated passages.
    """
    bigram_keys = (
        text[_MAX_KERNEL_WIDTH - 1 :].astype(np.int64) << 32
        | text[_MAX_KERNEL_WIDTH - 2 : -1, :1]
        for text in texts
    )
    occurrences = [(np.unique(keys) >> 32).astype(np.int32) for keys in bigram_keys]
    buckets, total_counts = np.unique(np.concatenate(occurrences), return_counts=True)
    positive_counts = np.zeros(len(buckets))
    doc_freq = np.zeros((2, len(buckets)))
    for text_buckets, label in zip(occurrences, labels):
        indices, counts = np.unique(
            np.searchsorted(buckets, text_buckets), return_counts=True
        )
        positive_counts[indices] += label * counts
        doc_freq[label, indices] += 1
    base_rate = (positive_counts.sum() + 1) / (total_counts.sum() + 2)
    is_frequent = doc_freq.sum(axis=0) >= _MIN_HOLDERS
    positive_rate = np.clip(positive_counts / total_counts, base_rate, 1 - 1e-9)
    log_ratio = positive_counts * np.log(positive_rate / base_rate) + (
        total_counts - positive_counts
    ) * np.log((1 - positive_rate) / (1 - base_rate))
    confidence = _sigmoid(
        2 * (log_ratio - _CHANCE_MARGIN * np.log1p(is_frequent.sum()))
    ) * (doc_freq[1] >= _MIN_MARKED_HOLDERS)
    return (
        buckets[is_frequent],
        (confidence * ((positive_rate - base_rate) / (1 - base_rate)) ** 2)[
            is_frequent
        ],
    )


def _init_net(
    buckets: np.ndarray, evidence: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    """Initialise the model with ``evidence`` as the first embedding dimension and every filter weighted towards it.

    Max pooling backpropagates through only one window, which under random initialisation would rarely be informative.
    """
    embeddings = rng.normal(0, 0.01, (len(buckets) + 1, EMBEDDING_DIM))
    embeddings[0], embeddings[1:, 0] = 0, evidence
    filters = rng.normal(0, 0.2, _KERNEL_MASK.shape) * _KERNEL_MASK
    filters[:, 0] += 1
    num_filters = len(filters)
    return ConvNet(
        buckets,
        embeddings,
        filters,
        np.zeros(num_filters),
        np.full(num_filters, 5 / num_filters),
        np.array([-4.0]),
    )
