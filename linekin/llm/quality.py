"""Score text quality using the k nearest labelled documents in a latent semantic space.

Each text is a TF-IDF vector over three feature families: hashed words, word shapes and distances between repeated
bigrams. Document frequencies are computed over the whole corpus. The top singular vectors of a bounded labelled
sample span the latent space (Deerwester et al., 1990). The sample's vectors are broadcast and each task compares its
own documents against all of them, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linekin.errors import require_positive
from linekin.llm import words
from linekin.llm.labelled import sample_labelled_documents
from linekin.llm.text_tasks import map_texts, with_valid_text

# Byte classes for word-shape features. All remaining bytes are symbols and map to class 0.
_BYTE_CLASSES = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    range(128, 256),
    b".,;:?'\"()-",
)
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ]
)
_CLASSES = len(_BYTE_CLASSES) + 1
_LENGTH_BIN_EDGES = np.array([1, 3, 5, 9, 19])
_DISTANCE_BIN_EDGES = 2 ** np.arange(15)

_WORD_TERMS = 768
_FAMILY_BOUNDS = words.sizes_to_bounds(
    [
        _WORD_TERMS,
        _CLASSES**2 * (len(_LENGTH_BIN_EDGES) + 1),
        len(_DISTANCE_BIN_EDGES) + 1,
    ]
)
_TERMS = int(_FAMILY_BOUNDS[-1])

_COSINES_PER_BLOCK = 250_000
_ROWS_PER_BLOCK = 500
_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """IDF weights, the latent ``basis`` (terms by dimensions), and the labelled unit ``vectors``."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 6000, dimensions: int = 48
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Null labels, conflicting labels and labels for unknown documents are skipped. Duplicate rows count once.
    """
    require_positive(max_examples=max_examples, dimensions=dimensions)
    idf = _compute_idf(docs)
    sample = map_texts(
        sample_labelled_documents(docs, labels, max_examples),
        _term_count_arrays,
        "counts array<int>",
    ).toArrow()
    batches = sample.to_batches(_ROWS_PER_BLOCK)
    blocks = [
        words.from_list_array(batch["counts"])[0].reshape(-1, _TERMS)
        for batch in batches
    ] or [np.zeros((0, _TERMS))]

    gram = sum((weighted := _apply_tf_idf(block, idf)).T @ weighted for block in blocks)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    basis = np.ascontiguousarray(
        eigenvectors[:, eigenvalues > _TOLERANCE][:, -dimensions:]
    )
    vectors = np.concatenate(
        [_l2_normalize(_apply_tf_idf(block, idf) @ basis) for block in blocks]
    )
    return QualityModel(idf, basis, vectors, np.asarray(sample["label"], np.float64))


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` in [0, 1], the cosine-weighted mean label of its nearest neighbours.

    The score depends only on the row's full text. All examples tied with the kth neighbour are included. Null or
    empty text has no neighbours and gets the mean training label, or 0.5 if the model has no examples. Rows with null
    or duplicate ids are scored normally and other columns are ignored. Empty input returns no rows.
    """
    require_positive(neighbours=neighbours)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        local_model = QualityModel(*broadcast_model.value)
        return [
            predict_knn(latent_vectors(texts, local_model), local_model, neighbours)
        ]

    return map_texts(docs.select("doc_id", "text"), score_batch, "score double")


def latent_vectors(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Project each text to a unit vector in the latent space. Texts without words get a zero vector."""
    return _l2_normalize(_apply_tf_idf(_term_counts(texts), model.idf) @ model.basis)


def predict_knn(
    vectors: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    """Predict scores by exact cosine k-NN over all examples, in row blocks sized to fit the CPU cache."""
    num_examples = len(model.labels)
    if not num_examples:
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), model.labels.mean())
    kth = max(num_examples - neighbours, 0)
    block_size = max(1, _COSINES_PER_BLOCK // num_examples)
    for start in range(0, len(vectors), block_size):
        cosines = vectors[start : start + block_size] @ model.vectors.T
        thresholds = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - _TOLERANCE, _TOLERANCE
        )
        row_idx, neighbour_idx = np.divmod(
            np.flatnonzero(cosines >= thresholds), num_examples
        )
        weights = cosines[row_idx, neighbour_idx]
        label_sums, weight_sums = (
            np.bincount(row_idx, x, len(cosines))
            for x in (weights * model.labels[neighbour_idx], weights)
        )
        np.divide(
            label_sums,
            weight_sums,
            out=scores[start : start + block_size],
            where=weight_sums > 0,
        )
    return scores.round(9)


def _term_counts(texts: pa.Array) -> np.ndarray:
    tokens = words.split_words(texts)
    hashes = tokens.hashes()
    word_counts = np.diff(tokens.bounds)
    first_class = _BYTE_TO_CLASS[tokens.data[tokens.starts]]
    last_class = _BYTE_TO_CLASS[tokens.data[tokens.starts + tokens.lengths - 1]]
    shapes = (
        np.searchsorted(_LENGTH_BIN_EDGES, tokens.lengths) * _CLASSES + first_class
    ) * _CLASSES + last_class

    bigrams, bigram_bounds = words.hash_shingles(hashes, tokens.bounds, 2)
    positions, prior_counts = words.repeats(bigrams, bigram_bounds)
    distances = np.zeros(len(bigrams), np.int64)
    distances[positions] = np.searchsorted(
        _DISTANCE_BIN_EDGES, np.diff(positions, prepend=0) * (prior_counts > 0), "right"
    )

    buckets = (hashes % np.uint64(_WORD_TERMS)).astype(np.int64)
    families = [
        (buckets, word_counts),
        (shapes, word_counts),
        (distances, np.diff(bigram_bounds)),
    ]
    row_offsets = np.arange(len(texts)) * _TERMS
    flat_indices = [
        np.repeat(row_offsets + offset, sizes) + terms
        for offset, (terms, sizes) in zip(_FAMILY_BOUNDS, families)
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _TERMS
    ).reshape(-1, _TERMS)
    counts[word_counts == 0] = 0
    return counts


def _term_count_arrays(texts: pa.Array) -> list[pa.Array]:
    return [
        words.to_list_array(
            _term_counts(texts).astype(np.int32).ravel(),
            np.arange(len(texts) + 1) * _TERMS,
        )
    ]


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition document frequencies. An extra final term holds the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_TERMS + 1, np.int64)
        for chunk in words.chunks(batches):
            doc_freqs += np.append(
                np.count_nonzero(_term_counts(chunk["text"]), axis=0), len(chunk)
            )
        yield pa.record_batch({"term": np.arange(_TERMS + 1), "holders": doc_freqs})

    partial_counts = with_valid_text(docs.select("text")).mapInArrow(
        count_doc_freqs, "term bigint, holders bigint"
    )
    totals = dict(partial_counts.groupBy("term").agg(F.sum("holders")).collect())
    doc_freqs = np.array([totals.get(term, 0) for term in range(_TERMS + 1)])
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply square-root TF-IDF, L2-normalised per family so the many word features don't dominate the few shapes."""
    return np.hstack(
        [
            _l2_normalize(family)
            for family in np.split(np.sqrt(counts) * idf, _FAMILY_BOUNDS[1:-1], axis=1)
        ]
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), _TOLERANCE)
