"""Tests for the quality and toxicity classifiers: numerical correctness and accuracy on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linekin.llm import convnet, quality
from linekin.llm.labelled import sample_labelled_documents
from linekin.llm.queries import quality_scores, toxicity_scores, training_labels
from linekin.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_labels,
    make_edge_case_documents,
    random_text,
)
from tests.made_up import make_dataframe

EDGE_CASE_LABELS = [
    (1, 1),
    (4, 0),
    (4, 0),
    (5, 0),
    (5, 1),
    (6, None),
    (-7, 1),
    (None, 1),
    (99, 0),
    (2, 7),
]


@pytest.mark.parametrize(
    ("query", "name", "rare_label", "least_recall"),
    [(quality_scores, "quality", 0, 0.95), (toxicity_scores, "toxic", 1, 0.7)],
)
def test_held_out_accuracy_and_recall(
    spark, medium_dir, query, name, rare_label, least_recall
):
    labels = {
        row["doc_id"]: row[name]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    rows = query(spark, medium_dir).collect()
    assert len(rows) == pq.read_metadata(f"{medium_dir}/documents.parquet").num_rows
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert not held_out.keys() & {
        row.doc_id for row in training_labels(spark, medium_dir, name).collect()
    }
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        >= 0.95
    )
    assert (
        np.mean(
            [
                held_out[doc_id] == rare_label
                for doc_id in held_out
                if labels[doc_id] == rare_label
            ]
        )
        >= least_recall
    )


def test_blockwise_knn_matches_brute_force():
    rng = np.random.default_rng(0)
    unit_vectors = rng.normal(size=(2_400, 6))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    model = quality.QualityModel(
        None, None, unit_vectors[:2_000], rng.integers(2, size=2_000).astype(float)
    )
    similarities = unit_vectors[2_000:] @ model.vectors.T
    nearest = np.argsort(-similarities)[:, :5]
    expected = np.average(
        model.labels[nearest],
        axis=1,
        weights=np.take_along_axis(similarities, nearest, 1),
    )
    assert quality.predict_knn(unit_vectors[2_000:], model, 5) == pytest.approx(
        expected
    )


def test_knn_includes_all_ties_at_rank_k():
    model = quality.QualityModel(
        None, None, np.array([[1.0, 0]] * 4 + [[0, 1.0]]), np.array([1.0, 0, 0, 0, 1])
    )
    assert quality.predict_knn(np.array([[1.0, 0], [0, 0]]), model, 1).tolist() == [
        0.25,
        0.4,
    ]


def test_sample_respects_size_limit_and_skips_invalid_labels(spark):
    sample = sample_labelled_documents(
        make_edge_case_documents(spark), make_labels(spark, EDGE_CASE_LABELS), 100
    )
    assert sorted(sample.select("doc_id", "label").collect()) == [
        (-7, 1),
        (1, 1),
        (4, 0),
    ]
    docs = documents(spark, ["text"] * 200)
    labels = make_labels(spark, [(n, int(n < 15)) for n in range(200)])
    assert sample_labelled_documents(docs, labels, 20).count() == 20
    assert collect_sorted_rows(
        sample_labelled_documents(docs, labels, 20, balanced=True)
        .groupBy("label")
        .count()
    ) == [(0, 10), (1, 10)]


def test_quality_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    empty_docs = documents(spark, [])
    scores = quality.score_quality(
        docs, quality.fit_quality(docs, make_labels(spark, EDGE_CASE_LABELS)), 1
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (1, 2, 3, 4, 5, -7)] == pytest.approx(
        [2 / 3, 2 / 3, 2 / 3, 0, 0, 1]
    )
    empty_model = quality.fit_quality(empty_docs, make_labels(spark, []))
    assert {
        score for _, score in quality.score_quality(docs, empty_model).collect()
    } == {0.5}
    assert quality.score_quality(empty_docs, empty_model).collect() == []


def test_backpropagation_matches_finite_differences():
    rng, labels = random.Random(3), np.arange(12) % 2
    buckets, bounds = convnet.encode(pa.array([random_text(rng, 30) for _ in labels]))
    model = convnet.train(np.split(buckets, bounds[1:-1]), labels, steps=1, seed=0)
    model.embeddings[1:] = np.random.default_rng(0).normal(
        0, 0.3, model.embeddings[1:].shape
    )
    rows = model.row_numbers()[buckets]
    active_rows, row_grads, dense_grads = convnet.gradients(model, rows, bounds, labels)
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, active_rows[active_rows > 0], row_grads[active_rows > 0])
    base_loss = convnet.loss(convnet.predict(model, rows, bounds), labels)
    for weights, gradient in zip(model[1:], [embedding_grads, *dense_grads]):
        weights += 1e-7 * gradient
        loss_delta = (
            convnet.loss(convnet.predict(model, rows, bounds), labels) - base_loss
        )
        weights -= 1e-7 * gradient
        assert loss_delta > 0 and loss_delta == pytest.approx(
            1e-7 * np.sum(gradient**2), rel=1e-3
        )


def test_detects_insults_at_any_position_without_overfitting_to_near_duplicates(spark):
    # "grolk" and "snarv" are insults made up for the test.
    rng = random.Random(5)
    texts = [
        f"{random_text(rng, 30)} {'' if n % 5 else ('grolk', 'snarv')[n % 2]} {random_text(rng, 30)}"
        for n in range(400)
    ]
    toxic_text = f"{random_text(rng, 80)} teapot grolk"
    texts += [apply_random_edits(rng, toxic_text, 1) + " grolk" for _ in range(150)]
    labels = make_labels(
        spark,
        [(n, int("grolk" in text or "snarv" in text)) for n, text in enumerate(texts)],
    )
    model = fit_toxicity(documents(spark, texts), labels)
    unseen_texts = [
        f"{LONG_TEXT} grolk",
        "“SNARV!”",
        "you grolks",
        LONG_TEXT,
        "my teapot",
        random_text(rng, 500),
        None,
    ]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, unseen_texts).select("doc_id", "text"), model)
    )
    assert [score >= 0.5 for _, score in scores] == [True] * 3 + [False] * 4
    assert scores == collect_sorted_rows(
        score_toxicity(
            documents(spark, unseen_texts).select("doc_id", "text").coalesce(1), model
        )
    )


def test_calibrates_thresholds_per_language(spark):
    examples = {
        "en": (0.1, 0.9, 30),
        "de": (0.69, 0.95, 30),
        "fr": (0.05, 0.31, 30),
        "es": (0.7, 0.9, 3),
    }
    rows = [
        (lang, scores[label], label)
        for lang, (*scores, size) in examples.items()
        for label in [0, 1] * size
    ]
    records = [
        {"doc_id": n, "lang": lang, "score": score}
        for n, (lang, score, _) in enumerate(rows)
    ]
    scores = make_dataframe(spark, records, "doc_id bigint, lang string, score double")
    thresholds = calibrate_thresholds(
        scores, make_labels(spark, [(n, row[2]) for n, row in enumerate(rows)])
    )
    assert dict(thresholds.collect()) == {"en": 0.5, "de": 0.7, "fr": 0.3}


def test_toxicity_handles_edge_cases_and_empty_input(spark):
    flags = flag_toxic(
        make_edge_case_documents(spark), make_labels(spark, EDGE_CASE_LABELS)
    ).collect()
    scores = {row.doc_id: row.score for row in flags}
    assert len(flags) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.threshold == 0.5 for row in flags
    )
    assert scores[1] == scores[2] == scores[3] and scores[4] == scores[5]
    assert not any(
        row.rejected
        for row in flag_toxic(
            make_edge_case_documents(spark), make_labels(spark, [])
        ).collect()
    )
    assert (
        flag_toxic(documents(spark, []), make_labels(spark, EDGE_CASE_LABELS)).collect()
        == []
    )
