"""Toxicity detection using a convolutional classifier with per-language thresholds.

The model is trained on a bounded sample and broadcast, so scoring does not shuffle text. Thresholds are then
calibrated on the scores of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    size,
    struct,
    when,
)

from linekin.errors import require_positive
from linekin.llm import convnet, words
from linekin.llm.corpus import null_to_empty
from linekin.llm.labelled import draw, sample_labelled_documents, get_valid_labels
from linekin.llm.text_tasks import map_texts, materialize_in_small_batches
from linekin.sources.scratch import stored

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 50
_SKETCH_SIZE = 16


def flag_toxic(
    docs: DataFrame, labels: DataFrame, model: convnet.ConvNet | None = None
) -> DataFrame:
    """Return ``doc_id``, ``score``, the per-``lang`` ``threshold`` and a ``rejected`` flag for each row.

    ``labels`` (``doc_id``, ``label``) is used to calibrate the thresholds and to train a model if none is given. Scores
    range from 0 to 1 and depend only on the document's full text. Null text is treated as empty, and null languages
    form a single group. Nothing is rejected without examples of both classes. Rows with null or duplicate ids are
    scored normally, extra columns are ignored, and empty input returns no rows.
    """
    model = model or fit_toxicity(docs, labels)
    scores = materialize_in_small_batches(
        score_toxicity(docs.select("doc_id", null_to_empty("lang"), "text"), model)
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return scores.join(
        stored(calibrate_thresholds(scores, labels)), "lang", "left"
    ).select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_words: int = 4_000_000,
    steps: int = 400,
    seed: int = 0,
) -> convnet.ConvNet:
    """Train on up to ``max_examples`` untruncated texts, half per class, totalling at most ``max_words`` words.

    Null labels, conflicting labels and labels for unknown documents are skipped. Duplicate rows count once.
    """
    require_positive(max_examples=max_examples, max_words=max_words, steps=steps)
    sample = sample_labelled_documents(docs, labels, max_examples, balanced=True)
    word_count = size("buckets") / 2
    encoded = stored(map_texts(sample, _bucket_arrays, "buckets array<int>")).filter(
        word_count <= max_words
    )
    running_totals = encoded.select(
        "doc_id", F.sum(word_count).over(Window.orderBy(draw())).alias("words")
    )
    examples = encoded.join(
        broadcast(running_totals.filter(col("words") <= max_words)), "doc_id"
    ).toArrow()

    buckets, offsets = words.from_list_array(examples["buckets"])
    order = np.argsort(np.asarray(examples["words"]))
    texts = [buckets[offsets[i] : offsets[i + 1]].reshape(-1, 2) for i in order]
    unique_indices = _deduplicate_examples(texts)
    return convnet.train(
        [texts[i] for i in unique_indices],
        np.asarray(examples["label"])[order[unique_indices]],
        steps,
        seed,
    )


def score_toxicity(df: DataFrame, model: convnet.ConvNet) -> DataFrame:
    """Replace ``text`` with a toxicity ``score``, overwriting any existing score column."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (tuple(model), model.row_numbers())
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        parameters, row_numbers = broadcast_model.value
        buckets, offsets = convnet.encode(texts)
        return [
            convnet.predict(
                convnet.ConvNet(*parameters), row_numbers[buckets], offsets
            ).round(9)
        ]

    return map_texts(df.drop("score"), score_batch, "score double")


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` with the fewest errors for each ``lang`` with at least ``min_examples`` per class.

    Ties are broken by distance from the default threshold, then in favour of the lower value.
    """
    positives = col("ones")
    negatives = col("zeros")
    histogram = (
        scores.select(
            "doc_id", "lang", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
        )
        .join(get_valid_labels(labels), "doc_id")
        .groupBy("lang", "bin")
        .agg(F.sum("label").alias("ones"), F.sum(1 - col("label")).alias("zeros"))
    )
    candidates = (
        histogram.withColumn(
            "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(
            F.sum(
                when(col("bin") >= col("step"), negatives).otherwise(positives)
            ).alias("errors"),
            least(F.sum(positives), F.sum(negatives)).alias("examples"),
        )
        .filter(col("examples") >= min_examples)
    )
    sort_key = struct(
        "errors", F.abs(col("step") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), "step"
    )
    return candidates.groupBy("lang").agg(
        (min_by("step", sort_key) / _THRESHOLD_STEPS).alias("threshold")
    )


def _bucket_arrays(texts: pa.Array) -> list[pa.Array]:
    buckets, offsets = convnet.encode(texts)
    return [words.to_list_array(buckets.ravel(), 2 * offsets)]


def _deduplicate_examples(texts: Sequence[np.ndarray]) -> list[int]:
    """Return the indices of examples that are not near-duplicates of earlier ones.

    Duplicates would make every word they contain appear predictive of the label.
    """
    seen_hashes, unique_indices = set(), []
    for i, text in enumerate(texts):
        shingles, _ = words.hash_shingles(
            text[:, 0].astype(np.uint64), np.array([0, len(text)]), 5
        )
        sketch = set(np.unique(shingles)[:_SKETCH_SIZE].tolist())
        if 2 * len(sketch & seen_hashes) <= len(sketch):
            unique_indices.append(i)
        seen_hashes |= sketch
    return unique_indices
