"""Label utilities for the classifiers: the holdout split and size-limited samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def is_held_out() -> Column:
    """Return true for the 20% of ``doc_id`` values held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping values other than 0 and 1 and documents with conflicting labels."""
    binary_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def draw() -> Column:
    """Return a deterministic pseudorandom sort key for sampling documents."""
    return xxhash64("doc_id")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, size: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``size`` documents as ``doc_id``, ``text`` and ``label``, at most half per label if ``balanced``."""
    valid_labels = get_valid_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    if balanced:
        negatives, positives = (
            valid_labels.filter(f"label = {label}").orderBy(draw()).limit(size // 2)
            for label in (0, 1)
        )
        sampled_labels = negatives.union(positives)
    else:
        sampled_labels = valid_labels.orderBy(draw()).limit(size)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
