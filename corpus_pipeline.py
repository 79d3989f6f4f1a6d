"""Corpus pipeline: toxicity filtering, line deduplication, near deduplication, decontamination and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last return the retained documents with the input columns. Every stage
treats null text as empty, drops rows with a null id, deduplicates by id and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from linekin.llm.corpus import deduplicate_by_id, read_corpus
from linekin.llm.decontamination import find_contamination
from linekin.llm.line_dedup import remove_repeated_lines
from linekin.llm.near_dedup import find_near_duplicates
from linekin.llm.queries import packing_manifest, training_labels
from linekin.llm.toxicity import flag_toxic
from linekin.operators.joins import Measured
from linekin.sources.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    docs = deduplicate_by_id(docs)
    return _exclude_documents(
        docs,
        flag_toxic(docs, training_labels(spark, sf_dir, "toxic")).filter("rejected"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents that become blank as a result."""
    docs = deduplicate_by_id(docs)
    remaining = remove_repeated_lines(docs).filter(
        (col("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    texts = remaining.select(
        "doc_id", "text", length("text").cast("bigint").alias("n_chars")
    )
    return texts.join(docs.drop("text", "n_chars"), "doc_id").select(docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    docs = deduplicate_by_id(docs)
    return _exclude_documents(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = deduplicate_by_id(docs)
    return _exclude_documents(
        docs,
        find_contamination(docs, read_corpus(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return docs.join(
        Measured(excluded_docs.select("doc_id")).side(), "doc_id", "left_anti"
    )
