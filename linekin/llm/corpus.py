"""Corpus table schemas, and the id and text handling shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from linekin.errors import require_choice

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` under ``data_dir`` with its declared schema."""
    require_choice("table", table, tuple(CORPUS_SCHEMAS))
    return spark.read.schema(CORPUS_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def null_to_empty(name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return coalesce(col(name), lit("")).alias(name)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id.

    Among duplicates, the row whose JSON representation sorts last is kept. The duplicate check reads only the id
    column, so full rows are not shuffled when the ids are already unique.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = docs.select(struct("*").alias("row"))
    return (
        rows.groupBy("row.doc_id")
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a non-null ``text`` per document. Other columns are dropped to avoid name collisions."""
    return deduplicate_by_id(docs.select("doc_id", null_to_empty("text")))


def join_by_id(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``docs`` on ``doc_id`` to a narrow table of ``results`` for a subset of the documents.

    These results grow with the corpus and compress so well that Spark would broadcast twenty times its size estimate.
    A shuffle hash join is therefore used at every size, which also avoids sorting the texts.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)
