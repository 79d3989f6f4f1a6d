"""Corpus operators with production settings, each exposed as ``query(spark, data_dir)`` over a full table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from linekin.errors import ConfigError
from linekin.llm.corpus import null_to_empty, read_corpus
from linekin.llm.decontamination import find_contamination
from linekin.llm.exact_dedup import find_exact_duplicates
from linekin.llm.labelled import is_held_out
from linekin.llm.line_dedup import remove_repeated_lines
from linekin.llm.near_dedup import find_near_duplicates
from linekin.llm.packing import tokenize_into_pieces, place_pieces
from linekin.llm.quality import fit_quality, score_quality
from linekin.llm.sharding import assign_shards
from linekin.llm.site_templates import extract_main_text
from linekin.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic

NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of eight shards with equal row counts, listing each document's position, size and checksum."""
    content = null_to_empty("text").cast("binary")
    manifest = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(manifest, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return _with_prediction(score_quality(docs, model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and the per-language threshold."""
    flags = flag_toxic(
        read_corpus(spark, data_dir, "documents"),
        training_labels(spark, data_dir, "toxic"),
    )
    return _with_prediction(flags, DEFAULT_THRESHOLD)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    return find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_corpus(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear in an earlier document."""
    return remove_repeated_lines(read_corpus(spark, data_dir, "documents"))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the labels table as ``label``, excluding held-out documents."""
    return (
        read_corpus(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return piece placements with token id checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    pieces = tokenize_into_pieces(
        docs,
        os.path.join(tokenizer_dir, TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        *scores.columns[2:],
    )
