"""Queries that evaluate retrieval against the ground-truth clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linekin.operators import evaluation, responses, scoring
from linekin.operators.entries import build_index_entries, with_vectors
from linekin.operators.evaluation import (
    SETTING_COLUMNS,
    EvaluationConfig,
    evaluate,
    select_evaluation_columns,
)
from linekin.operators.products import products
from linekin.operators.reshape import union_with_source
from linekin.operators.sampling import MULTI_VSN
from linekin.operators.search import ANN, HYBRID
from linekin.plans import build, embed, index, serve
from linekin.queries.inputs import (
    read_lines,
    read_products,
    read_search_rows,
    read_vectors,
)
from linekin.sources.inputs import read_input
from linekin.sources.scratch import materialize, stored
from linekin.sources.warehouse import Warehouse
from linekin.spec import DEDUPE, FULL, TEXT, VARIANT, VARIANTS

# Maps each ablation field set to the fields it excludes from the text.
FIELD_SETS = {
    "all": [],
    "no_buyer": ["buyer_name"],
    "no_country": ["export_country"],
    "no_buyer_country": ["buyer_name", "export_country"],
}


def evaluate_full_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@3 and recall@3 for vector search on the full table, using the default config."""
    return evaluate(_read_full_entries(spark, data_dir), EvaluationConfig()).drop(
        *SETTING_COLUMNS
    )


def evaluation_query_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default evaluation's per-query scores for error analysis, deduplicating each result list by text."""
    scores = evaluation.score_queries(
        _read_full_entries(spark, data_dir), EvaluationConfig(distinct_texts=True)
    )
    return scores.select("sample_no", "rec_id", TEXT, *scoring.SCORE_COLUMNS)


def evaluate_dedupe_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, index and evaluate the recommended setup: hybrid search, on clusters with multiple styles."""
    warehouse = Warehouse.scratch(spark)
    build.build_dedupe_table(warehouse, read_search_rows(spark, data_dir))
    index.create_index(
        warehouse, DEDUPE, read_vectors(spark, data_dir), allow_repeated_ids=True
    )
    config = EvaluationConfig((DEDUPE,), (HYBRID,), MULTI_VSN)
    return serve.evaluate_index(warehouse, config, require_ready=False).drop(
        *SETTING_COLUMNS
    )


def evaluate_fitted_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate vector and hybrid product search with locally fitted embeddings instead of an external model's."""
    warehouse = Warehouse.scratch(spark)
    catalogue = materialize(read_products(spark, data_dir))
    embed.fit_and_embed(warehouse, catalogue)
    index.SearchIndex(warehouse, DEDUPE).create_or_sync(catalogue)
    return serve.evaluate_index(
        warehouse,
        EvaluationConfig((DEDUPE,), (ANN, HYBRID), MULTI_VSN),
        require_ready=False,
    )


def compare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full and deduplicated tables on vector and hybrid search."""
    rows = read_search_rows(spark, data_dir)
    vectors = read_vectors(spark, data_dir)
    variants = {
        FULL: build_index_entries(rows, vectors),
        DEDUPE: build_index_entries(products(rows), vectors),
    }
    entries = stored(select_evaluation_columns(union_with_source(variants, VARIANT)))
    config = EvaluationConfig(VARIANTS, (ANN, HYBRID), MULTI_VSN, sample_size=150)
    return evaluate(entries, config).drop("population", "sample_size", "k")


def field_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure keyword search quality with and without the buyer and country fields in the text."""
    metrics = evaluation.run_ablation(read_lines(spark, data_dir), FIELD_SETS)
    return metrics.select(
        "field_set", "product_count", "sampled", "precision_at_k", "recall_at_k"
    )


def exact_key_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@3 and recall@3 for exact matching on vendor and style."""
    return evaluation.evaluate_exact_key_baseline(read_products(spark, data_dir))


def score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged response whose query line has a label."""
    return scoring.score(_read_judged_responses(spark, data_dir)).select(
        "response_id", *scoring.SCORE_COLUMNS
    )


def response_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@3 and recall@3 for the logged responses, per variant and query type."""
    scores = scoring.score(
        _read_judged_responses(spark, data_dir).filter("siblings > 0")
    )
    return scoring.aggregate_metrics(scores, [VARIANT, "query_type"])


def precision_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the logged responses at each cutoff k."""
    return responses.precision_recall_by_k(_read_judged_responses(spark, data_dir))


def duplicate_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate texts in the top five hits of the logged responses."""
    return responses.measure_duplicate_hits(
        read_input(spark, data_dir, "index_responses"),
        read_search_rows(spark, data_dir),
    )


def _read_full_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_vectors(
        read_search_rows(spark, data_dir), read_vectors(spark, data_dir)
    )
    return materialize(
        select_evaluation_columns(union_with_source({FULL: rows}, VARIANT))
    )


def _read_judged_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.judge_responses(
        read_input(spark, data_dir, "index_responses"),
        read_search_rows(spark, data_dir),
    )
