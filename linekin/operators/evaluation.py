"""Evaluate retrieval against ground-truth clusters: sample entries, run each as a query, and score the results."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
)

from linekin.errors import ConfigError, require_choice
from linekin.functions.cleaning import blank_to_null
from linekin.operators import scoring
from linekin.operators.entries import with_tokens
from linekin.operators.joins import Measured, adaptive_join, join_spread
from linekin.operators.keyword_search import KeywordIndex
from linekin.operators.products import products
from linekin.operators.ranking import top_n_per_group
from linekin.operators.reshape import fill_missing_groups, union_with_source
from linekin.operators.sampling import (
    MULTI_TEXT,
    MULTI_VSN,
    POPULATIONS,
    find_multi_text_clusters,
    draw_sample,
    population,
)
from linekin.operators.search import ANN, KEYWORD, OVERFETCH, QUERY_TYPES, search
from linekin.operators.search_rows import build_search_rows
from linekin.sources.scratch import create_small_dataframe, materialize, stored
from linekin.spec import (
    DEDUPE,
    DEFAULT_SPEC,
    FULL,
    RANK,
    TEXT,
    TOKENS,
    VARIANT,
    VECTOR,
    MatchSpec,
)

SETTING_COLUMNS = (VARIANT, "query_type", "population", "sample_size", "k")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationConfig:
    """Evaluation settings. Each variant is evaluated with every query type, using one sample per variant."""

    variants: tuple[str, ...] = (FULL,)
    query_types: tuple[str, ...] = (ANN,)
    population: str = MULTI_TEXT
    sample_size: int = 200
    k: int = scoring.DEFAULT_K
    distinct_texts: bool = False

    def __post_init__(self) -> None:
        for query_type in self.query_types:
            require_choice("query_type", query_type, QUERY_TYPES)
        require_choice("population", self.population, POPULATIONS)
        if min(self.k, self.sample_size) < 1:
            raise ConfigError("k and sample_size must be at least 1")


def select_evaluation_columns(
    entries: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Select only the columns of ``entries`` needed for evaluation."""
    search_cols = [name for name in (TOKENS, VECTOR) if name in entries.columns]
    return entries.select(VARIANT, *spec.hit_columns, *spec.style_key, *search_cols)


def score_queries(
    entries: DataFrame,
    config: EvaluationConfig,
    spec: MatchSpec = DEFAULT_SPEC,
    index: KeywordIndex | None = None,
) -> DataFrame:
    """Run each sampled entry as a query and score its results.

    ``entries`` is scanned several times, so pass a stored index or a materialized table.
    """
    log.info("evaluating %s", config)
    entries = entries.filter(col(VARIANT).isin(*config.variants))
    queries = Measured(_sample_queries(entries, config, spec))
    if not queries.count:
        log.warning("no row is eligible: no cluster qualifies for %s", config)
    ranked_hits = sort_array(collect_list(struct(RANK, *spec.hit_columns)))
    hits = (
        search(queries.rows, entries, spec, index)
        .groupBy("query_id")
        .agg(ranked_hits.alias("hits"))
    )
    results = queries.rows.join(hits, "query_id", "left").withColumn(
        "hits", coalesce("hits", array())
    )
    return scoring.score(
        scoring.judge_relevance(results, spec, config.distinct_texts), config.k
    )


def evaluate(
    entries: DataFrame,
    config: EvaluationConfig,
    spec: MatchSpec = DEFAULT_SPEC,
    index: KeywordIndex | None = None,
) -> DataFrame:
    """Aggregate ``score_queries`` into one row of settings and metrics per variant and query type.

    Metrics are zero for combinations with no queries.
    """
    scores = score_queries(entries, config, spec, index)
    runs = create_small_dataframe(
        entries.sparkSession,
        [
            (variant, query_type, config.population, config.sample_size, config.k)
            for variant in config.variants
            for query_type in config.query_types
        ],
        f"{VARIANT} string, query_type string, population string, sample_size int, k int",
    )
    run_keys = [VARIANT, "query_type"]
    return runs.join(
        scoring.aggregate_metrics(scores, run_keys), run_keys, "left"
    ).fillna(0)


def run_ablation(
    lines: DataFrame,
    dropped_fields: Mapping[str, Sequence[str]],
    spec: MatchSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Rebuild the products without each named set of text fields and evaluate keyword search on them.

    Vector search is skipped because the stored embeddings represent the full text. The field sets are
    searched together as variants of one index. ``lines`` is scanned once and deduplicated up front,
    since lines that match on every text field also match on any subset.
    """
    flag_fields = (spec.gate.flag,) if spec.gate else ()
    spec = replace(spec, filter_fields=flag_fields)
    min_aggs = F.min(spec.id_col).alias(spec.id_col), F.min(
        blank_to_null(spec.label_col)
    ).alias(spec.label_col)
    deduplicated = stored(
        build_search_rows(lines, spec).groupBy(*spec.cleaned_fields).agg(*min_aggs)
    )
    lines = deduplicated.withColumn(spec.score_col, lit(None).cast("string"))
    catalogues = {}
    for name, fields in dropped_fields.items():
        ablated_spec = spec.without_text_fields(*fields)
        catalogue = with_tokens(
            products(build_search_rows(lines, ablated_spec), ablated_spec), ablated_spec
        )
        catalogues[name] = catalogue.select(*spec.hit_columns, *spec.style_key, TOKENS)
    entries = stored(union_with_source(catalogues, VARIANT))
    metrics = evaluate(
        entries, EvaluationConfig(tuple(catalogues), (KEYWORD,), MULTI_VSN), spec
    )
    product_counts = entries.groupBy(VARIANT).agg(count("*").alias("product_count"))
    return (
        metrics.join(product_counts, VARIANT, "left")
        .fillna(0)
        .withColumnRenamed(VARIANT, "field_set")
    )


def evaluate_exact_key_baseline(
    catalogue: DataFrame, spec: MatchSpec = DEFAULT_SPEC, k: int = scoring.DEFAULT_K
) -> DataFrame:
    """Evaluate the baseline of exact matching on vendor and style, using every eligible product as a query."""
    keys = list(spec.style_key)
    catalogue = materialize(
        catalogue.select(lit(DEDUPE).alias(VARIANT), *spec.hit_columns, *keys)
    )
    top_products = top_n_per_group(
        catalogue.dropna(subset=keys), keys, spec.hit_columns, k + 1
    )
    hits = top_products.groupBy(*keys).agg(
        sort_array(collect_list(struct(*spec.hit_columns))).alias("hits")
    )
    results = join_spread(catalogue, hits, keys, "left").withColumn(
        "hits", coalesce("hits", array())
    )
    judgments = materialize(
        scoring.judge_relevance(results, spec).select(spec.label_col, "verdicts")
    )
    queries = join_spread(
        judgments, find_multi_text_clusters(catalogue, spec), [spec.label_col]
    )
    scores = scoring.score(
        queries.selectExpr("*", "cluster_texts - 1 AS siblings"), k
    ).select("*", population())
    metrics = scores.groupBy("population").agg(
        count("*").alias("query_count"),
        count_if("hit").alias("hits"),
        avg("precision_at_k").alias("precision_at_k"),
        (count_if("hit") / count("*")).alias("recall_at_k"),
    )
    return fill_missing_groups(metrics, "population", POPULATIONS)


def _sample_queries(
    entries: DataFrame, config: EvaluationConfig, spec: MatchSpec
) -> DataFrame:
    """Build one query per sampled entry and query type. Tokens and vectors are fetched only for sampled rows."""
    sample = draw_sample(entries, config.sample_size, spec, [config.population])
    join_keys = [VARIANT, spec.id_col, TEXT]
    features = entries.select(
        *join_keys, *[name for name in (TOKENS, VECTOR) if name in entries.columns]
    )
    fetch_depth = config.k + OVERFETCH
    return (
        adaptive_join(features, sample, join_keys)
        .dropDuplicates([VARIANT, "sample_no"])
        .withColumn("query_type", explode(lit(list(config.query_types))))
        .selectExpr(
            "*",
            f"concat_ws('/', {VARIANT}, query_type, sample_no) AS query_id",
            "cluster_texts - 1 AS siblings",
            f"{fetch_depth} AS k",
            f"bigint({fetch_depth}) AS depth",
        )
    )
