"""Serve searches, evaluations and paginated reads from the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from linekin.errors import ConfigError, DataCheckError, require_choice
from linekin.operators.browse import DEFAULT_PAGE_ROWS, page
from linekin.operators.evaluation import EvaluationConfig, evaluate
from linekin.operators.keyword_search import KeywordIndex
from linekin.operators.requests import (
    rejected_requests,
    requests_to_queries,
    requested_variant,
    with_cluster_match,
)
from linekin.operators.search import search
from linekin.plans.cell_index import CellIndex
from linekin.plans.embed import load_embedding_model
from linekin.plans.index import SearchIndex
from linekin.sources.warehouse import Warehouse
from linekin.spec import DEDUPE, FULL, VARIANT, MatchSpec

BROWSABLE_TABLES = ("bronze", "quarantine", FULL, DEDUPE)

log = logging.getLogger(__name__)


def answer_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    require_ready: bool = True,
    show: Sequence[str] = (),
) -> DataFrame:
    """Run each request against the stored index for its variant, flagging hits in the expected cluster.

    ``show`` lists additional entry columns to include in each hit.
    """
    store_rejected_requests(warehouse, requests)
    indexes = _requested_indexes(warehouse, requests)
    entries = _union([index.entries(require_ready) for index in indexes])
    spec = _get_index_spec(indexes)
    hits = search(
        requests_to_queries(requests, spec),
        entries,
        spec,
        _load_keyword_index(indexes),
        show,
    )
    return with_cluster_match(hits, requests, spec).withColumnRenamed(
        "query_id", "request_id"
    )


def answer_by_text(
    warehouse: Warehouse, requests: DataFrame, require_ready: bool = True
) -> DataFrame:
    """Embed the request texts and search, returning all text and filter fields for each hit."""
    if not _get_common_fact(_requested_indexes(warehouse, requests), "model"):
        raise ConfigError(
            "the model behind the requested indexes is not stored here, so it cannot embed the texts"
        )
    return answer_requests(
        warehouse,
        embed_requests(warehouse, requests),
        require_ready,
        warehouse.spec.cleaned_fields,
    )


def answer_approximately(
    warehouse: Warehouse, requests: DataFrame, effort: float | None = None
) -> DataFrame:
    """Run each request against the ANN index for its variant, using its vector and filters."""
    store_rejected_requests(warehouse, requests)
    indexes = _requested_indexes(warehouse, requests)
    queries = requests_to_queries(requests, _get_index_spec(indexes))
    hits = [
        CellIndex(warehouse, index.variant).search(
            queries.filter(col(VARIANT) == index.variant), effort
        )
        for index in indexes
    ]
    return with_cluster_match(_union(hits), requests, warehouse.spec).withColumnRenamed(
        "query_id", "request_id"
    )


def store_rejected_requests(warehouse: Warehouse, requests: DataFrame) -> int:
    """Write requests that filter on unknown fields to the 'rejected_requests' table and return their count."""
    table = warehouse.table("rejected_requests")
    rejected = rejected_requests(requests, warehouse.spec)
    if count := table.overwrite(
        rejected, lambda written: {"rejected": written.count()}
    ).facts["rejected"]:
        log.warning(
            "%d requests filter on unknown fields and get no hits; they are listed in %s",
            count,
            table.path,
        )
    return count


def embed_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Embed each request's text if the requested indexes' embedding model is available in the warehouse."""
    model_name = _get_common_fact(_requested_indexes(warehouse, requests), "model")
    return (
        load_embedding_model(warehouse, model_name).embed(requests, "query_text")
        if model_name
        else requests
    )


def evaluate_index(
    warehouse: Warehouse, config: EvaluationConfig, require_ready: bool = True
) -> DataFrame:
    """Evaluate the stored indexes, returning one row of settings and metrics per variant and query type."""
    indexes = [SearchIndex(warehouse, variant) for variant in config.variants]
    entries = _union([index.entries(require_ready) for index in indexes])
    return evaluate(entries, config, warehouse.spec, _load_keyword_index(indexes))


def browse_table(
    warehouse: Warehouse, name: str, offset: int = 0, limit: int = DEFAULT_PAGE_ROWS
) -> DataFrame:
    """Return one page of a stored table in deterministic order, with the total row count."""
    require_choice("table", name, BROWSABLE_TABLES)
    return page(getattr(warehouse, name).read(), offset, limit, warehouse.spec)


def _requested_indexes(warehouse: Warehouse, requests: DataFrame) -> list[SearchIndex]:
    (variants,) = requests.agg(collect_set(requested_variant())).first()
    return [SearchIndex(warehouse, variant) for variant in sorted(variants) or [DEDUPE]]


def _get_common_fact(indexes: Sequence[SearchIndex], name: str) -> Any:
    values = {index.table.version().facts[name] for index in indexes}
    if len(values) > 1:
        raise DataCheckError(
            f"the requested indexes differ in {name}, so one request vector cannot serve both"
        )
    return values.pop()


def _get_index_spec(indexes: Sequence[SearchIndex]) -> MatchSpec:
    return replace(
        indexes[0].spec, vector_size=_get_common_fact(indexes, "vector_size")
    )


def _load_keyword_index(indexes: Sequence[SearchIndex]) -> KeywordIndex | None:
    keyword_indexes = [index.stored_keywords() for index in indexes]
    if None in keyword_indexes:
        return None
    corpus_stats = {
        variant: stats
        for index in keyword_indexes
        for variant, stats in index.totals.items()
    }
    return KeywordIndex(
        _union([index.postings for index in keyword_indexes]), corpus_stats
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
