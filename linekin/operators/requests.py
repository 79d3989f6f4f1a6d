"""Normalize and validate search requests, which may have missing settings, raw text and invalid filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    equal_null,
    expr,
    isnotnull,
    lit,
    when,
)

from linekin.functions.text import tokens
from linekin.functions.vectors import is_usable_vector
from linekin.operators.filters import CONDITIONS, with_conditions
from linekin.operators.search import ANN, HYBRID
from linekin.spec import DEDUPE, DEFAULT_SPEC, FULL, TOKENS, VARIANT, VECTOR, MatchSpec

DEFAULT_TOP_K = 10


def requests_to_queries(
    requests: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Convert search requests to queries, defaulting to a top-10 hybrid search over deduplicated products.

    Requests that filter on an unknown field are dropped; ``rejected_requests`` reports them.
    """
    return (
        with_conditions(requests, spec)
        .filter("NOT rejected")
        .select(
            col("request_id").alias("query_id"),
            requested_variant().alias(VARIANT),
            expr(f"if(query_type = '{ANN}', '{ANN}', '{HYBRID}') AS query_type"),
            expr(f"nvl(top_k, {DEFAULT_TOP_K}) AS k"),
            tokens("query_text").alias(TOKENS),
            when(is_usable_vector(VECTOR, spec.vector_size), col(VECTOR)).alias(VECTOR),
            CONDITIONS,
        )
    )


def requested_variant() -> Column:
    """Return the index variant to search: the deduplicated one, unless the request specifies exactly 'full'."""
    return when(col(VARIANT) == FULL, FULL).otherwise(DEDUPE)


def rejected_requests(requests: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the requests that filter on unknown fields, with the names of those fields."""
    known_fields = lit(list(spec.filter_fields)).cast("array<string>")
    unknown_fields = array_except(f"{CONDITIONS}.field_name", known_fields).alias(
        "unknown_fields"
    )
    return (
        with_conditions(requests, spec)
        .filter("rejected")
        .select("request_id", unknown_fields)
    )


def with_cluster_match(
    hits: DataFrame, requests: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add ``cluster_match``: whether each hit is in its request's expected cluster, or null if none is specified."""
    expected_clusters = requests.select(
        col("request_id").alias("query_id"), "query_cluster_id"
    )
    is_match = when(
        isnotnull("query_cluster_id"), equal_null(spec.label_col, "query_cluster_id")
    )
    return hits.join(expected_clusters, "query_id").select(
        *hits.columns, is_match.alias("cluster_match")
    )
