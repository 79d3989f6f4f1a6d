"""Data browsing: product lookup by substring, and stable pagination for any table."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    desc,
    lit,
    lower,
    posexplode,
    when,
)

from linekin.errors import ConfigError
from linekin.operators.joins import Measured, adaptive_join
from linekin.operators.ranking import top_n_per_group, with_row_numbers, top_n_rows
from linekin.operators.reshape import union_with_source
from linekin.operators.search_rows import labelled
from linekin.sources.scratch import materialize
from linekin.spec import DEFAULT_SPEC, RANK, TEXT, MatchSpec

DEFAULT_LOOKUP_ROWS = 5
MAX_LOOKUP_ROWS = 100
DEFAULT_PAGE_ROWS = 25
MAX_PAGE_ROWS = 200

_GRAM_LENGTH = 3
_MAX_PREFILTER_LOOKUPS = 100
_SHALLOW_PAGING_ROWS = 1_000


def look_up_products(
    requests: DataFrame, catalogue: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the labelled products that contain each lookup's terms, ranking clusters with the most matches first.

    Terms are trimmed and matched as case-insensitive literal substrings. Blank terms are ignored.
    """
    matches = materialize(_match_terms(requests, labelled(catalogue, spec), spec))
    cluster_keys = ["lookup_id", spec.label_col]
    sort_cols = [desc("source_row_count"), spec.style_col, TEXT]
    match_counts = matches.groupBy(*cluster_keys).agg(
        count("*").alias("cluster_distinct_texts")
    )
    candidates = top_n_per_group(
        matches, cluster_keys, sort_cols, MAX_LOOKUP_ROWS
    ).join(match_counts, cluster_keys)
    ranked = top_n_per_group(
        candidates,
        ["lookup_id"],
        [desc("cluster_distinct_texts"), *sort_cols],
        MAX_LOOKUP_ROWS,
    )
    product_cols = [
        spec.id_col,
        spec.label_col,
        *spec.style_key,
        TEXT,
        "source_row_count",
    ]
    return ranked.filter(f"{RANK} <= max_rows").select(
        "lookup_id", RANK, *product_cols, "cluster_distinct_texts"
    )


def page_order(spec: MatchSpec = DEFAULT_SPEC) -> list[str]:
    """Return the sort columns used for pagination."""
    return [spec.id_col, *spec.style_key, spec.description_col]


def page(
    df: DataFrame,
    offset: int = 0,
    limit: int = DEFAULT_PAGE_ROWS,
    spec: MatchSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return one page with all columns plus ``row_position`` and ``total_rows``. Pages never overlap or skip rows."""
    _validate_page(offset, limit)
    sort_cols = list(dict.fromkeys([*page_order(spec), *df.columns]))
    if offset + limit <= _SHALLOW_PAGING_ROWS:
        top_rows = top_n_rows(df, sort_cols, offset + limit, "row_position")
        total_rows = df.agg(count("*")).scalar().alias("total_rows")
        numbered = top_rows.select(
            F.col("row_position").cast("bigint"), total_rows, *df.columns
        )
    else:
        numbered = with_row_numbers(
            df.withColumn("_table", lit(0)), ["_table"], sort_cols
        ).drop("_table")
    return numbered.filter(F.col("row_position").between(offset + 1, offset + limit))


def first_and_middle_pages(
    tables: Mapping[str, DataFrame],
    limit: int = DEFAULT_PAGE_ROWS,
    spec: MatchSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the pagination columns for each table's first page and the page starting at its midpoint."""
    _validate_page(0, limit)
    sort_cols = page_order(spec)
    combined = union_with_source(
        {name: df.select(*sort_cols) for name, df in tables.items()}, "table_name"
    )
    return (
        with_row_numbers(materialize(combined), ["table_name"], sort_cols)
        .selectExpr(
            "*",
            "explode(map('first', 0, 'middle', total_rows DIV 2)) AS (page, skipped)",
        )
        .filter(f"row_position BETWEEN skipped + 1 AND skipped + {limit:d}")
        .select("table_name", "page", "row_position", "total_rows", *sort_cols)
    )


def _validate_page(offset: int, limit: int) -> None:
    if offset < 0:
        raise ConfigError("the offset cannot be negative")
    if not 1 <= limit <= MAX_PAGE_ROWS:
        raise ConfigError(f"the limit must be between 1 and {MAX_PAGE_ROWS}")


def _match_terms(
    requests: DataFrame, catalogue: DataFrame, spec: MatchSpec
) -> DataFrame:
    """Find substring matches with an equi-join on each term's trailing n-gram, which any matching value must contain.

    When there are few lookups, values that contain none of the terms are filtered out before n-gram expansion.
    """
    terms = requests.selectExpr(
        "lookup_id",
        f"nvl(max_rows, {DEFAULT_LOOKUP_ROWS}) AS max_rows",
        "nullif(lower(trim(vendor_style)), '') AS style_term",
        "nullif(lower(trim(vendor_name)), '') AS vendor_term",
        "if(style_term IS NULL, 1, 0) AS side",
        f"right(nvl(style_term, vendor_term), {_GRAM_LENGTH}) AS gram",
    ).filter(f"gram IS NOT NULL AND max_rows BETWEEN 1 AND {MAX_LOOKUP_ROWS}")
    terms = Measured(terms)
    search_cols = [F.col("style"), F.col("vendor")]
    if terms.count <= _MAX_PREFILTER_LOOKUPS:
        collected_terms = terms.rows.select(
            "side", coalesce("style_term", "vendor_term")
        ).collect()
        search_cols = [
            _keep_if_contains_any(
                col, {term for side, term in collected_terms if side == i}
            )
            for i, col in enumerate(search_cols)
        ]
    output_cols = [*spec.hit_columns, *spec.style_key, "source_row_count"]
    ngrams = (
        catalogue.select(
            *output_cols,
            lower(spec.style_col).alias("style"),
            lower(spec.vendor_col).alias("vendor"),
        )
        .select("*", posexplode(array(*search_cols)).alias("side", "value"))
        .selectExpr("*", "explode(sequence(1, length(value))) AS start")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({_GRAM_LENGTH}, length(value) - start + 1))) AS width",
        )
        .selectExpr("*", "substr(value, start, width) AS gram")
    )
    return (
        adaptive_join(ngrams, terms, ["side", "gram"])
        .filter("instr(value, gram) = start")
        .filter("style_term IS NULL OR contains(style, style_term)")
        .filter("vendor_term IS NULL OR contains(vendor, vendor_term)")
        .select("lookup_id", "max_rows", *output_cols)
    )


def _keep_if_contains_any(col: Column, terms: set[str]) -> Column:
    return when(reduce(operator.or_, map(col.contains, sorted(terms)), lit(False)), col)
