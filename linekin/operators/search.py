"""Run batch vector, keyword and hybrid search over a DataFrame of queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, rank, row_number

from linekin.operators.entries import with_tokens
from linekin.operators.filters import CONDITIONS
from linekin.operators.joins import Measured, adaptive_join
from linekin.operators.keyword_search import KeywordIndex, match_keywords
from linekin.operators.ranking import top_n_per_group
from linekin.operators.reshape import union_with_source
from linekin.operators.vector_search import union_matches, iter_query_blocks
from linekin.sources.schemas import FILTERS_TYPE
from linekin.sources.scratch import materialize
from linekin.spec import (
    DEDUPE,
    DEFAULT_SPEC,
    RANK,
    TEXT,
    TOKENS,
    VARIANT,
    VECTOR,
    MatchSpec,
)

ANN = "ANN"
KEYWORD = "KEYWORD"
HYBRID = "HYBRID"
QUERY_TYPES = (ANN, KEYWORD, HYBRID)

# Number of extra candidates to fetch beyond k when results will be filtered or reranked.
OVERFETCH = 50
# Reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009) scores each result as 1 / (60 + rank).
RRF_K = 60
RRF_DECIMALS = 9

_MAX_DEPTH = 2**31 - 1
_OPTIONAL_COLUMNS = {
    TOKENS: "CAST(array() AS array<string>)",
    VECTOR: "CAST(NULL AS array<float>)",
    CONDITIONS: f"CAST(array() AS {FILTERS_TYPE})",
    "depth": f"least(bigint(k) + if(query_type = '{HYBRID}', {OVERFETCH}, 0), {_MAX_DEPTH})",
}


def search(
    queries: DataFrame,
    entries: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    keyword_index: KeywordIndex | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each query's top ``k`` entries: ``query_id``, ``hit_rank``, id, text, label, ``extra_cols`` and ``score``.

    ``queries`` requires ``query_id``, ``index_variant``, ``query_type`` and ``k``, and may include ``tokens``,
    ``embedding``, ``conditions`` and ``depth`` (candidates per list before fusion). Each query searches the
    entries of its variant and is filtered before ranking, so k rows are returned whenever at least k match.
    Ties are broken by id, text and label. Without a stored ``keyword_index``, postings are built from ``entries``.
    """
    batch = prepare_query_batch(queries)
    hit_columns = [*spec.hit_columns, *extra_cols]
    blocks = iter_query_blocks(batch) if batch.figures["has_vectors"] else ()
    vector_matches = [block.nearest(entries, hit_columns) for block in blocks]
    matches_by_type = {
        ANN: union_matches(vector_matches, batch.rows, entries, hit_columns)
    }
    if batch.figures["has_tokens"]:
        matches_by_type[KEYWORD] = match_keywords(
            batch,
            entries,
            keyword_index or KeywordIndex.of(entries, spec),
            spec,
            hit_columns,
        )
    return _reciprocal_rank_fusion(
        union_with_source(matches_by_type, "list"), batch, hit_columns
    )


def prepare_query_batch(queries: DataFrame) -> Measured:
    """Keep queries with k >= 1, add defaults for missing optional columns, and clear inputs unused by the query type."""
    defaults = {
        name: expr(sql)
        for name, sql in _OPTIONAL_COLUMNS.items()
        if name not in queries.columns
    }
    valid_queries = queries.filter("k >= 1").withColumns(defaults)
    return Measured(
        valid_queries.selectExpr(
            *("query_id", "query_type", "k", "depth", VARIANT, CONDITIONS),
            f"if(query_type = '{ANN}', array(), array_distinct({TOKENS})) AS {TOKENS}",
            f"if(query_type = '{KEYWORD}', NULL, {VECTOR}) AS {VECTOR}",
        ),
        expr("nvl(max(depth), 1) AS max_depth"),
        expr(f"bool_or(size({TOKENS}) > 0) AS has_tokens"),
        expr(f"bool_or({VECTOR} IS NOT NULL) AS has_vectors"),
        expr(f"bool_or(size({CONDITIONS}) > 0) AS has_filters"),
    )


def expand_hits_to_lines(
    hits: DataFrame, search_rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Expand each product hit to all ``search_rows`` with the same text, adding ``product_rec_id``."""
    return adaptive_join(
        search_rows,
        hits.select("query_id", col(spec.id_col).alias("product_rec_id"), TEXT),
        [TEXT],
    )


def find_closest_products(
    incoming: DataFrame, catalogue: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find the best keyword match in ``catalogue`` for each ``incoming`` product whose text is not already in it."""
    entries = materialize(
        union_with_source(
            {DEDUPE: with_tokens(catalogue, spec).select(*spec.hit_columns, TOKENS)},
            VARIANT,
        )
    )
    new_products = with_tokens(
        incoming.join(entries.hint("merge"), TEXT, "left_anti"), spec
    )
    queries = new_products.selectExpr(
        f"{TEXT} AS query_id",
        f"'{DEDUPE}' AS {VARIANT}",
        f"'{KEYWORD}' AS query_type",
        "1 AS k",
        TOKENS,
    )
    return search(queries, entries, spec).select(
        col("query_id").alias(TEXT),
        col(spec.id_col).alias("neighbour_rec_id"),
        col(TEXT).alias("neighbour_text"),
        col(spec.label_col).alias("suggested_label"),
        "score",
    )


def _reciprocal_rank_fusion(
    matches: DataFrame, batch: Measured, hit_columns: Sequence[str]
) -> DataFrame:
    """Rank each result list, then fuse the two lists of each hybrid query with RRF. Other queries keep their scores.

    Lists are truncated within each partition before they are combined. Entries with identical hit columns
    are distinguished by their occurrence index within each list.
    """
    order_cols = [desc("score"), *hit_columns]
    first_occurrence_rank = rank().over(
        Window.partitionBy("query_id", "list").orderBy(*order_cols)
    )
    rrf_score_sql = f"round(sum(1D / ({RRF_K} + place)), {RRF_DECIMALS})"
    return (
        top_n_per_group(
            matches,
            ["query_id", "list"],
            order_cols,
            batch.figures["max_depth"],
            "place",
        )
        .filter("place <= depth")
        .withColumn("copy", col("place") - first_occurrence_rank)
        .repartition("query_id")
        .join(batch.side(batch.rows.select("query_id", "query_type", "k")), "query_id")
        .groupBy("query_id", "query_type", "k", *hit_columns, "copy")
        .agg(expr(f"if(query_type = '{HYBRID}', {rrf_score_sql}, max(score)) AS score"))
        .withColumn(
            RANK, row_number().over(Window.partitionBy("query_id").orderBy(*order_cols))
        )
        .filter(f"{RANK} <= k")
        .select("query_id", RANK, *hit_columns, "score")
    )
