"""Blocking: restrict comparisons to products in the same department and class, and evaluate the trade-off."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from linekin.functions.ratios import safe_divide_decimal, count_pairs, total
from linekin.functions.text import tier_texts, tier_token_sets, tokens
from linekin.operators.block_cells import BlockCells
from linekin.operators.entries import with_vectors
from linekin.operators.products import products
from linekin.operators.search_rows import labelled
from linekin.operators.set_similarity import SetSimilarity
from linekin.operators.tiles import TILE_ROWS, with_score_thresholds
from linekin.operators.vector_search import (
    COSINE_DECIMALS,
    PRODUCT_NO,
    as_neighbour_queries,
    prune_duplicate_vectors,
    resolve_neighbour_lists,
    nearest_in_groups,
    with_product_numbers,
)
from linekin.sources.scratch import materialize, stored
from linekin.spec import DEFAULT_SPEC, TEXT, MatchSpec

TIER_SCORE_DECIMALS = 9


def filter_blockable_rows(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Drop rows with a null in any blocking column."""
    return rows.dropna(subset=list(spec.block_fields))


def block_members(
    catalogue: DataFrame, rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each product in ``catalogue`` once per block that contains any of its search rows."""
    memberships = (
        filter_blockable_rows(rows, spec).select(TEXT, *spec.block_fields).distinct()
    )
    return catalogue.join(memberships.hint("merge"), TEXT)


def block_sizes(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Count the lines, products and candidate pairs in each block."""
    sizes = materialize(
        filter_blockable_rows(rows, spec)
        .groupBy(*spec.block_fields)
        .agg(
            count("*").alias("line_count"), count_distinct(TEXT).alias("product_count")
        )
    )
    pairs = count_pairs("product_count")
    return sizes.withColumns(
        {
            "candidate_pairs": pairs.try_cast("bigint"),
            "pair_share": safe_divide_decimal(pairs, sizes.agg(F.sum(pairs)).scalar()),
        }
    )


def evaluate_blocking_schemes(
    rows: DataFrame,
    schemes: Mapping[str, Sequence[str]],
    spec: MatchSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute the reduction ratio and pair completeness of each blocking scheme on the labelled rows.

    Pair counts are derived from group sizes without generating any pairs. A baseline scheme with no blocking columns
    provides the totals.
    """
    blocking_cols = list(
        dict.fromkeys(name for names in schemes.values() for name in names)
    )
    blocking_keys = [
        array(*names).cast("array<string>") for names in [(), *schemes.values()]
    ]
    keyed_counts = (
        labelled(rows, spec)
        .groupBy(spec.label_col, *blocking_cols)
        .count()
        .select(
            spec.label_col,
            "count",
            posexplode(array(*blocking_keys)).alias("scheme_no", "key"),
        )
        .filter("size(array_compact(key)) = size(key)")
    )
    block_pair_counts = (
        keyed_counts.groupBy("scheme_no", "key", spec.label_col)
        .agg(F.sum("count").alias("size"))
        .groupBy("scheme_no", "key")
        .agg(
            count_pairs(F.sum("size")).alias("pairs"),
            F.sum(count_pairs("size")).alias("true_pairs"),
        )
    )
    scheme_no = col("scheme_no")
    agg_exprs = [
        struct(
            lit(name).alias("scheme"),
            total("pairs", scheme_no == 0).alias("all_pairs"),
            total("true_pairs", scheme_no == 0).alias("true_pairs"),
            total("pairs", scheme_no == position).alias("candidate_pairs"),
            total("true_pairs", scheme_no == position).alias("true_candidates"),
        )
        for position, name in enumerate(schemes, start=1)
    ]
    counts = block_pair_counts.agg(array(*agg_exprs).alias("schemes")).select(
        inline("schemes")
    )
    return counts.select(
        "scheme",
        *[col(name).try_cast("bigint") for name in counts.columns[1:]],
        safe_divide_decimal(col("true_candidates"), col("true_pairs")).alias(
            "pair_completeness"
        ),
        safe_divide_decimal(
            expr("all_pairs - candidate_pairs"), col("all_pairs")
        ).alias("reduction_ratio"),
    )


def find_similar_descriptions(
    rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC, threshold: float = 0.7
) -> DataFrame:
    """Return pairs of distinct descriptions in each block with a token set similarity of at least ``threshold``."""
    descriptions = (
        rows.select(*spec.block_fields, col(spec.description_col).alias("description"))
        .dropna()
        .distinct()
    )
    records = descriptions.withColumn("words", array_distinct(tokens("description")))
    return (
        SetSimilarity(records, spec.block_fields, {"words": 1.0}, threshold)
        .pairs()
        .select(
            *[col("a")[name].alias(name) for name in spec.block_fields],
            least("a.description", "b.description").alias("description_a"),
            greatest("a.description", "b.description").alias("description_b"),
            col("score").alias("similarity"),
        )
    )


def find_tier_neighbours(
    rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC, k: int = 3, threshold: float = 0.5
) -> DataFrame:
    """Return each product's top ``k`` matches within its blocks, by weighted token similarity over ``spec.tiers``.

    Comparisons identify products by number, and text is joined back only for the final matches.
    """
    weights = {tier.name: tier.weight for tier in spec.tiers}
    text_cols = [text.alias(name) for name, text in tier_texts(spec).items()]
    members = _number_members(
        block_members(
            products(rows, spec).select(spec.id_col, TEXT, *text_cols), rows, spec
        ),
        spec,
    )
    token_sets = [
        token_set.alias(name)
        for name, token_set in tier_token_sets(spec, from_texts=True).items()
    ]
    records = members.select(PRODUCT_NO, *spec.block_fields, *token_sets)
    similarity = SetSimilarity(records, spec.block_fields, weights, threshold)
    matches = similarity.best_matches(PRODUCT_NO, [PRODUCT_NO], k, TIER_SCORE_DECIMALS)
    return resolve_neighbour_lists(matches, members.filter("is_first"), k, spec)


def vector_neighbours(
    rows: DataFrame,
    vectors: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    k: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each product's ``k`` nearest neighbours by cosine similarity, among products that share a block with it.

    In large blocks, each query searches its own cell first, then only cells that could contain a closer neighbour.
    Products are routed to cells by number, which keeps text out of the rows that tasks sort and buffer.
    """
    catalogue = with_vectors(
        products(rows, spec).select(spec.id_col, TEXT), vectors, spec, required=True
    )
    catalogue = with_product_numbers(catalogue, spec)
    hit_columns = [PRODUCT_NO]
    members = stored(block_members(catalogue, rows, spec).drop(spec.id_col, TEXT))
    queries = as_neighbour_queries(
        members, PRODUCT_NO, k, spec.block_fields
    ).withColumn("floor", lit(-1.0))
    items = prune_duplicate_vectors(members, spec.block_fields, k + 1, hit_columns)
    cells = BlockCells(items, spec.block_fields, tile_rows)
    items = cells.at_home(items)
    if cells.divides_any:
        same_cell_matches = nearest_in_groups(
            cells.at_home(queries), items, cells.key, hit_columns, tile_rows
        )
        queries = stored(
            with_score_thresholds(
                queries, same_cell_matches.repartition("query_id").distinct(), k + 1
            )
        )
    queries = cells.within_reach(queries, col("floor") - 10**-COSINE_DECIMALS)
    matches = nearest_in_groups(queries, items, cells.key, hit_columns, tile_rows)
    return resolve_neighbour_lists(
        matches.repartition("query_id").distinct(), catalogue, k, spec
    )


def _number_members(members: DataFrame, spec: MatchSpec) -> DataFrame:
    """Assign numbers like ``with_product_numbers``, using the same number for a product across all its blocks.

    ``is_first`` flags exactly one row per product.
    """
    ordered = members.orderBy(spec.id_col, TEXT).withColumn(
        "_serial", monotonically_increasing_id()
    )
    numbered = ordered.withColumn(
        PRODUCT_NO, F.min("_serial").over(Window.partitionBy(spec.id_col, TEXT))
    )
    return stored(
        numbered.withColumn("is_first", col(PRODUCT_NO) == col("_serial")).drop(
            "_serial"
        )
    )
