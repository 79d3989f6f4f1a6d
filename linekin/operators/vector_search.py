"""Exact nearest neighbour search by cosine similarity.

Queries are processed in blocks of bounded size. Each block is broadcast, its filters become a predicate on the scan
of the entries, and each task scores only the matching rows in its partition, without a shuffle.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from linekin.operators import kernels
from linekin.operators.filters import CONDITIONS, as_predicate
from linekin.operators.joins import Measured
from linekin.operators.ranking import top_n_per_group
from linekin.operators.tiles import TILE_ROWS, scan_matches, tile_matches
from linekin.sources.scratch import stored
from linekin.spec import RANK, TEXT, VARIANT, VECTOR, MatchSpec

PRODUCT_NO = "product_no"
COSINE_DECIMALS = 6
BLOCK_BYTES = 64 * 2**20
# Each distinct filter in a block adds a term to the scan predicate.
BLOCK_FILTERS = 200


@dataclass(frozen=True)
class QueryBlock:
    """A batch of queries (``query_id``, ``depth``, ``embedding``) and their distinct ``filters``.

    ``filter_no`` holds each query's index into ``filters``. The variant is treated as an extra filter condition.
    """

    queries: pa.Table
    filter_no: np.ndarray
    filters: list[list[dict]]

    def take(self, rows: np.ndarray) -> QueryBlock:
        """Return a block with the queries at the indices in ``rows`` and only the filters they use."""
        used_indices, filter_no = np.unique(self.filter_no[rows], return_inverse=True)
        return QueryBlock(
            self.queries.take(rows), filter_no, [self.filters[i] for i in used_indices]
        )

    def candidates(self, entries: DataFrame) -> DataFrame:
        """Return the entries that have a vector and match any filter, with the filter indices in ``groups``."""
        predicates = [as_predicate(conditions) for conditions in self.filters]
        filter_indices = array(
            *[
                when(predicate, i).otherwise(-1)
                for i, predicate in enumerate(predicates)
            ]
        )
        filtered = entries.filter(isnotnull(VECTOR) & reduce(operator.or_, predicates))
        return filtered.withColumn("groups", array_remove(filter_indices, -1))

    def nearest(self, entries: DataFrame, hit_columns: Sequence[str]) -> DataFrame:
        """Return a superset of each query's ``depth`` nearest neighbours among the entries that match its filter."""
        queries = self.queries.append_column(
            "groups", kernels.matrix_to_list_array(self.filter_no[:, None])
        )
        items = self.candidates(entries).select(*hit_columns, VECTOR, "groups")
        return scan_matches(queries, items, COSINE_DECIMALS, hit_columns)


def iter_query_blocks(queries: Measured) -> Iterator[QueryBlock]:
    """Yield the queries that have a vector, collecting them to the driver one block at a time."""
    variant_condition = array(
        struct(lit(VARIANT).alias("field_name"), array(VARIANT).alias("allowed"))
    )
    vector_queries = queries.rows.filter(isnotnull(VECTOR)).select(
        "query_id",
        "depth",
        VECTOR,
        to_json(concat(variant_condition, CONDITIONS)).alias("filter"),
    )
    num_buckets = math.ceil(queries.size / BLOCK_BYTES)
    for bucket in range(num_buckets):
        query_table = vector_queries.filter(
            pmod(xxhash64("query_id"), lit(num_buckets)) == bucket
        ).toArrow()
        filters = query_table["filter"].combine_chunks().dictionary_encode()
        filter_indices = np.asarray(filters.indices)
        distinct_filters = [json.loads(text) for text in filters.dictionary.to_pylist()]
        block = QueryBlock(
            query_table.drop_columns("filter"), filter_indices, distinct_filters
        )
        for filter_batch in range(math.ceil(len(distinct_filters) / BLOCK_FILTERS)):
            yield block.take(
                np.flatnonzero(filter_indices // BLOCK_FILTERS == filter_batch)
            )


def union_matches(
    parts: Iterable[DataFrame],
    queries: DataFrame,
    entries: DataFrame,
    hit_columns: Sequence[str],
) -> DataFrame:
    """Union the matches from zero or more blocks."""
    null_hit_columns = [
        lit(None).cast(entries.schema[name].dataType).alias(name)
        for name in hit_columns
    ]
    empty_matches = queries.select(
        "query_id", "depth", *null_hit_columns, lit(0.0).alias("score")
    ).limit(0)
    return reduce(DataFrame.unionByName, parts, empty_matches)


def with_product_numbers(catalogue: DataFrame, spec: MatchSpec) -> DataFrame:
    """Add ``product_no``, a surrogate key that replaces id and text during comparison and keeps their sort order."""
    return stored(
        catalogue.orderBy(spec.id_col, TEXT).withColumn(
            PRODUCT_NO, monotonically_increasing_id()
        )
    )


def prune_duplicate_vectors(
    items: DataFrame, on: Sequence[str], max_depth: int, hit_columns: Sequence[str]
) -> DataFrame:
    """Keep at most ``max_depth`` items per distinct vector in each group.

    Items with identical vectors tie on every score, so only the first ``max_depth`` can appear in a result
    and the rest need not be compared.
    """
    pruned = top_n_per_group(
        items.select(*on, *hit_columns, VECTOR), [*on, VECTOR], hit_columns, max_depth
    )
    return stored(pruned.drop(RANK))


def nearest_in_groups(
    queries: DataFrame,
    items: DataFrame,
    on: Sequence[str],
    hit_columns: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return a superset of each query's ``depth`` nearest items in every group it belongs to."""
    return tile_matches(
        queries, items, on, kernels.cosines, COSINE_DECIMALS, hit_columns, tile_rows
    )


def as_neighbour_queries(
    catalogue: DataFrame, id_col: str, k: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert products to k-nearest-neighbour queries. The depth is ``k + 1`` because each product matches itself."""
    return catalogue.select(
        *keep, col(id_col).alias("query_id"), lit(k + 1).alias("depth"), VECTOR
    )


def build_neighbour_lists(matches: DataFrame, k: int, spec: MatchSpec) -> DataFrame:
    """Return each product's top ``k`` neighbours, excluding self-matches. ``query_id`` must hold the product text."""
    neighbours = matches.filter(f"query_id != {TEXT}")
    return top_n_per_group(
        neighbours, ["query_id"], [desc("score"), spec.id_col, TEXT], k
    ).select(
        col("query_id").alias(TEXT),
        RANK,
        col(spec.id_col).alias("neighbour_rec_id"),
        col(TEXT).alias("neighbour_text"),
        "score",
    )


def resolve_neighbour_lists(
    matches: DataFrame, catalogue: DataFrame, k: int, spec: MatchSpec
) -> DataFrame:
    """Build the same output as ``build_neighbour_lists`` from matches keyed by ``product_no``.

    Only the top ``k`` matches per product are joined to ``catalogue`` to look up their texts.
    """
    top_matches = top_n_per_group(
        matches.filter(f"query_id != {PRODUCT_NO}"),
        ["query_id"],
        [desc("score"), PRODUCT_NO],
        k,
    )
    query_lookup = catalogue.select(col(PRODUCT_NO).alias("query_id"), TEXT)
    neighbour_lookup = catalogue.selectExpr(
        PRODUCT_NO, f"`{spec.id_col}` AS neighbour_rec_id", f"{TEXT} AS neighbour_text"
    )
    resolved = top_matches.join(query_lookup.hint("merge"), "query_id").join(
        neighbour_lookup.hint("merge"), PRODUCT_NO
    )
    return resolved.select(TEXT, RANK, "neighbour_rec_id", "neighbour_text", "score")
