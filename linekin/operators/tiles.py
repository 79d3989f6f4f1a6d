"""Pairwise comparison of two DataFrames by group, in tiles of bounded size.

A group that is too large for one task is split on both sides, and each pair of splits is processed as a
separate tile. Row pairs exist only as matrix cells inside a task and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from linekin.operators import kernels
from linekin.operators.joins import Measured, adaptive_join, get_shuffle_partitions
from linekin.operators.ranking import top_n_per_group
from linekin.spec import RANK

TILE_ROWS = 16_384


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    tile_rows: int = TILE_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run ``compare`` on tiles such that each pair of rows with equal ``on`` keys appears in exactly one tile.

    Both sides are read twice, first to size the groups, unless ``sizes`` provides ``left_rows`` and ``right_rows``.
    """
    on = list(on)
    if sizes is None:
        tagged_keys = left.select(*on, lit(True).alias("is_left")).union(
            right.select(*on, lit(False))
        )
        counts = expr("count_if(is_left) AS left_rows"), expr(
            "count_if(NOT is_left) AS right_rows"
        )
        sizes = tagged_keys.groupBy(*on).agg(*counts)
    split_counts = sizes.select(
        *on,
        expr(f"int(ceil(left_rows / {tile_rows:d})) AS _left_cuts"),
        expr(f"int(ceil(right_rows / {tile_rows:d})) AS _right_cuts"),
    )
    oversized_groups = Measured(split_counts.where("_left_cuts > 1 OR _right_cuts > 1"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_split_counts = adaptive_join(df, oversized_groups, on, "left")
        return with_split_counts.select(
            *df.columns,
            pmod(F.hash(spark_partition_id(), *df.columns), _cuts(side)).alias(
                f"_{side}_tile"
            ),
            explode(sequence(lit(0), _cuts(other_side) - 1)).alias(
                f"_{other_side}_tile"
            ),
        )

    keys, left_columns, right_columns = on, left.columns, right.columns
    if oversized_groups.count:
        left, right = assign_tiles(left, "left", "right"), assign_tiles(
            right, "right", "left"
        )
        keys = [*on, "_left_tile", "_right_tile"]
    left, right = (
        df.repartition(get_shuffle_partitions(df), *keys) for df in (left, right)
    )
    # Re-alias the right side's columns to avoid ambiguous references when both sides come from one DataFrame.
    groups = left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))
    return groups.applyInArrow(
        lambda a, b: compare(a.select(left_columns), b.select(right_columns)), schema
    )


def tile_matches(
    queries: DataFrame,
    items: DataFrame,
    on: Sequence[str],
    scorer: kernels.Scorer,
    decimals: int,
    hit_columns: Sequence[str],
    tile_rows: int = TILE_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """For each query (``query_id``, ``depth``), return the top ``depth`` items from every tile of its group."""
    hit_columns, best_matches = list(hit_columns), kernels.best_matches

    def score_tile(query_tile: pa.Table, item_tile: pa.Table) -> pa.Table:
        return best_matches(query_tile, item_tile, scorer, decimals, hit_columns)

    schema = _match_schema(queries.schema, items.schema, hit_columns)
    return compare_in_tiles(queries, items, on, score_tile, schema, tile_rows, sizes)


def match_small_groups(
    rows: DataFrame,
    group_col: str,
    weights: Mapping[str, float],
    depth: int,
    min_score: float,
    decimals: int,
    hit_columns: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """For each row (``query_id``), return the top ``depth`` other rows in its group by token set similarity.

    Matches must score at least ``min_score``. Intended for groups too small to justify a tile each, so several
    whole groups are packed into one. ``rows`` is read twice, first to count it.
    """
    hit_columns, best_within_groups = list(hit_columns), kernels.best_within_groups

    def score_tile(tile: pa.Table) -> pa.Table:
        return best_within_groups(
            tile, group_col, weights, min_score, decimals, hit_columns
        )

    tiled = rows.withColumn(
        "_tile", pmod(xxhash64(group_col), lit(rows.count() // tile_rows + 1))
    )
    tiled = tiled.repartition(get_shuffle_partitions(rows), "_tile").withColumn(
        "depth", lit(depth)
    )
    schema = _match_schema(tiled.schema, tiled.schema, hit_columns)
    return tiled.groupBy("_tile").applyInArrow(score_tile, schema).drop("depth")


def scan_matches(
    queries: pa.Table, items: DataFrame, decimals: int, hit_columns: Sequence[str]
) -> DataFrame:
    """Return each query's ``depth`` nearest items per partition, restricted to the query's ``groups``.

    The queries are broadcast to avoid shuffling the items, so their number must be bounded.
    """
    hit_columns, scan_nearest = list(hit_columns), kernels.scan_nearest
    broadcast_queries = items.sparkSession.sparkContext.broadcast(queries)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scan_nearest(broadcast_queries.value, batches, decimals, hit_columns)

    return items.mapInArrow(
        scan_partition,
        _match_schema(from_arrow_schema(queries.schema), items.schema, hit_columns),
    )


def merge_top_k_matches(
    matches: DataFrame, hit_columns: Sequence[str], max_depth: int
) -> DataFrame:
    """Merge each query's partial results into its top ``depth`` matches, ranked in ``hit_rank``."""
    ranked = top_n_per_group(
        matches, ["query_id"], [desc("score"), *hit_columns], max_depth
    )
    return ranked.where(f"{RANK} <= depth")


def with_score_thresholds(
    queries: DataFrame, matches: DataFrame, depth: int, default: float = -1.0
) -> DataFrame:
    """Set each query's ``floor`` to the score at rank ``depth`` in its distinct ``matches`` so far, or ``default``."""
    ranked = top_n_per_group(
        matches.select("query_id", "score"), ["query_id"], [desc("score")], depth
    )
    thresholds = ranked.where(col(RANK) == depth).selectExpr(
        "query_id", "score AS floor"
    )
    return (
        queries.drop("floor")
        .join(thresholds.hint("merge"), "query_id", "left")
        .fillna({"floor": default})
    )


def _match_schema(
    query_schema: StructType, item_schema: StructType, hit_columns: Sequence[str]
) -> StructType:
    fields = [
        query_schema["query_id"],
        query_schema["depth"],
        *[item_schema[name] for name in hit_columns],
    ]
    return StructType(fields).add("score", "double").toNullable()


def _cuts(side: str) -> Column:
    return greatest(f"_{side}_cuts", lit(1))
