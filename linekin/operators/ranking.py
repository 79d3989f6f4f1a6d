"""Rank and number rows without shuffling an entire group or table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from linekin.sources.scratch import materialize
from linekin.spec import RANK


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str = RANK,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a small window limit before the shuffle, so each partition emits at most ``limit`` rows
    per group. For limits above the optimizer's threshold, that per-partition limit is applied explicitly.
    """

    def rank_and_limit(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return input_df.withColumn(rank_col, rank).filter(f"`{rank_col}` <= {limit:d}")

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_task", spark_partition_id()), [*group_cols, "_task"]
        ).drop("_task")
    return rank_and_limit(df, group_cols)


def top_n_rows(
    df: DataFrame, order_cols: Sequence[Column | str], limit: int, rank_col: str = RANK
) -> DataFrame:
    """Return the global top ``limit`` rows, numbered from 1. Each partition emits only its local top rows."""
    top_rows = df.orderBy(*order_cols).limit(limit)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order_cols)))


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_position``, ordered by ``order_cols``, and ``total_rows`` within each of a few large groups.

    Rows are range-partitioned and sorted in parallel. Row counts per partition and group give each range
    its starting offset, and only that small summary is broadcast.
    """
    partitioned = (
        df.withColumn("_task", spark_partition_id())
        .repartitionByRange(*group_cols, *order_cols, "_task")
        .sortWithinPartitions(*group_cols, *order_cols)
    )
    indexed = materialize(
        partitioned.withColumns(
            {"_task": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_sizes = indexed.groupBy(*group_cols, "_task").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = partition_sizes.select(
        *group_cols,
        "_task",
        (F.sum("size").over(group_window.orderBy("_task")) - col("last")).alias(
            "_shift"
        ),
        F.sum("size").over(group_window).alias("total_rows"),
    )
    return indexed.join(broadcast(offsets), [*group_cols, "_task"]).select(
        (col("_serial") + col("_shift")).alias("row_position"),
        "total_rows",
        *df.columns,
    )
