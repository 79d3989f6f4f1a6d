"""Joins that keep tasks balanced when the join keys are skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. The
typical join here, lines against their own group aggregates, has an aggregation in between and is not split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from linekin.errors import require_choice
from linekin.functions.sieve import split_by_bloom_filter
from linekin.sources.scratch import create_small_dataframe, materialize

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SLICE = 10_000
# For many-to-many joins, where the work is quadratic in the number of rows per key.
PAIRED_ROWS_PER_SLICE = 500

_MAX_HOT_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 16
_SAMPLED_ROWS_PER_SLICE = 20
_SLICES_PER_PARTITION = 8


class Measured:
    """Materialized ``rows`` with their ``count``, estimated ``size`` in bytes and any extra metrics in ``figures``.

    All metrics are observed during materialization, so they trigger no additional Spark job.
    """

    def __init__(self, rows: DataFrame, *metrics: Column) -> None:
        observation = Observation()
        size = expr(
            f"nvl(sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}), 0) AS _size"
        )
        self.rows = materialize(
            rows.observe(observation, count("*").alias("_count"), size, *metrics)
        )
        self.figures = observation.get
        self.count, self.size = self.figures["_count"], self.figures["_size"]

    @property
    def is_small(self) -> bool:
        return self.size <= MAX_BROADCAST_BYTES

    def side(self, derived: DataFrame | None = None) -> DataFrame:
        """Return the rows with a broadcast hint if they are small, or a sort-merge hint otherwise.

        If given, ``derived`` is hinted instead. It must be no larger than the measured rows.
        """
        rows = self.rows if derived is None else derived
        return broadcast(rows) if self.is_small else rows.hint("merge")


def join_spread(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Perform a salted equi-join that distributes the hot keys of ``rows`` across tasks.

    Hot keys are detected by eagerly sampling ``rows``. Their rows are salted, and the matching rows in
    ``other`` are replicated once per salt. Sampling only affects partitioning: the result equals that
    of a plain join. ``rows`` is read twice, so materialize it if computing it requires a shuffle.
    """
    require_choice("how", how, ("inner", "left", "left_semi", "left_anti"))
    keys = list(keys)
    other = other.hint("merge")
    hot_keys = _find_hot_keys(rows, keys, rows_per_slice)
    if not hot_keys:
        return rows.join(other, keys, how)

    slices_by_key = broadcast(
        create_small_dataframe(
            rows.sparkSession, hot_keys, "_key_hash bigint, _slices int"
        )
    )
    num_slices = coalesce("_slices", lit(1))
    # The partition ID spreads duplicate rows across salts and, unlike rand(), is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), col("_slices"))

    def with_slice_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", xxhash64(*keys)).join(
            slices_by_key, "_key_hash", "left"
        )

    salted = with_slice_count(rows).select(
        *rows.columns, coalesce(salt, lit(0)).alias("_salt")
    )
    type_aligned = other.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated = with_slice_count(type_aligned).select(
        *other.columns, explode(sequence(lit(0), num_slices - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def adaptive_join(
    rows: DataFrame,
    other: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Measure ``other`` eagerly, then use a broadcast join if it is small or a salted join otherwise.

    For inner and semi joins, a Bloom filter drops most unmatched rows before the shuffle.
    """
    other = other if isinstance(other, Measured) else Measured(other)
    if other.is_small:
        return rows.join(other.side(), list(keys), how)
    if how in ("inner", "left_semi"):
        rows, _ = split_by_bloom_filter(rows, other.rows, keys)
    return join_spread(rows, other.rows, keys, how)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    AQE coalesces partitions based on their size in bytes. Explicitly repartitioning to this number
    preserves parallelism before a compute-heavy step on a small input.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    rows: DataFrame, keys: list[str], rows_per_slice: int
) -> list[tuple[int, int]]:
    """Return the hash of each hot key and the number of slices (salt buckets) it needs.

    Any key outside the top ``_MAX_HOT_KEYS`` accounts for under 0.01% of the rows and is joined unsalted.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / rows_per_slice)
    max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(rows)
    hot_keys = (
        rows.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .agg(ceil(count("*") / (fraction * rows_per_slice)).alias("slices"))
        .filter("slices > 1")
        .orderBy(desc("slices"))
        .limit(_MAX_HOT_KEYS)
    )
    return [
        (key_hash, min(num_slices, max_slices))
        for key_hash, num_slices in hot_keys.collect()
    ]
