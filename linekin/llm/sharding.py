"""Build shards that preserve the corpus's source distribution using proportional stratified interleaving.

Documents within each source are ranked by a seeded hash. Dividing rank by source size spreads each source evenly
over [0, 1), so any contiguous range sorted by this fractional rank contains the sources in their corpus proportions.

Both rankings are range-partitioned sorts of ids, distributed across all tasks rather than one task per source. Text
is only shuffled when shards are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from linekin.errors import require_positive
from linekin.llm.corpus import deduplicate_by_id
from linekin.operators.ranking import with_row_numbers
from linekin.sources.scratch import stored

_PHASES = 2**32


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a consecutive ``slot`` within that shard.

    Shard sizes differ by at most one document. Assignment depends only on ids, sources and ``seed``, not on text. A
    null ``source`` is its own stratum. Rows with a null id are dropped and ids are deduplicated. Existing ``shard``
    and ``slot`` columns are replaced; other columns are preserved. Empty input returns no rows.
    """
    require_positive(shards=shards)
    docs = deduplicate_by_id(docs.drop("shard", "slot"))
    interleaved = with_row_numbers(
        _fractional_ranks(docs, seed), [], ["fraction", "doc_id"]
    )
    assignments = interleaved.withColumn(
        "shard", expr(f"(row_position - 1) * {shards:d} DIV total_rows")
    ).select(
        "doc_id",
        col("shard").cast("int"),
        expr(
            f"row_position - 1 - (shard * total_rows + {shards:d} - 1) DIV {shards:d}"
        ).alias("slot"),
    )
    return docs.join(assignments, "doc_id")


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write one new partition directory per shard under ``path``. Reading files in name order gives slot order."""
    sharded = stored(assign_shards(docs, shards, seed))
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _fractional_ranks(docs: DataFrame, seed: int) -> DataFrame:
    sort_keys = docs.select(
        "doc_id",
        xxhash64(lit(seed), "source").alias("stratum"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    )
    ranked = with_row_numbers(sort_keys, [], ["stratum", "draw", "doc_id"])
    strata = stored(
        ranked.groupBy("stratum").agg(
            F.min("row_position").alias("first"), count("*").alias("size")
        )
    )
    # Give each source its own phase offset. A shared offset would put all single-document sources in the same shard.
    phase = pmod("stratum", lit(_PHASES)) / _PHASES
    fraction = (col("row_position") - col("first") + phase) / col("size")
    return ranked.join(strata, "stratum").select("doc_id", fraction.alias("fraction"))
