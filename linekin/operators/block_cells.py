"""Exact pruning of vector comparisons within large blocks.

Large blocks are partitioned into Voronoi cells: random members serve as seeds, and each vector is assigned to its
nearest seed. Vectors in any other cell lie beyond the hyperplane that bisects the two seeds. A query with a minimum
cosine similarity can therefore skip every cell whose hyperplane is outside its search radius, with no loss of recall.

The savings depend on how clustered the vectors are. Uniformly distributed vectors see no benefit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from linekin.operators import kernels
from linekin.operators.joins import Measured, adaptive_join
from linekin.operators.tiles import TILE_ROWS, compare_in_tiles
from linekin.sources.scratch import materialize
from linekin.spec import VECTOR

CELL_COLUMN = "block_cell"

# A block's seeds must fit in one tile. Past this limit, cells grow and are split into tiles like any other group.
_MAX_SEEDS = 1_024


class BlockCells:
    """Partitions blocks of ``items`` larger than a tile into cells of about half a tile. Other blocks are one cell."""

    def __init__(
        self, items: DataFrame, block: Sequence[str], tile_rows: int = TILE_ROWS
    ) -> None:
        self._block = list(block)
        self.key = [*block, CELL_COLUMN]
        large_blocks = Measured(
            items.groupBy(*block).count().filter(col("count") > tile_rows)
        )
        self._seeds = None
        if large_blocks.count:
            cell_size = greatest(lit(tile_rows // 2), ceil(col("count") / _MAX_SEEDS))
            hashed = adaptive_join(items, large_blocks, block).withColumn(
                CELL_COLUMN, xxhash64(VECTOR)
            )
            self._seeds = materialize(
                hashed.filter(pmod(CELL_COLUMN, cell_size) == 0)
                .select(*self.key, VECTOR)
                .distinct()
            )

    @property
    def divides_any(self) -> bool:
        return self._seeds is not None

    def at_home(self, df: DataFrame) -> DataFrame:
        """Assign each row to its nearest cell."""
        return self.within_reach(df, lit(None))

    def within_reach(self, df: DataFrame, least_cosine: Column) -> DataFrame:
        """Replicate each row to its own cell and any other that may hold a vector with cosine >= ``least_cosine``."""
        if not self.divides_any:
            return df.withColumn(CELL_COLUMN, lit(0).cast("bigint"))
        seeded_blocks = Measured(self._seeds.select(*self._block).distinct())
        queries = adaptive_join(df, seeded_blocks, self._block, "left_semi")
        queries = queries.withColumn(
            "reach", coalesce(sqrt(2 - 2 * least_cosine), lit(-1.0))
        )
        schema = (
            StructType(df.schema.fields[:])
            .add(CELL_COLUMN, ArrayType(LongType()))
            .toNullable()
        )
        routed = compare_in_tiles(
            queries,
            self._seeds,
            self._block,
            kernels.reachable_cells,
            schema,
            2 * _MAX_SEEDS,
        )
        single_cell_rows = adaptive_join(
            df, seeded_blocks, self._block, "left_anti"
        ).withColumn(CELL_COLUMN, array(lit(0)))
        return materialize(routed.unionByName(single_cell_rows)).withColumn(
            CELL_COLUMN, explode(CELL_COLUMN)
        )
