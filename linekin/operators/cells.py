"""Inverted file (IVF) index (Jegou, Douze and Schmid, 2011): k-means partitions n vectors into sqrt(n) cells."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit, rint, transform, xxhash64

from linekin.errors import DataCheckError
from linekin.functions.vectors import unit_vector
from linekin.operators.kernels import (
    matrix_to_list_array,
    score_centroids,
    to_unit_matrix,
)
from linekin.sources.scratch import materialize, stored
from linekin.spec import VECTOR

# Only the centroids are collected and broadcast. At this limit, one set takes 128 MB with 32 dimensions.
MAX_CELLS = 500_000
MAX_PASSES = 200
SAMPLE_ROWS = 100_000

_SAMPLED_ROWS_PER_CELL = 64
_CONVERGENCE_FRACTION = 0.91
# Quantization steps per unit for deduplicating seeds. Otherwise rounding error would decide the assignment between
# near-identical centroids.
_DIRECTION_STEPS = 10_000


@dataclass(frozen=True)
class Cells:
    """IVF cells. Each vector is assigned to the nearest of ``sites``; ``centres`` holds each cell's mean vector."""

    sites: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def train_on_sample(
        cls, points: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> Cells:
        """Train on a random sample of about ``sample_rows`` of ``points``. Centres and sizes describe the sample.

        The sample size caps the cell count, so training cost is bounded and assigning all points takes linear time.
        """
        vectors = points.select(VECTOR)
        count = points.count()
        if count <= sample_rows:
            return cls.train(materialize(vectors))
        partition_count = points.sparkSession.sparkContext.defaultParallelism
        sample = materialize(
            vectors.sample(sample_rows / count, seed=0).coalesce(partition_count)
        )
        return cls.train(
            sample,
            cell_count=math.ceil(
                min(math.sqrt(count), sample_rows / _SAMPLED_ROWS_PER_CELL)
            ),
        )

    @classmethod
    def train(
        cls,
        points: DataFrame,
        max_cells: int = MAX_CELLS,
        max_passes: int = MAX_PASSES,
        cell_count: int | None = None,
    ) -> Cells:
        """Run k-means on all ``points`` until over 90% are already assigned to their nearest centroid.

        Each pass is one scan that computes per-cell partial sums in each partition. Empty cells are reseeded.
        MLlib's k-means lacks this convergence criterion and initializes centroids on one machine in time quadratic
        in their number. Raises ``DataCheckError`` if more than ``max_cells`` or ``max_passes`` are needed.
        """
        vectors = points.select(VECTOR)
        cell_count = cell_count or math.ceil(math.sqrt(points.count()))
        if cell_count > max_cells:
            raise DataCheckError(
                f"the vectors need {cell_count:,} cells; raise max_cells if memory allows"
            )
        if not cell_count:
            return cls(np.empty((0, 0)), np.empty((0, 0)), np.empty(0, int))
        quantized = transform(
            unit_vector(VECTOR),
            lambda element: rint(element * _DIRECTION_STEPS).cast("int"),
        )
        seeds = (
            vectors.select(quantized.alias(VECTOR))
            .distinct()
            .orderBy(xxhash64(VECTOR))
            .limit(2 * cell_count)
        )
        sites, spare_seeds = np.split(
            to_unit_matrix(seeds.toArrow()[VECTOR]), [cell_count]
        )
        cells, _ = cls(sites, sites, np.zeros(len(sites), int))._refined(vectors)
        for _ in range(max_passes):
            empty_cells = np.flatnonzero(cells.sizes == 0)[: len(spare_seeds)]
            cells.centres[empty_cells], spare_seeds = np.split(
                spare_seeds, [len(empty_cells)]
            )
            refined, unchanged_fraction = cells._refined(vectors)
            if unchanged_fraction >= _CONVERGENCE_FRACTION and not len(empty_cells):
                return cells
            cells = refined
        raise DataCheckError(f"the cells did not settle in {max_passes} passes")

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cell_id`` and the ``squared_distance`` of the unit vector from that cell's centroid."""
        broadcast = points.sparkSession.sparkContext.broadcast(
            (self.sites, self.centres)
        )

        @arrow_udf("cell_id int, squared_distance double")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            (sites, centres), unit_vectors = broadcast.value, to_unit_matrix(vectors)
            cell_ids = np.concatenate(
                [
                    scores.argmax(axis=1)
                    for scores in score_centroids(unit_vectors, sites)
                ]
            )
            distances = np.square(unit_vectors - centres[cell_ids]).sum(axis=1)
            return pa.StructArray.from_arrays(
                [cell_ids.astype(np.int32), distances], ["cell_id", "squared_distance"]
            )

        return points.withColumn("place", assign_cell(VECTOR)).select(
            *points.columns, "place.*"
        )

    def probe(self, queries: DataFrame, n_probes: int, depth: int) -> DataFrame:
        """Explode each query into one row for each of its ``n_probes`` nearest cells.

        More cells are probed if that many could contain fewer than ``depth`` vectors.
        """
        non_empty = np.flatnonzero(self.sizes)
        min_probes = (
            np.searchsorted(np.cumsum(np.sort(self.sizes[non_empty])), depth) + 1
        )
        n_probes = int(min(max(n_probes, min_probes), len(non_empty)))
        if not n_probes:
            return queries.withColumn("cell_id", lit(0))
        broadcast = queries.sparkSession.sparkContext.broadcast(
            (self.sites[non_empty], non_empty.astype(np.int32))
        )

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            sites, cell_ids = broadcast.value
            score_batches = score_centroids(to_unit_matrix(vectors), sites)
            nearest = np.concatenate(
                [
                    np.argpartition(scores, -n_probes)[:, -n_probes:]
                    for scores in score_batches
                ]
            )
            return matrix_to_list_array(cell_ids[nearest])

        routed = stored(queries.withColumn("cell_id", find_nearest_cells(VECTOR)))
        return routed.withColumn("cell_id", explode("cell_id"))

    def nearest_first(self, vectors: pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield all cell ids for each vector, ordered from nearest to farthest."""
        return (
            order
            for batch in score_centroids(to_unit_matrix(vectors), self.sites)
            for order in np.argsort(-batch)
        )

    def _refined(self, vectors: DataFrame) -> tuple[Cells, float]:
        """Run one k-means iteration. Return the updated cells and the fraction of unchanged assignments."""
        broadcast = vectors.sparkSession.sparkContext.broadcast(
            (self.sites, self.centres)
        )
        names = [
            "size",
            "settled",
            *[f"sum_{axis}" for axis in range(self.sites.shape[1])],
        ]

        def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sites, centres = broadcast.value
            sums = np.zeros((len(names), len(centres)))
            for batch in filter(len, batches):
                unit_vectors = to_unit_matrix(batch[0])
                old_cells, new_cells = (
                    np.concatenate(
                        [
                            scores.argmax(axis=1)
                            for scores in score_centroids(unit_vectors, centroids)
                        ]
                    )
                    for centroids in (sites, centres)
                )
                for row, values in zip(
                    sums,
                    [
                        np.ones(len(unit_vectors)),
                        old_cells == new_cells,
                        *unit_vectors.T,
                    ],
                ):
                    row += np.bincount(new_cells, values, len(centres))
            non_empty = np.flatnonzero(sums[0])
            yield pa.record_batch(
                [non_empty, *sums[:, non_empty].copy()], ["cell_id", *names]
            )

        partial = vectors.mapInArrow(
            sum_by_cell,
            "cell_id bigint, " + ", ".join(f"{name} double" for name in names),
        )
        totals = partial.groupBy("cell_id").sum(*names).toArrow()
        cell_ids, counts, unchanged_counts, *sums = (
            column.to_numpy() for column in totals.columns
        )
        centres = self.centres.copy()
        sizes = np.zeros(len(self.centres), int)
        centres[cell_ids], sizes[cell_ids] = (
            np.column_stack(sums) / counts[:, None],
            counts,
        )
        return (
            Cells(self.centres, centres, sizes),
            unchanged_counts.sum() / counts.sum(),
        )
