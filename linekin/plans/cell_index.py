"""Persisted approximate nearest neighbour (ANN) index: cell centroids and the entries assigned to each cell."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from linekin.operators.cell_search import TRIAL_QUERIES, CellSearch
from linekin.operators.cells import SAMPLE_ROWS, Cells
from linekin.operators.search import ANN, prepare_query_batch
from linekin.operators.tiles import merge_top_k_matches
from linekin.operators.vector_search import union_matches, iter_query_blocks
from linekin.plans.index import SearchIndex
from linekin.sources.scratch import create_small_dataframe, materialize
from linekin.sources.table import Facts
from linekin.sources.warehouse import Warehouse
from linekin.spec import DEDUPE, RANK, VARIANT, VECTOR

log = logging.getLogger(__name__)


class CellIndex:
    """ANN index whose cells are trained once. Members are clustered by cell and synced from the search index."""

    def __init__(self, warehouse: Warehouse, variant: str = DEDUPE) -> None:
        self.spec = warehouse.spec
        self.variant = variant
        self._index = SearchIndex(warehouse, variant)
        self.centres = warehouse.variant_table(variant, "cell_centres")
        self.members = warehouse.variant_table(variant, "cell_members")

    def build(
        self, points: DataFrame, sample_rows: int | None = None, **facts
    ) -> Facts:
        """Index all ``points`` that have a vector. Members are written last and record their centroid table version.

        With ``sample_rows``, cells are trained on a sample of about that size, and ``points`` is scanned three times
        instead of being materialized.
        """
        points = (
            self._embedded(points)
            if sample_rows
            else materialize(self._embedded(points))
        )
        cells = (
            Cells.train_on_sample(points, sample_rows)
            if sample_rows
            else Cells.train(points)
        )
        centroids = create_small_dataframe(
            points.sparkSession,
            zip(range(len(cells.sizes)), cells.sizes, cells.sites, cells.centres),
            "cell_id int, size bigint, site array<double>, centre array<double>",
        )
        facts |= {
            "centres_version": self.centres.overwrite(centroids).number,
            "cells": len(cells.sizes),
        }
        report = self.members.overwrite(self._by_cell(points, cells), **facts).facts
        log.info("wrote %s: %s", self.members.path, report)
        return report

    def create_or_sync(self, sample_rows: int | None = SAMPLE_ROWS) -> Facts:
        """Assign changed search index entries to the existing cells, or build the index if it has no usable cells."""
        if not (self._index.can_update(self.members) and self.members.facts()["cells"]):
            return self.build(
                self._index.table.read(), sample_rows, revision=self._index.revision
            )
        cells = self.cells()
        return self._index.update_derived(
            self.members, lambda entries: self._by_cell(self._embedded(entries), cells)
        )

    def cells(self) -> Cells:
        centroids = (
            self.centres.read(self.members.version().facts["centres_version"])
            .toArrow()
            .sort_by("cell_id")
        )
        return Cells(
            *(
                np.array(centroids[name].to_pylist())
                for name in ("site", "centre", "size")
            )
        )

    def search(self, queries: DataFrame, effort: float | None = None) -> DataFrame:
        """Return the approximate top-k members for each query (``query_id``, ``k``, ``embedding``, any ``conditions``).

        Scores are exact cosine similarities, and k rows are returned whenever at least k pass the filter. If
        ``effort`` (see ``cell_search``) is omitted, it is calibrated on these queries and saved as
        ``measured_effort`` when there are enough of them.
        """
        batch = prepare_query_batch(
            queries.withColumns({VARIANT: lit(self.variant), "query_type": lit(ANN)})
        )
        members = self.members.read().withColumn(VARIANT, lit(self.variant))
        hit_columns = self.spec.hit_columns
        searcher = CellSearch(self.cells(), members, hit_columns)
        partial_matches = [
            part
            for block in iter_query_blocks(batch)
            for part in searcher.matches(block, effort)
        ]
        for trial in searcher.trials:
            log.info("searching %s: %s", self.members.path, trial)
        if reliable_trials := [
            trial for trial in searcher.trials if trial.queries >= TRIAL_QUERIES
        ]:
            self.members.record(
                measured_effort=max(reliable_trials).effort,
                measured_recall=max(reliable_trials).recall,
            )
        matches = union_matches(partial_matches, batch.rows, members, hit_columns)
        max_depth = batch.figures["max_depth"]
        return merge_top_k_matches(matches, hit_columns, max_depth).select(
            "query_id", RANK, *hit_columns, "score"
        )

    def _embedded(self, entries: DataFrame) -> DataFrame:
        return entries.filter(isnotnull(VECTOR)).select(
            *self.spec.hit_columns, *self.spec.filter_fields, VECTOR
        )

    def _by_cell(self, points: DataFrame, cells: Cells) -> DataFrame:
        """Add ``cell_id`` and ``squared_distance``, and cluster by cell. AQE splits skewed cells across tasks."""
        return (
            cells.assign(points)
            .hint("rebalance", "cell_id")
            .sortWithinPartitions("cell_id")
        )
