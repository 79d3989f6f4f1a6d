"""Approximate vector search: each query is compared only with the vectors in its nearest IVF cells.

The number of cells to probe depends on the data and the query, so it is calibrated at run time. A query that requests
a fraction s of its candidates probes a fraction s ** (1 - effort) of the cells: larger result lists and more selective
filters probe more, and an effort of 1 is an exact search. Calibration picks the lowest effort that reaches the target
recall on a sample of the query batch.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, xxhash64

from linekin.operators.cells import Cells
from linekin.operators.joins import adaptive_join
from linekin.operators.tiles import (
    merge_top_k_matches,
    scan_matches,
    with_score_thresholds,
)
from linekin.operators.vector_search import (
    COSINE_DECIMALS,
    PRODUCT_NO,
    QueryBlock,
    as_neighbour_queries,
    prune_duplicate_vectors,
    resolve_neighbour_lists,
    nearest_in_groups,
    with_product_numbers,
)
from linekin.sources.scratch import materialize, stored
from linekin.spec import DEFAULT_SPEC, RANK, TEXT, VECTOR, MatchSpec

# Target recall and calibration sample size. The smaller sample gets a larger safety margin.
QUERY_RECALL, TRIAL_QUERIES = 0.97, 50
NEIGHBOUR_RECALL, TRIAL_PRODUCTS = 0.935, 2_000

_CELL_KEYS = ["cell_id"]
_PROBES_PER_SCAN = 8_000_000

log = logging.getLogger(__name__)


class RecallTrial(NamedTuple):
    """Calibration result: the chosen ``effort``, the ``recall`` it achieved and the number of ``queries`` sampled."""

    effort: float
    recall: float
    queries: int


@dataclass
class CellSearch:
    """IVF search over ``members``, each with a ``cell_id`` from ``cells``. Calibrations are recorded in ``trials``."""

    cells: Cells
    members: DataFrame
    hit_columns: Sequence[str]
    recall: float = QUERY_RECALL
    trials: list[RecallTrial] = field(default_factory=list)

    def matches(
        self, block: QueryBlock, effort: float | None = None
    ) -> Iterator[DataFrame]:
        """Yield batches of matches that cover each query's requested depth, or all its candidates if it has fewer."""
        counts = dict(
            block.candidates(self.members)
            .select(explode("groups"))
            .groupBy("col")
            .count()
            .collect()
        )
        n_candidates = np.array(
            [counts.get(filter_no, 0) for filter_no in block.filter_no]
        )
        block, n_candidates = (
            block.take(np.flatnonzero(n_candidates)),
            n_candidates[n_candidates > 0],
        )
        depths = np.minimum(np.asarray(block.queries["depth"]), n_candidates)
        fractions = depths / n_candidates
        efforts = np.full(len(depths), effort, float)
        # Filters may correlate with vector direction, so calibrate filtered and unfiltered queries separately.
        is_filtered = np.array(
            [len(conditions) > 1 for conditions in block.filters], bool
        )[block.filter_no]
        for indices in map(np.flatnonzero, (is_filtered, ~is_filtered)):
            if effort is None and len(indices):
                self.trials.append(
                    self._trial(
                        block.take(indices), depths[indices], fractions[indices]
                    )
                )
                efforts[indices] = self.trials[-1].effort
        n_probes = np.ceil(
            len(self.cells.sites) * fractions ** (1 - efforts) - 1e-9
        ).astype(int)
        scan_ids = np.cumsum(n_probes) // _PROBES_PER_SCAN
        for indices in (
            np.flatnonzero(scan_ids == scan_id) for scan_id in np.unique(scan_ids)
        ):
            yield self._filled(block.take(indices), n_probes[indices], depths[indices])

    def _trial(
        self, block: QueryBlock, depths: np.ndarray, fractions: np.ndarray
    ) -> RecallTrial:
        """Calibrate the effort on a priority sample of queries, weighted by hit count because recall is per hit."""
        priorities = depths / np.random.default_rng(0).uniform(size=len(depths))
        by_priority = np.argsort(-priorities)
        sample = by_priority[:TRIAL_QUERIES]
        cutoff = priorities[by_priority[TRIAL_QUERIES:]].max(initial=0)
        indices, ranks, hits = _rank_exact_hit_cells(
            block.take(sample), self.cells, self.members
        )
        fractions = fractions[sample][indices]
        depths = depths[sample][indices]
        efforts = np.maximum(
            1
            - np.log(ranks / len(self.cells.sites))
            / np.log(np.minimum(fractions, 1 - 1e-9)),
            0,
        )
        effort, recall = _weighted_quantile(
            efforts * (fractions < 1),
            hits * np.maximum(depths, cutoff) / depths,
            self.recall,
        )
        return RecallTrial(effort, recall, len(sample))

    def _filled(
        self, block: QueryBlock, n_probes: np.ndarray, depths: np.ndarray
    ) -> DataFrame:
        """Return matches from the probed cells, falling back to exact search for queries with too few."""
        cell_count = len(self.cells.sites)
        probed = [
            order[:count]
            for order, count in zip(
                self.cells.nearest_first(block.queries[VECTOR]), n_probes
            )
        ]
        groups = pa.array(
            [
                int(filter_no) * cell_count + cells
                for filter_no, cells in zip(block.filter_no, probed)
            ]
        )
        probed_members = self.members.filter(
            f"cell_id IN ({', '.join(map(str, np.unique(np.concatenate(probed))))})"
        )
        candidates = block.candidates(probed_members).select(
            *self.hit_columns,
            VECTOR,
            expr(f"transform(groups, n -> n * {cell_count}L + cell_id) AS groups"),
        )
        queries = block.queries.append_column("groups", groups)
        matches = materialize(
            scan_matches(queries, candidates, COSINE_DECIMALS, self.hit_columns)
        )
        counts = dict(matches.groupBy("query_id").count().collect())
        fallback = block.take(
            np.flatnonzero(
                [counts.get(qid, 0) for qid in queries["query_id"].to_pylist()] < depths
            )
        )
        if not fallback.filters:
            return matches
        fallback_ids = matches.sparkSession.createDataFrame(
            fallback.queries.select(["query_id"])
        )
        exact_matches = fallback.nearest(self.members, self.hit_columns)
        return adaptive_join(
            matches, fallback_ids, ["query_id"], "left_anti"
        ).unionByName(exact_matches)


def approximate_neighbours(
    points: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    k: int = 3,
    recall: float = NEIGHBOUR_RECALL,
    sample_size: int = TRIAL_PRODUCTS,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours from the whole catalogue for each product in ``points``.

    All products probe the same number of cells, calibrated to reach ``recall`` on ``sample_size`` random products.
    Each product searches its own cell first, and the lowest of its top scores there becomes the threshold for the
    other cells, so most of them return nothing. Only the product number and vector are shuffled, not the text.
    """
    catalogue = with_product_numbers(points.select(spec.id_col, TEXT, VECTOR), spec)
    hit_columns = [PRODUCT_NO]
    cells = Cells.train(catalogue)
    members = stored(cells.assign(catalogue).select(PRODUCT_NO, VECTOR, *_CELL_KEYS))
    queries = as_neighbour_queries(members, PRODUCT_NO, k, _CELL_KEYS)
    n_probes = 1
    candidates = prune_duplicate_vectors(members, _CELL_KEYS, k + 1, hit_columns)
    sampled_products = catalogue.orderBy(xxhash64(TEXT)).limit(sample_size)
    if (
        len(sample := as_neighbour_queries(sampled_products, PRODUCT_NO, k).toArrow())
        > 1
    ):
        _, ranks, hits = _rank_exact_hit_cells(
            QueryBlock(sample, np.zeros(len(sample), int), [[]]), cells, members, 1
        )
        n_probes, achieved = _weighted_quantile(ranks, hits, recall)
        log.info(
            "%d of %d cells give a recall of %.3f on %d products",
            n_probes,
            len(cells.sites),
            achieved,
            len(sample),
        )
    queries = with_score_thresholds(
        queries, nearest_in_groups(queries, candidates, _CELL_KEYS, hit_columns), k + 1
    )
    matches = nearest_in_groups(
        cells.probe(queries, n_probes, k + 1), candidates, _CELL_KEYS, hit_columns
    )
    return resolve_neighbour_lists(matches, catalogue, k, spec)


def _rank_exact_hit_cells(
    block: QueryBlock, cells: Cells, members: DataFrame, skip: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, the cell's probe rank and the hit count for each (query, cell) pair with exact hits.

    The first ``skip`` hits of each query are ignored.
    """
    exact = merge_top_k_matches(
        block.nearest(members, _CELL_KEYS),
        _CELL_KEYS,
        pc.max(block.queries["depth"]).as_py(),
    )
    cell_hits = (
        exact.filter(col(RANK) > skip)
        .groupBy("query_id", *_CELL_KEYS)
        .count()
        .toArrow()
    )
    query_indices = np.asarray(
        pc.index_in(cell_hits["query_id"], block.queries["query_id"])
    )
    cell_ids = np.asarray(cell_hits["cell_id"])
    cell_ranks = np.zeros(len(cell_hits), int)
    for i, order in enumerate(cells.nearest_first(block.queries[VECTOR])):
        cell_ranks[query_indices == i] = (
            np.argsort(order)[cell_ids[query_indices == i]] + 1
        )
    return query_indices, cell_ranks, np.asarray(cell_hits["count"])


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> tuple[float, float]:
    """Return the weighted ``quantile`` of ``values`` and the fraction of the total weight at or below it."""
    threshold = np.quantile(values, quantile, weights=weights, method="inverted_cdf")
    return threshold.item(), float(weights[values <= threshold].sum() / weights.sum())
