"""Vectorized NumPy kernels that run on Arrow batches inside Spark tasks.

Spark evaluates higher-order array functions row by row without codegen, which is far slower than a matrix
product. Each kernel works on a bounded batch or tile. The module is pickled by value and shipped to
executors with the tasks, so it must not import anything from this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores queries against items. Yields each chunk of query rows with its score matrix, one column per item.
Scorer = Callable[[pa.Table, pa.Table], Iterator[tuple[slice, np.ndarray]]]

_SCORES_PER_CHUNK = 250_000


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid, non-zero vectors to a matrix with L2-normalized rows."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def cosines(queries: pa.Table, items: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Score queries against items by the cosine similarity of their ``embedding`` columns."""
    left = to_unit_matrix(queries["embedding"])
    right = to_unit_matrix(items["embedding"]).T
    return (
        (chunk, left[chunk] @ right)
        for chunk in _iter_row_chunks(len(queries), len(items))
    )


def score_centroids(vectors: np.ndarray, centroids: np.ndarray) -> Iterator[np.ndarray]:
    """Score chunks of unit vectors against each centroid. A higher score means a smaller Euclidean distance."""
    half_sq_norms = 0.5 * np.square(centroids).sum(axis=1)
    return (
        vectors[chunk] @ centroids.T - half_sq_norms
        for chunk in _iter_row_chunks(len(vectors), len(centroids))
    )


def weighted_jaccard_scorer(weights: Mapping[str, float]) -> Scorer:
    """Return a scorer that computes the weighted sum of Jaccard similarities over token set columns."""

    def score(queries: pa.Table, items: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
        postings = {
            name: _build_postings(items[name], queries[name]) for name in weights
        }
        sizes = {
            name: np.asarray(pc.list_value_length(items[name])) for name in weights
        }
        for chunk in _iter_row_chunks(len(queries), len(items)):
            scores = np.zeros((len(queries[chunk]), len(items)))
            for name, weight in weights.items():
                for row, tokens in zip(scores, queries[name][chunk].to_pylist()):
                    matches = [
                        postings[name][token][0]
                        for token in tokens
                        if token in postings[name]
                    ]
                    if matches:
                        overlap = np.bincount(
                            np.concatenate(matches), minlength=len(items)
                        )
                        row += weight * (
                            overlap / (sizes[name] + len(tokens) - overlap)
                        )
            yield chunk, scores

    return score


def bm25_scorer(k1: float, b: float) -> Scorer:
    """Return a BM25 scorer over the items' ``tokens``.

    Queries must have distinct ``tokens``, the corresponding ``idfs``, and the same ``mean_length``.
    """

    def score(queries: pa.Table, items: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
        idfs = dict(
            zip(
                *(
                    np.asarray(pc.list_flatten(queries[name])).tolist()
                    for name in ("tokens", "idfs")
                )
            )
        )
        lengths = np.asarray(pc.list_value_length(items["tokens"]))
        length_norms = k1 * (1 - b + b * lengths / queries["mean_length"][0].as_py())
        term_scores = {
            token: (
                rows,
                idfs[token] * (k1 + 1) / (1 + length_norms[rows] / term_freqs),
            )
            for token, (rows, term_freqs) in _build_postings(
                items["tokens"], queries["tokens"]
            ).items()
        }
        for chunk in _iter_row_chunks(len(queries), len(items)):
            scores = np.zeros((len(queries[chunk]), len(items)))
            for row, tokens in zip(scores, queries["tokens"][chunk].to_pylist()):
                if matches := [
                    term_scores[token] for token in tokens if token in term_scores
                ]:
                    row[:] = np.bincount(
                        *map(np.concatenate, zip(*matches)), len(items)
                    )
            yield chunk, scores

    return score


def best_matches(
    queries: pa.Table,
    items: pa.Table,
    scorer: Scorer,
    decimals: int,
    hit_columns: Sequence[str],
) -> pa.Table:
    """Return the top ``depth`` items per query by rounded score, breaking ties on ``hit_columns``.

    Queries may have a ``floor`` column: a score threshold below which items can safely be pruned.
    """
    items = _sort_by_tiebreakers(items, hit_columns)
    depths = np.asarray(queries["depth"])
    matches = []
    min_scores = (
        np.asarray(queries["floor"])
        if "floor" in queries.column_names
        else np.full(len(queries), -1.0)
    )
    if len(queries) and len(items):
        for chunk, scores in scorer(queries, items):
            rows, columns, top_scores = _top_k_per_row(
                scores, depths[chunk], min_scores[chunk], decimals
            )
            matches.append((rows + chunk.start, columns, top_scores))
    return _build_match_table(queries, items.select(hit_columns), matches)


def best_within_groups(
    rows: pa.Table,
    group_col: str,
    weights: Mapping[str, float],
    floor: float,
    decimals: int,
    hit_columns: Sequence[str],
) -> pa.Table:
    """Return each row's top ``depth`` matches among the other rows in its group.

    Scores are computed as in ``weighted_jaccard_scorer``. Groups should be small: they all share one
    score matrix, in which each column is an offset within the row's own group.
    """
    rows = _sort_by_tiebreakers(rows, [group_col, *hit_columns])
    offsets = _cumcount_sorted(np.asarray(rows[group_col]))
    starts = np.arange(len(rows)) - offsets
    candidates = np.minimum(
        starts[:, None] + np.arange(offsets.max() + 1), len(rows) - 1
    )
    scores = np.zeros(candidates.shape)
    for name, weight in weights.items():
        sizes = np.asarray(pc.list_value_length(rows[name]))
        overlap = _count_shared_tokens(rows[name], starts, offsets)
        scores += weight * (
            overlap / np.maximum(sizes[:, None] + sizes[candidates] - overlap, 1)
        )
    query_idx, columns, top_scores = _top_k_per_row(
        scores, np.asarray(rows["depth"]), floor, decimals
    )
    return _build_match_table(
        rows,
        rows.select(hit_columns),
        [(query_idx, candidates[query_idx, columns], top_scores)],
    )


def scan_nearest(
    queries: pa.Table,
    batches: Iterator[pa.RecordBatch],
    decimals: int,
    hit_columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Find each query's ``depth`` nearest neighbours in a stream of items, scoring only those in its ``groups``.

    Buffered matches are pruned whenever they double in size, to avoid re-sorting long result lists for every batch.
    """
    query_vecs = to_unit_matrix(queries["embedding"])
    depths = np.asarray(queries["depth"])
    queries_by_group = _row_indices_by_group(queries["groups"])
    buffer, num_retained = [], 0
    for batch in filter(len, batches):
        items = _sort_by_tiebreakers(pa.table(batch), hit_columns)
        matches = []
        item_vecs = to_unit_matrix(items["embedding"])
        for group, item_idx in _row_indices_by_group(items["groups"]).items():
            query_idx = queries_by_group.get(group, ())
            candidates = item_vecs[item_idx].T
            for chunk in _iter_row_chunks(len(query_idx), len(item_idx)):
                rows, columns, top_scores = _top_k_per_row(
                    query_vecs[query_idx[chunk]] @ candidates,
                    depths[query_idx[chunk]],
                    -1.0,
                    decimals,
                )
                matches.append((query_idx[chunk][rows], item_idx[columns], top_scores))
        buffer.append(_build_match_table(queries, items.select(hit_columns), matches))
        if sum(map(len, buffer)) > 2 * num_retained:
            buffer = [_top_k_per_query(buffer, hit_columns)]
            num_retained = len(buffer[0])
    return iter(_top_k_per_query(buffer, hit_columns).to_batches() if buffer else ())


def reachable_cells(rows: pa.Table, seeds: pa.Table) -> pa.Table:
    """Assign each row to its nearest seed's Voronoi cell and to all cells within distance ``reach``.

    The ``reach`` column is replaced by ``block_cell``, a list of cell IDs.
    """
    cell_ids = np.asarray(seeds["block_cell"])
    cell_lists = []
    if len(rows):
        seed_vecs = to_unit_matrix(seeds["embedding"])
        seed_distances = np.sqrt(np.maximum(2 - 2 * seed_vecs @ seed_vecs.T, 0)) + 1e-7
        for chunk, scores in cosines(rows, seeds):
            nearest_seeds = scores.argmax(axis=1)
            radii = np.asarray(rows["reach"][chunk])[:, None]
            in_range = (
                scores.max(axis=1, keepdims=True) - scores
                <= radii * seed_distances[nearest_seeds]
            )
            in_range[np.arange(len(nearest_seeds)), nearest_seeds] = True
            offsets = np.append(0, np.cumsum(in_range.sum(axis=1))).astype(np.int32)
            cell_lists.append(
                pa.ListArray.from_arrays(offsets, cell_ids[np.nonzero(in_range)[1]])
            )
    return rows.drop_columns("reach").append_column(
        "block_cell", pa.chunked_array(cell_lists, pa.list_(pa.int64()))
    )


def close_vector_links(
    left: pa.Table, right: pa.Table, least_cosine: float
) -> pa.Table:
    """Return edges that connect ``node`` pairs with a cosine similarity of at least ``least_cosine``.

    The edges are reduced to at most one per input row while preserving the connected components.
    """
    roots = np.arange(len(left) + len(right))
    if len(left) and len(right):
        for chunk, scores in cosines(left, right):
            rows, columns = np.divmod(
                np.flatnonzero(scores >= least_cosine), len(right)
            )
            _union_sets(roots, rows + chunk.start, columns + len(left))
    nodes = pa.chunked_array(
        left["node"].chunks + right["node"].chunks, left["node"].type
    )
    edges = pa.table({"node_a": nodes.take(roots), "node_b": nodes})
    return edges.filter(pc.not_equal(edges["node_a"], edges["node_b"]))


def local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the node with the lowest priority value in its connected component."""
    edges = [batch for batch in batches if len(batch)]
    if not edges:
        return iter(())
    endpoints = pa.concat_arrays(
        [batch[name] for name in ("node_a", "node_b") for batch in edges]
    ).dictionary_encode()
    codes = np.asarray(endpoints.indices)
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[codes] = np.concatenate(
        [batch[name] for name in ("priority_a", "priority_b") for batch in edges]
    )
    # Renumber nodes by priority, since union-find uses the smallest index in each set as its root.
    priority_order = np.argsort(priorities)
    roots = np.arange(len(priority_order))
    _union_sets(roots, *np.split(np.argsort(priority_order)[codes], 2))
    nodes = endpoints.dictionary.take(priority_order)
    return iter(
        pa.table({"node": nodes, "component": nodes.take(roots)}).to_batches(
            max_chunksize=10_000
        )
    )


def _iter_row_chunks(rows: int, width: int) -> Iterator[slice]:
    """Yield row slices sized so that their scores against ``width`` items fit in the CPU cache."""
    chunk_size = max(32, _SCORES_PER_CHUNK // max(width, 1))
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))


def _top_k_per_row(
    scores: np.ndarray,
    depths: np.ndarray,
    min_scores: np.ndarray | float,
    decimals: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of each row's top ``depth`` scores.

    Scores are rounded half-up, and ties go to the lowest column index.
    """
    scale = 10**decimals
    thresholds = np.maximum(_top_k_lower_bounds(scores, depths), min_scores) - 1 / scale
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    scaled = scores[rows, columns] * scale
    quantized = np.trunc(scaled + np.copysign(0.5, scaled)).astype(np.int64)
    # The packed key sorts by row, then by descending score; a stable sort keeps ties in column order.
    order = np.argsort((rows << 40) - quantized, kind="stable")
    top_idx = order[_cumcount_sorted(rows) < depths[rows]]
    return rows[top_idx], columns[top_idx], quantized[top_idx] / scale


def _top_k_lower_bounds(scores: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Return a lower bound on each row's top ``depth`` scores, using segment maxima to avoid a full sort."""
    width = scores.shape[1]
    starts = np.arange(0, width, max(1, width // (8 * int(depths.max()))))
    maxima = np.sort(np.maximum.reduceat(scores, starts, axis=1), axis=1)
    return maxima[np.arange(len(scores)), np.maximum(len(starts) - depths, 0)]


def _cumcount_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Return the number of preceding equal values for each element of an array sorted in ascending order."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _sort_by_tiebreakers(items: pa.Table, hit_columns: Sequence[str]) -> pa.Table:
    return items.sort_by(
        [(name, "ascending") for name in hit_columns], null_placement="at_start"
    )


def _build_match_table(
    queries: pa.Table, hits: pa.Table, matches: Sequence[tuple[np.ndarray, ...]]
) -> pa.Table:
    """Build a table with one row per match from tuples of (query indices, hit indices, scores)."""
    rows, columns, scores = map(
        np.concatenate, zip((np.empty(0, int), np.empty(0, int), np.empty(0)), *matches)
    )
    matched_queries = queries.select(["query_id", "depth"]).take(rows)
    names = [*matched_queries.column_names, *hits.column_names, "score"]
    return pa.table(
        [*matched_queries.columns, *hits.take(columns).columns, scores], names
    )


def _top_k_per_query(
    matches: Sequence[pa.Table], hit_columns: Sequence[str]
) -> pa.Table:
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        *[(name, "ascending") for name in hit_columns],
    ]
    merged = pa.concat_tables(matches).sort_by(sort_keys, null_placement="at_start")
    query_numbers = np.asarray(
        pc.rank(merged["query_id"].combine_chunks(), tiebreaker="dense")
    )
    return merged.filter(_cumcount_sorted(query_numbers) < np.asarray(merged["depth"]))


def _row_indices_by_group(group_lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """Map each group ID to the sorted indices of the rows that belong to it."""
    groups = np.asarray(pc.list_flatten(group_lists))
    order = np.argsort(groups, kind="stable")
    group_ids, starts = np.unique(groups[order], return_index=True)
    return dict(
        zip(
            group_ids.tolist(),
            np.split(
                np.asarray(pc.list_parent_indices(group_lists))[order], starts[1:]
            ),
        )
    )


def _build_postings(
    item_tokens: pa.ChunkedArray, query_tokens: pa.ChunkedArray
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Build an inverted index from each query token found in the items to its row indices and term frequencies."""
    vocabulary = pc.unique(pc.list_flatten(query_tokens))
    codes = np.asarray(
        pc.index_in(pc.list_flatten(item_tokens), vocabulary).fill_null(-1),
        dtype=np.int64,
    )
    # Pack token and row into one integer, so a single sort both groups by token and counts occurrences.
    occurrences = (codes << 32 | np.asarray(pc.list_parent_indices(item_tokens)))[
        codes >= 0
    ]
    pairs, counts = np.unique(occurrences, return_counts=True)
    rows = pairs & 0xFFFFFFFF
    offsets = np.searchsorted(pairs >> 32, np.arange(len(vocabulary) + 1))
    spans = zip(vocabulary.to_pylist(), offsets, offsets[1:])
    return {
        token: (rows[start:end], counts[start:end])
        for token, start, end in spans
        if start < end
    }


def _count_shared_tokens(
    token_sets: pa.ChunkedArray, starts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the tokens each row shares with every other row in its group, with one column per group offset.

    For each row, ``starts`` is the index where its group begins and ``offsets`` is its position in that group.
    """
    tokens = pc.list_flatten(token_sets)
    row_idx = np.asarray(pc.list_parent_indices(token_sets))
    keys = starts[row_idx] << 32 | np.asarray(pc.index_in(tokens, pc.unique(tokens)))
    order = np.argsort(keys)
    keys = keys[order]
    row_idx = row_idx[order]
    width = int(offsets.max()) + 1
    ranks = _cumcount_sorted(keys)
    active_idx = np.arange(len(keys))
    overlap = np.zeros(len(offsets) * width, np.int64)
    # Rows in a group that share a token are now adjacent. Pair them one lag at a time to bound memory usage.
    for lag in range(1, ranks.max(initial=0) + 1):
        active_idx = active_idx[ranks[active_idx] >= lag]
        a = row_idx[active_idx]
        b = row_idx[active_idx - lag]
        np.add.at(
            overlap, np.concatenate([a * width + offsets[b], b * width + offsets[a]]), 1
        )
    return overlap.reshape(-1, width)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find), so ``roots`` maps every element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
