"""Order MinHash sketches (Marçais et al., 2019) and banded alignment for verifying candidate pairs.

A text is represented as a sequence of k-mers (shingles of k words). The *similarity* of two texts is m / (a + b - m),
where a and b are their lengths and m is the number of k-mers matched by their best alignment. This equals the Jaccard
similarity when order is preserved but, unlike Jaccard, decreases when passages are moved or repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linekin.llm import words

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_ROWS_PER_CHUNK = 128
_NARROW_BAND = 32
_COLUMNS_PER_MATMUL = 8192
_KMER_BATCH_SIZE = 500_000
_LIST_COLUMNS = ("kmer", "doc_id", "component")


def hash_kmers(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, split them on whitespace, and return the k-mer hashes and per-text offsets."""
    tokens = words.split_words(pc.utf8_lower(texts))
    return words.hash_shingles(tokens.hashes(), tokens.bounds, k)


def kmer_lists(texts: pa.Array, k: int) -> list[pa.Array]:
    """Return the k-mers as an array column. 32-bit hashes suffice within one comparison and halve the shuffle size."""
    kmers, offsets = hash_kmers(texts, k)
    return [words.to_list_array(kmers.astype(np.int32), offsets)]


def sketch(
    texts: pa.Array, k: int, bands: int, band_kmers: int
) -> list[pa.Array | np.ndarray]:
    """Return, for each text, a digest of all its k-mers, the k-mer count and one key per band.

    Each band permutes the occurrence-labelled k-mers, takes the ``band_kmers`` smallest and hashes them in text order.
    """
    kmers, offsets = hash_kmers(texts, k)
    labelled = label_occurrences(kmers, offsets)
    positions = np.arange(len(kmers), dtype=np.uint64)
    seeds = words.mix64(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)
    selected_positions = np.empty((band_kmers, len(texts), bands), np.int64)
    for band, seed in enumerate(seeds):
        ranks = (labelled * seed & ~_POSITION_MASK) | positions
        for min_positions in selected_positions[:, :, band]:
            min_positions[:] = np.minimum.reduceat(ranks, offsets[:-1]) & _POSITION_MASK
            ranks[min_positions] |= ~_POSITION_MASK
    keys = seeds
    for ordered_positions in np.sort(selected_positions, axis=0):
        keys = words.mix64(keys + labelled[ordered_positions])
    digests = [
        hashlib.sha256(kmers[start:end]).digest()[:16]
        for start, end in pairwise(offsets)
    ]
    band_keys = words.to_list_array(
        keys.view(np.int64).ravel(), bands * np.arange(len(offsets))
    )
    return [pa.array(digests), np.diff(offsets), band_keys]


def label_occurrences(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rehash each k-mer with its occurrence number so that repeats within a text are distinct."""
    positions, prior_counts = words.repeats(kmers, offsets)
    labelled = kmers.copy()
    labelled[positions] += words.mix64(prior_counts.astype(np.uint64))
    return words.mix64(labelled)


def find_verified_links(texts: pa.Table, threshold: float) -> pa.Table:
    """Return the edges of a spanning forest over the similar pairs in a small set of texts.

    Each pair consists of a query text (``asks``) and a target text (``answers``). A pair is aligned only if it shares
    enough k-mers and its ``component`` values have not been merged yet.
    """
    kmers, offsets = words.from_list_array(texts["kmers"])
    sizes = np.diff(offsets)
    components = np.asarray(texts["component"]).copy()
    min_matches = np.ceil(
        threshold / (1 + threshold) * np.add.outer(sizes, sizes) - 1e-9
    ).astype(np.int64)
    margins = (
        _count_pairwise_overlaps(
            label_occurrences(kmers.astype(np.uint64), offsets), sizes
        )
        - min_matches
    )
    pair_mask = np.outer(np.asarray(texts["asks"]), np.asarray(texts["answers"]))
    pairs = np.argwhere(np.triu((margins >= 0) & (pair_mask | pair_mask.T), 1))

    sequences = np.split(kmers, offsets[1:-1])
    edges = []
    for a, b in pairs[np.argsort(-margins[*pairs.T])].tolist():
        if components[a] != components[b] and has_min_matches(
            sequences[a], sequences[b], int(min_matches[a, b])
        ):
            components[components == components[b]] = components[a]
            edges.append((a, b))
    endpoints = np.asarray(texts["doc_id"])[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node_a": endpoints.min(axis=1), "node_b": endpoints.max(axis=1)})


def kmer_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash-partition the k-mers of each ``hub``'s texts into ``slices`` partitions and pack them into arrays.

    An output row lists each ``kmer`` with its ``doc_id`` and ``component``. A k-mer already seen in multiple components
    within a chunk is emitted once with both set to null, so duplicated passages do not skew any partition.
    """
    for batch in batches:
        for texts in words.runs(
            batch, pc.list_value_length(batch["kmers"]), _KMER_BATCH_SIZE
        ):
            exploded = pa.table(
                texts.drop_columns("kmers").take(pc.list_parent_indices(texts["kmers"]))
            )
            kmers = np.asarray(pc.list_flatten(texts["kmers"]))
            exploded = exploded.append_column("kmer", [kmers]).append_column(
                "part", [kmers % np.asarray(exploded["slices"])]
            )
            combined = pa.concat_tables(
                _split_exclusive_and_shared(exploded), promote_options="default"
            )
            packed = combined.group_by(["hub", "part"], use_threads=False).aggregate(
                [(name, "list") for name in _LIST_COLUMNS]
            )
            yield from packed.rename_columns(
                ["hub", "part", *_LIST_COLUMNS]
            ).to_batches()


def count_exclusive_kmers(packed: pa.Table) -> pa.Table:
    """Given all packed rows of one partition, ``count`` each text's k-mers that occur in no other component."""
    keys = packed.select(["hub", "part"]).take(pc.list_parent_indices(packed["kmer"]))
    exploded = pa.table(
        [*keys.columns, *[pc.list_flatten(packed[name]) for name in _LIST_COLUMNS]],
        ["hub", "part", *_LIST_COLUMNS],
    )
    exclusive, _ = _split_exclusive_and_shared(exploded)
    counts = exclusive.group_by(["hub", "doc_id"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns(["hub", "doc_id", "count"])


def has_min_matches(a: np.ndarray, b: np.ndarray, min_matches: int) -> bool:
    """Return whether some alignment matches at least ``min_matches`` elements.

    The number of elements that may stay unmatched bounds the band width. Most near-duplicates are confirmed within a
    narrow band, so that is tried first.
    """
    max_band = min(len(a), len(b)) - min_matches
    return any(
        count_banded_matches(a, b, band) >= min_matches
        for band in sorted({min(_NARROW_BAND, max_band), max_band})
    )


def count_banded_matches(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Count the matches of an alignment at least as good as any within ``band`` of the corner-to-corner diagonals.

    Uses bit-parallel LCS (Crochemore et al., 2001): each row of the DP table is one integer with a zero bit wherever
    the count increases. Chunks of rows share a sliding window of columns, and increments are summed as their columns
    leave the window.
    """
    left_band = band + max(len(a) - len(b), 0)
    right_band = band + max(len(b) - len(a), 0)
    matches, increments, col_start = 0, 0, 0
    for row_start in range(0, len(a), _ROWS_PER_CHUNK):
        shift = max(row_start - left_band, 0) - col_start
        matches += (increments & ((1 << shift) - 1)).bit_count()
        col_start += shift
        window = b[col_start : row_start + _ROWS_PER_CHUNK + right_band]
        row = ~(increments >> shift)
        for match_mask in np.packbits(
            a[row_start : row_start + _ROWS_PER_CHUNK, None] == window,
            axis=1,
            bitorder="little",
        ):
            match_bits = row & int.from_bytes(match_mask.tobytes(), "little")
            row = (row + match_bits) | (row - match_bits)
        increments = ~row
    return matches + increments.bit_count()


def _split_exclusive_and_shared(kmer_rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the rows of k-mers exclusive to one component, and the distinct k-mers shared between components."""
    keys = ["hub", "part", "kmer"]
    null_count = ("component", "count", pc.CountOptions("only_null"))
    counts = kmer_rows.group_by(keys, use_threads=False).aggregate(
        [("component", "count_distinct"), null_count]
    )
    shared = counts.filter(
        (pc.field("component_count_distinct") > 1) | (pc.field("component_count") > 0)
    ).select(keys)
    return (
        kmer_rows.join(shared, keys, join_type="left anti", use_threads=False),
        shared,
    )


def _count_pairwise_overlaps(labelled: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the labelled k-mers shared by each pair of texts, an upper bound on the matches of any alignment."""
    order = np.argsort(labelled)
    is_repeat = np.append(False, np.diff(labelled[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)))
    num_columns = columns.max(initial=-1) + 1
    for col_start in range(0, num_columns, _COLUMNS_PER_MATMUL):
        cells = slice(
            *np.searchsorted(columns, [col_start, col_start + _COLUMNS_PER_MATMUL])
        )
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS_PER_MATMUL, num_columns - col_start)), np.float32
        )
        incidence[rows[cells], columns[cells] - col_start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
