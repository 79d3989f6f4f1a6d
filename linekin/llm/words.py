"""Vectorized word splitting and hashing for Arrow batches, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from a chunk of text to fit in the CPU cache.
CHUNK_BYTES = 400_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class Words(NamedTuple):
    """Word spans in the UTF-8 buffer ``data``. Text i contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``max_bytes`` bytes if given."""
        lengths = np.minimum(self.lengths, max_bytes) if max_bytes else self.lengths
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(tail_blocks + offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes


def chunks(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with about ``size`` bytes of ``text`` each. Individual texts are never split."""
    for batch in batches:
        yield from runs(batch, pc.binary_length(batch["text"]), size)
        # Python workers are reused across tasks and would otherwise retain Arrow's peak memory allocation.
        pa.default_memory_pool().release_unused()


def runs(
    batch: pa.RecordBatch, row_sizes: pa.Array, size: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into contiguous slices whose ``row_sizes``, plus per-row overhead, total about ``size``."""
    slice_ids = np.cumsum(np.asarray(row_sizes) + 256) // size
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    return (batch[start:end] for start, end in pairwise(offsets))


def split_words(texts: pa.Array, keep_punctuation: bool = True) -> Words:
    """Split texts on ASCII whitespace, or into alphanumeric runs if ``keep_punctuation`` is false."""
    space_terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    text_offsets = sizes_to_bounds(np.asarray(pc.binary_length(space_terminated)))
    data = np.pad(
        np.frombuffer(space_terminated.buffers()[2], np.uint8, text_offsets[-1]), (0, 8)
    )
    word_mask = data > ord(" ") if keep_punctuation else _alphanumeric_mask(data)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of all ``width``-word shingles and per-text offsets. Shorter texts are padded to one shingle."""
    sizes = np.diff(offsets)
    padding = np.maximum(width - sizes, 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = sizes + padding - width + 1
    return mix64(
        rolling_hashes[concat_ranges(sizes_to_bounds(sizes + padding)[:-1], counts)]
    ), sizes_to_bounds(counts)


def repeats(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of values duplicated within a text, and the zero-based occurrence index of each.

    Duplicates within a text are grouped together in order of appearance.
    """
    keys = hashes + np.repeat(
        mix64(np.arange(len(offsets) - 1, dtype=np.uint64)), np.diff(offsets)
    )
    order = np.argsort(keys)
    equals_next = np.diff(keys[order]) == 0
    positions = np.sort(
        order[np.append(equals_next, False) | np.append(False, equals_next)]
    )
    positions = positions[np.argsort(keys[positions], kind="stable")]
    return positions, np.arange(len(positions)) - np.searchsorted(
        keys[positions], keys[positions]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    offsets = sizes_to_bounds(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of an Arrow list array."""
    return np.asarray(pc.list_flatten(lists)), sizes_to_bounds(
        np.asarray(pc.list_value_length(lists))
    )


def _alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to letters or digits.

    All non-ASCII characters count as letters, except the punctuation ranges U+0080-00BF, U+2000-203F and U+3000-303F.
    """
    mask = _IS_WORD_BYTE[data]
    lead_positions = np.flatnonzero(data >= 0xC2)
    two_byte_punct = lead_positions[data[lead_positions] == 0xC2]
    three_byte_punct = lead_positions[
        np.isin(data[lead_positions], (0xE2, 0xE3)) & (data[lead_positions + 1] == 0x80)
    ]
    mask[
        np.concatenate(
            [
                two_byte_punct,
                two_byte_punct + 1,
                three_byte_punct,
                three_byte_punct + 1,
                three_byte_punct + 2,
            ]
        )
    ] = False
    return mask
