"""Pack tokenised documents into training sequences with little padding and no unnecessary splits.

Packing is global, but the driver only collects a histogram of at most ``capacity`` lengths to build the plan (see
``packing_plan``). Spark ranks the pieces by length and joins them to the broadcast plan to get their positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)

from linekin.errors import DataCheckError, require_positive, require_fraction
from linekin.llm import words
from linekin.llm.corpus import document_texts
from linekin.llm.packing_plan import Placement, plan_packing
from linekin.llm.text_tasks import (
    BATCH_BYTES,
    materialize_in_small_batches,
    with_valid_text,
)
from linekin.llm.tokens import Encoder
from linekin.operators.ranking import with_row_numbers
from linekin.sources.scratch import create_small_dataframe

_ID_TYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Return training sequences: ``sequence_id``, ``ids`` (encoded as in ``tokenize_into_pieces``) and ``pieces``."""
    placed = place_pieces(
        tokenize_into_pieces(docs, tokenizer_path, capacity, eos_id), capacity
    )
    part = struct(struct("offset", "length", "doc_id", "piece").alias("piece"), "ids")
    return (
        placed.groupBy("sequence_id")
        .agg(sort_array(collect_list(part)).alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (a, b) -> concat(a, b)) AS ids",
            "parts.piece AS pieces",
        )
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length``
    and its token ``ids`` as little-endian uint32. Null or empty text yields only ``eos_id``. Rows with a null id are
    dropped, ids are deduplicated and other columns are ignored. Empty input returns no rows. The tokenizer is
    broadcast, so executors do not need the file.
    """
    require_positive(capacity=capacity)
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in words.chunks(batches, 2 * BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer.value)
            ids, bounds = encoder.encode(chunk["text"])
            yield _build_piece_batch(
                chunk["doc_id"],
                np.insert(ids, bounds[1:], eos_id),
                np.diff(bounds) + 1,
                capacity,
            )

    texts = with_valid_text(document_texts(docs)).withColumn(
        "doc_id", col("doc_id").cast("bigint")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def place_pieces(
    pieces: DataFrame, capacity: int, groups: int = 256, small_share: float = 1 / 3
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, leaving no gaps.

    Pieces of equal length are ordered by hash, so adjacent documents in the corpus are not packed together.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved.
    """
    require_positive(capacity=capacity, groups=groups)
    require_fraction(small_share=small_share)
    pieces = materialize_in_small_batches(pieces.drop("sequence_id", "offset"))
    length = col("length")
    counts = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise DataCheckError(
            f"{counts[None]} pieces have no length from 1 to {capacity}"
        )

    placements = plan_packing(counts, capacity, groups, small_share)
    # Split the ranks into as many equal-width bins as there are placements to turn the range join into an equi-join.
    bin_width = sum(counts.values()) // max(len(placements), 1) + 1
    plan = create_small_dataframe(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )
    binned_plan = plan.selectExpr(
        "*",
        f"explode(sequence(first_rank DIV {bin_width}, (end_rank - 1) DIV {bin_width})) AS cell",
    )

    sort_keys = pieces.selectExpr(
        "doc_id",
        "piece",
        "length",
        "-length AS shortness",
        "xxhash64(doc_id, piece) AS draw",
    )
    ranked = with_row_numbers(
        sort_keys, [], ["shortness", "draw", "doc_id", "piece"]
    ).withColumn("rank", col("row_position") - 1)
    assignments = ranked.join(
        broadcast(binned_plan),
        expr(f"rank DIV {bin_width} = cell AND rank >= first_rank AND rank < end_rank"),
    ).selectExpr(
        "doc_id",
        "piece",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = words.concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    byte_bounds = (words.sizes_to_bounds(lengths) * _ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_bounds),
        pa.py_buffer(token_ids.astype(_ID_TYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
