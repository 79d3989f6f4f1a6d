from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linekin import DataCheckError
from linekin.llm import tokens
from linekin.llm.packing import pack_documents, place_pieces
from linekin.llm.packing_plan import plan_packing
from linekin.llm.queries import TOKENIZER_FILE, packed_pieces
from tests.llm.made_up import EDGE_CASE_ROWS, documents, make_edge_case_documents


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def count_valid_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences, asserting that the (sequence, offset, length) placements are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence] <= capacity - length
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_packed_sequences(
    lengths: list[int], capacity: int, groups: int, small_share: float
) -> int:
    lengths, plan = sorted(lengths, reverse=True), plan_packing(
        Counter(lengths), capacity, groups, small_share
    )
    assert [rank for entry in sorted(plan) for rank in range(*entry[:2])] == list(
        range(len(lengths))
    )
    placements = [
        (
            sequence + (rank - first_rank) // per_sequence,
            offset + (rank - first_rank) % per_sequence * lengths[rank],
            lengths[rank],
        )
        for first_rank, end_rank, sequence, per_sequence, offset in plan
        for rank in range(first_rank, end_rank)
    ]
    return count_valid_sequences(placements, capacity)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(1, 30),
    st.sampled_from([0.01, 0.25, 1]),
)
def test_plan_places_each_piece_once_without_gaps(counts, groups, small_share):
    lengths = list(Counter(counts).elements())
    assert (
        math.ceil(sum(lengths) / 60)
        <= count_packed_sequences(lengths, 60, groups, small_share)
        <= len(lengths)
    )


def test_configuration_packing_is_optimal_on_best_fit_worst_case():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1_200
    assert count_packed_sequences(lengths, 100, groups=5, small_share=1) == 1_100
    assert count_packed_sequences(lengths, 100, groups=5, small_share=0.1) == 900


def test_plan_size_does_not_grow_with_corpus_size():
    lengths = np.minimum(
        np.random.default_rng(0).lognormal(6.3, 1, 200_000).astype(int) + 1, 4096
    )
    counts = {
        length: count * 10**6 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_packing(counts, 4096, 128, 0.25)
    num_sequences = max(
        entry.first_sequence + (entry.end_rank - entry.first_rank) // entry.per_sequence
        for entry in plan
    )
    assert len(plan) < 30_000 and sum(
        entry.end_rank - entry.first_rank for entry in plan
    ) == sum(counts.values())
    assert num_sequences < 1.005 * lengths.sum() * 10**6 / 4096


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 2_000)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = tokens.Encoder(tokenizer.to_str())
    assert encoder.by_word == by_word
    edge_cases = [
        *" \n\t\x0b\x0c\x1c\x00\u00a0\u0301\u030cJeÉΣİ's9!.*工",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word",
    ]
    fragments = st.sampled_from(edge_cases) | st.characters(codec="utf-8")

    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_token_ids_match(texts):
        token_ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            encoded.tolist() for encoded in np.split(token_ids, bounds[1:-1])
        ] == expected

    assert_token_ids_match()


def test_manifest_lists_every_piece_and_packing_is_near_optimal(spark, medium_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(token_ids, range(4096, len(token_ids), 4096))
        expected += [
            (doc["doc_id"], n, n * 4096, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    manifest = packed_pieces(spark, medium_dir).collect()
    assert sorted(row[:5] for row in manifest) == sorted(expected)
    num_sequences = count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in manifest], 4096
    )
    assert num_sequences <= 1.01 * math.ceil(sum(row.length for row in manifest) / 4096)


def test_edge_case_documents_round_trip_through_packing(spark):
    pieces_by_doc = defaultdict(dict)
    for _, content, pieces in pack_documents(
        make_edge_case_documents(spark), tokenizer_path(), 500, 7
    ).collect():
        token_ids = np.frombuffer(content, "<u4").tolist()
        assert sum(piece.length for piece in pieces) == len(token_ids) <= 500
        for offset, length, doc_id, piece in pieces:
            pieces_by_doc[doc_id][piece] = token_ids[offset : offset + length]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = {
        row["doc_id"]: [*tokenizer.encode(row["text"] or "").ids, 7]
        for row in EDGE_CASE_ROWS
        if row["doc_id"]
    }
    assert {
        n: [token for _, token_ids in sorted(pieces.items()) for token in token_ids]
        for n, pieces in pieces_by_doc.items()
    } == expected


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(), 500, 7).collect() == []
    )
    with pytest.raises(DataCheckError, match="1 pieces"):
        place_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 11 AS length"), 10)
