from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linekin.llm import near_dedup, order_minhash
from linekin.llm.near_dedup import find_near_duplicates
from tests.llm.made_up import (
    LONG_TEXT,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
)


def lcs_length(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for element in a:
        prev_row, row = row, [0]
        for column, other in enumerate(b):
            row.append(
                prev_row[column] + 1
                if element == other
                else max(prev_row[column + 1], row[-1])
            )
    return row[-1]


def brute_force_classes(texts: list[str]) -> dict[int, int]:
    kmers = [
        list(zip(*[text.lower().split()[offset:] for offset in range(5)]))
        for text in texts
    ]
    classes = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        a, b = kmers[i], kmers[j]
        if (
            classes[i] != classes[j]
            and set(a) & set(b)
            and 9 * lcs_length(a, b) >= 4 * (len(a) + len(b))
        ):
            merged = classes[i], classes[j]
            classes = [
                min(merged) if class_id in merged else class_id for class_id in classes
            ]
    return dict(enumerate(classes))


def collect_class_ids(docs, **options) -> dict[int, int]:
    rows = find_near_duplicates(docs, **options).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.class_id for row in rows}


@pytest.fixture(scope="module")
def families() -> tuple[list[str], dict[int, int]]:
    """Return texts and their expected near-duplicate classes.

    Covers edited copies above and below the similarity threshold, a chain of successive edits,
    exact duplicates, and texts that share one passage.
    """
    rng = random.Random(4)
    texts = [
        apply_random_edits(rng, original, n % 3)
        for original in [random_text(rng, 70) for _ in range(8)]
        for n in range(4)
    ]
    frequent_text = random_text(rng, 90)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 70)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts += [
        *chain,
        *[apply_random_edits(rng, frequent_text, 1 + n % 3) for n in range(45)],
        *[texts[0].upper()] * 30,
    ]
    texts += [f"{passage} {random_text(rng, 2 + n)}" for n in range(25)]
    rng.shuffle(texts)
    return texts, brute_force_classes(texts)


@pytest.mark.parametrize("slice_texts", [3, 128])
def test_classes_match_brute_force_regardless_of_slice_size(
    spark, families, slice_texts
):
    texts, expected = families
    assert 20 < len(set(expected.values())) < len(texts) - 60
    assert (
        collect_class_ids(documents(spark, texts), slice_texts=slice_texts) == expected
    )


def test_prunes_texts_sharing_only_one_passage_before_tiled_comparison(
    spark, monkeypatch
):
    rng = random.Random(6)
    passage = random_text(rng, 100)
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda *_: pytest.fail("the strays were compared with every slice"),
    )
    class_ids = collect_class_ids(
        documents(
            spark, [f"{passage} own{n} {random_text(rng, 25)}" for n in range(600)]
        )
    )
    assert len(set(class_ids.values())) == 600


def test_similarity_accounts_for_order_repetition_and_full_text(spark):
    rng = random.Random(8)
    first = random_text(rng, 200)
    second = random_text(rng, 200)
    words = LONG_TEXT.split()
    different_ending = " ".join(
        words[:100_000] + [f"{word}!" for word in words[100_000:]]
    )
    texts = [
        f"{first} {second}",
        f"{second} {first}",
        f"{first} " * 3,
        first,
        LONG_TEXT,
        different_ending,
    ]
    class_ids = collect_class_ids(
        documents(spark, [*texts, apply_random_edits(rng, LONG_TEXT, 300)])
    )
    assert class_ids == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 4}


def test_band_collision_rate_tracks_similarity_and_drops_after_reordering():
    words = [f"w{n}" for n in range(904)]
    shuffled = [
        word for start in range(800, -1, -100) for word in words[start : start + 104]
    ]
    texts = pa.array(
        map(" ".join, [words, words[:804] + [f"x{n}" for n in range(100)], shuffled])
    )
    original, changed, reordered = np.array(
        order_minhash.sketch(texts, 5, 2_000, 4)[2].to_pylist()
    )
    assert np.mean(original == changed) == pytest.approx(0.8**4, abs=0.04)
    assert np.mean(original == reordered) < 0.02


@given(
    st.lists(st.integers(0, 5), max_size=300),
    st.lists(st.integers(0, 5), min_size=1, max_size=300),
    st.data(),
)
@settings(max_examples=60)
def test_banded_alignment_matches_full_lcs(a, b, data):
    a = a * data.draw(st.integers(1, 400 // max(len(a), 1)))
    b = b * data.draw(st.integers(1, 400 // len(b)))
    matches = lcs_length(a, b)
    arrays = (np.array(a, np.int32), np.array(b, np.int32))
    assert (
        order_minhash.count_banded_matches(*arrays, min(len(a), len(b)) - matches)
        == matches
    )
    assert order_minhash.count_banded_matches(*arrays, 0) <= matches


def test_large_offset_requires_wide_alignment_band():
    a = np.arange(5_000, dtype=np.int32)
    b = np.arange(400, 5_400, dtype=np.int32)
    assert order_minhash.count_banded_matches(a, b, 32) == 0
    assert order_minhash.has_min_matches(
        a, b, 4_600
    ) and not order_minhash.has_min_matches(a, b, 4_601)


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_class_ids(make_edge_case_documents(spark)) == {
        -7: -7,
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        6: 6,
        2**62: 2**62,
    }
    assert collect_class_ids(documents(spark, ["a b", "A  b\n", "a b c", "b a"])) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }
    assert collect_class_ids(documents(spark, [])) == {}
