from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linekin.llm.line_dedup import remove_repeated_lines
from linekin.llm.patience import patience_matches, add_moved_matches
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    documents,
    make_edge_case_documents,
    random_text,
)

A, B, C, D = (f"{letter} is a line that is long enough" for letter in "ABCD")


def collect_deduplicated_texts(docs, **options) -> list[str]:
    return [
        row.text for row in sorted(remove_repeated_lines(docs, **options).collect())
    ]


@pytest.mark.parametrize("max_rare_count", [1, 5, 1_000])
def test_keeps_long_lines_only_in_first_document_regardless_of_frequency(
    spark, max_rare_count
):
    rng = random.Random(2)
    line_pool = [random_text(rng, 12) for _ in range(150)]
    docs = [
        rng.choices(line_pool, [1 / (n + 1) for n in range(150)], k=rng.randint(1, 9))
        for _ in range(120)
    ]
    docs += [docs[7]] * 60
    seen, expected = set(), []
    for lines in docs:
        expected.append("\n".join(line for line in lines if line not in seen))
        seen.update(lines)
    assert (
        collect_deduplicated_texts(
            documents(spark, map("\n".join, docs)), max_rare_count=max_rare_count
        )
        == expected
    )


def test_removes_short_lines_only_within_duplicate_blocks(spark):
    texts = [
        f"{A}\n}}\n{B}\nThanks!",
        f"{C}\n  {A}\r\n\n}}\n{B}\n{D}\nThanks!",
        "Thanks!\nsomething new\n}",
        "twice in the very same document\ntwice in the very same document",
        f"{D}\nmine\n{A}",
    ]
    assert sorted(remove_repeated_lines(documents(spark, texts)).collect()) == [
        (0, texts[0], 0, []),
        (1, f"{C}\n{D}\nThanks!", 4, [0]),
        (2, texts[2], 0, []),
        (3, texts[3], 0, []),
        (4, "mine", 2, [0, 1]),
    ]


def test_removes_frequent_duplicates_and_boilerplate_with_no_rare_lines(spark):
    menu = "Home\nAbout us\nProducts\nContact"
    original = f"{A}\nYes.\n{B}"
    texts = ["Yes.", *[original] * 6, *[f"{menu}\npage {n}" for n in range(6)]]
    expected = [
        "Yes.",
        original,
        *[""] * 5,
        f"{menu}\npage 0",
        *[f"page {n}" for n in range(1, 6)],
    ]
    assert (
        collect_deduplicated_texts(documents(spark, texts), max_rare_count=2)
        == expected
    )


@pytest.mark.parametrize("copies", [3, 120])
def test_removes_whole_block_when_its_short_lines_first_appear_separately(
    spark, copies
):
    menu = ["Home", "About us", "Products", "Contact", "Jobs"]
    blocks = ["\n".join(menu), f"{A}\nYes."]
    earlier_texts = [*menu, "Yes.", *blocks]
    later_texts = [f"{block}\npage {n}" for n, block in enumerate(blocks * copies)]
    assert collect_deduplicated_texts(
        documents(spark, earlier_texts + later_texts)
    ) == earlier_texts + [f"page {n}" for n in range(len(later_texts))]


@pytest.mark.parametrize("max_rare_count", [1, 100])
def test_removes_exactly_the_blocks_seen_in_earlier_documents(spark, max_rare_count):
    rng = random.Random(3)
    line_pool = ["", "}", "else", "Yes.", "return x", "About us", "a longer line", A, B]
    docs = [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(250)]
    seen, expected = set(), []
    for lines in docs:
        non_empty = [n for n, line in enumerate(lines) if line]
        blocks = {
            (i, j): tuple(filter(None, lines[i : j + 1]))
            for i in non_empty
            for j in non_empty
            if i <= j
        }
        removed = {
            n
            for (i, j), block in blocks.items()
            if block in seen
            for n in range(i, j + 1)
        }
        expected.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed)
        )
        seen.update(block for block in blocks.values() if sum(map(len, block)) >= 20)
    assert (
        collect_deduplicated_texts(
            documents(spark, map("\n".join, docs)), max_rare_count=max_rare_count
        )
        == expected
    )


def test_patience_diff_prefers_unique_anchors_over_longest_match():
    assert patience_matches("X---a", "b---X") == {0: 4}
    assert patience_matches("aX--Yb", "cX--Yd") == {1: 1, 2: 2, 3: 3, 4: 4}
    assert patience_matches("ABCDE", "DEABC") == {0: 2, 1: 3, 2: 4}
    assert add_moved_matches({0: 2, 1: 3, 2: 4}, "ABCDE", "DEABC") == {
        0: 2,
        1: 3,
        2: 4,
        3: 0,
        4: 1,
    }


@given(st.text("abcdefgh", max_size=25), st.text("abcdefgh", max_size=25))
def test_alignment_pairs_equal_elements_in_order(a, b):
    matches = patience_matches(a, b)
    positions = [position for _, position in sorted(matches.items())]
    assert positions == sorted(set(positions))
    all_matches = add_moved_matches(matches, a, b)
    assert {i: b[j] for i, j in all_matches.items()} == {
        i: element for i, element in enumerate(a) if element in b
    }


def test_handles_edge_cases_and_empty_input(spark):
    actual = {
        row.doc_id: row[1:]
        for row in remove_repeated_lines(make_edge_case_documents(spark)).collect()
    }
    assert sorted(actual) == EDGE_CASE_IDS
    assert [actual[doc_id] for doc_id in (1, 3, 4, 5)] == [
        ("", 0, []),
        (" \n\t\n", 0, []),
        (LONG_TEXT, 0, []),
        ("", 6_000, [4]),
    ]
    assert actual[-7] == ("one row that was delivered twice", 0, [])
    assert collect_deduplicated_texts(documents(spark, [])) == []
