from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from linekin.llm import decontamination
from linekin.llm.decontamination import find_contamination, with_template
from linekin.llm.queries import benchmark_contamination
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    documents,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)

# These questions are synthetic and do not come from any real benchmark.
RACE_QUESTION_TEMPLATE = "{} runs {} {} on Monday and {} runs {} {} the next morning. How much further than {} does {} run in all?"
BENCHMARK_ITEMS = [
    RACE_QUESTION_TEMPLATE.format("Tom", 5, "km", "Ann", 8, "km", "Tom", "Ann"),
    "Which river flows through the old town?",
    " ".join(f"term{letter}" for letter in "abcdefghijklmnopqrstuvwxyz" + "äöüéèàçñ"),
    "Sum 1 2 3 4 5 6 7 8 9 10 11 12",
    "Why not?",
]


def make_benchmark(spark, texts):
    return table(
        spark,
        "benchmark",
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)],
    )


def collect_matched_items(docs, benchmark) -> dict[int, list]:
    rows = find_contamination(docs, benchmark).collect()
    assert all(row.contaminated == bool(row.matches) for row in rows)
    return {row.doc_id: [match.item_id for match in row.matches] for row in rows}


def test_numbers_names_and_units_become_typed_placeholders(spark):
    template = (
        with_template(
            documents(spark, ["If Mary Lee pays $1,200.50 for two kg, is 5% OK?"])
        )
        .first()
        .template
    )
    assert (
        " ".join(template)
        == "if <name> pays <unit> <number> for <number> <unit> is <number> <unit> ok"
    )


@pytest.mark.parametrize("screen_limit", [0, decontamination.MAX_SCREEN_WINDOWS])
def test_matches_only_copies_and_consistent_variants(spark, monkeypatch, screen_limit):
    monkeypatch.setattr(decontamination, "MAX_SCREEN_WINDOWS", screen_limit)
    variant = RACE_QUESTION_TEMPLATE.format(
        "Lena Roth", "twelve", "miles", "Omar", 3.5, "miles", "Lena Roth", "Omar"
    )
    cases = {
        f"some words before {BENCHMARK_ITEMS[0]} and after": [0],
        BENCHMARK_ITEMS[0].upper().replace(" ", "\n "): [0],
        variant: [0],
        variant
        + " "
        + RACE_QUESTION_TEMPLATE.format("Ivo", 1, "m", "Uma", 2, "m", "Ivo", "Uma"): [
            0
        ],
        variant.replace("the next", "the very next"): [0],
        RACE_QUESTION_TEMPLATE.format(
            "Lena", 12, "miles", "Omar", 3, "miles", "Omar", "Lena"
        ): [],
        RACE_QUESTION_TEMPLATE.format(
            "Lena", 12, "miles", "Lena", 3, "miles", "Lena", "Lena"
        ): [],
        RACE_QUESTION_TEMPLATE.format(
            "Lena", 12, "miles", "Omar", 3, "hours", "Lena", "Omar"
        ): [],
        "Tom runs 5 km on Monday and Ann runs a shop.": [],
        f"{LONG_TEXT} which river flows through the old town {BENCHMARK_ITEMS[0]}": [
            0,
            1,
        ],
        "which river flows through the old mill": [],
        " ".join(BENCHMARK_ITEMS[2].split()[5:18]): [2],
        " ".join(BENCHMARK_ITEMS[2].split()[5:17]): [],
        "Totals " + " ".join(map(str, range(100, 160))): [],
        BENCHMARK_ITEMS[3]: [3],
        "Why not?": [],
    }
    actual = collect_matched_items(
        documents(spark, list(cases)), make_benchmark(spark, BENCHMARK_ITEMS)
    )
    assert actual == dict(enumerate(cases.values()))


def test_query_matches_substring_search(spark, medium_dir):
    docs, items = (
        pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc["doc_id"]: [
            item["item_id"] for item in items if item["text"] in doc["text"]
        ]
        for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            benchmark_contamination(spark, medium_dir)
            .select("doc_id", "matches.item_id")
            .collect()
        )
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    items = [
        (None, "row that was delivered twice"),
        *[(1, "second text under this id")] * 2,
        (2, None),
        (3, ""),
    ]
    benchmark = with_conflicting_columns(
        table(
            spark,
            "benchmark",
            [{"item_id": item_id, "text": text} for item_id, text in items],
        )
    )
    no_matches = dict.fromkeys(EDGE_CASE_IDS, [])
    assert collect_matched_items(
        make_edge_case_documents(spark), benchmark
    ) == no_matches | {-7: [None], 2**62: [1]}
    assert (
        collect_matched_items(
            make_edge_case_documents(spark), make_benchmark(spark, [])
        )
        == no_matches
    )
    assert collect_matched_items(documents(spark, []), benchmark) == {}
