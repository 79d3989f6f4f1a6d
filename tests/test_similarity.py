"""Candidate filtering is lossless: each similarity join matches a brute-force comparison of all pairs."""

from __future__ import annotations

import math
import random
import string
from itertools import combinations, permutations

import numpy as np
import pytest

from linekin import DEFAULT_SPEC
from linekin.operators import blocks, entities, set_similarity
from linekin.operators.blocks import vector_neighbours
from linekin.operators.entities import vector_groups
from linekin.operators.search_rows import build_search_rows
from linekin.operators.set_similarity import SetSimilarity
from linekin.operators.styles import (
    generate_edit_candidates,
    find_edit_pairs,
    find_suffix_pairs,
)
from linekin.operators.vector_search import build_neighbour_lists
from linekin.queries.inputs import read_search_rows, read_vectors
from linekin.queries.sql import build_statement
from linekin.sources.schemas import VECTOR_SCHEMA
from tests.comparison import assert_same_rows, connect, in_order, collect_sorted_rows
from tests.made_up import make_dataframe, line

WEIGHTS = {"first": 0.6, "second": 0.3, "third": 0.1}


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.fixture(scope="module")
def styles() -> list[str]:
    """Generate groups of near-duplicate styles: very short, typical, around the long-style threshold, and long."""
    rng = random.Random(5)
    alphabet = "AB0é工\U0001f381"
    unique_styles = set()
    for length in (1, 2, 4, 8, 29, 30, 31, 32, 33, 34, 70):
        base_style = rng.choices(alphabet, k=length)
        for _ in range(14):
            style = list(base_style)
            for _ in range(rng.randint(0, 2)):
                position = rng.choice([0, len(style), rng.randint(0, len(style))])
                style[position : position + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            unique_styles.add("".join(style))
    return sorted(unique_styles - {""})


def make_style_keys_df(spark, styles):
    records = [
        {"vendor_name": vendor, "vendor_style": style}
        for vendor in "VW"
        for style in styles
    ]
    return make_dataframe(spark, records, "vendor_name string, vendor_style string")


def test_edit_pairs_match_brute_force(spark, styles):
    expected = [
        (a, b, distance)
        for a, b in combinations(styles, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    pairs_df = find_edit_pairs(make_style_keys_df(spark, styles)).drop("similarity")
    assert collect_sorted_rows(pairs_df) == in_order(
        (vendor, *pair) for vendor in "VW" for pair in expected
    )


@pytest.mark.parametrize("own_letters", [10, 24])
def test_prunes_candidates_for_long_styles_with_common_prefix(spark, own_letters):
    rng = random.Random(1)
    styles = [
        "".join(rng.choices(string.ascii_uppercase, k=own_letters)).rjust(40, "X")
        for _ in range(4_000)
    ]
    candidates_df = generate_edit_candidates(
        make_style_keys_df(spark, styles).filter("vendor_name = 'V'")
    )
    assert candidates_df.count() < 0.02 * math.comb(4_000, 2)


def test_suffix_pairs_match_brute_force(spark, styles):
    expected = [
        (a, b, b[len(a) :])
        for a, b in permutations(styles, 2)
        if len(a) >= 4 and b.startswith(a)
    ]
    pairs_df = find_suffix_pairs(make_style_keys_df(spark, styles))
    assert collect_sorted_rows(pairs_df) == in_order(
        (vendor, *pair) for vendor in "VW" for pair in expected
    )


@pytest.fixture(scope="module")
def records() -> list[dict]:
    rng = random.Random(9)

    def sample_tokens() -> list[str]:
        return sorted(
            set(
                rng.choices(
                    "abcdefghijkl", range(12, 0, -1), k=rng.choice([0, 1, 2, 3, 5, 12])
                )
            )
        )

    return [
        {
            "block": n % 2,
            "rec_id": f"R{n % 50}",
            "embed_text": f"T{n}",
            **{name: sample_tokens() for name in WEIGHTS},
        }
        for n in range(240)
    ]


def make_set_similarity(spark, records, weights, threshold) -> SetSimilarity:
    schema = "block int, rec_id string, embed_text string, " + ", ".join(
        f"{name} array<string>" for name in WEIGHTS
    )
    return SetSimilarity(
        make_dataframe(spark, records, schema), ["block"], weights, threshold
    )


def score(a: dict, b: dict, weights: dict) -> float:
    total = 0.0
    for name, weight in weights.items():
        total += weight * (
            len({*a[name]} & {*b[name]}) / max(len({*a[name], *b[name]}), 1)
        )
    return total if a["block"] == b["block"] else 0.0


@pytest.mark.parametrize(
    ("weights", "threshold"),
    [({"first": 1.0}, 0.7), ({"first": 1.0}, 1.0), (WEIGHTS, 0.35)],
)
def test_similar_pairs_match_brute_force(spark, records, weights, threshold):
    pairs = (
        make_set_similarity(spark, records, weights, threshold)
        .pairs()
        .select("a.embed_text", "b.embed_text")
        .collect()
    )
    similar_pairs = [
        (a, b) for a, b in combinations(records, 2) if score(a, b, weights) >= threshold
    ]
    expected = [(a["embed_text"], b["embed_text"]) for a, b in similar_pairs]
    assert sorted(map(sorted, pairs)) == sorted(map(sorted, expected))


@pytest.mark.parametrize("crowd", [0, 25, 10_000])
def test_best_matches_with_join_tiled_and_mixed_strategies(spark, records, crowd):
    expected = []
    for a in records:
        ranking = sorted(
            (-round(score(a, b, WEIGHTS), 9), b["rec_id"], b["embed_text"])
            for b in records
            if b is not a
        )
        expected += [
            (a["embed_text"], rank, *hit, -negated_score)
            for rank, (negated_score, *hit) in enumerate(ranking[:3], 1)
            if negated_score <= -0.5
        ]
    similarity = make_set_similarity(spark, records, WEIGHTS, 0.5)
    matches_df = similarity.best_matches(
        "embed_text", ["rec_id", "embed_text"], 3, 9, crowd
    )
    assert collect_sorted_rows(
        build_neighbour_lists(matches_df, 3, DEFAULT_SPEC)
    ) == in_order(expected)


@pytest.mark.parametrize(
    ("operator", "name"),
    [
        (vector_neighbours, "blocked_vector_neighbours"),
        (vector_groups, "vector_match_groups"),
    ],
)
def test_tiling_blocks_preserves_results(spark, medium_dir, operator, name):
    result_df = operator(
        read_search_rows(spark, medium_dir),
        read_vectors(spark, medium_dir),
        tile_rows=16,
    )
    assert_same_rows(result_df, connect(medium_dir), build_statement(name))


def record_pair_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a function taking (left, right, key) to record how many row pairs share a join key on each call."""
    pair_counts = []
    original_func = getattr(module, func_name)

    def counting_wrapper(left, right, key, *args):
        sizes_df = (
            left.groupBy(*key)
            .count()
            .join(right.groupBy(*key).count().withColumnRenamed("count", "other"), key)
        )
        pair_counts.append(sizes_df.selectExpr("nvl(sum(count * other), 0)").first()[0])
        return original_func(left, right, key, *args)

    monkeypatch.setattr(module, func_name, counting_wrapper)
    return pair_counts


@pytest.mark.parametrize(
    ("operator", "module", "step"),
    [
        (vector_neighbours, blocks, "nearest_in_groups"),
        (vector_groups, entities, "compare_in_tiles"),
    ],
)
def test_hot_block_of_clustered_vectors_avoids_all_pairs_comparison(
    spark, monkeypatch, operator, module, step
):
    rng, num_rows = np.random.default_rng(0), 3_000
    vectors = np.eye(32)[np.arange(num_rows) % 12] + rng.normal(0, 0.03, (num_rows, 32))
    df = build_search_rows(
        make_dataframe(
            spark, [line(f"R{n}", vendor_style=f"S{n}") for n in range(num_rows)]
        )
    )
    records = [
        {"rec_id": f"R{n}", "embedding": vector}
        for n, vector in enumerate(vectors.tolist())
    ]
    expected = collect_sorted_rows(
        operator(df, make_dataframe(spark, records, VECTOR_SCHEMA))
    )
    pair_counts = record_pair_counts(monkeypatch, module, step)
    assert (
        collect_sorted_rows(
            operator(df, make_dataframe(spark, records, VECTOR_SCHEMA), tile_rows=100)
        )
        == expected
    )
    assert sum(pair_counts) < 0.2 * num_rows**2


def test_records_with_better_matches_skip_frequent_token_tiles(spark, monkeypatch):
    shared = {"block": 0, "second": ["mug"], "third": ["home"]}
    styles = [f"style{min(n, 400) // 4 + max(n - 400, 0)}" for n in range(440)]
    records = [
        {"rec_id": "R", "embed_text": f"T{n}", "first": ["a", "b", s], **shared}
        for n, s in enumerate(styles)
    ]
    pair_counts = record_pair_counts(monkeypatch, set_similarity, "tile_matches")
    matches_df = make_set_similarity(spark, records, WEIGHTS, 0.5).best_matches(
        "embed_text", ["rec_id", "embed_text"], 3, 9
    )
    assert build_neighbour_lists(matches_df, 3, DEFAULT_SPEC).count() == 3 * 440
    assert 0 < sum(pair_counts) <= 3 * 40 * 440


def test_distributing_small_groups_across_tiles_preserves_results(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(set_similarity, "_TILE_ROWS", 16)
    result_df = blocks.find_tier_neighbours(read_search_rows(spark, medium_dir))
    assert_same_rows(
        result_df, connect(medium_dir), build_statement("tier_weighted_topk")
    )
