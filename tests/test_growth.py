"""Tests that shuffle, storage and training data sizes stay proportional to the input. All data is synthetic."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import collect_list, lit, rand, sort_array

from linekin.operators import (
    blocks,
    cell_search,
    evaluation,
    joins,
    keyword_search,
    set_similarity,
)
from linekin.operators.cells import Cells
from linekin.operators.entries import with_tokens, with_vectors
from linekin.operators.products import deduplicate_rows, merge_deduplicated, products
from linekin.operators.requests import requests_to_queries
from linekin.operators.search import find_closest_products, search
from linekin.operators.search_rows import build_search_rows
from linekin.plans.cell_index import CellIndex
from linekin.plans.index import SearchIndex
from linekin.queries.evaluation import compare_variants
from linekin.queries.inputs import read_both_variants
from linekin.sources import table as table_module
from linekin.sources.inputs import read_input
from linekin.sources.schemas import VECTOR_SCHEMA
from linekin.sources.scratch import materialize
from tests.comparison import explain_plan, collect_sorted_rows
from tests.made_up import make_dataframe, line, write_tables


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function for one test and return a list that collects each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def make_rows_with_styles(spark, size: int, prefix: str = "S"):
    """Build search rows that differ only in record ID and vendor style."""
    return build_search_rows(
        make_dataframe(
            spark, [line(f"R{n}", vendor_style=f"{prefix}{n}") for n in range(size)]
        )
    )


def make_random_unit_vectors(size: int, seed: int = 0) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(size, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_df(spark, size: int):
    records = [
        {"rec_id": f"R{n}", "embedding": vector}
        for n, vector in enumerate(make_random_unit_vectors(size).tolist())
    ]
    return make_dataframe(spark, records, VECTOR_SCHEMA)


def test_new_texts_sharing_only_common_tokens_avoid_cross_join(spark, monkeypatch):
    size = 600
    measured_calls = record_calls(monkeypatch, keyword_search, "Measured")
    closest_df = find_closest_products(
        products(make_rows_with_styles(spark, size, "NEW")),
        products(make_rows_with_styles(spark, size)),
    )
    assert [row.neighbour_rec_id for row in closest_df.collect()] == ["R0"] * size
    assert measured_calls[-1][0].count() <= size


def test_tiled_keyword_search_matches_join_results(spark, awkward_dir, monkeypatch):
    queries_df = requests_to_queries(read_input(spark, awkward_dir, "search_requests"))
    queries_df = queries_df.withColumn("query_type", lit("KEYWORD"))
    entries_df = materialize(with_tokens(read_both_variants(spark, awkward_dir)))
    join_hits = collect_sorted_rows(search(queries_df, entries_df))
    monkeypatch.setattr(keyword_search, "CROWDED_PAIRS", 10)
    monkeypatch.setattr(keyword_search, "MAX_JOINED_PAIRS", 0)
    tile_calls = record_calls(monkeypatch, keyword_search, "tile_matches")
    assert collect_sorted_rows(search(queries_df, entries_df)) == join_hits != []
    assert len(tile_calls) == 2


def test_large_table_file_is_splittable_by_row_group(spark, warehouse):
    table = warehouse.table("noise")
    table.overwrite(
        spark.range(3_000_000, numPartitions=1).select(rand(0).alias("value"))
    )
    (file,) = ds.dataset(f"{table.path}/data").get_fragments()
    assert file.num_row_groups > 1


def test_postings_compute_term_frequency_without_copying_token_arrays(spark):
    token_lists = [["b", "a", "c", "b", "a", "b"], ["a"], [], None]
    entries_df = make_dataframe(
        spark,
        [{"n": n, "tokens": tokens} for n, tokens in enumerate(token_lists)],
        "n int, tokens array<string>",
    )
    postings_df = keyword_search.postings(entries_df, ["n"])
    assert sorted(collect_sorted_rows(postings_df)) == [
        ("a", 0, 2, 6, 3),
        ("a", 1, 1, 1, 0),
        ("b", 0, 3, 6, 3),
        ("c", 0, 1, 6, 3),
    ]
    assert "array_remove" not in explain_plan(postings_df)


def test_cell_index_trained_on_sample_covers_all_entries_with_90_percent_recall(
    spark, warehouse, monkeypatch
):
    size = 3_000
    query_vectors = make_random_unit_vectors(60, seed=1)
    refine_calls = record_calls(monkeypatch, Cells, "_refined")
    SearchIndex(warehouse, "full").create_or_sync(
        make_rows_with_styles(spark, size), make_vectors_df(spark, size)
    )
    index = CellIndex(warehouse, "full")
    index.create_or_sync(sample_rows=1_000)
    assert refine_calls[-1][1].count() < 1_200 and index.members.read().count() == size

    records = [
        {"query_id": n, "k": 5, "embedding": vector}
        for n, vector in enumerate(query_vectors.tolist())
    ]
    hits = index.search(
        make_dataframe(spark, records, "query_id int, k int, embedding array<double>")
    ).toArrow()
    kth_exact_scores = np.sort(query_vectors @ make_random_unit_vectors(size).T)[:, -5]
    assert len(hits) == 5 * len(query_vectors)
    assert (
        np.mean(
            hits["score"].to_numpy()
            >= kth_exact_scores[hits["query_id"].to_numpy()] - 1e-5
        )
        >= 0.9
    )


def test_postings_are_stored_without_a_shuffle(spark, warehouse, plans):
    index = SearchIndex(warehouse, "full")
    index.create_or_sync(make_rows_with_styles(spark, 5))
    index.store_keywords()
    assert "token_bucket" in plans[-1] and "Exchange" not in plans[-1]
    assert [
        row.rec_id for row in index.postings.read().filter("token = 's3'").collect()
    ] == ["R3"]


def test_adaptive_join_filters_unmatched_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    join_calls = record_calls(monkeypatch, joins, "join_spread")
    right_df = spark.range(100).selectExpr("int(id * 7) AS id")
    assert sorted(
        collect_sorted_rows(joins.adaptive_join(spark.range(10_000), right_df, ["id"]))
    ) == [(7 * n,) for n in range(100)]
    assert join_calls[0][0].count() < 110


def test_sync_avoids_uncompressed_checkpoint_of_unchanged_entries(
    spark, warehouse, monkeypatch
):
    index = SearchIndex(warehouse, "dedupe")
    index.create_or_sync(make_rows_with_styles(spark, 20), make_vectors_df(spark, 21))
    checkpoint_calls = record_calls(monkeypatch, type(spark.range(0)), "checkpoint")
    report = index.create_or_sync(
        make_rows_with_styles(spark, 21), make_vectors_df(spark, 21)
    )
    assert (report["entries"], report["embedded"]) == (21, 1)
    assert not [df for (df,) in checkpoint_calls if "vendor_name" in df.columns]


def get_compared_string_columns(calls: list[tuple]) -> set[str]:
    assert calls
    return {
        name
        for left, right, *_ in calls
        for name, dtype in left.dtypes + right.dtypes
        if dtype == "string"
    }


def test_cell_probing_excludes_text_columns(spark, monkeypatch):
    nearest_calls = record_calls(monkeypatch, cell_search, "nearest_in_groups")
    neighbours_df = cell_search.approximate_neighbours(
        with_vectors(make_rows_with_styles(spark, 30), make_vectors_df(spark, 30))
    )
    assert neighbours_df.filter("embed_text != neighbour_text").count() == 3 * 30
    assert get_compared_string_columns(nearest_calls) == set()


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", explain_plan(df)))
        )
    )


def test_ablation_token_scan_prunes_text_columns(spark, monkeypatch):
    search_calls = record_calls(monkeypatch, evaluation, "search")
    lines_df = make_dataframe(spark, [line("R1"), line("R2", vendor_style="KT9")])
    metrics = evaluation.run_ablation(lines_df, {"all": []}).first()
    assert (metrics.product_count, metrics.recall_at_k) == (2, 1)
    assert get_scanned_columns(search_calls[0][1].select("tokens")) == {
        "index_variant",
        "tokens",
    }


def test_variant_comparison_token_scan_prunes_vector_columns(
    spark, tmp_path, monkeypatch
):
    search_calls = record_calls(monkeypatch, evaluation, "search")
    write_tables(tmp_path, po_lines=[line("R1")])
    compare_variants(spark, str(tmp_path))
    assert get_scanned_columns(search_calls[0][1].select("tokens")) == {
        "index_variant",
        "tokens",
    }


def test_first_upsert_is_read_without_join_and_merges_with_next_batch(spark, warehouse):
    warehouse.dedupe.upsert(
        deduplicate_rows(make_rows_with_styles(spark, 5)).withColumn(
            "is_deleted", lit(False)
        ),
        ["embed_text"],
    )
    assert "Join" not in explain_plan(warehouse.dedupe.read())
    updated_df = merge_deduplicated(
        warehouse.dedupe.read(),
        deduplicate_rows(make_rows_with_styles(spark, 2)),
        touched_only=True,
    )
    assert sorted(
        collect_sorted_rows(updated_df.select("rec_id", "source_row_count"))
    ) == [("R0", 2), ("R1", 2)]


def test_merge_on_read_joins_only_rows_that_may_match_patch_keys(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("numbers")
    join_calls = record_calls(monkeypatch, table_module, "_unreplaced")
    table.overwrite(
        spark.range(5_000).selectExpr("nullif(id, 0) AS key", "'old' AS value")
    )
    table.upsert(
        spark.range(50).selectExpr(
            "nullif(id, 0) AS key", "'new' AS value", "id > 39 AS is_deleted"
        ),
        ["key"],
    )
    assert dict(table.read().groupBy("value").count().collect()) == {
        "old": 4_950,
        "new": 40,
    }
    assert join_calls[0][0].count() < 60


def test_blocked_vector_search_excludes_text_columns(spark, monkeypatch):
    nearest_calls = record_calls(monkeypatch, blocks, "nearest_in_groups")
    unit_vectors = make_random_unit_vectors(30)
    neighbours_df = blocks.vector_neighbours(
        make_rows_with_styles(spark, 30), make_vectors_df(spark, 30), k=1
    )
    nearest_indices = np.argsort(unit_vectors @ unit_vectors.T)[:, -2]
    assert sorted(row.neighbour_rec_id for row in neighbours_df.collect()) == sorted(
        f"R{n}" for n in nearest_indices
    )
    assert get_compared_string_columns(nearest_calls) == {"department_num", "class_num"}


def test_tiered_matching_avoids_all_pairs_join_within_vendor(spark, monkeypatch):
    size = 200
    join_calls = record_calls(monkeypatch, set_similarity, "join_spread")
    neighbours_df = blocks.find_tier_neighbours(make_rows_with_styles(spark, size))
    assert dict(neighbours_df.groupBy("neighbour_rec_id").count().collect()) == {
        "R0": 199,
        "R1": 199,
        "R10": 199,
        "R100": 3,
    }
    assert (
        max(left.join(right, keys).count() for left, right, keys, *_ in join_calls)
        < 20 * size
    )


def test_matching_on_frequent_tokens_excludes_text_columns(spark, monkeypatch):
    tile_calls = record_calls(monkeypatch, set_similarity, "tile_matches")
    neighbours_df = blocks.find_tier_neighbours(make_rows_with_styles(spark, 300), k=1)
    assert dict(neighbours_df.groupBy("neighbour_rec_id").count().collect()) == {
        "R0": 299,
        "R1": 1,
    }
    assert tile_calls and not get_compared_string_columns(tile_calls)


def test_matches_are_deduplicated_across_blocks(spark):
    class_nums_by_id = {"R1": "12", "R2": "12", "R3": "1", "R4": "2", "R5": "3"}
    lines = [
        line(rec_id, vendor_style=rec_id, class_num=number)
        for rec_id, numbers in class_nums_by_id.items()
        for number in numbers
    ]
    neighbours_df = blocks.find_tier_neighbours(
        build_search_rows(make_dataframe(spark, lines))
    )
    neighbour_lists_df = neighbours_df.groupBy("embed_text").agg(
        sort_array(collect_list("neighbour_rec_id"))
    )
    expected = [["R1", "R2"], ["R1", "R2"], ["R1", "R3", "R4"], ["R2", "R3", "R4"]]
    assert sorted(hits for _, hits in neighbour_lists_df.collect()) == expected


@pytest.mark.parametrize("size", [30, 300])
def test_similar_description_pairs_are_unique_without_shuffling_pairs(spark, size):
    lines = [
        line(f"R{n}", product_description=f"a b c d e f g h i j k own{n}")
        for n in range(size)
    ]
    pairs_df = blocks.find_similar_descriptions(
        build_search_rows(make_dataframe(spark, lines))
    )
    shuffle_keys = re.findall(
        r"Arguments: hashpartitioning(.*)", explain_plan(pairs_df)
    )
    assert shuffle_keys and all("token#" in keys for keys in shuffle_keys)
    assert pairs_df.count() == pairs_df.distinct().count() == size * (size - 1) // 2
