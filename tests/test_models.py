"""Validate approximate algorithms and trained models against exact computations and held-out data."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from linekin import DataCheckError
from linekin.operators.cells import Cells
from linekin.operators.learning import LogisticModel
from linekin.plans import embed, match
from linekin.plans.cell_index import CellIndex
from linekin.queries import changes, evaluation, matching, models, profiles
from linekin.queries.inputs import read_products, read_search_rows
from linekin.queries.sql import build_statement, prepend_ctes
from linekin.sources.schemas import LINE_SCHEMA
from tests.comparison import PASSES_FILTERS, connect, collect_sorted_rows
from tests.made_up import make_dataframe, line, write_tables


def run_query(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(prepend_ctes(sql)).fetchall()


def run_named_statement(data_dir: str, name: str) -> list[tuple]:
    return connect(data_dir).sql(build_statement(name)).fetchall()


def load_unit_vectors(data_dir: str) -> dict[str, np.ndarray]:
    rows = run_query(
        data_dir,
        "SELECT embed_text, embedding FROM products JOIN usable_vectors USING (rec_id)",
    )
    return {text: np.array(vector) / np.linalg.norm(vector) for text, vector in rows}


def group_rankings_by_query(rows: list[tuple]) -> dict:
    """Group (query, rank, id, text, score) rows into a rank-ordered {text: score} dict per query."""
    rankings = defaultdict(dict)
    for query, rank, _, text, score in sorted(rows):
        assert rank == len(rankings[query]) + 1 and text not in rankings[query]
        assert score <= min(rankings[query].values(), default=1)
        rankings[query][text] = score
    return rankings


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_estimated_cardinality_is_within_five_percent(spark, data_dir):
    exact_counts = {
        row[0]: (row[1] - sum(row[2:5]), row[6])
        for row in run_named_statement(data_dir, "column_missingness")
    }
    estimates = profiles.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for name, populated_count, estimate in estimates:
        assert (populated_count, estimate) == (
            exact_counts[name][0],
            pytest.approx(exact_counts[name][1], rel=0.05),
        )


def test_vector_cells_are_populated_and_converged(spark, data_dir):
    vectors = load_unit_vectors(data_dir)
    texts, cell_ids, distances = zip(
        *models.train_vector_cells(spark, data_dir).collect()
    )
    assert sorted(texts) == sorted(vectors)
    points = np.array([vectors[text] for text in texts])
    cell_count = math.ceil(math.sqrt(len(texts)))
    used_cells, assignments = np.unique(cell_ids, return_inverse=True)
    assert 0 <= used_cells[0] <= used_cells[-1] < cell_count <= 2 * len(used_cells)
    centroids = np.array(
        [points[assignments == cell].mean(axis=0) for cell in range(len(used_cells))]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(points)), assignments], abs=1e-9
    )
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.9


def test_ann_neighbours_reach_ninety_percent_recall(spark, data_dir):
    vectors = load_unit_vectors(data_dir)
    neighbours = group_rankings_by_query(
        collect_sorted_rows(matching.ann_product_neighbours(spark, data_dir))
    )
    matrix = np.array(list(vectors.values()))
    in_exact_top_k = []
    for text, vector in vectors.items():
        assert len(neighbours[text]) == 3 and text not in neighbours[text]
        assert all(
            abs(score - vectors[neighbour] @ vector) < 1e-5
            for neighbour, score in neighbours[text].items()
        )
        in_exact_top_k += [
            score >= np.sort(matrix @ vector)[-4] - 1e-5
            for score in neighbours[text].values()
        ]
    assert np.mean(in_exact_top_k) >= 0.9


def make_points_df(spark, vectors: np.ndarray):
    records = [
        line(f"R{i}", embed_text=f"T{i}", embedding=vector)
        for i, vector in enumerate(vectors.tolist())
    ]
    return make_dataframe(
        spark, records, f"{LINE_SCHEMA}, embed_text string, embedding array<float>"
    )


def test_cell_index_meets_recall_target_for_small_and_large_k(spark, warehouse):
    vectors = np.random.default_rng(1).normal(size=(12_060, 32))
    query_vectors = vectors[:60]
    unit_vectors = vectors[60:] / np.linalg.norm(vectors[60:], axis=1, keepdims=True)
    index = CellIndex(warehouse)
    index.build(make_points_df(spark, unit_vectors))
    for query_count, k in [(60, 3), (20, 5_000)]:
        records = [
            {"query_id": i, "k": k, "embedding": query_vectors[i].tolist()}
            for i in range(query_count)
        ]
        hits = index.search(
            make_dataframe(
                spark, records, "query_id int, k int, embedding array<double>"
            )
        ).toArrow()
        kth_exact_scores = np.sort(query_vectors @ unit_vectors.T)[
            :, -k
        ] / np.linalg.norm(query_vectors, axis=1)
        assert len(hits) == query_count * k
        assert (
            0.9
            <= np.mean(
                hits["score"].to_numpy()
                >= kth_exact_scores[hits["query_id"].to_numpy()] - 1e-5
            )
            < 1
        )
    assert index.members.facts()["measured_recall"] >= 0.97


def test_scaled_duplicate_vectors_do_not_cause_empty_cells(spark):
    rng = np.random.default_rng(2)
    scaled_copies = np.outer(rng.uniform(0.1, 9, 1_800), rng.normal(size=32))
    points_df = make_points_df(
        spark, np.vstack([scaled_copies, rng.normal(size=(700, 32))])
    )
    assert np.count_nonzero(Cells.train(points_df).sizes) == 50
    with pytest.raises(DataCheckError, match="need 50 cells"):
        Cells.train(points_df, max_cells=49)
    with pytest.raises(DataCheckError, match="did not settle"):
        Cells.train(make_points_df(spark, rng.normal(size=(6_000, 32))), max_passes=1)


def test_synced_ann_indexes_return_full_top_k_with_filters(spark, data_dir):
    sql = f"""
        SELECT query_id, k, len(conditions) > 0,
               list((rec_id, embed_text, list_cosine_similarity(q.embedding, e.embedding)))
        FROM requests q JOIN (SELECT 'full' AS index_variant, * FROM synced_line_entries
                              UNION ALL BY NAME
                              SELECT 'dedupe' AS index_variant, * FROM synced_product_entries) e USING (index_variant)
        WHERE k >= 1 AND q.embedding IS NOT NULL AND e.embedding IS NOT NULL AND {PASSES_FILTERS}
        GROUP BY ALL"""
    hits = sorted(collect_sorted_rows(changes.serve_synced_ann_index(spark, data_dir)))
    in_exact_top_k = {True: [], False: []}
    for request_id, k, is_filtered, candidates in run_query(data_dir, sql):
        request_hits, similarities = [hit for hit in hits if hit[0] == request_id], {
            candidate[:2]: candidate[2] for candidate in candidates
        }
        assert [hit[1] for hit in request_hits] == list(
            range(1, min(k, len(candidates)) + 1)
        )
        assert Counter(hit[2:4] for hit in request_hits) <= Counter(
            candidate[:2] for candidate in candidates
        )
        assert all(abs(hit[4] - similarities[hit[2:4]]) < 1e-5 for hit in request_hits)
        kth_exact_score = sorted(candidate[2] for candidate in candidates)[
            -len(request_hits)
        ]
        in_exact_top_k[is_filtered] += [
            hit[4] >= kth_exact_score - 1e-5 for hit in request_hits
        ]
    assert (
        sum(map(len, in_exact_top_k.values())) == len(hits)
        and min(map(np.mean, in_exact_top_k.values())) >= 0.9
    )


def test_fitted_embedding_recall_is_close_to_keyword_recall(spark, medium_dir):
    table = models.fit_text_embeddings(spark, medium_dir).toArrow()
    texts = table["embed_text"].to_pylist()
    matrix = np.array(table["embedding"].to_pylist())
    labels = dict(
        run_query(medium_dir, "SELECT embed_text, ps_product_id FROM products")
    )
    assert sorted(texts) == sorted(labels)
    assert np.allclose(np.linalg.norm(matrix, axis=1), 1, atol=1e-3)
    hits = []
    sample_sql = "SELECT embed_text FROM samples WHERE index_variant = 'dedupe' AND population = 'multi_vsn_clusters'"
    for (text,) in run_query(medium_dir, sample_sql):
        neighbours = [
            texts[i]
            for i in np.argsort(-matrix @ matrix[texts.index(text)])[:4]
            if texts[i] != text
        ]
        hits.append(labels[text] in [labels[neighbour] for neighbour in neighbours[:3]])
    keyword_recall = {
        row[0]: row[-1] for row in run_named_statement(medium_dir, "field_ablation")
    }["all"]
    assert len(hits) >= 100 and np.mean(hits) >= 0.9 * keyword_recall

    metrics = (
        evaluation.evaluate_fitted_vectors(spark, medium_dir)
        .where("query_type = 'ANN'")
        .first()
    )
    assert (metrics.sampled, metrics.hits) == (len(hits), sum(hits))


def test_stored_text_model_embeds_queries_and_products_consistently(
    spark, warehouse, awkward_dir
):
    text, vector = (
        embed.fit_and_embed(warehouse, read_search_rows(spark, awkward_dir))
        .orderBy("embed_text")
        .tail(1)[0]
    )
    queries_df = make_dataframe(
        spark,
        [{"query": query} for query in (text, "never seen", "?!", None)],
        "query string",
    )
    embeddings = dict(
        embed.load_embedding_model(warehouse).embed(queries_df, "query").collect()
    )
    assert embeddings[text] == vector
    assert np.linalg.norm(embeddings["never seen"]) == pytest.approx(1)
    assert embeddings["?!"] == embeddings[None] == [0.0] * len(vector)


@pytest.fixture(scope="module")
def pairs(medium_dir) -> pd.DataFrame:
    """Compute tier similarities by brute force for all product pairs with the same vendor, department and class."""
    sql = r"""
        SELECT vendor_name, list((embed_text, ps_product_id, [
            regexp_extract_all(lower(tier), '[\p{L}\p{N}]+') FOR tier IN [
                concat_ws(' ', vendor_name, vendor_style), concat_ws(' ', product_description),
                concat_ws(' ', department_description, class_name, category_name, buyer_name, text_country)]]))
        FROM products WHERE ps_product_id || vendor_name || department_description || class_name IS NOT NULL
        GROUP BY vendor_name, department_description, class_name"""
    records = []
    for vendor, members in run_query(medium_dir, sql):
        is_held_out = hashlib.md5(vendor.encode()).hexdigest()[0] in "0123"
        for a, b in combinations(sorted(members), 2):
            similarities = [
                len({*x} & {*y}) / max(len({*x, *y}), 1) for x, y in zip(a[2], b[2])
            ]
            records.append((a[0], b[0], a[1] == b[1], is_held_out, *similarities))
    return pd.DataFrame(
        records,
        columns=[
            "text_a",
            "text_b",
            "same",
            "held_out",
            "primary",
            "supporting",
            "secondary",
        ],
    )


def log_loss(probabilities, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_pair_matcher_beats_baselines_on_held_out_vendors(
    spark, warehouse, medium_dir, pairs
):
    predictions = (
        match.train_pair_matcher(warehouse, read_products(spark, medium_dir))
        .toArrow()
        .to_pandas()
    )
    holdout = pairs[pairs.held_out].merge(
        predictions, on=["text_a", "text_b"], validate="1:1"
    )
    assert len(holdout) == len(predictions) == pairs.held_out.sum()
    assert (holdout.same == holdout.same_cluster).all()
    loss = log_loss(holdout.match_probability, holdout.same)
    auc = compute_roc_auc(holdout.match_probability, holdout.same)
    assert loss < log_loss(pairs[~pairs.held_out].same.mean(), holdout.same)
    assert auc >= compute_roc_auc(holdout.supporting, holdout.same) - 0.01

    metrics = warehouse.table(match.PAIR_MATCHER).facts()["held_out"]
    assert (metrics["log_loss"], metrics["roc_auc"]) == pytest.approx(
        (loss, auc), abs=1e-3
    )
    assert (
        match.load_model(warehouse, match.PAIR_MATCHER).pair_count
        == (~pairs.held_out).sum()
    )


def test_tier_weights_minimize_regularized_log_loss(spark, medium_dir, pairs):
    pair_count, matching_pairs, *fitted_weights = models.learned_tier_weights(
        spark, medium_dir
    ).first()
    assert (pair_count, matching_pairs) == (len(pairs), pairs.same.sum())
    design_matrix = np.c_[
        np.ones(len(pairs)), pairs[["primary", "supporting", "secondary"]]
    ]
    l2_penalty = np.r_[0, [0.0005] * 3]

    def predict_proba(weights: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-design_matrix @ weights))

    optimal_weights = np.zeros(4)
    for _ in range(30):
        gradient = (
            design_matrix.T @ (predict_proba(optimal_weights) - pairs.same) / len(pairs)
            + 2 * l2_penalty * optimal_weights
        )
        hessian = design_matrix.T * (
            predict_proba(optimal_weights) * (1 - predict_proba(optimal_weights))
        ) @ design_matrix / len(pairs) + np.diag(2 * l2_penalty)
        optimal_weights -= np.linalg.solve(hessian, gradient)
    fitted_loss, optimal_loss = (
        log_loss(predict_proba(weights), pairs.same) + l2_penalty @ weights**2
        for weights in (np.array(fitted_weights), optimal_weights)
    )
    assert fitted_loss <= optimal_loss + 1e-5


def test_learned_weights_are_normalized_for_tiered_scorer(spark, warehouse, small_dir):
    match.train_tier_weights(warehouse, read_products(spark, small_dir))
    weights = [tier.weight for tier in match.spec_with_learned_tiers(warehouse).tiers]
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)


def test_degenerate_training_data_yields_null_weights_and_fallback_probability(
    spark, tmp_path
):
    write_tables(tmp_path, po_lines=[line("R1"), line("R2", vendor_style="KT9")])
    assert models.learned_tier_weights(spark, str(tmp_path)).first() == (
        1,
        1,
        None,
        None,
        None,
        None,
    )
    model = LogisticModel.fit(
        make_dataframe(spark, [], "likeness double, same_cluster boolean"), ["likeness"]
    )
    assert make_dataframe(spark, [{"likeness": 1.0}], "likeness double").select(
        model.probability()
    ).first() == (0.5,)
