from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import expr

from linekin import ConfigError
from linekin.operators import joins, scoring, vector_search
from linekin.operators.entries import with_tokens, with_vectors
from linekin.operators.evaluation import EvaluationConfig, evaluate
from linekin.operators.filters import build_filters
from linekin.operators.requests import rejected_requests, requests_to_queries
from linekin.operators.sampling import draw_sample
from linekin.operators.search import prepare_query_batch, search
from linekin.operators.search_rows import build_search_rows
from linekin.plans import serve
from linekin.plans.index import SearchIndex
from linekin.queries.clusters import sample_products
from linekin.queries.inputs import read_both_variants, read_search_rows, read_vectors
from linekin.queries.retrieval import search_by_text
from linekin.queries.sql import build_statement, prepend_ctes
from linekin.sources.inputs import read_input
from linekin.sources.schemas import SEARCH_REQUEST_SCHEMA
from linekin.sources.scratch import materialize
from tests.comparison import PASSES_FILTERS, connect, explain_plan, collect_sorted_rows
from tests.made_up import make_dataframe, line

HIT_SCHEMA = "rec_id string, embed_text string, ps_product_id string"


def load_index_entries(spark, data_dir):
    return materialize(
        with_tokens(
            with_vectors(
                read_both_variants(spark, data_dir), read_vectors(spark, data_dir)
            )
        )
    )


@pytest.fixture(scope="module")
def entries(spark, awkward_dir):
    return load_index_entries(spark, awkward_dir)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_batch_exceeding_broadcast_and_block_limits_returns_same_hits(
    spark, request, configured, monkeypatch, folder
):
    data_dir = request.getfixturevalue(folder)
    queries_df = requests_to_queries(read_input(spark, data_dir, "search_requests"))
    queries_df = queries_df.withColumn(
        "query_type", expr("if(query_id % 3 = 0, 'KEYWORD', query_type)")
    )
    entries_df = load_index_entries(spark, data_dir)
    baseline_hits = collect_sorted_rows(search(queries_df, entries_df))
    assert baseline_hits
    configured("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        vector_search, "BLOCK_BYTES", prepare_query_batch(queries_df).size - 1
    )
    monkeypatch.setattr(vector_search, "BLOCK_FILTERS", 20)
    assert collect_sorted_rows(search(queries_df, entries_df)) == baseline_hits


def test_filters_are_pushed_down_to_index_scan(spark, warehouse, small_dir):
    SearchIndex(warehouse, "full").create_or_sync(
        read_search_rows(spark, small_dir), read_vectors(spark, small_dir)
    )
    filters = [
        build_filters({"source_region": "WEB"}),
        build_filters({"class_num": ["010", "011"]}),
    ]
    base_request = {
        "embedding": [1.0] * 32,
        "query_type": "ANN",
        "index_variant": "full",
    }
    records = [
        {"request_id": i, "filters": conditions, **base_request}
        for i, conditions in enumerate(filters)
    ]
    hits_df = serve.answer_requests(
        warehouse,
        make_dataframe(spark, records, SEARCH_REQUEST_SCHEMA),
        show=["source_region"],
    )
    assert re.search(
        r"PushedFilters: .*Or\(EqualTo\(source_region,WEB\),In\(class_num",
        explain_plan(hits_df),
    )
    assert [
        hit.source_region for hit in hits_df.filter("request_id = 0").collect()
    ] == ["WEB"] * 10


def test_rare_token_query_prunes_most_stored_postings(
    spark, warehouse, medium_dir, plans, configured
):
    configured("parquet.block.size", "32768")
    index = SearchIndex(warehouse, "full")
    rare_token_df = build_search_rows(
        make_dataframe(spark, [line("RARE", vendor_style="ZQ999111")])
    )
    index.create_or_sync(read_search_rows(spark, medium_dir).union(rare_token_df))
    index.store_keywords()
    request = {"request_id": 1, "query_text": "zq999111", "index_variant": "full"}
    requests_df = make_dataframe(spark, [request], SEARCH_REQUEST_SCHEMA)
    plans.clear()
    assert [
        hit.rec_id
        for hit in serve.answer_requests(
            warehouse, requests_df, require_ready=False
        ).collect()
    ] == ["RARE"]

    pushed_filters = re.findall(r"Location: .*_postings/.*\n(.*)", "".join(plans))
    (bucket,) = {
        int(re.search(r"EqualTo\(token_bucket,(\d+)\)", filters)[1])
        for filters in pushed_filters
    }
    files = list(ds.dataset(f"{index.postings.path}/data").get_fragments())
    scanned_row_groups = [
        group
        for file in files
        for group in file.subset(ds.field("token_bucket") == bucket).row_groups
    ]
    assert (
        0
        < sum(group.num_rows for group in scanned_row_groups)
        < 0.1 * sum(file.count_rows() for file in files)
    )


def test_search_by_text_returns_full_top_k_with_display_columns(spark, awkward_dir):
    hits = search_by_text(spark, awkward_dir).toArrow()
    sql = f"""
        SELECT query_id, k, list(({", ".join(hits.column_names[4:])}))
        FROM requests JOIN variant_rows USING (index_variant)
        WHERE k >= 1 AND len(tokens) > 0 AND embed_text <> 'buyer_name: ?!' AND {PASSES_FILTERS}
        GROUP BY ALL"""
    candidates = connect(awkward_dir).sql(prepend_ctes(sql)).fetchall()
    assert (
        set(hits["request_id"].to_pylist())
        == {request_id for request_id, *_ in candidates}
        != set()
    )
    for request_id, k, entries in candidates:
        request_hits = sorted(
            hit for hit in collect_sorted_rows(hits) if hit[0] == request_id
        )
        assert [hit[1] for hit in request_hits] == list(
            range(1, min(k, len(entries)) + 1)
        )
        assert all(first[2] >= second[2] for first, second in pairwise(request_hits))
        assert Counter(hit[4:] for hit in request_hits) <= Counter(entries)


def test_batch_without_tokens_or_vectors_returns_no_hits(spark, entries):
    requests_df = make_dataframe(
        spark,
        [{"request_id": 1}, {"request_id": 2, "query_text": "?!"}],
        SEARCH_REQUEST_SCHEMA,
    )
    assert search(requests_to_queries(requests_df), entries).collect() == []


def test_filters_restrict_hits_and_unknown_fields_are_rejected(spark, entries):
    base_request = {"query_text": "mug", "index_variant": "full", "top_k": 1_000}
    filters = [
        None,
        build_filters({"banner": "ORVEL'S", "class_num": None}),
        [{"field_name": "hue", "allowed": ["x"]}],
    ]
    records = [
        {"request_id": i, "filters": conditions, **base_request}
        for i, conditions in enumerate(filters)
    ]
    requests_df = make_dataframe(spark, records, SEARCH_REQUEST_SCHEMA)
    mugs_df = entries.filter("index_variant = 'full' AND array_contains(tokens, 'mug')")
    hit_counts = dict(
        search(requests_to_queries(requests_df), entries)
        .groupBy("query_id")
        .count()
        .collect()
    )
    assert hit_counts == {
        0: mugs_df.count(),
        1: mugs_df.filter(mugs_df.banner == "ORVEL'S").count(),
    }
    assert 0 < hit_counts[1] < hit_counts[0]

    assert collect_sorted_rows(rejected_requests(requests_df)) == [(2, ["hue"])]
    with pytest.raises(ConfigError, match="hue"):
        build_filters({"hue": "x"})


def test_every_rejected_request_is_stored_and_counted(spark, warehouse, caplog):
    records = [
        {"request_id": i, "filters": [{"field_name": f"hue{i}", "allowed": ["x"]}]}
        for i in range(50)
    ]
    assert (
        serve.store_rejected_requests(
            warehouse,
            make_dataframe(
                spark, [*records, {"request_id": 99}], SEARCH_REQUEST_SCHEMA
            ),
        )
        == 50
    )
    assert sorted(warehouse.table("rejected_requests").read().collect()) == [
        (i, [f"hue{i}"]) for i in range(50)
    ]
    assert "50 requests" in caplog.text


# Each hit is encoded as its text followed by its cluster label. The query has text "q" and is in cluster 1.
@pytest.mark.parametrize(
    ("hits", "k", "siblings", "distinct_texts", "expected"),
    [
        ("q1 a1 b2 c2", 3, 1, False, (3, 1, 1, 1.0, True, True)),
        ("q1 a1 b1 c1 d1", 3, 20, False, (3, 3, 3, 1.0, True, True)),
        ("a1 b2 c1 d2", 4, 4, False, (4, 2, 4, 0.5, True, False)),
        ("q1 q1 q1 q1", 3, 2, False, (0, 0, 2, 0.0, False, True)),
        ("", 3, 0, False, (0, 0, 0, 0.0, False, False)),
        ("q1 a1 b2", 3, None, False, (2, 1, 2, 0.5, True, True)),
        ("a1 a1 a1 b2", 3, 1, False, (3, 3, 1, 3.0, True, False)),
        ("a1 a1 a1 b2", 3, 1, True, (2, 1, 1, 1.0, True, False)),
    ],
)
def test_scores_single_result_list(spark, hits, k, siblings, distinct_texts, expected):
    def make_hit(text: str, label: str) -> dict:
        return {"rec_id": f"R{text}", "embed_text": text, "ps_product_id": label}

    record = {
        **make_hit("q", "1"),
        "siblings": siblings,
        "hits": [make_hit(*encoded_hit) for encoded_hit in hits.split()],
    }
    results_df = make_dataframe(
        spark, [record], f"{HIT_SCHEMA}, siblings int, hits array<struct<{HIT_SCHEMA}>>"
    )
    scores_df = scoring.score(
        scoring.judge_relevance(results_df, distinct_texts=distinct_texts), k
    )
    columns = [
        "returned",
        "matched",
        "slots_available",
        "precision_at_k",
        "hit",
        "self_returned",
    ]
    assert scores_df.select(columns).first() == expected


def test_evaluation_reports_config_and_logs_when_no_rows_are_eligible(entries, caplog):
    config = EvaluationConfig(
        query_types=("HYBRID",), sample_size=40, k=5, distinct_texts=True
    )
    result = evaluate(entries, config).first()
    assert result[:6] == ("full", "HYBRID", "multi_text_clusters", 40, 5, 40)
    assert 0 < result.precision_at_k <= result.recall_at_k

    assert (
        evaluate(entries.filter("ps_product_id = 'ALONE'"), config).first().sampled == 0
    )
    assert "no row is eligible" in caplog.text


def test_sampling_is_independent_of_partitioning(entries):
    sample = collect_sorted_rows(draw_sample(entries.coalesce(1), 30))
    assert sample == collect_sorted_rows(draw_sample(entries.repartition(7), 30))
    assert sample != collect_sorted_rows(draw_sample(entries, 30, seed=1))


def test_sampled_products_are_distinct_and_eligible(spark, small_dir):
    sql = """SELECT embed_text, rec_id, ps_product_id, source_row_count, multi_vsn
             FROM products JOIN eligible USING (ps_product_id) WHERE index_variant = 'dedupe'"""
    is_multi_vsn = {
        row[:4]: row[4] for row in connect(small_dir).sql(prepend_ctes(sql)).fetchall()
    }
    sampled_rows = collect_sorted_rows(sample_products(spark, small_dir))
    populations = ("multi_text_clusters", "multi_vsn_clusters")
    assert [row[:2] for row in sampled_rows] == [
        (name, rank) for name in populations for rank in range(1, 6)
    ]
    assert len({(row[0], row[2]) for row in sampled_rows}) == 10
    assert all(
        is_multi_vsn[row[2:]] or row[0] == populations[0] for row in sampled_rows
    )
