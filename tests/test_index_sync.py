"""Tests for vector handling during index syncs and for read amplification after many syncs."""

from __future__ import annotations

import pytest

from linekin import ConfigError, DataCheckError
from linekin.operators.pretrained import trigram_model
from linekin.operators.search_rows import build_search_rows
from linekin.plans import build, serve, sync
from linekin.plans.embed import embed_pending
from linekin.plans.index import ExternalVectors, SearchIndex, create_index
from linekin.sources.schemas import (
    CHANGE_SCHEMA,
    CHANGE_VECTOR_SCHEMA,
    SEARCH_REQUEST_SCHEMA,
    VECTOR_SCHEMA,
)
from linekin.sources.table import MAX_PATCHES
from tests.comparison import collect_sorted_rows
from tests.made_up import make_change, make_dataframe, line


def make_basis_vector(axis: int) -> list[float]:
    return [float(i == axis) for i in range(32)]


def collect_index_axes(index: SearchIndex) -> list[tuple]:
    columns = ["rec_id", "vector_source", "array_position(embedding, 1F) - 1"]
    return collect_sorted_rows(index.table.read().selectExpr(*columns))


@pytest.fixture
def rows(spark):
    descriptions = {"R1": "MUG", "R2": "MUG", "R3": "WOK", "R4": "PAN", "R5": "POT"}
    return build_search_rows(
        make_dataframe(
            spark,
            [
                line(rec_id, product_description=text)
                for rec_id, text in descriptions.items()
            ],
        )
    )


@pytest.fixture
def vectors(spark):
    return make_dataframe(
        spark,
        [{"rec_id": f"R{n}", "embedding": make_basis_vector(n)} for n in range(1, 6)],
        VECTOR_SCHEMA,
    )


@pytest.fixture
def feed(spark):
    changes = [
        make_change(11, "delete", 0, "R1"),
        make_change(12, "update", 0, "R2", product_description="MUG", banner="QUILLET"),
        make_change(13, "update", 0, "R3", product_description="MUG"),
        make_change(14, "update", 0, "R4", product_description="LID"),
        make_change(15, "update", 0, "R5", product_description="JUG"),
        make_change(16, "insert", 0, "R6", product_description="LID"),
    ]
    return make_dataframe(spark, changes, CHANGE_SCHEMA)


def test_vectors_are_keyed_by_text_not_record_id(spark, warehouse, rows, vectors, feed):
    index = SearchIndex(warehouse, "full")
    index.create_or_sync(rows, vectors)
    change_vectors_df = make_dataframe(
        spark,
        [{"change_id": n, "embedding": make_basis_vector(n)} for n in (12, 13, 14, 16)],
        CHANGE_VECTOR_SCHEMA,
    )
    for expected_counts in ([1, 1, 2, 1, 1], [0] * 5):
        report = index.apply_feed(feed, change_vectors_df)
        assert [
            report[name]
            for name in ("kept", "reused", "embedded", "pending", "removed")
        ] == expected_counts
        assert collect_index_axes(index) == [
            ("R2", "kept", 2),
            ("R3", "reused", 1),
            ("R4", "embedded", 14),
            ("R5", "pending", None),
            ("R6", "embedded", 14),
        ]


def test_sync_rejects_incompatible_or_missing_vectors(warehouse, rows, vectors, feed):
    index = SearchIndex(warehouse, "full")
    index.create_or_sync(rows, vectors)
    for invalid_vectors in (
        None,
        ExternalVectors(vectors.withColumnRenamed("rec_id", "embed_text"), "newer"),
    ):
        with pytest.raises(DataCheckError, match="another model"):
            index.create_or_sync(rows, invalid_vectors)
        with pytest.raises(DataCheckError, match="another model"):
            index.apply_feed(feed, invalid_vectors)
    with pytest.raises(ConfigError, match="by id"):
        index.apply_feed(feed, vectors)
    assert collect_index_axes(index) == [(f"R{n}", "kept", n) for n in range(1, 6)]
    assert index.create_or_sync(rows, rebuild=True)["vectors_from"] is None


def test_stored_model_embeds_only_new_texts_once(warehouse, rows, feed):
    embed_pending(warehouse, rows, trigram_model(16))
    index = SearchIndex(warehouse, "full")
    index.create_or_sync(rows)
    for _ in range(2):
        assert index.apply_feed(feed)["pending"] == 0
        assert warehouse.vectors.read().count() == 4 + 2
    texts, stored_embeddings = zip(
        *index.entries().select("embed_text", "embedding").collect()
    )
    assert trigram_model(16).load()(list(texts)).ravel() == pytest.approx(
        sum(stored_embeddings, []), abs=1e-6
    )


def test_product_keeps_vector_when_representative_id_changes(
    spark, warehouse, rows, vectors
):
    warehouse.full.overwrite(rows)
    build.build_dedupe_table(warehouse)
    create_index(warehouse, "dedupe", vectors)
    sync.merge_feed_into_tables(
        warehouse,
        make_dataframe(spark, [make_change(1, "delete", 0, "R1")], CHANGE_SCHEMA),
    )
    report = create_index(
        warehouse,
        "dedupe",
        make_dataframe(spark, [], "embed_text string, embedding array<float>"),
    )
    assert (report["kept"], report["removed"], report["entries"], report["ready"]) == (
        1,
        0,
        4,
        True,
    )
    request = {
        "request_id": 1,
        "embedding": make_basis_vector(1),
        "query_type": "ANN",
        "top_k": 1,
    }
    hits_df = serve.answer_requests(
        warehouse, make_dataframe(spark, [request], SEARCH_REQUEST_SCHEMA)
    )
    assert collect_sorted_rows(hits_df.select("rec_id", "score")) == [("R2", 1.0)]


def test_many_batches_keep_file_count_bounded_without_losing_changes(
    spark, warehouse, rows
):
    index = SearchIndex(warehouse, "full")
    index.create_or_sync(rows.coalesce(1))
    index.apply_feed(
        make_dataframe(spark, [make_change(1, "delete", 5, "R1")], CHANGE_SCHEMA)
    )
    for change_id in range(2, 31):
        update = make_change(
            change_id, "update", change_id, f"N{change_id % 4}", banner=str(change_id)
        )
        index.apply_feed(make_dataframe(spark, [update], CHANGE_SCHEMA))
        if change_id == 12:
            index.table.compact()
        assert len(index.table.read().inputFiles()) <= 2 * MAX_PATCHES
    index.table.compact()
    index.create_or_sync(
        index.table.read().drop("embedding").replace("30", "by hand", "banner")
    )
    index.apply_feed(
        make_dataframe(
            spark,
            [make_change(99, "insert", 4, "R1"), make_change(98, "delete", 4, "N2")],
            CHANGE_SCHEMA,
        )
    )
    expected = [
        ("N0", "28"),
        ("N1", "29"),
        ("N2", "by hand"),
        ("N3", "27"),
        *[(f"R{n}", None) for n in range(2, 6)],
    ]
    assert collect_sorted_rows(index.entries().select("rec_id", "banner")) == expected
