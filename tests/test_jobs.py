"""Tests for jobs on stored tables: output, idempotency and recovery after interruption."""

from __future__ import annotations

from dataclasses import replace

import pytest

from linekin import ConfigError, DataCheckError, MatchSpec
from linekin.operators.pretrained import trigram_model
from linekin.operators.search_rows import build_search_rows
from linekin.plans import build, chain, serve, sync
from linekin.plans.embed import embed_pending
from linekin.plans.index import SearchIndex, create_index
from linekin.queries.inputs import read_lines, read_search_rows
from linekin.queries.sql import build_statement
from linekin.sources.csv_extract import write_extract
from linekin.sources.inputs import read_input
from linekin.sources.schemas import CHANGE_SCHEMA, SEARCH_REQUEST_SCHEMA, VECTOR_SCHEMA
from tests.comparison import assert_same_rows, connect, in_order, collect_sorted_rows
from tests.made_up import make_change, make_dataframe, line


def make_search_rows(spark, *lines):
    return build_search_rows(make_dataframe(spark, list(lines)))


def test_build_report_reconciles_row_counts_in_each_mode(spark, warehouse, awkward_dir):
    reference = connect(awkward_dir).sql(build_statement("build_reconciliation"))
    expected = {
        row[0]: dict(zip(reference.columns[1:], row[1:]))
        for row in reference.fetchall()
    }
    for mode in ("quarantine", "drop", "keep"):
        assert (
            build.build_search_table(warehouse, read_lines(spark, awkward_dir), mode)
            == expected[mode]
        )
        assert warehouse.quarantine.read().count() == expected[mode]["quarantined"]
    with pytest.raises(DataCheckError, match="ids repeat"):
        create_index(warehouse, "full")


def test_repair_is_idempotent_and_leaves_unrepaired_lines_in_quarantine(
    spark, warehouse, awkward_dir
):
    shifted_count = build.quarantine_shifted(warehouse, read_lines(spark, awkward_dir))[
        "rows"
    ]
    for _ in range(2):
        assert build.repair_quarantine(warehouse) == {
            "repaired": 2,
            "rows": shifted_count - 2,
        }
    repaired_df = (
        warehouse.table("repaired").read().select("rec_id", "product_description")
    )
    assert collect_sorted_rows(repaired_df) == [
        ("R902", 'WOK 12" RED'),
        ("R903", 'PAN 9"'),
    ]


def test_index_sync_writes_only_changed_entries(spark, warehouse):
    def make_vectors(first_component: float):
        return make_dataframe(
            spark,
            [{"rec_id": "R4", "embedding": [first_component] + [1.0] * 31}],
            VECTOR_SCHEMA,
        )

    index = SearchIndex(warehouse, "full")
    old_df = make_search_rows(spark, line("R1"), line("R2"), line("R3"), line("R4"))
    assert index.create_or_sync(old_df, make_vectors(1))["action"] == "created"
    new_df = make_search_rows(
        spark, line("R1"), line("R2", banner="QUILLET"), line("R4"), line("R5")
    )
    for _ in range(2):
        report = index.create_or_sync(new_df, make_vectors(2))
        expected = {
            "action": "synced",
            "entries": 4,
            "ready": True,
            "vector_size": 32,
            "model": None,
        }
        assert {name: report[name] for name in expected} == expected
    written_rows = collect_sorted_rows(
        index.table.history().select("rec_id", "is_deleted")
    )
    assert written_rows == [("R2", False), ("R3", True), ("R4", False), ("R5", False)]
    assert collect_sorted_rows(
        index.entries().select(*new_df.columns)
    ) == collect_sorted_rows(new_df)
    assert not SearchIndex(warehouse, "dedupe").table.exists()


def test_index_is_ready_only_when_ids_are_unique(spark, warehouse):
    index = SearchIndex(warehouse, "full")
    index.create_or_sync(make_search_rows(spark, line("R1")))
    assert not index.create_or_sync(make_search_rows(spark, line("R1"), line("R1")))[
        "ready"
    ]
    with pytest.raises(DataCheckError, match="not ready"):
        index.entries()
    assert index.apply_feed(
        make_dataframe(spark, [make_change(1, "update", 0, "R1")], CHANGE_SCHEMA)
    )["ready"]


def test_schema_change_rebuilds_index_and_model_change_requires_full_sync(
    spark, warehouse
):
    SearchIndex(warehouse, "full").create_or_sync(make_search_rows(spark, line("R1")))
    spec = MatchSpec(filter_fields=("channel",))
    index = SearchIndex(replace(warehouse, spec=spec), "full")
    search_df = build_search_rows(make_dataframe(spark, [line("R1")]), spec)
    assert index.create_or_sync(search_df)["action"] == "created"

    changes_df = make_dataframe(
        spark, [make_change(1, "insert", 0, "R2")], CHANGE_SCHEMA
    )
    embed_pending(warehouse, search_df, trigram_model(16))
    with pytest.raises(DataCheckError, match="another model"):
        index.apply_feed(changes_df)
    index.create_or_sync(search_df)
    index.apply_feed(changes_df)
    assert collect_sorted_rows(
        index.entries().selectExpr("rec_id", "size(embedding)")
    ) == [("R1", 16), ("R2", 16)]


def test_value_moved_to_adjacent_column_is_detected_as_update(spark, warehouse):
    old_df, new_df = (
        make_search_rows(spark, line(department_num=a, class_num=b))
        for a, b in [("007", None), (None, "007")]
    )
    row_changes_df = sync.write_row_changes(warehouse, old_df, new_df).select(
        "change_kind", "needs_embedding"
    )
    assert collect_sorted_rows(row_changes_df) == [("update", False)]


def test_index_syncs_from_stored_row_changes(spark, warehouse):
    old_df = make_search_rows(spark, line("R1"), line("R2"), line("R3"))
    new_df = make_search_rows(
        spark, line("R1"), line("R2", vendor_style="KT9"), line("R4")
    )
    index = SearchIndex(warehouse, "full")
    index.create_or_sync(old_df)
    index.apply_patch(sync.write_row_changes(warehouse, old_df, new_df))
    assert collect_sorted_rows(
        index.entries().select(*new_df.columns)
    ) == collect_sorted_rows(new_df)


def test_apply_feed_handles_out_of_order_and_overlapping_batches(
    spark, warehouse, awkward_dir
):
    search_df = read_search_rows(spark, awkward_dir)
    changes_df = read_input(spark, awkward_dir, "po_line_changes")
    index = SearchIndex(warehouse, "full")
    index.create_or_sync(search_df)
    index.apply_feed(changes_df.filter("change_type = 'delete' OR change_id > 80"))
    index.table.compact()
    index.apply_feed(changes_df.filter("change_type != 'delete' AND change_id < 100"))
    assert_same_rows(
        index.table.read().select(*search_df.columns),
        connect(awkward_dir),
        build_statement("sync_search_index"),
    )


def test_merge_interrupted_between_tables_completes_on_next_run(
    spark, warehouse, awkward_dir
):
    changes_df = read_input(spark, awkward_dir, "po_line_changes")
    warehouse.full.overwrite(read_search_rows(spark, awkward_dir))
    sync.refresh_dedupe_table(warehouse)
    sync.merge_feed(warehouse.full, changes_df.filter("change_id < 60"), warehouse.spec)
    assert sync.merge_feed_into_tables(warehouse, changes_df)["touched_products"] > 0
    assert sync.merge_feed_into_tables(warehouse, changes_df)["touched_products"] == 0
    merged_df = warehouse.dedupe.read().drop(*warehouse.spec.cleaned_fields)
    assert_same_rows(
        merged_df, connect(awkward_dir), build_statement("merge_dedupe_changes")
    )


def test_stored_postings_match_derived_results_and_update_on_sync(spark, warehouse):
    index = SearchIndex(warehouse, "dedupe")
    index.create_or_sync(
        make_search_rows(
            spark, line("R1"), line("R2", product_description="TALL MUG LID")
        )
    )
    request = {"request_id": 1, "query_text": "mug lid", "query_cluster_id": "C1"}
    requests_df = make_dataframe(spark, [request], SEARCH_REQUEST_SCHEMA)
    derived_hits = collect_sorted_rows(serve.answer_requests(warehouse, requests_df))
    assert [(row[2], row[-1]) for row in derived_hits] == [("R2", True), ("R1", True)]
    assert index.stored_keywords() is None
    assert index.store_keywords() == {
        "revision": 1,
        "entry_count": 2,
        "mean_length": 9.5,
    }
    assert (
        collect_sorted_rows(serve.answer_requests(warehouse, requests_df))
        == derived_hits
    )

    index.create_or_sync(
        make_search_rows(spark, line("R1"), line("R3", product_description="LID"))
    )
    assert index.stored_keywords().totals == {"dedupe": (2, 8.5)}
    assert {row.rec_id for row in index.postings.history().collect()} == {"R2", "R3"}
    assert [
        row[2]
        for row in collect_sorted_rows(serve.answer_requests(warehouse, requests_df))
    ] == ["R3", "R1"]


def test_pipeline_resumes_without_rereading_csv(spark, warehouse, tmp_path):
    lines = [line("R1"), line("R2"), line(" "), line("R3", confidence_score="R3")]
    write_extract(make_dataframe(spark, lines), str(tmp_path / "csv"))
    chain.csv_to_index(
        warehouse, str(tmp_path / "csv"), 4, None, "monday", stop_after=chain.INGEST
    )
    expected = [
        (1, "ingest_raw", "succeeded", 4, 4, 0),
        (2, "build_search_table", "succeeded", 4, 2, 1),
        (3, "create_search_index", "succeeded", 2, 2, 0),
    ]
    for _ in range(2):
        assert (
            chain.csv_to_index(warehouse, str(tmp_path / "gone"), 4, None, "monday")
            == expected
        )
    index = SearchIndex(warehouse, "full")
    assert [
        table.version().number
        for table in (warehouse.bronze, warehouse.full, index.table)
    ] == [1, 1, 1]
    assert (
        chain.csv_to_index(warehouse, str(tmp_path / "csv"), 4, None, "tuesday")
        == expected
    )
    assert index.entries().count() == 2


def test_duplicate_ids_fail_pipeline_before_indexing(spark, warehouse, tmp_path):
    write_extract(
        make_dataframe(spark, [line("R1"), line("R1")]), str(tmp_path / "csv")
    )
    results = chain.csv_to_index(warehouse, str(tmp_path / "csv"), 2, None, "monday")
    assert [result[2:] for result in results] == [
        ("succeeded", 2, 2, 0),
        ("failed", 2, 2, 0),
        ("skipped", 0, 0, 0),
    ]
    assert not SearchIndex(warehouse, "full").table.exists()


def test_shallow_and_deep_pagination_returns_each_row_exactly_once(spark, warehouse):
    lines_df = make_dataframe(
        spark, [line(f"R{i % 7}", sku=str(i % 500)) for i in range(1_250)]
    )
    warehouse.bronze.overwrite(lines_df.repartition(5))
    paged_rows = []
    for offset in range(0, 1_400, 200):
        paged_rows += serve.browse_table(warehouse, "bronze", offset, 200).collect()
    assert sorted(row[:2] for row in paged_rows) == [
        (position, 1_250) for position in range(1, 1_251)
    ]
    assert in_order(row[2:] for row in paged_rows) == collect_sorted_rows(lines_df)
    for invalid_args in [
        ("secrets", 0, 25),
        ("bronze", -1, 25),
        ("bronze", 0, 0),
        ("bronze", 0, 201),
    ]:
        with pytest.raises(ConfigError):
            serve.browse_table(warehouse, *invalid_args)
