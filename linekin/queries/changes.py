"""Queries that apply the change feed and report on its effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from linekin.functions.vectors import unit_vector
from linekin.operators import changes
from linekin.operators.entries import VECTOR_SOURCE
from linekin.operators.products import products
from linekin.operators.search import find_closest_products
from linekin.plans import build, serve, sync
from linekin.plans.cell_index import CellIndex
from linekin.plans.index import SearchIndex, create_index
from linekin.queries.inputs import read_products, read_search_rows, read_vectors
from linekin.sources.inputs import read_input
from linekin.sources.table import DELETED
from linekin.sources.warehouse import Warehouse
from linekin.spec import DEDUPE, DEFAULT_SPEC, FULL, RANK, TEXT, VARIANTS, VECTOR


def sync_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the full index, merge the change feed into it, and return its search columns."""
    index = SearchIndex(Warehouse.scratch(spark), FULL)
    index.create_or_sync(read_search_rows(spark, data_dir))
    index.apply_feed(_read_feed(spark, data_dir))
    return index.table.read().select(*DEFAULT_SPEC.search_columns)


def merge_dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search and deduplicated tables, merge the change feed into both, and return the deduplicated table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.full.overwrite(read_search_rows(spark, data_dir))
    build.build_dedupe_table(warehouse)
    sync.merge_feed_into_tables(warehouse, _read_feed(spark, data_dir))
    return warehouse.dedupe.read().select(
        TEXT,
        "rec_id",
        "ps_product_id",
        "source_row_count",
        "source_rec_ids",
        "label_ambiguous",
    )


def embed_changed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the full index with the change feed and its vectors, and return each entry with its vector source."""
    index = SearchIndex(Warehouse.scratch(spark), FULL)
    index.create_or_sync(
        read_search_rows(spark, data_dir), read_vectors(spark, data_dir)
    )
    index.apply_feed(
        _read_feed(spark, data_dir), read_input(spark, data_dir, "change_vectors")
    )
    return index.table.read().select(
        "rec_id", "ps_product_id", TEXT, VECTOR_SOURCE, _unit_vector()
    )


def sync_dedupe_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the deduplicated table and its index with the change feed, and return each entry with its previous ID."""
    warehouse = _build_pre_feed_warehouse(spark, data_dir)
    index = SearchIndex(warehouse, DEDUPE)
    index.store_keywords()
    previous_ids = index.table.read().selectExpr(TEXT, "rec_id AS previous_rec_id")
    _sync_products(warehouse, data_dir)
    entries = index.table.read().join(previous_ids, TEXT, "left")
    return entries.select(
        TEXT,
        "rec_id",
        "ps_product_id",
        "previous_rec_id",
        VECTOR_SOURCE,
        _unit_vector(),
    )


def serve_synced_ann_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ANN indexes for both variants, sync them with the change feed, and run the search requests against them."""
    warehouse = _build_pre_feed_warehouse(spark, data_dir)
    full_index = SearchIndex(warehouse, FULL)
    ann_indexes = [CellIndex(warehouse, variant) for variant in VARIANTS]
    full_index.create_or_sync(warehouse.full.read(), read_vectors(spark, data_dir))
    for ann_index in ann_indexes:
        ann_index.create_or_sync()
    full_index.apply_feed(
        _read_feed(spark, data_dir), read_input(spark, data_dir, "change_vectors")
    )
    _sync_products(warehouse, data_dir)
    for ann_index in ann_indexes:
        ann_index.create_or_sync()
    hits = serve.answer_approximately(
        warehouse, read_input(spark, data_dir, "search_requests")
    )
    return hits.select("request_id", RANK, "rec_id", TEXT, "score")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs whose search rows differ before and after the change feed, flagging those with new text."""
    patch = changes.build_feed_patch(_read_feed(spark, data_dir))
    old_rows, new_rows = changes.get_affected_rows(
        read_search_rows(spark, data_dir), patch
    )
    row_changes = sync.write_row_changes(Warehouse.scratch(spark), old_rows, new_rows)
    return row_changes.select(
        "rec_id", "change_kind", "old_text", "new_text", "needs_embedding"
    ).distinct()


def reembed_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts the change feed adds, which need embedding, and removes, whose vectors can be deleted."""
    patch = changes.build_feed_patch(_read_feed(spark, data_dir))
    return changes.plan_embedding_updates(read_search_rows(spark, data_dir), patch)


def match_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a label for each new text in the change feed, using the closest existing product by keyword search."""
    upserts = changes.build_feed_patch(_read_feed(spark, data_dir)).filter(
        f"NOT {DELETED}"
    )
    return find_closest_products(products(upserts), read_products(spark, data_dir))


def _build_pre_feed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse with the search table, the deduplicated table and its index, without applying the feed."""
    warehouse = Warehouse.scratch(spark)
    warehouse.full.overwrite(read_search_rows(spark, data_dir))
    build.build_dedupe_table(warehouse)
    create_index(
        warehouse, DEDUPE, read_vectors(spark, data_dir), allow_repeated_ids=True
    )
    return warehouse


def _sync_products(warehouse: Warehouse, data_dir: str) -> None:
    feed = _read_feed(warehouse.spark, data_dir)
    sync.merge_feed_into_tables(warehouse, feed)
    vectors = changes.rekey_vectors_by_text(
        feed, read_input(warehouse.spark, data_dir, "change_vectors")
    )
    create_index(warehouse, DEDUPE, vectors, allow_repeated_ids=True)


def _unit_vector() -> Column:
    return unit_vector(VECTOR).alias("unit_vector")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "po_line_changes")
