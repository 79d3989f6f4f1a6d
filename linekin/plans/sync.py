"""Incrementally sync stored tables. Only changes are written, and every step is idempotent."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from linekin.operators.changes import (
    FEED_METADATA_COLUMNS,
    diff_snapshots,
    build_feed_patch,
    get_latest_changes,
    filter_newer_changes,
    get_affected_rows,
)
from linekin.operators.joins import Measured, adaptive_join
from linekin.operators.products import deduplicate_rows
from linekin.plans.build import build_dedupe_table
from linekin.sources.scratch import stored
from linekin.sources.table import DELETED, Facts, Table
from linekin.sources.warehouse import Warehouse
from linekin.spec import TEXT, MatchSpec

_FEED_METADATA_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in FEED_METADATA_COLUMNS.items()
)

log = logging.getLogger(__name__)


def merge_feed(
    table: Table,
    feed: DataFrame,
    spec: MatchSpec,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    **facts,
) -> Facts:
    """Upsert and delete search rows in ``table`` by id. ``enrich`` adds any extra columns the table requires.

    Each row's change metadata is committed in the same write, including for deletes. Changes no newer
    than the last applied one are skipped, so feeds can be replayed, split or delivered out of order.
    """
    patch = build_feed_patch(feed, spec)
    if table.exists():
        patch = filter_newer_changes(patch, table.history(_FEED_METADATA_SCHEMA), spec)
    version = table.upsert(
        enrich(patch) if enrich else patch,
        [spec.id_col],
        notes=list(FEED_METADATA_COLUMNS),
        **facts,
    )
    log.info("merged a change feed into %s as version %d", table.path, version.number)
    return version.facts


def with_feed_metadata(patch: DataFrame, table: Table, spec: MatchSpec) -> DataFrame:
    """Add each id's latest change metadata to a patch that did not come from a feed, so the upsert preserves it."""
    feed_metadata = (
        table.history(_FEED_METADATA_SCHEMA)
        .filter("change_id IS NOT NULL")
        .select(spec.id_col, *FEED_METADATA_COLUMNS)
    )
    return patch.join(feed_metadata.distinct(), spec.id_col, "left")


def get_applied_changes(table: Table, spec: MatchSpec) -> DataFrame:
    """Return the latest applied feed change per id, with the resulting state and, if indexed, the text and label."""
    is_indexed = ~col(DELETED)
    return get_latest_changes(
        table.history(_FEED_METADATA_SCHEMA).filter("change_id IS NOT NULL"), spec
    ).select(
        spec.id_col,
        col("change_id").alias("last_change_id"),
        "entry_state",
        *[when(is_indexed, col(name)).alias(name) for name in (TEXT, spec.label_col)],
    )


def merge_feed_into_tables(warehouse: Warehouse, feed: DataFrame) -> Facts:
    """Apply a change feed to the search table, then refresh the deduplicated table."""
    # A feed leaves at most one row per changed id, so it preserves uniqueness but may not remove existing duplicates.
    ids_unique = warehouse.full.facts().get("ids_unique") or None
    merge_feed(warehouse.full, feed, warehouse.spec, ids_unique=ids_unique)
    return refresh_dedupe_table(warehouse)


def refresh_dedupe_table(warehouse: Warehouse) -> Facts:
    """Incrementally refresh the deduplicated table, recomputing only texts whose rows changed since its last write.

    The source version of the search table is committed in the same write as the deduplicated rows.
    Falls back to a full rebuild if the search table was reloaded after that version.
    """
    spec = warehouse.spec
    source_version = warehouse.full.version()
    synced_version = warehouse.dedupe.facts().get("source_version")
    if synced_version is None or synced_version < source_version.last_load:
        return build_dedupe_table(warehouse)
    if synced_version == source_version.number:
        return {"source_version": synced_version, "touched_products": 0}

    before, after = get_affected_rows(
        warehouse.full.read(synced_version),
        warehouse.full.history(since=synced_version),
        spec,
    )
    affected_texts = Measured(before.select(TEXT).union(after.select(TEXT)).distinct())
    current = warehouse.full.read(source_version.number)
    rows = stored(adaptive_join(current, affected_texts, [TEXT], "left_semi"))
    patch = affected_texts.rows.join(
        deduplicate_rows(rows, spec), TEXT, "left"
    ).withColumn(DELETED, isnull("source_row_count"))
    report = {
        "source_version": source_version.number,
        "touched_products": affected_texts.count,
    }
    warehouse.dedupe.upsert(
        patch,
        [TEXT],
        ids_unique=source_version.facts.get("ids_unique") or None,
        **report,
    )
    log.info("refreshed %s: %s", warehouse.dedupe.path, report)
    return report


def write_row_changes(
    warehouse: Warehouse, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Write the diff between ``old`` and ``new`` search rows to the 'changes' table, for an index to apply."""
    table = warehouse.table("changes")
    table.overwrite(diff_snapshots(old, new, warehouse.spec))
    return table.read()
