"""Change data capture (CDC) for search rows, from a feed of inserts, updates and deletes or from a snapshot diff.

Both produce a *patch*: the new rows of every changed id, or one tombstone row (``is_deleted``) if it has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from linekin.functions.cleaning import is_not_blank
from linekin.functions.vectors import is_usable_vector
from linekin.operators.joins import Measured, adaptive_join
from linekin.operators.ranking import top_n_per_group
from linekin.operators.reshape import union_with_source
from linekin.operators.search_rows import clean_lines, is_indexable
from linekin.sources.scratch import materialize, stored
from linekin.sources.table import DELETED
from linekin.spec import DEFAULT_SPEC, RANK, TEXT, VECTOR, MatchSpec

CHANGE_TYPES = ("insert", "update", "delete")
# Change metadata included on each row of a feed patch.
FEED_METADATA_COLUMNS = {
    "committed_at": "timestamp",
    "change_id": "bigint",
    "entry_state": "string",
}


def get_latest_changes(changes: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the latest committed change for each id, regardless of arrival order or duplicate delivery."""
    return top_n_per_group(
        changes, [spec.id_col], [desc("committed_at"), desc("change_id")], 1
    ).drop(RANK)


def build_feed_patch(feed: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Build one patch row per id from its latest valid change.

    ``entry_state`` is 'indexed', 'deleted', or 'rejected' if the row image has shifted columns or no text.
    A rejected image still deletes the id's existing rows, because they are stale.
    """
    valid = feed.filter(
        is_not_blank(spec.id_col) & col("change_type").isin(*CHANGE_TYPES)
    )
    is_delete = col("change_type") == "delete"
    state = (
        when(is_delete, "deleted")
        .when(is_indexable(spec), "indexed")
        .otherwise("rejected")
    )
    latest = get_latest_changes(valid, spec).withColumn("entry_state", state)
    return clean_lines(latest, spec, carry=list(FEED_METADATA_COLUMNS)).withColumn(
        DELETED, expr("entry_state != 'indexed'")
    )


def rekey_vectors_by_text(
    feed: DataFrame, change_vectors: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Rekey vectors from ``change_id`` to text. If indexed changes share a text, use the lowest ``change_id``."""
    valid_vectors = change_vectors.filter(
        is_usable_vector(VECTOR, spec.vector_size)
    ).select("change_id", VECTOR)
    indexed = (
        build_feed_patch(feed, spec).filter(f"NOT {DELETED}").select("change_id", TEXT)
    )
    return stored(
        indexed.join(valid_vectors, "change_id")
        .groupBy(TEXT)
        .agg(min_by(VECTOR, "change_id").alias(VECTOR))
    )


def filter_newer_changes(
    patch: DataFrame, applied: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Keep the feed patch rows committed after every change already ``applied`` to their id."""
    version = struct("committed_at", "change_id")
    history = applied.filter("change_id IS NOT NULL").select(
        col(spec.id_col).alias("_id"), version.alias("_stamp")
    )
    return patch.join(
        history,
        (col(spec.id_col) == col("_id")) & (version <= col("_stamp")),
        "left_anti",
    )


def get_affected_rows(
    rows: DataFrame, patch: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of the patched ids before and after the patch. All other rows are unchanged."""
    patch = stored(patch)
    before = adaptive_join(rows, patch.select(spec.id_col), [spec.id_col], "left_semi")
    return before, patch.filter(f"NOT {DELETED}").select(*rows.columns)


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    repeats: bool = False,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Compute the patch from ``old`` to ``new``. With ``repeats``, a different duplicate count is also a change.

    Each row includes the id's ``change_kind``, ``old_text``, ``new_text`` and ``needs_embedding`` flag.
    Rows are compared by a hash of all columns except those in ``ignore``, so the only source columns
    shuffled are the id and text.
    """
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = xxhash64(
        *[part for name in new.drop(*ignore).columns for part in (isnull(name), name)]
    )
    row_counts = (
        union_with_source({"old": old.select(*new.columns), "new": new}, "version")
        .groupBy(spec.id_col, TEXT, row_hash)
        .agg(
            expr("count_if(version = 'old') AS old_copies"),
            expr("count_if(version = 'new') AS new_copies"),
        )
    )
    change_condition = (
        "old_copies != new_copies" if repeats else "old_copies = 0 OR new_copies = 0"
    )
    changes = Measured(
        row_counts.groupBy(spec.id_col)
        .agg(
            expr(f"bool_or({change_condition}) AS differs"),
            expr(f"min(if(old_copies > 0, {TEXT}, NULL)) AS old_text"),
            expr(f"min(if(new_copies > 0, {TEXT}, NULL)) AS new_text"),
        )
        .filter("differs")
        .selectExpr(
            f"`{spec.id_col}`",
            "if(old_text IS NULL, 'insert', if(new_text IS NULL, 'delete', 'update')) AS change_kind",
            "old_text",
            "new_text",
            "new_text IS NOT NULL AND NOT new_text <=> old_text AS needs_embedding",
            f"new_text IS NULL AS {DELETED}",
        )
    )
    upserts = adaptive_join(new, changes, [spec.id_col])
    return upserts.unionByName(changes.rows.filter(DELETED), allowMissingColumns=True)


def plan_embedding_updates(
    rows: DataFrame, patch: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the texts to 'embed' (added to ``rows`` by the patch) and to 'retire' (unreferenced after it)."""
    patch = materialize(patch)
    patched_ids = patch.select(spec.id_col, lit("retire").alias("action")).distinct()
    old = adaptive_join(
        rows.select(spec.id_col, TEXT), patched_ids, [spec.id_col], "left"
    )
    new = patch.filter(f"NOT {DELETED}").select(
        spec.id_col, TEXT, lit("embed").alias("action")
    )
    return (
        old.fillna({"action": "keep"})
        .unionByName(new)
        .groupBy(TEXT)
        .agg(
            expr("if(min(action) = max(action), min(action), 'keep') AS action"),
            count("*").alias("line_count"),
            F.min(spec.id_col).alias("first_rec_id"),
        )
        .filter("action != 'keep'")
    )
