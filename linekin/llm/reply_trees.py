"""Extract the top-scoring root-to-leaf paths from reply trees and format them as training conversations.

Paths are found by pointer doubling. Each self-join doubles the distance of every message's ancestor pointer and
accumulates scores along the path, so depth d takes log2(d) joins. The pointers from all iterations are then used to
expand the selected leaves into full paths. Until text is joined in, rows carry only ids and never a whole path.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, nanvl, row_number, struct

from linekin.errors import require_positive
from linekin.llm.chat_template import format_turns, turn_range
from linekin.operators.ranking import top_n_per_group
from linekin.sources.scratch import stored

_MESSAGE_KEYS = ["tree_id", "message_id"]
_BRANCH_KEYS = ["tree_id", "branch"]
_RANGE_KEYS = ["tree_id", "turn_range"]


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return each tree's top ``branches`` paths as ``tree_id``, ``branch``, ``score``, ``text`` and ``loss_spans``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. A path's score is
    its mean message score. Branches are numbered from 1; ties are broken by longest path, then by smallest leaf id.

    A message whose parent is null, missing or itself is a root. Messages with null ids, and those in or below a cycle,
    are excluded. Duplicate ids are resolved by keeping the minimum row. A null or NaN score is treated as 0, and a
    null role or text as empty. Text is never truncated and other columns are ignored. Empty input returns no rows.
    """
    require_positive(branches=branches)
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    messages = stored(
        messages.filter("tree_id IS NOT NULL AND message_id IS NOT NULL")
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.min(struct("parent_id", "role", "text", score)).alias("row"))
        .select(*_MESSAGE_KEYS, "row.*")
    )
    resolved, pointers = _resolve_ancestors(messages)
    parents = (
        messages.filter("parent_id != message_id")
        .selectExpr("tree_id", "parent_id AS message_id")
        .distinct()
    )
    leaves = resolved.join(parents, _MESSAGE_KEYS, "left_anti").withColumn(
        "score", col("total") / col("turns")
    )
    order_by = [desc("score"), desc("turns"), "message_id"]
    top_leaves = stored(
        top_n_per_group(leaves, ["tree_id"], order_by, branches, "branch")
    )
    turns = _expand_paths(top_leaves, pointers).join(
        messages.select(*_MESSAGE_KEYS, "role", "text"), _MESSAGE_KEYS
    )
    return top_leaves.select(*_BRANCH_KEYS, "score").join(
        format_turns(turns, _BRANCH_KEYS), _BRANCH_KEYS
    )


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) to reply trees.

    Every row, including duplicates, becomes a reply to the previous row, ordered by turn (nulls first), role and text.
    Rows are numbered within each turn range, and only the per-range counts are accumulated across a conversation.
    """
    rows = conversations.select(
        col("conv_id").alias("tree_id"), turn_range(), "turn", "role", "text"
    )
    range_offset = F.sum("count").over(
        Window.partitionBy("tree_id").orderBy("turn_range")
    ) - col("count")
    offsets = stored(
        rows.groupBy(*_RANGE_KEYS)
        .count()
        .select(*_RANGE_KEYS, range_offset.alias("before"))
        .filter("before > 0")
    )
    row_in_range = row_number().over(
        Window.partitionBy(*_RANGE_KEYS).orderBy("turn", "role", "text")
    )
    position = (coalesce("before", lit(0)) + col("in_range")).cast("int")
    return (
        rows.withColumn("in_range", row_in_range)
        .join(offsets, _RANGE_KEYS, "left")
        .withColumns(
            {"score": lit(0.0), "message_id": position, "parent_id": position - 1}
        )
        .drop("turn", "turn_range", "in_range", "before")
    )


def _resolve_ancestors(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the messages that reach a root, with path length ``turns`` and score ``total``, and the pointer tables.

    Pointer table n maps each message to its ``ancestor`` 2**n levels up, if it has one.
    """
    parents = messages.selectExpr(
        "tree_id", "message_id AS parent_id", "message_id AS parent"
    )
    frontier = messages.join(parents, ["tree_id", "parent_id"], "left").selectExpr(
        *_MESSAGE_KEYS,
        "nullif(parent, message_id) AS ancestor",
        "1L AS turns",
        "score AS total",
    )
    resolved = frontier.limit(0)
    pointers = []
    previous_count = math.inf
    while True:
        frontier = stored(frontier)
        resolved = resolved.union(frontier.filter("ancestor IS NULL"))
        unresolved = frontier.filter("ancestor IS NOT NULL")
        # Each iteration resolves at least one message unless only cycles remain.
        if (unresolved_count := unresolved.count()) in (0, previous_count):
            return resolved, pointers
        previous_count = unresolved_count
        pointers.append(unresolved.select(*_MESSAGE_KEYS, "ancestor"))
        ancestors = resolved.union(unresolved).toDF(
            "tree_id", "ancestor", "next_ancestor", "turns_above", "total_above"
        )
        frontier = unresolved.join(ancestors, ["tree_id", "ancestor"]).selectExpr(
            *_MESSAGE_KEYS,
            "next_ancestor AS ancestor",
            "turns + turns_above AS turns",
            "total + total_above AS total",
        )


def _expand_paths(leaves: DataFrame, pointers: list[DataFrame]) -> DataFrame:
    """Return every message on each leaf-to-root path with its ``turn``. Each join halves the jump distance."""
    path_nodes = leaves.selectExpr(*_BRANCH_KEYS, "message_id", "turns - 1 AS turn")
    for level, ancestors in reversed(list(enumerate(pointers))):
        stack_expr = f"stack(2, message_id, turn, ancestor, turn - {2**level}) AS (message_id, turn)"
        path_nodes = (
            path_nodes.join(ancestors, _MESSAGE_KEYS, "left")
            .selectExpr(*_BRANCH_KEYS, stack_expr)
            .filter("turn >= 0")
        )
    return path_nodes
