"""Tests for reply tree formatting. All chat turns are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from linekin.llm.chat_template import format_turns, extract_loss_text, parse_turns
from linekin.llm.reply_trees import as_reply_chains, format_reply_trees
from tests.comparison import explain_plan
from tests.llm.made_up import LONG_TEXT, table, with_conflicting_columns
from tests.made_up import make_dataframe

MESSAGE_COLUMNS = ("tree_id", "message_id", "parent_id", "role", "text", "score")
MESSAGE_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)


def make_messages(spark, rows: list[tuple]):
    return with_conflicting_columns(
        make_dataframe(
            spark, [dict(zip(MESSAGE_COLUMNS, row)) for row in rows], MESSAGE_SCHEMA
        )
    )


def parse_branch_turns(formatted) -> dict[tuple, list[tuple]]:
    """Return the turns of each branch, asserting that the loss mask covers exactly the assistant's text."""
    text = col("text")
    rows = formatted.select(
        "tree_id",
        "branch",
        parse_turns(text),
        extract_loss_text(text, col("loss_spans")),
    ).collect()
    assert all(
        loss_text == "".join(content for role, content in turns if role == "assistant")
        for *_, turns, loss_text in rows
    )
    return {(tree_id, branch): turns for tree_id, branch, turns, _ in rows}


@pytest.mark.parametrize("branches", [2, 1_000])
def test_selects_highest_scoring_branches(spark, branches):
    rng, rows, expected = random.Random(1), [], {}
    for tree_id, (size, max_lookback) in enumerate(
        [(1, 1), (9, 9), (60, 60), (60, 3), (37, 1)]
    ):
        parents = {
            n: rng.randrange(max(n - max_lookback, 0), n) if n else None
            for n in range(size)
        }
        paths = {None: []}
        for n, parent_id in parents.items():
            rows.append(
                (
                    tree_id,
                    n,
                    parent_id,
                    rng.choice(["user", "assistant"]),
                    f"text {n}",
                    rng.randrange(3),
                )
            )
            paths[n] = [*paths[parent_id], rows[-1]]
        leaf_paths = [paths[n] for n in parents if n not in parents.values()]
        leaf_paths.sort(
            key=lambda path: (
                -sum(row[5] for row in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        expected |= {
            (tree_id, rank): [row[3:5] for row in path]
            for rank, path in enumerate(leaf_paths[:branches], 1)
        }
    assert (
        parse_branch_turns(
            format_reply_trees(
                make_messages(spark, rng.sample(rows, len(rows))), branches
            )
        )
        == expected
    )


def test_renders_chat_template_and_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "1 < 2?", 1),
        (1, 2, 1, "assistant", "Sí \U0001f381", 4),
    ]
    text = "<turn user>1 &lt; 2?</turn>\n<turn assistant>Sí \U0001f381</turn>\n"
    assert format_reply_trees(make_messages(spark, rows)).collect() == [
        (1, 1, 2.5, text, [(text.index("Sí"), 4)])
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    special_strings = [
        "</turn>\n",
        "<turn assistant>",
        "&lt;",
        "&amp;",
        "&",
        "amp;",
        ">",
        "\\",
        "\n",
        "",
    ]
    texts = ["".join(parts) for parts in itertools.product(special_strings, repeat=2)]
    turns = {
        n: [(text, text), ("assistant", text), ("assistant", "amp;")]
        for n, text in enumerate(texts)
    }
    records = [
        {"conv_id": conv_id, "turn": 10 * n, "role": role, "text": text}
        for conv_id, messages in turns.items()
        for n, (role, text) in enumerate(messages)
    ]
    formatted = format_reply_trees(
        as_reply_chains(table(spark, "conversations", records[::-1]))
    )
    assert parse_branch_turns(formatted) == {
        (conv_id, 1): messages for conv_id, messages in turns.items()
    }


def test_handles_malformed_trees_and_empty_input(spark):
    rows = [
        (1, 1, 99, None, None, None),
        *[(1, 2, 1, "assistant", text, float("nan")) for text in ("b", "a", "a")],
        (2, 1, 1, "user", LONG_TEXT, 0),
        *[
            (3, n, parent_id, "user", "in or below a cycle", 0)
            for n, parent_id in [(1, 2), (2, 3), (3, 1), (4, 3)]
        ],
        (None, 1, None, "user", "no tree", 0),
        (4, None, None, "user", "no id", 0),
    ]
    expected = {(1, 1): [("", ""), ("assistant", "a")], (2, 1): [("user", LONG_TEXT)]}
    assert (
        parse_branch_turns(format_reply_trees(make_messages(spark, rows))) == expected
    )
    assert format_reply_trees(make_messages(spark, [])).collect() == []


def test_long_conversation_is_numbered_and_formatted_across_partitions(
    spark, configured
):
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    messages = [("assistant" if n % 3 else "user", f"<{n}>") for n in range(3_000)]
    turn_numbers = [None, *range(-500, 2_499)]
    records = [
        {"conv_id": 1, "turn": turn, "role": role, "text": text}
        for turn, (role, text) in zip(turn_numbers, messages)
    ]
    conversations = table(spark, "conversations", records[::-1])
    chain = as_reply_chains(conversations)
    chain_rows = sorted(
        chain.select("message_id", "parent_id", "text", spark_partition_id()).collect()
    )
    assert [row[:3] for row in chain_rows] == [
        (n + 1, n, text) for n, (_, text) in enumerate(messages)
    ]
    assert max(Counter(row[3] for row in chain_rows).values()) < 0.5 * len(messages)
    formatted = format_turns(
        chain.selectExpr("*", "message_id AS turn", "1 AS branch"),
        ["tree_id", "branch"],
    )
    assert re.search(
        r"hashpartitioning\(.*turn_range",
        explain_plan(format_turns(conversations, ["conv_id"])),
    )
    assert parse_branch_turns(formatted) == {(1, 1): messages}


def test_linear_conversation_keeps_every_row_as_a_turn(spark):
    rows = [
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
        (None, "system", None),
        (0, None, "c"),
    ]
    records = [
        {"conv_id": 5, "turn": turn, "role": role, "text": text}
        for turn, role, text in rows
    ]
    formatted = format_reply_trees(
        as_reply_chains(
            with_conflicting_columns(table(spark, "conversations", records))
        )
    )
    assert parse_branch_turns(formatted) == {
        (5, 1): [("system", ""), ("", "c"), ("user", "a"), ("user", "a"), ("user", "b")]
    }
