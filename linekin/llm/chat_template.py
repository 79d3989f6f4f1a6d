"""A chat template that round-trips losslessly, with a loss mask over assistant messages.

Each turn is ``<turn role>text</turn>`` followed by a newline. In roles and texts, ``&``, ``<`` and ``>`` are escaped
as character entities, so message content cannot inject turn delimiters or tokenizer control tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from linekin.llm.corpus import null_to_empty

LOSS_ROLE = "assistant"

_OPEN = "<turn "
_ROLE_END = ">"
_CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_TURNS_PER_CHUNK = 64


def format_turns(turns: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Format each group of (``turn``, ``role``, ``text``) rows as one ``text``. Turn numbers must be unique per group.

    ``loss_spans`` holds the zero-based ``start`` and the ``length`` of each assistant message, in code points. Turns
    are formatted in chunks, so only the formatted chunks of a long conversation are combined in a single task.
    """
    open_tag = concat(lit(_OPEN), escape(null_to_empty("role")), lit(_ROLE_END))
    body = escape(null_to_empty("text"))
    escaped_turns = turns.select(
        *group_cols,
        "turn",
        turn_range(),
        "role",
        open_tag.alias("opening"),
        body.alias("body"),
    )
    running_window = (
        Window.partitionBy(*group_cols, "turn_range")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_end = F.sum(length("opening") + length("body") + len(_CLOSE)).over(
        running_window
    )
    span = struct(
        (turn_end - len(_CLOSE) - length("body")).alias("start"),
        length("body").alias("length"),
    )
    formatted_turn = struct(
        "turn", concat("opening", "body", lit(_CLOSE)).alias("text")
    )
    chunks = (
        escaped_turns.withColumn("span", span)
        .groupBy(*group_cols, "turn_range")
        .agg(
            array_join(sort_array(collect_list(formatted_turn))["text"], "").alias(
                "text"
            ),
            sort_array(collect_list(when(col("role") == LOSS_ROLE, col("span")))).alias(
                "spans"
            ),
        )
    )
    offset = F.sum(length("text")).over(
        Window.partitionBy(*group_cols).orderBy("turn_range")
    ) - length("text")
    shifted_spans = transform(
        "spans", lambda span: span.withField("start", span["start"] + col("offset"))
    )
    return (
        chunks.withColumn("offset", offset)
        .groupBy(*group_cols)
        .agg(
            sort_array(
                collect_list(struct("turn_range", "text", shifted_spans.alias("spans")))
            ).alias("parts")
        )
        .select(
            *group_cols,
            array_join("parts.text", "").alias("text"),
            flatten("parts.spans").alias("loss_spans"),
        )
    )


def turn_range() -> Column:
    """Return the chunk index for a row's turn number. Chunk order follows turn order."""
    return floor(col("turn") / _TURNS_PER_CHUNK).alias("turn_range")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, _ROLE_END, 1), lit(len(_OPEN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, _ROLE_END, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    span_texts = transform(
        loss_spans, lambda span: substr(formatted, span["start"] + 1, span["length"])
    )
    return unescape(array_join(span_texts, ""))


def escape(text: Column) -> Column:
    for char, entity in _ESCAPES:
        text = replace(text, lit(char), lit(entity))
    return text


def unescape(text: Column) -> Column:
    for char, entity in reversed(_ESCAPES):
        text = replace(text, lit(entity), lit(char))
    return text
