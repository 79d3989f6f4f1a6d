"""Build search rows from raw lines: filter out malformed lines, clean values and derive the text key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from linekin.errors import require_choice
from linekin.functions.cleaning import (
    clean_value,
    has_value,
    is_not_blank,
    is_shifted,
    is_in_ignore_case,
)
from linekin.functions.ratios import total
from linekin.functions.text import build_labelled_text
from linekin.spec import DEFAULT_SPEC, TEXT, MatchSpec

QUARANTINE = "quarantine"
DROP = "drop"
KEEP = "keep"
MALFORMED_MODES = (QUARANTINE, DROP, KEEP)


def get_shifted_lines(lines: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the lines whose fields were shifted by broken quoting, unmodified."""
    return lines.filter(is_shifted(spec.score_col))


def sound_lines(lines: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the lines with no shifted fields, unmodified."""
    return lines.filter(~is_shifted(spec.score_col))


def is_usable(spec: MatchSpec) -> Column:
    """Check that a raw line has an id and yields a non-empty text. A label is not required."""
    has_text_checks = [
        (
            has_value(name, spec.placeholders)
            if condition is None
            else has_value(name, spec.placeholders) & condition
        )
        for name, condition in _text_field_conditions(spec).items()
    ]
    return is_not_blank(spec.id_col) & reduce(operator.or_, has_text_checks)


def is_indexable(spec: MatchSpec) -> Column:
    """Check that a raw line is usable and not shifted, so it can become a search row."""
    return ~is_shifted(spec.score_col) & is_usable(spec)


def clean_lines(
    lines: DataFrame, spec: MatchSpec = DEFAULT_SPEC, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the cleaned search columns of every line, followed by the pass-through ``carry`` columns.

    The id and label are unchanged. ``spec.gate`` excludes a value from the text only, where its presence
    would leak the flag; the column itself keeps the value for filtering.
    """
    spec.require_columns(lines.columns)
    cleaned = lines.withColumns(
        {name: clean_value(name, spec.placeholders) for name in spec.cleaned_fields}
    )
    text_values = {
        name: name if condition is None else when(condition, col(name))
        for name, condition in _text_field_conditions(spec).items()
    }
    return cleaned.withColumn(TEXT, build_labelled_text(text_values)).selectExpr(
        *[f"`{name}`" for name in (*spec.search_columns, *carry)]
    )


def build_search_rows(
    lines: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    on_malformed: str = QUARANTINE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one cleaned row per usable line, without deduplicating. Only 'keep' mode includes shifted lines."""
    require_choice("on_malformed", on_malformed, MALFORMED_MODES)
    spec.require_columns(lines.columns)
    is_accepted = is_usable(spec) if on_malformed == KEEP else is_indexable(spec)
    return clean_lines(lines.filter(is_accepted), spec, carry)


def labelled(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the rows that have a cluster label."""
    return rows.filter(is_not_blank(spec.label_col))


def reconcile_line_counts(
    lines: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count lines by outcome for each of the three ``on_malformed`` modes, in a single pass."""
    spec.require_columns(lines.columns)
    flagged = lines.select(
        when(is_usable(spec), col(spec.id_col)).alias("usable_id"),
        is_shifted(spec.score_col).alias("shifted"),
        is_not_blank(spec.label_col).alias("labelled"),
    )
    per_id = flagged.groupBy("usable_id").agg(
        count("*").alias("all_lines"),
        count_if("labelled").alias("all_labelled"),
        expr("count_if(NOT shifted) AS sound_lines"),
        expr("count_if(NOT shifted AND labelled) AS sound_labelled"),
    )

    def build_mode_counts(mode: str) -> Column:
        col_prefix = "all" if mode == KEEP else "sound"
        return struct(
            lit(mode).alias("on_malformed"),
            total("all_lines").alias("bronze"),
            total(f"{col_prefix}_lines").alias("admitted"),
            total(f"{col_prefix}_lines", isnotnull("usable_id")).alias("indexable"),
            expr(
                f"count_if(usable_id IS NOT NULL AND {col_prefix}_lines > 0) AS distinct_ids"
            ),
            total(f"{col_prefix}_labelled", isnotnull("usable_id")).alias("labelled"),
        )

    mode_counts = per_id.agg(
        array(*map(build_mode_counts, MALFORMED_MODES)).alias("modes")
    ).select(inline("modes"))
    return mode_counts.selectExpr(
        "on_malformed",
        "bronze",
        "bronze - admitted AS malformed",
        f"if(on_malformed = '{QUARANTINE}', bronze - admitted, 0) AS quarantined",
        "admitted - indexable AS dropped_unusable",
        "indexable",
        "distinct_ids",
        "labelled",
        "distinct_ids = indexable AS ids_unique",
    )


def _text_field_conditions(spec: MatchSpec) -> dict[str, Column | None]:
    """Map each text field, in order, to the condition for including it in the text, or None if unconditional."""
    gate = spec.gate
    return {
        name: (
            is_in_ignore_case(gate.flag, [gate.open_on]).eqNullSafe(True)
            if gate and name == gate.field
            else None
        )
        for name in spec.text_fields
    }
