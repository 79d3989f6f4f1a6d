r"""Repair the most common column shift.

A backslash-escaped inch mark terminates a quoted description early: 12" WOK, RED is parsed as the
description 12\" with the remainder in the next column, shifting all later values one column right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, regexp_replace, trim

from linekin.functions.cleaning import is_number, is_shifted
from linekin.spec import DEFAULT_SPEC, MatchSpec


def repair_shifted_lines(lines: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the repairable lines, with the description reassembled and later values shifted back left.

    The record's final value was lost during parsing, so the last source column is null.
    """
    overflow_col, *trailing_cols = _columns_after_description(lines, spec)
    description = concat_ws(
        "",
        regexp_replace(spec.description_col, r'\\"\z', '"'),
        regexp_replace(overflow_col, r'"\z', ""),
    )
    realigned_cols = dict(
        zip(
            [overflow_col, *trailing_cols],
            [*map(col, trailing_cols), lit(None).cast("string")],
            strict=True,
        )
    )
    return lines.filter(_is_repairable(lines, spec)).withColumns(
        {spec.description_col: description, **realigned_cols}
    )


def get_unrepairable_lines(
    lines: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the shifted lines that are malformed in some other way, unchanged."""
    return lines.filter(is_shifted(spec.score_col) & ~_is_repairable(lines, spec))


def _is_repairable(lines: DataFrame, spec: MatchSpec) -> Column:
    """True if a shifted line's description ends with an escaped quote and its score is one column to the right."""
    trailing_cols = _columns_after_description(lines, spec)
    shifted_score_col = trailing_cols[trailing_cols.index(spec.score_col) + 1]
    matches_pattern = col(spec.description_col).endswith('\\"') & is_number(
        trim(shifted_score_col)
    )
    return is_shifted(spec.score_col) & coalesce(matches_pattern, lit(False))


def _columns_after_description(lines: DataFrame, spec: MatchSpec) -> list[str]:
    """List the columns after the description, except the label, which is joined after parsing and never shifts."""
    source_cols = [name for name in lines.columns if name != spec.label_col]
    return source_cols[source_cols.index(spec.description_col) + 1 :]
