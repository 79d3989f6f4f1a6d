"""Column expressions for cleaning blanks and placeholders, and detecting shifted columns from invalid scores."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trim, when

# An unsigned decimal number. Unlike $, \z rejects a trailing newline.
NUMBER_PATTERN = r"\A[0-9]+([.][0-9]+)?\z"
# The format of a three-letter country code.
COUNTRY_CODE_PATTERN = r"\A[A-Z]{3}\z"
# Marks a name in the merchandise hierarchy as "do not use".
RETIRED_MARKER = "DNU"

_MAX_CASE_VARIANT_LENGTH = 8


def is_not_blank(col_name: str) -> Column:
    """True if the value contains a non-space character. Never null."""
    return expr(
        f"{_quote_identifier(col_name)} IS NOT NULL AND trim({_quote_identifier(col_name)}) != ''"
    )


def blank_to_null(col_name: str) -> Column:
    """Replace blank values with null, leaving other values untrimmed."""
    return when(is_not_blank(col_name), col(col_name))


def is_in_ignore_case(col_name: str, words: Iterable[str]) -> Column:
    """True if the trimmed value equals one of ``words``, ignoring case. Null for null input."""
    return expr(_in_ignore_case_sql(col_name, tuple(words)))


def has_value(col_name: str, placeholders: Iterable[str]) -> Column:
    """True if the value is not null, blank or a placeholder. Never null."""
    return expr(
        f"{_quote_identifier(col_name)} IS NOT NULL AND NOT {_in_ignore_case_sql(col_name, ('', *placeholders))}"
    )


def clean_value(col_name: str, placeholders: Iterable[str]) -> Column:
    """Return the trimmed value, or null if it is empty or equals a placeholder."""
    return expr(
        f"if({_in_ignore_case_sql(col_name, ('', *placeholders))}, NULL, trim({_quote_identifier(col_name)}))"
    )


def is_number(value: Column) -> Column:
    """True if the entire value is an unsigned decimal number. Null for null input."""
    return value.rlike(NUMBER_PATTERN)


def is_shifted(score_col: str) -> Column:
    """True if the score column contains a non-numeric value. Never null.

    Malformed quoting shifts the remaining values of a line one column to the right. The score is the only
    trailing column with a strict format, so it is used to detect the shift. A blank score is valid.
    """
    return is_not_blank(score_col) & ~is_number(trim(score_col))


def is_country_code(value: Column) -> Column:
    """True if the value is exactly three uppercase letters. Null for null input."""
    return value.rlike(COUNTRY_CODE_PATTERN)


def _in_ignore_case_sql(col_name: str, words: tuple[str, ...]) -> str:
    """Build a case-insensitive SQL ``IN`` predicate for ``words``.

    This runs on a dozen columns per row. Matching against all case variants of a few short words takes half
    the time of lowercasing the value first, so ``lower`` is only used if a word is long or non-ASCII.
    """
    if not words:
        return "false"
    value_sql = f"trim({_quote_identifier(col_name)})"
    if all(word.isascii() and len(word) <= _MAX_CASE_VARIANT_LENGTH for word in words):
        accepted_values = {
            "".join(letters)
            for word in words
            for letters in product(*zip(word.lower(), word.upper()))
        }
    else:
        value_sql, accepted_values = f"lower({value_sql})", {
            word.lower() for word in words
        }
    return f"({value_sql} IN ({', '.join(_quote_literal(word) for word in sorted(accepted_values))}))"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
