"""Column expressions for building a line's text key, tokenising it and computing token set similarity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
    xxhash64,
)

from linekin.functions.cleaning import is_in_ignore_case
from linekin.functions.ratios import safe_divide
from linekin.spec import TEXT, MatchSpec

# The text format: "field: value | field: value".
FRAGMENT_SEPARATOR = " | "
NAME_SEPARATOR = ": "
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def format_fragment(field_name: str, value: Column | str) -> Column:
    """Return ``field_name: value``, or null for a null value. The field name gives a model context for raw codes."""
    return concat(lit(field_name.lower() + NAME_SEPARATOR), value)


def build_labelled_text(values: Mapping[str, Column | str]) -> Column:
    """Concatenate the fragments of all non-null ``values`` in order. Return an empty string if there are none."""
    return concat_ws(
        FRAGMENT_SEPARATOR,
        *[format_fragment(name, value) for name, value in values.items()],
    )


def tokens(value: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens, keeping duplicates. Return an empty array for null input."""
    return regexp_extract_all(lower(coalesce(value, lit(""))), lit(TOKEN_PATTERN), 0)


def field_tokens(spec: MatchSpec, field_names: Iterable[str] | None = None) -> Column:
    """Tokenise the field values in the text of a search row or product, optionally limited to ``field_names``.

    Field names are not tokenised because they appear in every text and would inflate similarity.
    """
    return tokens(_concat_field_values(spec, field_names))


def tier_texts(spec: MatchSpec) -> dict[str, Column]:
    """Return each tier's concatenated values, keyed by tier name. Strings are cheaper to shuffle than token arrays."""
    return {tier.name: _concat_field_values(spec, tier.fields) for tier in spec.tiers}


def tier_token_sets(spec: MatchSpec, from_texts: bool = False) -> dict[str, Column]:
    """Return distinct tokens by tier name, from the fields or, if ``from_texts``, from ``tier_texts`` columns."""
    return {
        name: array_distinct(tokens(name if from_texts else text))
        for name, text in tier_texts(spec).items()
    }


def token_hashes(token_list: Column | str) -> Column:
    """Convert tokens to 64-bit hashes, which are cheaper to shuffle and intersect."""
    return transform(token_list, lambda token: xxhash64(token))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays, or 0 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return safe_divide(intersection_size, size(left) + size(right) - intersection_size)


def vendor_style_number(spec: MatchSpec) -> Column:
    """Concatenate vendor and style into the VSN. Nulls are skipped, so two nulls produce an empty string."""
    return concat_ws("|", *spec.style_key)


def _concat_field_values(spec: MatchSpec, field_names: Iterable[str] | None) -> Column:
    selected_fields = [
        name for name in spec.text_fields if field_names is None or name in field_names
    ]
    return concat_ws(" ", *[_value_in_text(spec, name) for name in selected_fields])


def _value_in_text(spec: MatchSpec, field_name: str) -> Column | str:
    """Return the field's value, or null if the gate condition excluded it from the text.

    The gated column always keeps its value for filtering, so inclusion has to be checked against the text.
    """
    gate = spec.gate
    if gate is None or field_name != gate.field:
        return field_name
    is_in_text = contains(TEXT, format_fragment(field_name, field_name))
    if gate.flag in spec.cleaned_fields:
        is_in_text = is_in_ignore_case(gate.flag, [gate.open_on]) & is_in_text
    return when(is_in_text, col(field_name))
