"""Metadata filters. A filter is an array of conditions, each a field name and its allowed values.

Filters are stored as data, so each query in a batch can have its own and values never need escaping.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    size,
    when,
)

from linekin.errors import ConfigError
from linekin.functions.ratios import total
from linekin.operators.joins import adaptive_join
from linekin.operators.reshape import cells
from linekin.sources.scratch import materialize
from linekin.spec import DEFAULT_SPEC, MatchSpec

CONDITIONS = "conditions"


def build_filters(
    values: Mapping[str, str | Sequence[str] | None], spec: MatchSpec = DEFAULT_SPEC
) -> list[dict]:
    """Build a filter from ``{field: value or values}``. Raise ``ConfigError`` if a field is not filterable."""
    unknown_fields = sorted(set(values) - set(spec.filter_fields))
    if unknown_fields:
        raise ConfigError(f"not filter fields: {', '.join(unknown_fields)}")
    return [
        {
            "field_name": name,
            "allowed": [allowed] if isinstance(allowed, str) else list(allowed or ()),
        }
        for name, allowed in values.items()
    ]


def with_conditions(requests: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Add a ``conditions`` column (``filters`` without empty values or conditions) and a ``rejected`` flag.

    A request that references an unknown field is rejected, because ignoring the condition would
    silently return unfiltered rows.
    """
    cleaned = expr("""filter(
            transform(filters, c -> struct(c.field_name AS field_name, filter(c.allowed, v -> v != '') AS allowed)),
            c -> size(c.allowed) > 0
        )""")
    has_unknown_field = exists(
        CONDITIONS,
        lambda c: ~c["field_name"].isin(*spec.filter_fields).eqNullSafe(True),
    )
    return requests.withColumn(CONDITIONS, coalesce(cleaned, array())).withColumn(
        "rejected", has_unknown_field
    )


def as_predicate(conditions: Iterable[Mapping]) -> Column:
    """Convert a static filter to a column predicate that Spark can push down to a scan. Nulls never match."""
    return reduce(
        operator.and_,
        [col(c["field_name"]).isin(c["allowed"]) for c in conditions],
        lit(True),
    )


def passes(fields: Sequence[str]) -> Column:
    """Return a predicate that is true where the row's ``fields`` satisfy all ``conditions``. Nulls never match."""

    def is_satisfied(condition: Column) -> Column:
        value = coalesce(
            *[when(condition["field_name"] == name, col(name)) for name in fields]
        )
        return array_contains(condition["allowed"], value).eqNullSafe(True)

    return forall(CONDITIONS, is_satisfied) if fields else size(CONDITIONS) == 0


def count_filter_matches(
    requests: DataFrame, rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Validate each request's filter and count the ``rows`` that match it.

    Rows are pre-aggregated by combination of filter values. Each request is joined only to the
    combinations that satisfy its first condition.
    """
    fields = spec.filter_fields
    group_counts = materialize(rows.groupBy(*fields).agg(count("*").alias("lines")))
    validated = with_conditions(requests.select("request_id", "filters"), spec)
    first_condition_values = validated.filter(
        f"NOT rejected AND size({CONDITIONS}) > 0"
    ).selectExpr(
        "request_id",
        CONDITIONS,
        f"get({CONDITIONS}, 0).field_name AS field_name",
        f"explode(array_distinct(get({CONDITIONS}, 0).allowed)) AS field_value",
    )
    unpivoted = cells(group_counts, fields, keep=group_counts.columns)
    match_counts = (
        adaptive_join(unpivoted, first_condition_values, ["field_name", "field_value"])
        .filter(passes(fields))
        .groupBy("request_id")
        .agg(F.sum("lines").alias("passing"))
    )
    requests_with_counts = validated.join(
        match_counts, "request_id", "left"
    ).withColumn("all_lines", group_counts.agg(total("lines")).scalar())
    return requests_with_counts.selectExpr(
        "request_id",
        f"if(rejected, 'rejected', if(size({CONDITIONS}) = 0, 'unfiltered', 'filtered')) AS status",
        f"size({CONDITIONS}) AS {CONDITIONS}",
        "CASE status WHEN 'unfiltered' THEN all_lines WHEN 'filtered' THEN nvl(passing, 0) END AS matching_lines",
        "matching_lines < all_lines AS narrows",
    )
