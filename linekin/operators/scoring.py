"""Retrieval quality metrics shared by new searches and logged responses.

A result list is a row with the query's id, text and label, and ``hits``: an array of the same three
fields in rank order. The precision denominator is min(k, siblings), where ``siblings`` counts the other texts
in the query's cluster. Most clusters have only two or three texts, so dividing by k would penalize perfect retrieval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    size,
    transform,
    when,
)

from linekin.functions.ratios import safe_divide, stable_round, total
from linekin.spec import DEFAULT_SPEC, TEXT, MatchSpec

DEFAULT_K = 3
METRIC_DECIMALS = 4
SCORE_COLUMNS = (
    "returned",
    "matched",
    "siblings",
    "slots_available",
    "precision_at_k",
    "hit",
    "self_returned",
)


def verdicts(spec: MatchSpec = DEFAULT_SPEC, distinct_texts: bool = False) -> Column:
    """Return a relevance flag for each eligible hit, in rank order: true if it has the query's label.

    Hits with the query's own text are trivial matches and always excluded. ``distinct_texts`` also excludes
    duplicates of earlier hits. Without it every duplicate counts, and precision can exceed 1.
    """

    def is_eligible(hit: Column, position: Column) -> Column:
        differs_from_query = ~hit[TEXT].eqNullSafe(col(TEXT))
        return (
            differs_from_query & ~repeats_earlier_hit(hit, position)
            if distinct_texts
            else differs_from_query
        )

    return transform(
        F.filter("hits", is_eligible),
        lambda hit: hit[spec.label_col].eqNullSafe(col(spec.label_col)),
    )


def repeats_earlier_hit(hit: Column, position: Column) -> Column:
    """True if a hit before this 0-based position has the same text. Hits with null text are never duplicates."""
    return (array_position(f"hits.{TEXT}", hit[TEXT]) <= position).eqNullSafe(True)


def is_self_retrieved(spec: MatchSpec = DEFAULT_SPEC) -> Column:
    """True if any hit has the query's id. A line that cannot retrieve itself indicates a stale index."""
    return array_contains(col("hits")[spec.id_col], col(spec.id_col)).eqNullSafe(True)


def judge_relevance(
    result_lists: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    distinct_texts: bool = False,
) -> DataFrame:
    """Replace ``hits`` with relevance judgments (``verdicts``) and a ``self_returned`` flag."""
    judgments = result_lists.withColumns(
        {
            "verdicts": verdicts(spec, distinct_texts),
            "self_returned": is_self_retrieved(spec),
        }
    )
    return judgments.drop("hits")


def relevant_hits_at_k(relevance_col: str, k: Column | int) -> Column:
    """Count the relevant hits among the top ``k`` eligible hits."""
    return size(array_remove(F.slice(relevance_col, 1, k), False))


def score(judgments: DataFrame, k: Column | int = DEFAULT_K) -> DataFrame:
    """Compute per-query metrics at ``k``. If ``siblings`` is null, precision divides by the number of hits returned."""
    k = lit(k)
    returned_count = least(size("verdicts"), k)
    relevant_count = relevant_hits_at_k("verdicts", k)
    denominator = (
        when(isnull("siblings"), returned_count)
        .otherwise(least("siblings", k))
        .cast("int")
    )
    return judgments.withColumns(
        {
            "k": k,
            "returned": returned_count,
            "matched": relevant_count,
            "slots_available": denominator,
            "precision_at_k": safe_divide(relevant_count, denominator),
            "hit": relevant_count > 0,
        }
    )


def aggregate_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate scores by group. Macro- and micro-averaged precision diverge when results depend on cluster size."""
    query_count = count("*")
    queries_with_hit = count_if("hit")
    relevant_count = total("matched")
    denominator = total("slots_available")
    return scores.groupBy(*group_cols).agg(
        query_count.alias("sampled"),
        stable_round(
            safe_divide(F.sum("precision_at_k"), query_count), METRIC_DECIMALS
        ).alias("precision_at_k"),
        stable_round(safe_divide(relevant_count, denominator), METRIC_DECIMALS).alias(
            "micro_precision_at_k"
        ),
        stable_round(safe_divide(queries_with_hit, query_count), METRIC_DECIMALS).alias(
            "recall_at_k"
        ),
        queries_with_hit.alias("hits"),
        relevant_count.alias("matched_products"),
        denominator.alias("slots_available"),
        expr("count_if(siblings < k) AS slots_capped_by_ground_truth"),
        expr("count_if(NOT self_returned) AS self_not_returned"),
    )
