"""Evaluate logged responses from an external search service, whose hits contain only ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from linekin.functions.ratios import safe_divide
from linekin.operators import scoring
from linekin.operators.joins import join_spread
from linekin.operators.search import ANN
from linekin.operators.search_rows import labelled
from linekin.sources.scratch import materialize
from linekin.spec import DEFAULT_SPEC, TEXT, VARIANT, MatchSpec


def build_result_lists(
    responses: DataFrame, search_rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build one result list per distinct response, enriched with texts and labels from ``search_rows``.

    Null and unknown ids keep their position in the list, with null text and label. The query id is
    prepended at position 0 so the same join also looks up the query line.
    """
    row_lookup = search_rows.groupBy(spec.id_col).agg(
        F.min(struct(TEXT, spec.label_col)).alias("row")
    )
    ids = array_prepend(coalesce(col("hits")[spec.id_col], array()), col(spec.id_col))
    exploded_ids = responses.select(
        "response_id",
        VARIANT,
        coalesce("query_type", lit(ANN)).alias("query_type"),
        posexplode(ids).alias("place", spec.id_col),
    )
    ranked_entry = struct("place", spec.id_col, f"row.{TEXT}", f"row.{spec.label_col}")
    result_lists = (
        join_spread(exploded_ids, row_lookup, [spec.id_col], "left")
        .groupBy("response_id", VARIANT, "query_type")
        .agg(sort_array(collect_set(ranked_entry)).alias("places"))
    )
    query_cols = [col("places")[0][name].alias(name) for name in spec.hit_columns]
    return result_lists.select(
        "*", *query_cols, F.slice("places", 2, size("places")).alias("hits")
    ).drop("places")


def judge_responses(
    responses: DataFrame, search_rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the responses to labelled queries, with ``verdicts``, ``distinct_verdicts`` and ``siblings``."""
    result_lists = labelled(build_result_lists(responses, search_rows, spec), spec)
    result_lists = result_lists.withColumn(
        "distinct_verdicts", scoring.verdicts(spec, distinct_texts=True)
    )
    sibling_counts = (
        labelled(search_rows, spec)
        .groupBy(spec.label_col)
        .agg((count_distinct(TEXT) - 1).alias("siblings"))
    )
    return join_spread(
        materialize(scoring.judge_relevance(result_lists, spec).drop(TEXT)),
        sibling_counts,
        [spec.label_col],
    )


def precision_recall_by_k(judgments: DataFrame, max_k: int = 10) -> DataFrame:
    """Compute recall and three precision metrics at each k, over queries whose cluster contains another text."""
    judgments_by_k = judgments.filter("siblings > 0").withColumn(
        "k", explode(sequence(lit(1), lit(max_k)))
    )
    k = col("k")
    return (
        scoring.score(judgments_by_k, k)
        .groupBy(VARIANT, "k")
        .agg(
            count("*").alias("sampled"),
            avg("precision_at_k").alias("precision_at_k"),
            avg(col("matched") / k).alias("naive_precision"),
            avg(
                scoring.relevant_hits_at_k("distinct_verdicts", k)
                / col("slots_available")
            ).alias("distinct_precision"),
            (count_if("hit") / count("*")).alias("recall_at_k"),
        )
    )


def measure_duplicate_hits(
    responses: DataFrame,
    search_rows: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    top_k: int = 5,
) -> DataFrame:
    """Count, per variant, how many of the first ``top_k`` hits duplicate an earlier text in the same result list."""
    top_results = build_result_lists(
        responses.withColumn("hits", F.slice("hits", 1, top_k)), search_rows, spec
    )
    hit_counts = top_results.select(
        VARIANT,
        size("hits").alias("filled"),
        size(F.filter("hits", scoring.repeats_earlier_hit)).alias("wasted"),
    )
    return hit_counts.groupBy(VARIANT).agg(
        count("*").alias("responses"),
        F.sum("filled").alias("filled_slots"),
        F.sum("wasted").alias("wasted_slots"),
        safe_divide(F.sum("wasted"), F.sum("filled")).alias("wasted_share"),
        count_if((col("filled") == top_k) & (col("wasted") == top_k - 1)).alias(
            "fully_crowded"
        ),
    )
