"""Deduplicate search rows into products, one per distinct text, and track lineage to the source rows.

The same text recurs across many orders. Deduplication avoids embedding it repeatedly and keeps
duplicates from filling result lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    greatest,
    lit,
    sha2,
    sort_array,
    unhex,
)

from linekin.functions.cleaning import blank_to_null
from linekin.functions.ratios import total
from linekin.operators.joins import join_spread
from linekin.operators.ranking import top_n_per_group
from linekin.spec import DEFAULT_SPEC, TEXT, MatchSpec

MAX_SOURCE_IDS = 20


def products(search_rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row per text, with the minimum id, label and field values and the source row count.

    Every aggregate is a minimum, maximum or count. The result therefore does not depend on row order,
    and partial aggregation reduces even the most frequent text to one row per task before the shuffle.
    """
    return _aggregate_by_key(search_rows, [TEXT], spec)


def deduplicate_rows(
    search_rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the deduplicated table: ``products`` with each product's smallest source ids in ``source_rec_ids``.

    Ids are capped at ``MAX_SOURCE_IDS`` before they are collected, so no task holds all ids of a text. The shuffle
    key is a SHA-256 digest of the text, which is a fraction of its size and can be sorted by its leading bytes.
    """
    hashed = search_rows.withColumn("digest", unhex(sha2(TEXT, 256)))
    capped_ids = top_n_per_group(
        hashed.select("digest", spec.id_col).distinct(),
        ["digest"],
        [spec.id_col],
        MAX_SOURCE_IDS,
    )
    lineage = capped_ids.groupBy("digest").agg(
        sort_array(collect_list(spec.id_col)).alias("source_rec_ids")
    )
    return _select_output_columns(
        _aggregate_by_key(hashed, ["digest"], spec, *_min_aggregates(TEXT)).join(
            lineage.hint("merge"), "digest"
        ),
        spec,
    )


def merge_deduplicated(
    existing: DataFrame,
    incoming: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    touched_only: bool = False,
) -> DataFrame:
    """Merge two deduplicated tables, equivalent to running ``deduplicate_rows`` on their combined source rows.

    With ``touched_only``, return only the texts present in ``incoming``.
    """
    source_ids = sort_array(array_distinct(flatten(collect_list("source_rec_ids"))))
    merged = (
        existing.withColumn("is_wanted", lit(not touched_only))
        .unionByName(incoming.withColumn("is_wanted", lit(True)))
        .groupBy(TEXT)
        .agg(
            *_min_aggregates(spec.id_col, spec.label_col, *spec.cleaned_fields),
            F.sum("source_row_count").alias("source_row_count"),
            F.slice(source_ids, 1, MAX_SOURCE_IDS).alias("source_rec_ids"),
            (bool_or("label_ambiguous") | _has_label_conflict(spec)).alias(
                "label_ambiguous"
            ),
            bool_or("is_wanted").alias("is_wanted"),
        )
        .filter("is_wanted")
    )
    return _select_output_columns(merged, spec)


def audit_deduplication(
    catalogue: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row of deduplication metrics, including whether the ids can serve as a primary key."""
    source_row_count = total("source_row_count")
    product_count = count("*")
    distinct_id_count = count_distinct(spec.id_col)
    return catalogue.agg(
        source_row_count.alias("source_rows"),
        product_count.alias("dedupe_rows"),
        distinct_id_count.alias("distinct_ids"),
        count(spec.label_col).alias("labelled"),
        count_if("label_ambiguous").alias("label_ambiguous"),
        F.round(source_row_count / greatest(product_count, lit(1)), 2).alias(
            "collapse_ratio"
        ),
        (distinct_id_count == product_count).alias("ids_unique"),
    )


def map_lines_to_products(
    search_rows: DataFrame, deduplicated: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Map every search row to its deduplicated product, including rows beyond the ``source_rec_ids`` cap."""
    product_lookup = deduplicated.select(
        TEXT,
        col(spec.id_col).alias("product_rec_id"),
        col(spec.label_col).alias("product_label"),
        "source_row_count",
        array_max("source_rec_ids").alias("last_listed_id"),
    )
    return join_spread(
        search_rows.select(spec.id_col, TEXT), product_lookup, [TEXT]
    ).select(
        spec.id_col,
        "product_rec_id",
        "product_label",
        "source_row_count",
        (col(spec.id_col) <= col("last_listed_id")).alias("in_capped_list"),
    )


def _aggregate_by_key(
    df: DataFrame, key_cols: list[str], spec: MatchSpec, *extra_aggregates: Column
) -> DataFrame:
    return (
        df.withColumn(spec.label_col, blank_to_null(spec.label_col))
        .groupBy(*key_cols)
        .agg(
            *_min_aggregates(spec.id_col, spec.label_col),
            count("*").alias("source_row_count"),
            *_min_aggregates(*spec.cleaned_fields),
            _has_label_conflict(spec).alias("label_ambiguous"),
            *extra_aggregates,
        )
    )


def _min_aggregates(*columns: str) -> list[Column]:
    return [expr(f"min(`{name}`) AS `{name}`") for name in columns]


def _has_label_conflict(spec: MatchSpec) -> Column:
    return ~F.min(spec.label_col).eqNullSafe(F.max(spec.label_col))


def _select_output_columns(df: DataFrame, spec: MatchSpec) -> DataFrame:
    leading_cols = [
        TEXT,
        spec.id_col,
        spec.label_col,
        "source_row_count",
        "source_rec_ids",
    ]
    return df.select(*leading_cols, *spec.cleaned_fields, "label_ambiguous")
