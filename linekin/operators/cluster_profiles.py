"""Profiling reports on labelled clusters: size distribution, noise, and how well vendor and style predict them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    median,
    struct,
)

from linekin.functions.cleaning import blank_to_null
from linekin.functions.ratios import safe_divide, total
from linekin.functions.text import tokens, vendor_style_number
from linekin.operators.joins import join_spread
from linekin.operators.search_rows import labelled
from linekin.operators.styles import filter_rows_with_style_key, majority_label_by_style
from linekin.sources.scratch import materialize
from linekin.spec import DEFAULT_SPEC, TEXT, MatchSpec


def cluster_sizes(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Count the ``lines`` and distinct ``texts`` for each label."""
    return (
        labelled(rows, spec)
        .groupBy(spec.label_col)
        .agg(count("*").alias("lines"), count_distinct(TEXT).alias("texts"))
    )


def cluster_size_stats(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row of cluster size statistics. The median is exact, as it needs only a counter per distinct size."""
    return cluster_sizes(rows, spec).agg(
        total("lines").alias("labelled_lines"),
        count("*").alias("clusters"),
        avg("lines").alias("mean_lines"),
        F.max("lines").alias("max_lines"),
        expr("avg(int(lines = 1)) AS singleton_share"),
        median("texts").alias("median_texts"),
        expr("avg(int(texts = 1)) AS one_text_share"),
    )


def slot_distribution(
    rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC, max_k: int = 10
) -> DataFrame:
    """For each k, count the clusters large enough to fill k results and compute the upper bound on precision@k."""
    stats_by_k = [
        struct(
            lit(k).alias("k"),
            expr("count(*) AS clusters"),
            expr("count_if(siblings > 0) AS eligible_clusters"),
            expr(f"count_if(siblings >= {k}) AS filling_clusters"),
            expr(f"sum(least(siblings, {k})) AS filled_slots"),
        )
        for k in range(1, max_k + 1)
    ]
    sibling_counts = cluster_sizes(rows, spec).selectExpr("texts - 1 AS siblings")
    return (
        sibling_counts.agg(array(*stats_by_k).alias("sizes"))
        .select(inline("sizes"))
        .withColumn("filling_share", safe_divide("filling_clusters", "clusters"))
        .withColumn(
            "naive_ceiling", safe_divide("filled_slots", expr("k * eligible_clusters"))
        )
        .drop("filled_slots")
    )


def style_purity(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Evaluate vendor plus style as a match key, in one row: clusters it resolves alone and those it would merge."""
    groups = (
        labelled(rows, spec)
        .groupBy(
            col(spec.label_col).alias("label"), vendor_style_number(spec).alias("vsn")
        )
        .count()
        .groupingSets([["label"], ["vsn"]], "label", "vsn")
        .agg(F.sum("count").alias("lines"), count("*").alias("partners"))
    )
    is_multi_line = expr("label IS NOT NULL AND lines > 1")
    maps_to_one = expr("partners = 1")
    return groups.agg(
        count_if(is_multi_line).alias("multi_line_clusters"),
        count_if(is_multi_line & maps_to_one).alias("one_vsn_clusters"),
        count_if(is_multi_line & ~maps_to_one).alias("multi_vsn_clusters"),
        safe_divide(
            count_if(is_multi_line & maps_to_one), count_if(is_multi_line)
        ).alias("one_vsn_share"),
        count("vsn").alias("vsn_count"),
        count_if(isnotnull("vsn") & ~maps_to_one).alias("spanning_vsns"),
        expr("nvl(max(if(vsn IS NULL, 0, partners)), 0) AS max_clusters_per_vsn"),
    )


def find_multi_label_styles(
    rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return vendor styles with multiple labels, where an exact match would merge clusters."""
    return (
        majority_label_by_style(rows, spec)
        .filter("cluster_count > 1")
        .select(
            *spec.style_key,
            "cluster_count",
            col("voters").alias("line_count"),
            "main_label",
            expr("voters - votes AS minority_lines"),
        )
    )


def find_reused_styles(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return style numbers used by more than one vendor."""
    return (
        filter_rows_with_style_key(rows, spec)
        .groupBy(spec.style_col)
        .agg(
            count_distinct(spec.vendor_col).alias("vendor_count"),
            count("*").alias("line_count"),
            count_distinct(blank_to_null(spec.label_col)).alias("cluster_count"),
        )
        .filter("vendor_count > 1")
    )


def description_variation(
    catalogue: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return clusters with multiple descriptions, with the number of tokens common to all of those descriptions."""
    descriptions = materialize(
        labelled(catalogue, spec)
        .groupBy(spec.label_col, col(spec.description_col).alias("description"))
        .agg(count("*").alias("products"), F.sum("source_row_count").alias("lines"))
    )
    clusters = descriptions.groupBy(spec.label_col).agg(
        F.sum("products").alias("product_count"),
        F.sum("lines").alias("line_count"),
        count("description").alias("description_count"),
    )
    token_counts = (
        descriptions.select(
            spec.label_col,
            explode(array_distinct(tokens("description"))).alias("token"),
        )
        .groupBy(spec.label_col, "token")
        .agg(count("*").alias("description_count"))
        .groupBy(spec.label_col, "description_count")
        .agg(count("*").alias("shared_tokens"))
    )
    joined = clusters.filter("description_count > 1").join(
        token_counts, [spec.label_col, "description_count"], "left"
    )
    return joined.select(*clusters.columns, "shared_tokens").fillna(0)


def find_conflicting_labels(
    rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """For each text with multiple labels, count the lines per label and flag the label that deduplication keeps."""
    label_counts = materialize(
        labelled(rows, spec)
        .groupBy(TEXT, spec.label_col)
        .agg(count("*").alias("line_count"), F.min(spec.id_col).alias("first_rec_id"))
    )
    labels_per_text = label_counts.groupBy(TEXT).agg(
        count("*").alias("labels"), F.min(spec.label_col).alias("kept")
    )
    return join_spread(
        label_counts, labels_per_text.filter("labels > 1"), [TEXT]
    ).select(
        *label_counts.columns, (col(spec.label_col) == col("kept")).alias("is_kept")
    )
