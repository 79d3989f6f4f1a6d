"""Matching on vendor and style: exact, by an added suffix, or within an edit distance of two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    min_by,
    reverse,
    sequence,
    sort_array,
    struct,
)

from linekin.functions.cleaning import is_not_blank
from linekin.functions.ratios import (
    safe_divide_decimal,
    count_pairs,
    safe_divide,
    total,
)
from linekin.operators.joins import (
    PAIRED_ROWS_PER_SLICE,
    join_spread,
    get_shuffle_partitions,
)
from linekin.operators.search_rows import labelled
from linekin.sources.scratch import materialize, stored
from linekin.spec import DEFAULT_SPEC, TEXT, MatchSpec

MIN_ROOT_LENGTH = 4
MAX_EDITS = 2

_SHORT_STYLE_LENGTH = 30
# A long style has at least three full segments of each of these widths.
_SEGMENT_WIDTHS = (2, 4, 10)


def filter_rows_with_style_key(
    rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the rows that have both a vendor and a style."""
    return rows.dropna(subset=list(spec.style_key))


def distinct_style_keys(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the distinct non-null (vendor, style) keys."""
    return filter_rows_with_style_key(rows.select(*spec.style_key).distinct(), spec)


def assign_style_groups(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Assign each row to a group by vendor and style. A row missing either forms a singleton group."""
    groups = (
        filter_rows_with_style_key(rows, spec)
        .groupBy(*spec.style_key)
        .agg(
            F.min(spec.id_col).alias("id"),
            count("*").alias("lines"),
            count_distinct(TEXT).alias("texts"),
        )
    )
    return join_spread(
        rows.select(spec.id_col, *spec.style_key), groups, spec.style_key, "left"
    ).select(
        spec.id_col,
        *spec.style_key,
        coalesce("id", spec.id_col).alias("group_id"),
        expr("nvl(lines, 1) AS group_lines"),
        expr("nvl(texts, 1) AS group_texts"),
    )


def majority_label_by_style(
    rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the most frequent label per labelled vendor and style as ``main_label``. Ties go to the smallest label."""
    label_counts = (
        filter_rows_with_style_key(labelled(rows, spec), spec)
        .groupBy(*spec.style_key, spec.label_col)
        .count()
    )
    return label_counts.groupBy(*spec.style_key).agg(
        min_by(spec.label_col, struct(-col("count"), spec.label_col)).alias(
            "main_label"
        ),
        F.max("count").alias("votes"),
        F.sum("count").alias("voters"),
        count("*").alias("cluster_count"),
    )


def suggest_labels(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return each unlabelled row with the majority label of its vendor and style, and the vote counts."""
    unlabelled = rows.filter(~is_not_blank(spec.label_col)).select(
        spec.id_col, *spec.style_key
    )
    suggestions = join_spread(
        unlabelled, majority_label_by_style(rows, spec), spec.style_key, "left"
    ).fillna(0)
    return suggestions.select(
        *unlabelled.columns,
        col("main_label").alias("suggested_label"),
        "votes",
        "voters",
    )


def find_suffix_pairs(keys: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Find same-vendor style pairs in which one style is a prefix of the other. ``keys`` must be distinct.

    Each style is exploded into its prefixes, and an equi-join keeps those that exist as styles. The cost
    is linear in the number of styles, regardless of vendor size.
    """
    style = col(spec.style_col)
    variants = keys.filter(length(style) > MIN_ROOT_LENGTH).select(
        spec.vendor_col,
        style.alias("variant_style"),
        explode(sequence(lit(MIN_ROOT_LENGTH), length(style) - 1)).alias("cut"),
    )
    candidates = variants.select(
        spec.vendor_col,
        expr("left(variant_style, cut) AS root_style"),
        expr("substr(variant_style, cut + 1) AS suffix"),
    )
    roots = keys.select(spec.vendor_col, style.alias("root_style"))
    return join_spread(candidates, roots, roots.columns).select(
        *roots.columns, concat("root_style", "suffix").alias("variant_style"), "suffix"
    )


def find_edit_pairs(keys: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Find same-vendor style pairs with a Levenshtein distance of one or two. ``keys`` must be distinct."""
    return (
        generate_edit_candidates(keys, spec)
        .withColumn("edit_distance", levenshtein("style_a", "style_b", MAX_EDITS))
        .filter("edit_distance > 0")
        .distinct()
        .selectExpr(
            "*",
            "1 - edit_distance / greatest(length(style_a), length(style_b)) AS similarity",
        )
        .withColumnRenamed("vendor", spec.vendor_col)
    )


def generate_edit_candidates(
    keys: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Generate one candidate pair per shared signature. Styles within two edits always share at least one."""
    styles = (
        keys.select(*spec.style_key)
        .repartition(get_shuffle_partitions(keys), *spec.style_key)
        .toDF("vendor", "style")
    )
    deletions = _deletion_signatures(styles)
    segments = materialize(_segment_signatures(styles))
    left = deletions.union(_rarest_segments(segments)).withColumnRenamed(
        "style", "style_a"
    )
    right = deletions.union(segments.select(deletions.columns)).withColumnRenamed(
        "style", "style_b"
    )
    return (
        join_spread(
            left, right, ["signature", "vendor"], rows_per_slice=PAIRED_ROWS_PER_SLICE
        )
        .filter("style_a < style_b")
        .select("vendor", "style_a", "style_b")
    )


def evaluate_style_rules(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute pairwise precision and recall of the suffix and edit rules on labelled vendor styles."""
    keys = materialize(
        majority_label_by_style(rows, spec).select(*spec.style_key, "main_label")
    )
    pair_columns = [spec.vendor_col, "style_a", "style_b"]
    suffix_pairs = find_suffix_pairs(keys, spec).toDF(*pair_columns, "suffix")
    predicted_pairs = (
        suffix_pairs.unionByName(find_edit_pairs(keys, spec), allowMissingColumns=True)
        .groupBy(*pair_columns)
        .agg(
            expr("count(suffix) > 0 AS by_suffix"),
            F.min("edit_distance").alias("edits"),
        )
    )
    for side in "ab":
        labels = keys.toDF(spec.vendor_col, f"style_{side}", f"label_{side}")
        predicted_pairs = predicted_pairs.join(
            labels, [spec.vendor_col, f"style_{side}"]
        )

    rules = {
        "suffix": "by_suffix",
        "edit_1": "edits = 1",
        "edit_2": "edits <= 2",
        "either": "true",
    }
    rule_aggs = [
        struct(
            lit(name).alias("rule_name"),
            expr(f"count_if({rule}) AS found_pairs"),
            expr(f"count_if({rule} AND label_a = label_b) AS correct_pairs"),
        )
        for name, rule in rules.items()
    ]
    true_pairs = (
        keys.groupBy("main_label").count().agg(total(count_pairs("count"))).scalar()
    )
    rule_counts = predicted_pairs.agg(array(*rule_aggs).alias("rules")).select(
        inline("rules"), true_pairs.alias("true_pairs")
    )
    return rule_counts.select(
        "rule_name",
        col("true_pairs").try_cast("bigint"),
        "found_pairs",
        "correct_pairs",
        safe_divide("correct_pairs", "found_pairs").alias("pair_precision"),
        safe_divide_decimal(col("correct_pairs"), col("true_pairs")).alias(
            "pair_recall"
        ),
    )


def _deletion_signatures(styles: DataFrame) -> DataFrame:
    """Generate symmetric delete signatures by removing up to two characters from each style.

    Styles within two edits share at least one. The number of signatures is quadratic in the style's
    length, so they are used for short styles only.
    """
    return (
        styles.filter(length("style") <= _SHORT_STYLE_LENGTH + MAX_EDITS)
        .selectExpr("*", "explode(sequence(1, length(style) + 1)) AS first")
        .selectExpr("*", "overlay(style, '', first, 1) AS rest")
        .selectExpr("*", "explode(sequence(first, length(rest) + 1)) AS second")
        .selectExpr(
            "vendor",
            "style",
            "xxhash64(vendor, overlay(rest, '', second, 1)) AS signature",
        )
        .distinct()
    )


def _segment_signatures(styles: DataFrame) -> DataFrame:
    """Hash the segments of long styles at several widths and at every ``shift`` that two edits could cause."""
    return (
        styles.filter(length("style") > _SHORT_STYLE_LENGTH)
        .selectExpr("*", f"explode(array{_SEGMENT_WIDTHS}) AS width")
        .selectExpr("*", "explode(sequence(0, length(style), width)) AS start")
        .selectExpr("*", f"explode(sequence(-{MAX_EDITS}, {MAX_EDITS})) AS shift")
        .filter("start + shift BETWEEN 0 AND length(style) - width")
        .selectExpr(
            "*",
            "xxhash64(vendor, start, substr(style, start + shift + 1, width)) AS signature",
        )
    )


def _rarest_segments(segments: DataFrame) -> DataFrame:
    """Select each style's three rarest same-width segments as join keys. Two edits leave at least one intact."""
    signature_counts = stored(
        segments.groupBy("signature").agg(count("*").alias("holders"))
    )
    rarest = F.slice(
        sort_array(collect_list(struct("holders", "signature"))), 1, MAX_EDITS + 1
    )
    return (
        segments.filter("shift = 0")
        .join(signature_counts, "signature")
        .groupBy("vendor", "style", "width")
        .agg(rarest.alias("rarest"))
        .groupBy("vendor", "style")
        .agg(
            explode(min_by("rarest.signature", reverse("rarest.holders"))).alias(
                "signature"
            )
        )
    )
