"""Audit the separately delivered label file (line_no, id, label) and join it to lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from linekin.functions.cleaning import blank_to_null, is_not_blank, is_shifted
from linekin.functions.ratios import safe_divide, total
from linekin.operators.joins import join_spread
from linekin.sources.scratch import materialize, stored
from linekin.spec import DEFAULT_SPEC, MatchSpec


def deduplicate_labels(labels: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep the first record in the label file for each id, even if its label is blank."""
    return (
        labels.filter(is_not_blank(spec.id_col))
        .groupBy(spec.id_col)
        .agg(
            min_by(blank_to_null(spec.label_col), "line_no").alias(spec.label_col),
            F.min("line_no").alias("label_line_no"),
        )
    )


def attach_labels(
    lines: DataFrame, labels: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Left join labels to lines, keeping one row per line. An existing label column is renamed to ``old_label``."""
    renamed = lines.withColumnRenamed(spec.label_col, "old_label")
    joined = join_spread(
        renamed, deduplicate_labels(labels, spec), [spec.id_col], "left"
    )
    return joined.select(*renamed.columns, spec.label_col, "label_line_no")


def build_label_crosswalk(
    lines: DataFrame, labels: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Map old labels to new labels, classifying each pair as same, split, merged or regrouped (split and merged).

    An old label's successor is the new label with most of its lines; ties go to the smallest label.
    """
    labelled_lines = lines.filter(is_not_blank(spec.label_col)).select(
        spec.id_col, spec.label_col
    )
    relabelled = (
        attach_labels(labelled_lines, labels, spec)
        .select("old_label", col(spec.label_col).alias("new_label"))
        .dropna()
    )
    pairs = stored(
        relabelled.groupBy("old_label", "new_label").agg(
            count("*").alias("shared_lines")
        )
    )
    old_stats = pairs.groupBy("old_label").agg(
        F.sum("shared_lines").alias("old_lines"),
        (count("*") > 1).alias("split"),
        min_by("new_label", struct(-col("shared_lines"), "new_label")).alias(
            "successor"
        ),
    )
    new_stats = pairs.groupBy("new_label").agg(
        F.sum("shared_lines").alias("new_lines"), (count("*") > 1).alias("merged")
    )
    return (
        pairs.join(stored(old_stats), "old_label")
        .join(stored(new_stats), "new_label")
        .selectExpr(
            *pairs.columns,
            "old_lines",
            "new_lines",
            "if(split, if(merged, 'regrouped', 'split'), if(merged, 'merged', 'same')) AS relation",
            "new_label = successor AS is_successor",
        )
    )


def count_label_outcomes(
    lines: DataFrame, labels: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count lines by outcome: labelled, or the reason they received no label."""
    outcome = (
        when(col("shifted"), "shifted")
        .when(~is_not_blank(spec.id_col), "blank_id")
        .when(isnull("label_line_no"), "absent_from_file")
        .when(isnull(spec.label_col), "blank_label")
        .otherwise("labelled")
    )
    joined = attach_labels(
        lines.select(spec.id_col, is_shifted(spec.score_col).alias("shifted")),
        labels,
        spec,
    )
    counts = materialize(
        joined.groupBy(outcome.alias("outcome")).agg(count("*").alias("line_count"))
    )
    return counts.withColumn(
        "line_share",
        safe_divide("line_count", counts.agg(F.sum("line_count")).scalar()),
    )


def profile_label_file(
    labels: DataFrame, lines: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return a one-row summary of the blank, duplicate, conflicting and unknown ids in a label file."""
    entries = labels.select(
        "line_no",
        blank_to_null(spec.id_col).alias("id"),
        blank_to_null(spec.label_col).alias("label"),
    )
    id_stats = entries.groupBy("id").agg(
        count("*").alias("entries"),
        count_if(isnull("label")).alias("blank_labels"),
        (F.min("label") != F.max("label")).alias("conflicting"),
        min_by("label", "line_no").alias("first_label"),
    )
    known_ids = (
        lines.select(col(spec.id_col).alias("id"))
        .distinct()
        .withColumn("known", lit(True))
    )
    has_id = isnotnull("id")
    return id_stats.join(known_ids, "id", "left").agg(
        total("entries").alias("file_rows"),
        total("entries", ~has_id).alias("blank_id_rows"),
        total("blank_labels").alias("blank_label_rows"),
        count("id").alias("distinct_ids"),
        count_if(has_id & (col("entries") > 1)).alias("repeated_ids"),
        count_if(has_id & col("conflicting")).alias("conflicting_ids"),
        count_if(has_id & isnull("known")).alias("unknown_ids"),
        count_distinct(when(has_id, col("first_label"))).alias("clusters"),
    )
