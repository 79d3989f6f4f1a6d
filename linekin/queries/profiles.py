"""Data-quality reports on the delivered files, the extract, the label file and the stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linekin.operators import entries, extract_profiles, labels, search_profiles
from linekin.queries.inputs import read_lines, read_search_rows, read_vectors
from linekin.sources.inputs import read_input


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered file for header problems, ragged and multi-line records, and duplicate delivery."""
    return extract_profiles.delivery_audit(read_input(spark, data_dir, "extract_files"))


def label_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the label file for blank, duplicate, conflicting and unknown IDs."""
    return labels.profile_label_file(
        read_input(spark, data_dir, "cluster_labels"), read_lines(spark, data_dir)
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of lines covered by the label file, and why the rest are unlabelled."""
    return labels.count_label_outcomes(
        read_lines(spark, data_dir), read_input(spark, data_dir, "cluster_labels")
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IDs that would be duplicated if the change feed's inserts were appended to the extract."""
    lines = read_lines(spark, data_dir)
    inserts = read_input(spark, data_dir, "po_line_changes").filter(
        "change_type = 'insert'"
    )
    return extract_profiles.repeated_ids(
        lines.union(inserts.selectExpr(*lines.columns))
    )


def malformed_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a simple pattern match on the score disagrees with the build's check for shifted fields."""
    return extract_profiles.shift_rule_comparison(read_lines(spark, data_dir))


def placeholder_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-value placeholders by column and spelling."""
    return extract_profiles.placeholder_spellings(read_lines(spark, data_dir))


def column_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, blanks, placeholders and distinct values in each column."""
    return extract_profiles.missingness(read_lines(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap approximate distinct count for each column."""
    return extract_profiles.estimated_cardinality(read_lines(spark, data_dir))


def dnu_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines whose class or category name is marked do-not-use."""
    return extract_profiles.retired_names(read_lines(spark, data_dir))


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with a missing or invalid vector, and orphaned vectors with no matching line."""
    return entries.find_vector_problems(
        read_search_rows(spark, data_dir), read_vectors(spark, data_dir)
    )


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for each filter field."""
    return search_profiles.facets(read_search_rows(spark, data_dir))


def export_country_by_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile export country completeness on import and domestic lines, and how much the trade flag masks."""
    return search_profiles.profile_country_by_trade_flag(
        read_search_rows(spark, data_dir)
    )


def irregular_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find port names in the country field, and invalid regions."""
    return search_profiles.find_irregular_values(read_search_rows(spark, data_dir))


def text_duplication_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often texts are duplicated."""
    return search_profiles.profile_text_duplication(read_search_rows(spark, data_dir))


def most_repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent texts, with the orders and months they span."""
    return search_profiles.most_frequent_texts(read_lines(spark, data_dir))


def dedupe_filter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the filter values lost in deduplication."""
    return search_profiles.measure_filter_loss(read_search_rows(spark, data_dir))
