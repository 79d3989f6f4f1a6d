"""Queries that profile and sample the ground-truth clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linekin.operators import cluster_profiles, sampling
from linekin.operators.evaluation import select_evaluation_columns
from linekin.operators.labels import build_label_crosswalk
from linekin.operators.reshape import union_with_source
from linekin.queries.inputs import (
    read_both_variants,
    read_lines,
    read_products,
    read_search_rows,
)
from linekin.sources.inputs import read_input
from linekin.sources.scratch import materialize
from linekin.spec import DEDUPE, TEXT, VARIANT


def cluster_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cluster sizes by line count and distinct text count."""
    return cluster_profiles.cluster_size_stats(read_search_rows(spark, data_dir))


def cluster_slot_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clusters large enough to fill a top-k result list, for each k up to 10."""
    return cluster_profiles.slot_distribution(read_search_rows(spark, data_dir))


def style_key_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the (vendor, style) key alone identifies a cluster."""
    return cluster_profiles.style_purity(read_search_rows(spark, data_dir))


def style_keys_spanning_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (vendor, style) keys that appear in multiple clusters."""
    return cluster_profiles.find_multi_label_styles(read_search_rows(spark, data_dir))


def styles_reused_across_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the style numbers used by multiple vendors."""
    return cluster_profiles.find_reused_styles(read_search_rows(spark, data_dir))


def loose_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters with multiple descriptions. If they share no token, the label may group unrelated products."""
    return cluster_profiles.description_variation(read_products(spark, data_dir))


def ambiguous_label_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the texts with conflicting labels."""
    return cluster_profiles.find_conflicting_labels(read_search_rows(spark, data_dir))


def cluster_label_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the extract's clusters to the label file's, classifying them as renumbered, split, merged or regrouped."""
    return build_label_crosswalk(
        read_lines(spark, data_dir), read_input(spark, data_dir, "cluster_labels")
    )


def eligible_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters eligible for retrieval evaluation, per variant."""
    return sampling.find_multi_text_clusters(read_both_variants(spark, data_dir))


def evaluation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the 200 query rows used for evaluation, per variant and population."""
    return sampling.draw_sample(
        materialize(select_evaluation_columns(read_both_variants(spark, data_dir))), 200
    )


def sample_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five products per population as example queries, each with a retrievable match in its cluster."""
    catalogue = union_with_source({DEDUPE: read_products(spark, data_dir)}, VARIANT)
    sample = sampling.draw_sample(
        catalogue, 5, draw_by=TEXT, carry=["source_row_count"]
    )
    return sample.select(
        "population", "sample_no", TEXT, "rec_id", "ps_product_id", "source_row_count"
    )
