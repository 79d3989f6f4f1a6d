"""Queries for record matching and entity resolution within the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linekin.operators import blocks, cell_search, entities, styles
from linekin.plans import match
from linekin.queries.inputs import (
    read_embedded_products,
    read_lines,
    read_products,
    read_search_rows,
    read_vectors,
)
from linekin.sources.scratch import materialize
from linekin.sources.warehouse import Warehouse
from linekin.spec import TEXT

BLOCKING_SCHEMES = {
    "department": ["department_num"],
    "department_class": ["department_num", "class_num"],
    "vendor": ["vendor_name"],
    "style_key": ["vendor_name", "vendor_style"],
}


def exact_style_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line to a group by vendor and style."""
    return styles.assign_style_groups(read_search_rows(spark, data_dir))


def fill_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a cluster for each unlabelled line, based on labelled lines with the same vendor and style."""
    return styles.suggest_labels(read_search_rows(spark, data_dir))


def style_suffix_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each vendor's root styles with their suffixed variants."""
    return styles.find_suffix_pairs(
        materialize(styles.distinct_style_keys(read_search_rows(spark, data_dir)))
    )


def style_edit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-vendor style pairs with an edit distance of 1 or 2."""
    return styles.find_edit_pairs(
        materialize(styles.distinct_style_keys(read_search_rows(spark, data_dir)))
    )


def style_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall and precision of the suffix and edit-distance rules on same-product style variants."""
    return styles.evaluate_style_rules(read_search_rows(spark, data_dir))


def block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and comparison cost of each (department, class) block."""
    return blocks.block_sizes(read_search_rows(spark, data_dir))


def blocking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four blocking keys by comparisons avoided and true matches retained."""
    return blocks.evaluate_blocking_schemes(
        read_search_rows(spark, data_dir), BLOCKING_SCHEMES
    )


def blocked_description_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate descriptions within each block."""
    return blocks.find_similar_descriptions(read_search_rows(spark, data_dir))


def tier_weighted_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three matches within its blocks, weighting vendor and style highest."""
    return blocks.find_tier_neighbours(read_search_rows(spark, data_dir))


def blocked_vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's three nearest neighbours within its blocks."""
    return blocks.vector_neighbours(
        read_search_rows(spark, data_dir), read_vectors(spark, data_dir)
    )


def ann_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's three approximate nearest neighbours across the whole catalogue."""
    return cell_search.approximate_neighbours(read_embedded_products(spark, data_dir))


def resolve_product_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product to an entity through transitive style, suffix and description matches."""
    resolved = match.resolve(
        Warehouse.scratch(spark), read_search_rows(spark, data_dir)
    )
    return resolved.select(
        TEXT, "rec_id", "entity_id", "entity_products", "entity_lines"
    )


def build_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product master: one record per entity, with its most common names and all its styles."""
    return match.build_product_master(
        Warehouse.scratch(spark), read_lines(spark, data_dir)
    ).read()


def resolution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the resolved entities against the ground-truth clusters."""
    return entities.evaluate_entities(
        entities.resolve_entities(read_products(spark, data_dir))
    )


def vector_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components by vector similarity within blocks."""
    return entities.vector_groups(
        read_search_rows(spark, data_dir), read_vectors(spark, data_dir)
    )
