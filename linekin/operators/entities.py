"""Entity resolution: group products that represent the same physical item through transitive matches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from linekin.functions.cleaning import blank_to_null, clean_value
from linekin.functions.ratios import safe_divide_decimal, count_pairs, total
from linekin.operators import kernels
from linekin.operators.block_cells import BlockCells
from linekin.operators.blocks import block_members
from linekin.operators.components import with_component_totals
from linekin.operators.entries import with_vectors
from linekin.operators.joins import join_spread
from linekin.operators.products import products
from linekin.operators.reshape import cells
from linekin.operators.search_rows import labelled
from linekin.operators.styles import distinct_style_keys, find_suffix_pairs
from linekin.operators.tiles import TILE_ROWS, compare_in_tiles
from linekin.operators.vector_search import COSINE_DECIMALS
from linekin.sources.scratch import materialize
from linekin.spec import DEFAULT_SPEC, TEXT, VECTOR, MatchSpec


def resolve_entities(catalogue: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Assign each product to an entity by matching transitively on style, suffix and description within a vendor.

    No product pairs are generated. The graph's nodes are a vendor's styles and descriptions, and each product
    is one edge between its style and its description. ``entity_id`` is the entity's minimum id; ``entity_text``,
    its minimum text, identifies the entity even when the source has duplicate ids.
    """
    fields = [*spec.style_key, spec.description_col]
    catalogue = materialize(
        catalogue.select(*spec.hit_columns, "source_row_count", *fields)
    )

    def build_node_id(kind: str, value_col: str) -> Column:
        return concat(
            spec.vendor_col,
            lit(f"|{kind}|"),
            value_col,
            lit("|"),
            length(spec.vendor_col),
        )

    style = build_node_id("style", spec.style_col)
    description = build_node_id("description", spec.description_col)
    suffix_pairs = find_suffix_pairs(
        materialize(distinct_style_keys(catalogue, spec)), spec
    )
    edges = catalogue.select(style, description).union(
        suffix_pairs.select(
            build_node_id("style", "root_style"),
            build_node_id("style", "variant_style"),
        )
    )
    singleton = concat(TEXT, lit("|alone"))
    members = catalogue.withColumn(
        "node", coalesce(style, description, singleton)
    ).drop(*fields)
    return with_component_totals(
        members,
        edges.toDF("node_a", "node_b"),
        F.min(spec.id_col).alias("entity_id"),
        F.min(TEXT).alias("entity_text"),
        count("*").alias("entity_products"),
        F.sum("source_row_count").alias("entity_lines"),
    )


def line_entities(
    rows: DataFrame, entities: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Map each search row's id to its ``entity_id``."""
    joined = join_spread(
        rows.select(spec.id_col, TEXT), entities.select(TEXT, "entity_id"), [TEXT]
    )
    return joined.select(spec.id_col, "entity_id")


def product_master(
    rows: DataFrame,
    entities: DataFrame,
    fields: Sequence[str],
    order_col: str,
    spec: MatchSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build one golden record per entity: the mode of its label and each of ``fields``, its styles and order count.

    The mode is counted by line, with ties broken by the smallest value. All fields are counted in one pass, and
    every step uses map-side aggregation, so heavily skewed entity sizes are safe.
    """
    mode_cols = [*fields, spec.label_col]
    values = rows.select(
        TEXT, *dict.fromkeys([*mode_cols, spec.style_col, order_col])
    ).withColumns(
        {
            spec.label_col: blank_to_null(spec.label_col),
            order_col: clean_value(order_col, spec.placeholders),
        }
    )
    # Use a hash as the entity key to avoid repeating the long entity text on every unpivoted row.
    entities = materialize(
        entities.withColumn("entity", unhex(sha2("entity_text", 256)))
    )
    joined = join_spread(values, entities.select(TEXT, "entity"), [TEXT])
    grouped = (
        cells(joined, values.columns[1:], keep=["entity"])
        .dropna()
        .groupBy("entity", "field_name", "field_value")
    )

    def when_field(name: str, value: Column) -> Column:
        return when(col("field_name") == name, value)

    sort_key = struct(-col("count"), "field_value")
    summaries = (
        grouped.count()
        .groupBy("entity")
        .agg(
            *[
                F.min(when_field(name, sort_key))["field_value"].alias(name)
                for name in mode_cols
            ],
            sort_array(
                collect_list(when_field(spec.style_col, col("field_value")))
            ).alias("vendor_styles"),
            count_if(col("field_name") == order_col).alias("order_count"),
        )
    )
    return (
        entities.filter(f"{TEXT} = entity_text")
        .drop(spec.label_col)
        .join(summaries, "entity", "left")
        .select(
            col(TEXT).alias("first_text"),
            "entity_id",
            *mode_cols,
            coalesce("vendor_styles", array()).alias("vendor_styles"),
            "entity_products",
            "entity_lines",
            coalesce("order_count", lit(0)).alias("order_count"),
        )
    )


def evaluate_entities(entities: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row of pairwise precision and recall against the labelled clusters, computed from group sizes."""
    overlaps = labelled(entities, spec).groupBy("entity_text", spec.label_col).count()
    groups = overlaps.groupingSets(
        [["entity_text"], [spec.label_col], ["entity_text", spec.label_col]],
        "entity_text",
        spec.label_col,
    ).agg(F.sum("count").alias("size"), count("*").alias("parts"))
    is_entity = isnull(spec.label_col)
    is_cluster = isnull("entity_text")
    pairs = count_pairs("size")
    is_split = col("parts") > 1
    predicted, actual, correct = (
        total(pairs, cond) for cond in (is_entity, is_cluster, ~is_entity & ~is_cluster)
    )
    return groups.agg(
        total("size", is_cluster).alias("labelled_products"),
        predicted.try_cast("bigint").alias("predicted_pairs"),
        actual.try_cast("bigint").alias("true_pairs"),
        correct.try_cast("bigint").alias("correct_pairs"),
        safe_divide_decimal(correct, predicted).alias("pair_precision"),
        safe_divide_decimal(correct, actual).alias("pair_recall"),
        count_if(is_cluster & is_split).alias("split_clusters"),
        count_if(is_entity & is_split).alias("mixed_entities"),
    )


def vector_groups(
    rows: DataFrame,
    vectors: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    threshold: float = 0.85,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Assign each product to a group by matching transitively on cosine similarity within blocks.

    Block members are compared with one representative of each distinct vector in the cells that could contain a
    match. Each tile emits at most one edge per row, regardless of how many of its pairs meet ``threshold``.
    """
    catalogue = materialize(products(rows, spec).select(TEXT, spec.id_col))
    embedded = block_members(
        with_vectors(catalogue, vectors, spec, required=True), rows, spec
    )
    members = materialize(
        embedded.select(*spec.block_fields, col(TEXT).alias("node"), VECTOR)
    )
    deduped = materialize(
        members.groupBy(*spec.block_fields, VECTOR).agg(F.min("node").alias("node"))
    )
    min_cosine = threshold - 0.5 * 10**-COSINE_DECIMALS
    compare = partial(kernels.close_vector_links, least_cosine=min_cosine)
    block_cells = BlockCells(deduped, spec.block_fields, tile_rows)
    members = block_cells.within_reach(members, lit(min_cosine))
    deduped = block_cells.at_home(deduped)
    edges = compare_in_tiles(
        members,
        deduped,
        block_cells.key,
        compare,
        "node_a string, node_b string",
        tile_rows,
    )
    return with_component_totals(
        catalogue.withColumn("node", col(TEXT)),
        edges,
        F.min(spec.id_col).alias("group_id"),
        count("*").alias("group_products"),
    )
