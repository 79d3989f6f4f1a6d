"""Input DataFrames shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linekin.operators.entries import with_vectors
from linekin.operators.products import products
from linekin.operators.reshape import union_with_source
from linekin.operators.search_rows import build_search_rows
from linekin.sources.inputs import read_input
from linekin.spec import DEDUPE, FULL, VARIANT


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw extract of purchase-order lines."""
    return read_input(spark, data_dir, "po_lines")


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external model's embedding for each line ID."""
    return read_input(spark, data_dir, "line_vectors")


def read_search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per valid line."""
    return build_search_rows(read_lines(spark, data_dir))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one product row per distinct text."""
    return products(read_search_rows(spark, data_dir))


def read_embedded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that have a valid embedding."""
    return with_vectors(
        read_products(spark, data_dir), read_vectors(spark, data_dir), required=True
    )


def read_both_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the search rows and products, tagged with ``index_variant``."""
    rows = read_search_rows(spark, data_dir)
    return union_with_source(
        {FULL: rows, DEDUPE: products(rows).select(*rows.columns)}, VARIANT
    )
