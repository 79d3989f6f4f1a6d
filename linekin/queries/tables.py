"""Queries that build the tables and audit the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linekin.operators import browse
from linekin.operators.products import (
    deduplicate_rows,
    audit_deduplication,
    map_lines_to_products,
    products,
)
from linekin.operators.search_rows import (
    reconcile_line_counts,
    build_search_rows,
    get_shifted_lines,
)
from linekin.plans import build, ingest
from linekin.queries.inputs import read_lines, read_products, read_search_rows
from linekin.sources.csv_parts import Delivery
from linekin.sources.inputs import read_input
from linekin.sources.warehouse import Warehouse
from linekin.spec import DEDUPE, FULL


def union_extract_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV parts, label their records, and write and return them as one extract."""
    warehouse = Warehouse.scratch(spark)
    files, label_file = (
        read_input(spark, data_dir, name)
        for name in ("extract_files", "cluster_labels")
    )
    ingest.union_parts(warehouse, Delivery.of_texts(files), label_file)
    return warehouse.table("extract").read().drop("label_line_no")


def attach_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the extract from the label file, and return each line's old label, new label and label line number."""
    warehouse = Warehouse.scratch(spark)
    ingest.relabel(
        warehouse,
        read_lines(spark, data_dir),
        read_input(spark, data_dir, "cluster_labels"),
    )
    return (
        warehouse.table("relabelled")
        .read()
        .select("rec_id", "old_label", "ps_product_id", "label_line_no")
    )


def build_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search and quarantine tables, and return the search table."""
    warehouse = Warehouse.scratch(spark)
    build.build_search_table(warehouse, read_lines(spark, data_dir))
    return warehouse.full.read()


def build_dedupe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search table, then build and return the deduplicated table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.full.overwrite(read_search_rows(spark, data_dir))
    build.build_dedupe_table(warehouse)
    return warehouse.dedupe.read()


def quarantine_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines with shifted fields."""
    warehouse = Warehouse.scratch(spark)
    build.quarantine_shifted(warehouse, read_lines(spark, data_dir))
    return warehouse.quarantine.read()


def repair_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return the quarantined lines misparsed because of an inch mark; the rest stay in quarantine."""
    warehouse = Warehouse.scratch(spark)
    build.quarantine_shifted(warehouse, read_lines(spark, data_dir))
    build.repair_quarantine(warehouse)
    return warehouse.table("repaired").read()


def build_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts by outcome under each policy for handling shifted lines."""
    return reconcile_line_counts(read_lines(spark, data_dir))


def dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deduplication statistics and whether the result has a primary key."""
    return audit_deduplication(read_products(spark, data_dir))


def line_to_product_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line to its deduplicated product."""
    rows = read_search_rows(spark, data_dir)
    return map_lines_to_products(rows, deduplicate_rows(rows))


def browse_table_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and middle pages of the bronze, quarantine, search and deduplicated tables."""
    lines = read_lines(spark, data_dir)
    rows = build_search_rows(lines)
    tables = {
        "bronze": lines,
        "quarantine": get_shifted_lines(lines),
        FULL: rows,
        DEDUPE: products(rows),
    }
    return browse.first_and_middle_pages(tables)
