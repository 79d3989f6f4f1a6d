"""Ingest the extract from CSV part files plus a label file, or from a single labelled CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from linekin.errors import DataCheckError
from linekin.operators.labels import attach_labels
from linekin.sources.csv_extract import read_extract
from linekin.sources.csv_parts import Delivery
from linekin.sources.scratch import materialize
from linekin.sources.table import Facts
from linekin.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_csv(
    warehouse: Warehouse, source_path: str, expected_rows: int | None, **facts
) -> Facts:
    """Overwrite the bronze table with the unmodified CSV extract.

    Incorrect quoting options silently merge or split records instead of failing the read. The row count
    check catches this and leaves the existing table in place. Pass ``expected_rows=None`` to disable it.
    """

    def validate_row_count(written: DataFrame) -> Facts:
        return {"rows": _validate_count("rows", written.count(), expected_rows)}

    lines = read_extract(warehouse.spark, source_path)
    report = warehouse.bronze.overwrite(
        lines, validate_row_count, source_path=source_path, **facts
    ).facts
    log.info("ingested %s: %s", warehouse.bronze.path, report)
    return report


def union_parts(
    warehouse: Warehouse,
    delivery: Delivery,
    label_file: DataFrame,
    expected_parts: int | None = None,
    expected_rows: int | None = None,
) -> Facts:
    """Write labelled records from accepted parts to the 'extract' table, and list other files in 'rejected_files'."""
    rejected_count = delivery.rejected.count()
    part_count = delivery.statuses.count() - rejected_count
    rejected_table = warehouse.table("rejected_files")
    rejected_table.overwrite(delivery.rejected)
    if rejected_count:
        log.warning(
            "%d files are empty or have a wrong header; they are listed in %s",
            rejected_count,
            rejected_table.path,
        )
    _validate_count("parts", part_count, expected_parts)

    records = materialize(delivery.records)
    _validate_count("rows", records.count(), expected_rows)
    return _write_labelled(
        warehouse,
        "extract",
        records,
        label_file,
        parts=part_count,
        rejected_files=rejected_count,
    )


def relabel(warehouse: Warehouse, lines: DataFrame, label_file: DataFrame) -> Facts:
    """Write ``lines`` with labels from a newer file to the 'relabelled' table, preserving ``old_label``."""
    return _write_labelled(warehouse, "relabelled", lines, label_file)


def _write_labelled(
    warehouse: Warehouse, suffix: str, lines: DataFrame, label_file: DataFrame, **facts
) -> Facts:
    label_col = warehouse.spec.label_col

    def count_labels(written: DataFrame) -> Facts:
        row_count, labelled_count, cluster_count = written.agg(
            count("*"), count(label_col), count_distinct(label_col)
        ).first()
        _validate_count("rows after labelling", row_count, lines.count())
        return {
            "rows": row_count,
            "labelled": labelled_count,
            "clusters": cluster_count,
        }

    table = warehouse.table(suffix)
    report = table.overwrite(
        attach_labels(lines, label_file, warehouse.spec), count_labels, **facts
    ).facts
    log.info("wrote %s: %s", table.path, report)
    return report


def _validate_count(description: str, actual: int, expected: int | None) -> int:
    if expected is not None and actual != expected:
        raise DataCheckError(
            f"expected {expected:,} {description} but found {actual:,}"
        )
    return actual
