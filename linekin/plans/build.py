"""Build the search, quarantine and deduplicated tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if

from linekin.functions.cleaning import is_not_blank, is_shifted
from linekin.operators.products import deduplicate_rows, audit_deduplication
from linekin.operators.repair import repair_shifted_lines, get_unrepairable_lines
from linekin.operators.search_rows import (
    KEEP,
    QUARANTINE,
    build_search_rows,
    get_shifted_lines,
)
from linekin.sources.table import Facts
from linekin.sources.warehouse import Warehouse
from linekin.spec import MatchSpec

log = logging.getLogger(__name__)


def build_search_table(
    warehouse: Warehouse,
    lines: DataFrame | None = None,
    on_malformed: str = QUARANTINE,
    **facts,
) -> Facts:
    """Overwrite the search and quarantine tables from ``lines`` (default: the bronze table).

    The report reconciles row counts: bronze = malformed + dropped_unusable + indexable. If there are
    duplicate ids, the table is still written so they can be inspected, but ``ids_unique`` is false
    and the table is rejected for indexing. In the two ``on_malformed`` modes other than ``QUARANTINE``,
    the quarantine table is truncated so it never contains stale lines from a previous run.
    """
    spec = warehouse.spec
    lines = warehouse.bronze.read() if lines is None else lines
    rows = build_search_rows(lines, spec, on_malformed)
    bronze_count, shifted_count = lines.agg(
        count("*"), count_if(is_shifted(spec.score_col))
    ).first()
    malformed_count = 0 if on_malformed == KEEP else shifted_count
    quarantined_count = shifted_count if on_malformed == QUARANTINE else 0
    warehouse.quarantine.overwrite(
        get_shifted_lines(lines, spec) if quarantined_count else lines.limit(0),
        rows=quarantined_count,
    )

    def reconcile_counts(written: DataFrame) -> Facts:
        counts = check_primary_key(written, spec)
        indexable_count = counts.pop("rows")
        return {
            "bronze": bronze_count,
            "malformed": malformed_count,
            "quarantined": quarantined_count,
            "dropped_unusable": bronze_count - malformed_count - indexable_count,
            "indexable": indexable_count,
            **counts,
        }

    return _log_report(
        warehouse.full.path,
        warehouse.full.overwrite(rows, reconcile_counts, **facts).facts,
    )


def build_dedupe_table(warehouse: Warehouse, rows: DataFrame | None = None) -> Facts:
    """Overwrite the deduplicated table from ``rows`` (default: the stored search table)."""
    spec = warehouse.spec
    source_version = warehouse.full.version().number if rows is None else None
    deduplicated = deduplicate_rows(
        warehouse.full.read(source_version) if rows is None else rows, spec
    )
    version = warehouse.dedupe.overwrite(
        deduplicated,
        lambda written: audit_deduplication(written, spec).first().asDict(),
        source_version=source_version,
    )
    return _log_report(warehouse.dedupe.path, version.facts)


def quarantine_shifted(warehouse: Warehouse, lines: DataFrame) -> Facts:
    """Overwrite the quarantine table with the ``lines`` that have shifted columns."""
    version = warehouse.quarantine.overwrite(
        get_shifted_lines(lines, warehouse.spec), _row_count
    )
    return _log_report(warehouse.quarantine.path, version.facts)


def repair_quarantine(warehouse: Warehouse) -> Facts:
    """Repair quarantined lines where possible and move them to the 'repaired' table.

    The quarantine table is rewritten last and marked as repaired, so a rerun or an interrupted run loses no data.
    """
    version = warehouse.quarantine.version()
    if "repaired" not in version.facts:
        lines = warehouse.quarantine.read(version.number)
        repaired_version = warehouse.table("repaired").overwrite(
            repair_shifted_lines(lines, warehouse.spec), _row_count
        )
        unrepairable = get_unrepairable_lines(lines, warehouse.spec)
        version = warehouse.quarantine.overwrite(
            unrepairable, _row_count, repaired=repaired_version.facts["rows"]
        )
    return _log_report(warehouse.quarantine.path, version.facts)


def check_primary_key(rows: DataFrame, spec: MatchSpec) -> Facts:
    """Count rows, distinct ids and labelled rows, and report whether the id is a valid primary key."""
    row_count, distinct_id_count, labelled_count = rows.agg(
        count("*"), count_distinct(spec.id_col), count_if(is_not_blank(spec.label_col))
    ).first()
    return {
        "rows": row_count,
        "distinct_ids": distinct_id_count,
        "labelled": labelled_count,
        "ids_unique": distinct_id_count == row_count,
    }


def _row_count(written: DataFrame) -> Facts:
    return {"rows": written.count()}


def _log_report(path: str, report: Facts) -> Facts:
    log.info("wrote %s: %s", path, report)
    if report.get("ids_unique") is False:
        log.warning("ids repeat in %s, so it cannot be indexed", path)
    return report
