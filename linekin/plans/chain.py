"""CSV-to-index pipeline of three tasks, each reading the persisted output of the previous one."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from linekin.errors import require_choice
from linekin.plans.build import build_search_table
from linekin.plans.index import SearchIndex, create_index
from linekin.plans.ingest import ingest_csv
from linekin.sources.table import Facts, Table
from linekin.sources.warehouse import Warehouse
from linekin.spec import FULL

TASKS = INGEST, BUILD, INDEX = (
    "ingest_raw",
    "build_search_table",
    "create_search_index",
)
SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"
TASK_SCHEMA = "task_no int, task string, status string, rows_in bigint, rows_out bigint, rows_quarantined bigint"


class TaskResult(NamedTuple):
    task_no: int
    task: str
    status: str
    rows_in: int = 0
    rows_out: int = 0
    rows_quarantined: int = 0


def csv_to_index(
    warehouse: Warehouse,
    source_path: str,
    expected_rows: int | None,
    vectors: DataFrame | None,
    run_id: str,
    stop_after: str = INDEX,
) -> list[TaskResult]:
    """Run the ingest, build and index tasks. Rerunning with the same ``run_id`` resumes after the last completed task.

    There is no separate checkpoint that could drift from the data: a task is complete if its table's
    metadata shows it was built from the current input. A row count mismatch raises an error. Duplicate
    ids fail the build task and skip the index task.
    """
    require_choice("stop_after", stop_after, TASKS)

    ingest_report = _run_if_needed(
        warehouse.bronze,
        lambda lineage: ingest_csv(warehouse, source_path, expected_rows, **lineage),
        run_id=run_id,
    )
    results = [
        TaskResult(1, INGEST, SUCCEEDED, ingest_report["rows"], ingest_report["rows"])
    ]
    if stop_after == INGEST:
        return results

    build_report = _run_if_needed(
        warehouse.full,
        lambda lineage: build_search_table(warehouse, **lineage),
        source_version=warehouse.bronze.version().number,
        roles=repr(warehouse.spec),
    )
    status = FAILED if build_report["ids_unique"] is False else SUCCEEDED
    results.append(
        TaskResult(
            2,
            BUILD,
            status,
            build_report["bronze"],
            build_report["indexable"],
            build_report["quarantined"],
        )
    )
    if stop_after == BUILD:
        return results
    if status == FAILED:
        return [*results, TaskResult(3, INDEX, SKIPPED)]

    index_report = _run_if_needed(
        SearchIndex(warehouse, FULL).table,
        lambda _: create_index(warehouse, FULL, vectors),
        source_version=warehouse.full.version().number,
    )
    status = SUCCEEDED if index_report["ready"] else FAILED
    return [
        *results,
        TaskResult(
            3, INDEX, status, build_report["indexable"], index_report["entries"]
        ),
    ]


def _run_if_needed(table: Table, task: Callable[[Facts], Facts], **lineage) -> Facts:
    """Return the metadata of ``table`` if it matches ``lineage``; otherwise run ``task`` and return its report."""
    stored_facts = table.facts()
    return stored_facts if lineage.items() <= stored_facts.items() else task(lineage)
