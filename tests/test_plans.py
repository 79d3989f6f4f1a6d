"""Tests for query plan properties that affect scalability but are not visible in query results."""

from __future__ import annotations

import inspect
import re
from pathlib import Path

from linekin.operators.products import deduplicate_rows
from linekin.queries import (
    changes,
    clusters,
    evaluation,
    matching,
    models,
    profiles,
    retrieval,
    tables,
)
from linekin.queries.inputs import read_search_rows
from tests.comparison import explain_plan


def test_cleaning_uses_single_scan_without_shuffle_or_python_udfs(spark, small_dir):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        explain_plan(read_search_rows(spark, small_dir)),
        re.MULTILINE,
    )
    assert operators.count("Scan") == 1
    assert set(operators) <= {"Scan", "ColumnarToRow", "Filter", "Project"}


def test_report_prunes_unused_columns(spark, small_dir):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        explain_plan(profiles.dnu_marker_counts(spark, small_dir)),
    )
    assert schema == "class_name:string,category_name:string,confidence_score:string"


def test_deduplication_limits_ids_per_text_before_shuffle(spark, small_dir):
    assert "row_number(), 20, Partial" in explain_plan(
        deduplicate_rows(read_search_rows(spark, small_dir))
    )


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)` \| [A-Z]",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.M,
    )
    defined_queries = [
        name
        for module in (
            changes,
            clusters,
            evaluation,
            matching,
            models,
            profiles,
            retrieval,
            tables,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    ]
    assert sorted(documented_queries) == sorted(defined_queries)
