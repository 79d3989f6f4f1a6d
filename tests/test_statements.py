"""Every query with a SQL equivalent returns the same rows as that statement and uses a scalable plan."""

from __future__ import annotations

from pathlib import Path

import pytest

from linekin.queries import (
    changes,
    clusters,
    evaluation,
    matching,
    profiles,
    retrieval,
    sql,
    tables,
)
from tests.comparison import assert_same_rows, connect, explain_plan
from tests.made_up import write_tables

QUERY_FUNCTIONS = {
    name: getattr(module, name)
    for name in sorted(file.stem for file in Path(sql.__file__).parent.glob("*.sql"))
    for module in (changes, clusters, evaluation, matching, profiles, retrieval, tables)
    if hasattr(module, name)
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_matches_sql(spark, data_dir, query_name, plans):
    result_df = QUERY_FUNCTIONS[query_name](spark, data_dir)
    all_plans = "".join([*plans, explain_plan(result_df)])
    assert data_dir in all_plans
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in all_plans]
    assert_same_rows(result_df, connect(data_dir), sql.build_statement(query_name))


@pytest.mark.parametrize("name", QUERY_FUNCTIONS)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name, plans):
    assert_matches_sql(spark, awkward_dir, name, plans)


@pytest.mark.parametrize(
    "name",
    "evaluate_dedupe_hybrid hybrid_topk match_new_texts resolution_quality style_rule_quality precision_by_k".split(),
)
def test_query_matches_sql_on_generated_tables(spark, medium_dir, name, plans):
    assert_matches_sql(spark, medium_dir, name, plans)


@pytest.mark.parametrize(
    "name",
    [
        "build_reconciliation",
        "dedupe_audit",
        "column_missingness",
        "cluster_shape_profile",
        "compare_variants",
    ],
)
def test_reports_return_rows_on_empty_input(spark, tmp_path, name, plans):
    write_tables(tmp_path)
    assert_matches_sql(spark, str(tmp_path), name, plans)
