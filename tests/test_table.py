from __future__ import annotations

from types import SimpleNamespace

import pytest

from linekin import ConfigError, DataCheckError
from linekin.sources.scratch import get_checkpoint_dir
from tests.comparison import collect_sorted_rows
from tests.made_up import make_dataframe


def rows(spark, *pairs):
    return make_dataframe(
        spark,
        [{"key": key, "value": value} for key, value in pairs],
        "key string, value int",
    )


def make_changes_df(spark, *pairs):
    """Build change records from (key, value) pairs. A value of None marks the key as deleted."""
    return rows(spark, *pairs).selectExpr("*", "value IS NULL AS is_deleted")


def test_upsert_replaces_all_rows_for_key_and_last_write_wins(spark, warehouse):
    table = warehouse.table("demo")
    table.overwrite(
        rows(spark, ("a", 1), ("a", 1), ("b", 2), ("c", 3), ("d", 4), ("d", 4))
    )
    table.upsert(
        make_changes_df(spark, ("a", 5), ("b", None), ("c", None), ("unknown", None)),
        ["key"],
    )
    table.upsert(make_changes_df(spark, ("b", 6), ("b", 7)), ["key"])
    table.append(rows(spark, ("a", 8)))
    expected = [("a", 5), ("a", 8), ("b", 6), ("b", 7), ("d", 4), ("d", 4)]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read(2)) == [("a", 5), ("d", 4), ("d", 4)]

    assert len(table.compact().folders) == 1
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.history(since=2).select("key", "value")) == [
        ("b", 6),
        ("b", 7),
    ]


def test_failed_write_is_not_committed(spark, warehouse):
    table = warehouse.table("demo")
    table.overwrite(rows(spark, ("a", 1)), note="first")
    with pytest.raises(Exception, match="broken"):
        table.overwrite(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('broken'), 'b') AS key", "2 AS value"
            )
        )
    assert (collect_sorted_rows(table.read()), table.facts()) == (
        [("a", 1)],
        {"note": "first"},
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    table = warehouse.table("demo")
    with pytest.raises(DataCheckError, match="another job"):
        table.overwrite(
            rows(spark, ("slow", 1)),
            lambda _: table.overwrite(rows(spark, ("fast", 2))).facts,
        )
    assert collect_sorted_rows(table.read()) == [("fast", 2)]


def test_invalid_table_operations_are_rejected(spark, warehouse):
    table = warehouse.table("demo")
    with pytest.raises(DataCheckError, match="not been written"):
        table.read()
    table.upsert(make_changes_df(spark, ("a", 1)), ["key"])
    with pytest.raises(DataCheckError, match="has the columns"):
        table.append(rows(spark, ("a", 1)).drop("value"))
    with pytest.raises(DataCheckError, match="keyed by"):
        table.upsert(make_changes_df(spark, ("a", 1)), ["value"])


def test_table_names_derive_from_base_name(warehouse):
    tables = [
        warehouse.bronze,
        warehouse.full,
        warehouse.variant_table("dedupe", "index"),
    ]
    assert [table.path.rpartition("/")[2] for table in tables] == [
        "po_products_bronze",
        "po_products",
        "po_products_dedupe_index",
    ]


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
