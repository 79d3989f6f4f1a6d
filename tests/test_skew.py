"""Core operators split skewed groups and still return exact results."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from linekin.operators import joins
from linekin.operators.components import connected_components
from linekin.operators.joins import Measured, adaptive_join, join_spread
from linekin.operators.ranking import top_n_per_group, with_row_numbers
from linekin.operators.tiles import compare_in_tiles
from tests.comparison import collect_sorted_rows
from tests.made_up import make_dataframe


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which half of the rows are duplicates with key 0 and some keys are null."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 101, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    left_df = make_skewed_df(spark, 2_000)
    right_df = spark.range(120).selectExpr(
        "int(nullif(id % 60, 5)) AS key", "id AS value"
    )
    joined_df = join_spread(left_df, right_df, ["key"], how, rows_per_slice=20)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_adaptive_join_salts_hot_key_when_too_large_to_broadcast(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    configured("spark.sql.adaptive.enabled", "false")
    joined_df = adaptive_join(
        make_skewed_df(spark, 600_000), spark.range(101).toDF("key"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    assert Measured(spark.range(200_000)).is_small
    wide_input = Measured(spark.range(40).selectExpr("repeat('x', 1000000) AS text"))
    assert wide_input.count == 40 and not wide_input.is_small


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_n_per_group_with_small_and_large_limits(spark, limit):
    df = spark.range(9_000, numPartitions=2).selectExpr("id % 2 AS parity", "id")
    expected = {(row_id % 2, row_id, row_id // 2 + 1) for row_id in range(2 * limit)}
    assert (
        set(collect_sorted_rows(top_n_per_group(df, ["parity"], ["id"], limit)))
        == expected
    )


def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark, configured):
    configured("spark.sql.adaptive.enabled", "false")
    df = (
        make_skewed_df(spark, 3_000)
        .selectExpr("explode(array('a', 'b')) AS name", "key")
        .filter("name = 'a' OR key > 50")
    )
    result = with_row_numbers(df, ["name"], ["key"]).collect()
    for name in "ab":
        group = sorted(
            (row for row in result if row.name == name),
            key=lambda row: row.row_position,
        )
        assert [(row.row_position, row.total_rows) for row in group] == [
            (n + 1, len(group)) for n in range(len(group))
        ]
        keys = [-1 if row.key is None else row.key for row in group]
        assert keys == sorted(keys)


def test_tiles_cover_each_pair_once_with_bounded_size(spark):
    df = spark.range(900).selectExpr("if(id < 600, 0, id % 30) AS key", "id")

    def count_tile_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"left": [len(left)], "right": [len(right)]})

    tile_sizes = compare_in_tiles(
        df, df, ["key"], count_tile_rows, "left bigint, right bigint", tile_rows=100
    ).collect()
    assert sum(left * right for left, right in tile_sizes) == 610**2 + 29 * 10**2
    assert max(map(max, tile_sizes)) < 130


def group_by_component(component_by_node: dict) -> set[frozenset]:
    groups = defaultdict(set)
    for node, component in component_by_node.items():
        groups[component].add(node)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("links_per_task", [150, 100_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(3)
    shuffled_ids = rng.sample(range(600), 600)
    edges = [(f"a{n:04}", f"a{n + 1:04}") for n in range(400)]
    edges += [
        (f"b{left}", f"b{right}") for left, right in zip(shuffled_ids, shuffled_ids[1:])
    ]
    edges += [("hub", f"c{n}") for n in range(700)]
    edges += [
        (f"d{rng.randrange(250)}", f"e{rng.randrange(250)}") for _ in range(220)
    ] * 2
    expected = {node: node for edge in edges for node in edge}
    for left, right in edges:
        old_id, new_id = expected[left], expected[right]
        expected = {
            node: new_id if component == old_id else component
            for node, component in expected.items()
        }

    edges_df = make_dataframe(
        spark,
        [{"node_a": left, "node_b": right} for left, right in edges],
        "node_a string, node_b string",
    )
    result = connected_components(edges_df, links_per_task).collect()
    assert len(result) == len(expected)
    assert group_by_component(dict(result)) == group_by_component(expected)
