"""Connected components by iterative graph contraction.

Each task computes the components of its own partition of the edges and assigns a root to each node in it. A node
with different roots in different partitions connects those roots, producing a graph with fewer nodes and edges.
That graph is solved the same way, and its component ids are propagated back through the levels.

Roots are chosen by a hash that is reseeded at each level, so no node ordering can stop a path from contracting.
The edges of a high-degree node are split across partitions, and each partition emits one row for that node.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct, xxhash64

from linekin.operators import kernels
from linekin.operators.joins import join_spread
from linekin.sources.scratch import materialize

LINKS_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return one row per ``node`` in ``edges`` (``node_a``, ``node_b``), with its root node as ``component``.

    Edges are range-partitioned by ``node_a``. If nodes that sort together tend to be connected, for example
    when they are prefixed with a vendor name, the first level does nearly all the work.
    """
    levels = []
    while True:
        edges = materialize(
            edges.select("node_a", "node_b").filter("node_a != node_b").distinct()
        )
        partition_count = math.ceil(edges.count() / edges_per_task)
        roots = _compute_local_components(edges, partition_count, len(levels))
        if partition_count <= 1:
            break
        roots = materialize(roots)
        selected_root = min_by(
            "component", struct(_priority("component", len(levels)), "component")
        )
        levels.append(
            materialize(roots.groupBy("node").agg(selected_root.alias("root")))
        )
        edges = roots.join(levels[-1], "node").selectExpr(
            "root AS node_a", "component AS node_b"
        )

    for level in reversed(levels):
        parents = materialize(roots.withColumnRenamed("node", "root"))
        roots = join_spread(level, parents, ["root"], "left").selectExpr(
            "node", "nvl(component, root) AS component"
        )
    return roots


def with_component_totals(
    members: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` to each row of ``members``, computed over the connected component of its ``node``."""
    assigned = join_spread(
        members, materialize(connected_components(edges)), ["node"], "left"
    )
    assigned = materialize(
        assigned.withColumn("component", coalesce("component", "node")).drop("node")
    )
    return join_spread(
        assigned, assigned.groupBy("component").agg(*aggregates), ["component"]
    ).drop("component")


def _compute_local_components(
    edges: DataFrame, partitions: int, level: int
) -> DataFrame:
    node_type = edges.schema["node_a"].dataType.simpleString()
    partitioned = (
        edges.repartitionByRange(partitions, "node_a", "node_b")
        if partitions > 1
        else edges.coalesce(1)
    )
    ranked = partitioned.withColumns(
        {
            "priority_a": _priority("node_a", level),
            "priority_b": _priority("node_b", level),
        }
    )
    return ranked.mapInArrow(
        kernels.local_components, f"node {node_type}, component {node_type}"
    )


def _priority(node_col: str, level: int) -> Column:
    return xxhash64(lit(level), node_col)
