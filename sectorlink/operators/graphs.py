"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to shared storage, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlink.operators.columns import union_by_name
from sectorlink.operators.groups import with_group_totals
from sectorlink.operators.joins import left_join, disable_broadcast
from sectorlink.workspace import materialize

# Enough pointer-jumping iterations to reach the end of any acyclic path.
_MAX_DOUBLINGS = 48


def find_roots(
    nodes: DataFrame, node: str, parent: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the scope, node, ``root`` and depth (``n_steps``) of every node in a forest.

    ``nodes`` has one row per scope and node. A root is a node whose parent is null or has no row
    in the scope. Uses pointer jumping: each iteration doubles the distance covered, and only
    unresolved paths are carried into the next iteration.
    """
    join_keys = {**{name: name for name in scope}, "root": node}
    known_nodes = disable_broadcast(
        nodes.select(*scope, node, F.lit(True).alias("_open"))
    )
    first_hop = left_join(
        nodes.select(*scope, node, F.col(parent).alias("root")), known_nodes, join_keys
    )
    paths = first_hop.select(
        *scope,
        node,
        F.when(F.col("_open"), F.col("root")).otherwise(F.col(node)).alias("root"),
        F.isnotnull("_open").cast("long").alias("n_steps"),
        F.isnotnull("_open").alias("_open"),
    )
    resolved_paths = []
    for _ in range(_MAX_DOUBLINGS):
        paths = materialize(paths)
        all_paths = union_by_name([*resolved_paths, paths])
        if paths.filter("_open").isEmpty():
            return all_paths.drop("_open")
        resolved_paths.append(paths.filter("not _open"))
        next_hop = disable_broadcast(
            all_paths.toDF(*scope, node, "_root", "_n_steps", "_still_open")
        )
        paths = left_join(paths.filter("_open"), next_hop, join_keys).select(
            *scope,
            node,
            F.col("_root").alias("root"),
            (F.col("n_steps") + F.col("_n_steps")).alias("n_steps"),
            F.col("_still_open").alias("_open"),
        )
    raise ValueError(f"The column {parent} forms a cycle")


def find_connected_components(
    edges: DataFrame, source: str, target: str, scope: Sequence[str]
) -> DataFrame:
    """Add each distinct edge's component (``block``) and its ``n_targets`` and ``n_sources``.

    Edges are connected if they share a source or a target, directly or transitively. A component
    is identified by its minimum target. The graph is bipartite: a source and a target are different
    nodes even if their codes are equal. Neither may be null.
    """
    columns = edges.columns
    edges = materialize(edges)
    edges = with_group_totals(edges, [*scope, source], _least=F.min(target))
    is_min_target = F.col(target) == F.col("_least")
    target_edges = (
        edges.filter(~is_min_target)
        .select(*scope, target, "_least")
        .toDF(*scope, "high", "low")
    )
    components = contract_to_stars(target_edges, scope).toDF(*scope, target, "block")
    labelled = materialize(
        left_join(edges, components).withColumn("block", F.coalesce("block", target))
    )
    size_aggs = {
        "n_targets": F.count_distinct(target),
        "n_sources": F.count_if(is_min_target),
    }
    with_sizes = with_group_totals(labelled, [*scope, "block"], **size_aggs)
    return with_sizes.select(*columns, "block", *size_aggs)


def contract_to_stars(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Contract ``high`` to ``low`` edges until each node points to its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Minima are aggregated and joined back, so the neighbours of a
    high-degree node are never collected in one task.
    """
    changed = F.col("_moved")
    while True:
        # Large star: repoint each edge to the minimum neighbour of its lower endpoint.
        min_neighbours = (
            edges.groupBy(*scope, "high")
            .agg(F.min("low"))
            .toDF(*scope, "low", "_least")
        )
        large_star = left_join(edges, min_neighbours, [*scope, "low"]).select(
            *scope,
            "high",
            F.coalesce("_least", "low").alias("low"),
            F.isnotnull("_least").alias("_moved"),
        )
        # Small star: connect all lower neighbours of a node to the smallest of them.
        is_min = F.col("low") == F.col("_least")
        small_star = with_group_totals(
            large_star, [*scope, "high"], _least=F.min("low")
        ).select(
            *scope,
            F.when(is_min, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("_least").alias("low"),
            (changed | ~is_min).alias("_moved"),
        )
        updated_edges = materialize(
            small_star.groupBy(*scope, "high", "low").agg(
                F.max(changed).alias("_moved")
            )
        )
        edges = updated_edges.drop("_moved")
        if updated_edges.filter(changed).isEmpty():
            return edges
