"""Cell suppression for two-way tables with totals, so that no sensitive value can be derived.

A table is modelled as a bipartite graph: each row and column, including the totals, is a node, and
each suppressed cell is an edge between its row and its column. Along a cycle of such edges, any
amount can be alternately added and subtracted without changing a published value. A suppressed cell
is therefore protected if and only if it lies on a cycle.

Each table is solved in one task, and different tables are solved in parallel. A table's size is
bounded by its row and column categories, regardless of how many records it aggregates.
"""

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell, represented as (row node, column node).
_Edge = tuple[tuple, tuple]


class TwoWayTableSpec(NamedTuple):
    """Column names for a two-way table's keys, row and column categories, and cell value.

    Each cell also has the flags ``all_rows`` and ``all_columns``, which distinguish totals from
    cells with a null category.
    """

    keys: Sequence[str]
    row: str
    column: str
    figure: str

    def tabulate(self, records: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate records into non-empty inner cells and their row, column and grand totals."""
        category_sets = [[self.row, self.column], [self.row], [self.column], []]
        grouping_sets = [[*self.keys, *categories] for categories in category_sets]
        return records.groupingSets(grouping_sets, *grouping_sets[0]).agg(
            (F.grouping(self.row) == 1).alias("all_rows"),
            (F.grouping(self.column) == 1).alias("all_columns"),
            *aggregates,
        )

    def suppress(self, cells: DataFrame) -> DataFrame:
        """Flag ``sensitive`` cells, and the secondary cells that protect them, as ``suppressed``.

        All cells start suppressed, and each is released unless that would expose a sensitive cell:
        totals before inner cells, and larger values before smaller ones. As a result, no secondary
        suppression is redundant, and no total is suppressed where inner cells would suffice.
        """
        return self._per_table(
            cells.withColumn("suppressed", F.lit(True)), self._release
        )

    def exposed(self, cells: DataFrame) -> DataFrame:
        """Return the sensitive cells that are published or can be derived from published values."""
        return self._per_table(cells, self._find_exposed)

    def _per_table(
        self, cells: DataFrame, solve: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return cells.groupBy(*self.keys).applyInArrow(
            lambda table: solve(table), cells.schema
        )

    def _edges(self, table: pa.Table) -> list[_Edge]:
        return [
            (
                (0, cell["all_rows"], cell[self.row]),
                (1, cell["all_columns"], cell[self.column]),
            )
            for cell in table.to_pylist()
        ]

    def _release(self, table: pa.Table) -> pa.Table:
        sort_cols = ["all_rows", "all_columns", self.figure, self.row, self.column]
        table = table.sort_by([(name, "descending") for name in sort_cols])
        edges = self._edges(table)
        sensitive = {
            e for e, flag in zip(edges, table["sensitive"].to_pylist()) if flag
        }
        suppressed = _select_suppressed_cells(
            sensitive, [edge for edge in edges if edge not in sensitive]
        )
        flags = pa.array([edge in suppressed for edge in edges])
        return table.drop_columns("suppressed").append_column("suppressed", flags)

    def _find_exposed(self, table: pa.Table) -> pa.Table:
        suppressed = self._edges(table.filter(table["suppressed"]))
        protected = set(suppressed) - _find_bridges(suppressed)
        sensitive = table.filter(table["sensitive"])
        is_exposed = [edge not in protected for edge in self._edges(sensitive)]
        return sensitive.filter(pa.array(is_exposed, pa.bool_()))


def _select_suppressed_cells(
    sensitive: set[_Edge], candidates: list[_Edge]
) -> set[_Edge]:
    """Greedily release candidates in order where safe, and return the cells that stay suppressed.

    Releasing more cells never improves protection, so binary search can find the next candidate
    that must stay suppressed.
    """
    suppressed = set(sensitive)
    indices = range(len(candidates))
    start = 0

    def exposes_sensitive_cell(index: int) -> bool:
        return not sensitive.isdisjoint(
            _find_bridges([*suppressed, *candidates[index + 1 :]])
        )

    while (
        index := bisect_left(indices, True, start, key=exposes_sensitive_cell)
    ) in indices:
        suppressed.add(candidates[index])
        start = index + 1
    return suppressed


def _find_bridges(edges: Sequence[_Edge]) -> set[_Edge]:
    """Return the edges on no cycle: the spanning forest edges not covered by any non-tree edge."""
    neighbours = defaultdict(list)
    for edge in edges:
        neighbours[edge[0]].append((edge[1], edge))
        neighbours[edge[1]].append((edge[0], edge))
    depth, parents = {}, {}
    for root in neighbours:
        queue = [] if root in depth else [root]
        depth.setdefault(root, 0)
        for node in queue:
            for other, edge in neighbours[node]:
                if other not in depth:
                    depth[other], parents[other] = depth[node] + 1, (node, edge)
                    queue.append(other)
    bridges = {edge for _, edge in parents.values()}
    for deeper, other in set(edges) - bridges:
        while deeper != other:
            if depth[deeper] < depth[other]:
                deeper, other = other, deeper
            deeper, edge = parents[deeper]
            bridges.discard(edge)
    return bridges
