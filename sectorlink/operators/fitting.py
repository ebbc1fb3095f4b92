"""Iterative proportional fitting (IPF) of sparse tables to row and column totals."""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlink.operators.joins import left_join, disable_broadcast
from sectorlink.workspace import materialize

# Materialize the cells at this interval to keep query plans small and scaling factors in range.
_STEPS_PER_CHECKPOINT = 10


class Margin(NamedTuple):
    """One dimension of a table: its key column (``line``) and marginal total column (``target``)."""

    line: str
    target: str


def fit_margins(
    cells: DataFrame,
    group_cols: Sequence[str],
    margins: tuple[Margin, Margin],
    n_iterations: int,
    output_col: str,
) -> DataFrame:
    """Initialize every cell to 1, then alternately scale to the first and second of the ``margins``.

    Each group of ``group_cols`` is fitted independently. Every cell must include both of its target
    totals, which must be positive. After exactly ``n_iterations`` iterations, the second margin is
    satisfied, and the first is matched as closely as the sparsity pattern allows.

    Only one scaling factor per margin key is carried between steps. The sums use map-side partial
    aggregation, so the cells of a skewed key are never collected in one task.
    """

    def apply_factors(df: DataFrame, factors: DataFrame) -> DataFrame:
        joined = left_join(df, disable_broadcast(factors))
        return joined.withColumn(output_col, F.col(output_col) * F.col("_factor")).drop(
            "_factor"
        )

    cells = cells.withColumn(output_col, F.lit(1.0))
    for steps in batched([*margins] * n_iterations, _STEPS_PER_CHECKPOINT):
        seed = scaled = materialize(cells)
        for margin in steps:
            prev_scaled = scaled
            factor = (F.max(margin.target) / F.sum(output_col)).alias("_factor")
            factors = prev_scaled.groupBy(*group_cols, margin.line).agg(factor)
            scaled = apply_factors(seed, factors)
        cells = apply_factors(prev_scaled, factors)
    return cells
