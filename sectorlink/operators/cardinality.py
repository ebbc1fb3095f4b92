"""Cardinality of mappings between two code systems."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.logic import if_else
from sectorlink.operators.joins import equi_join, left_join, disable_broadcast

ONE_TO_ONE = "1:1"


def with_cardinality(
    edges: DataFrame, source_col: str, target_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_targets``, ``n_sources`` and ``cardinality`` columns to every edge.

    Within each group of ``group_cols``, ``n_targets`` counts the rows with the same source and
    ``n_sources`` those with the same target. Duplicate rows are counted, and null codes are grouped
    together. The label is ``1:1``, ``1:n`` (the source has several targets), ``n:1`` or ``n:n``.
    ``edges`` is scanned three times, so materialize it first if it is expensive to compute.
    """
    with_counts = edges
    for count_col, key_col in (("n_targets", source_col), ("n_sources", target_col)):
        counts = edges.groupBy(*group_cols, key_col).agg(F.count("*").alias(count_col))
        with_counts = left_join(
            with_counts, disable_broadcast(counts), [*group_cols, key_col]
        )
    label_parts = [
        if_else(F.col(name) > 1, "n", "1") for name in ("n_sources", "n_targets")
    ]
    return with_counts.withColumn("cardinality", F.concat_ws(":", *label_parts))


def flag_unambiguous(
    cardinality: Column, unambiguous_label: str, ambiguous_label: str
) -> Column:
    """Return ``unambiguous_label`` for one-to-one edges and ``ambiguous_label`` otherwise."""
    return if_else(cardinality == ONE_TO_ONE, unambiguous_label, ambiguous_label)


def filter_one_to_one_edges(
    edges: DataFrame, source_col: str, target_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows that ``with_cardinality`` labels ``1:1``, aggregating before the join."""
    other_cols = [
        name for name in edges.columns if name not in (*group_cols, source_col)
    ]
    is_unique = (F.count("*") == 1).alias("_alone")
    by_source = edges.groupBy(*group_cols, source_col).agg(
        is_unique, *(F.max(c).alias(c) for c in other_cols)
    )
    by_target = disable_broadcast(edges.groupBy(*group_cols, target_col).agg(is_unique))
    one_to_one = equi_join(
        by_source.filter("_alone"),
        by_target.filter("_alone"),
        [*group_cols, target_col],
        "semi",
    )
    return one_to_one.select(*edges.columns)
