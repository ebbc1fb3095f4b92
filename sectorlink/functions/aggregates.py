"""Aggregates shared by the reports. All support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(col: Column | str) -> Column:
    """Sum a column, treating nulls as 0 so the result is never null."""
    return F.coalesce(F.sum(col), F.lit(0))


def single_distinct_value(col: Column | str) -> Column:
    """Return the group's only distinct non-null value, or null if there is not exactly one."""
    return F.when(F.min(col) == F.max(col), F.min(col))


def sorted_set(col: Column | str) -> Column:
    """Collect distinct non-null values in code-point order. Duplicates use no extra memory."""
    return F.sort_array(F.collect_set(col))
