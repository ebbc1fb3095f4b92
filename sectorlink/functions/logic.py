"""Conditional expressions with explicit null handling."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_set(code: Column, values: Iterable[str | int]) -> Column:
    """Test membership as strings, so ``0151`` does not match 151. A null code returns false."""
    return code.isNotNull() & code.isin([str(value) for value in values])


def if_else(condition: Column, if_true: object, if_false: object) -> Column:
    """Choose between two values. Unlike ``otherwise``, a null condition returns null."""
    return F.when(condition, if_true).when(~condition, if_false)


def case_when(
    branches: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first true condition, or ``default`` if none is true."""
    expr = None
    for condition, value in branches:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)
