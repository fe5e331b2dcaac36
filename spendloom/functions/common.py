"""Shared helpers for the expression builders, which all accept a Column or a column name."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def as_condition(condition: Column | str) -> Column:
    """Parse a SQL predicate into a Column. A Column is returned unchanged."""
    return expr(condition) if isinstance(condition, str) else condition


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false for empty input."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true for empty input."""
    return reduce(operator.and_, conditions, lit(True))
