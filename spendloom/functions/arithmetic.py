"""Null-safe arithmetic helpers that guard against division by zero and overflow errors."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, try_divide, when

from spendloom.functions.common import ColumnOrName, as_column

# Maximum-precision result types for sums of amounts and quantities.
MONEY_TOTAL_TYPE = "decimal(38,2)"
QUANTITY_TOTAL_TYPE = "decimal(38,3)"


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0. Uses a tinyint literal because an int literal would widen decimals."""
    return coalesce(as_column(value), expr("0Y"))


def safe_add(columns: Sequence[ColumnOrName]) -> Column:
    """Add a list of columns, treating nulls as 0."""
    return reduce(operator.add, _nulls_to_zero(columns))


def safe_subtract(columns: Sequence[ColumnOrName]) -> Column:
    """Subtract the remaining columns from the first, treating nulls as 0."""
    return reduce(operator.sub, _nulls_to_zero(columns))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if either is null or the denominator is 0."""
    return try_divide(numerator, denominator)


def try_cast_decimal(value: Column, precision: int, scale: int) -> Column:
    """Cast to decimal, rounding half away from zero to ``scale`` digits. Returns null on overflow."""
    # try_cast is equivalent but catches an exception per row, which is very slow when many rows overflow.
    # Two comparisons instead of abs() let subexpression elimination evaluate the value only once.
    limit = expr("9" * (precision - scale) + "." + "9" * scale + "5")
    return when(
        (value > -limit) & (value < limit), value.cast(f"decimal({precision},{scale})")
    )


def line_amount(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Quantity times price as a ``decimal(18,2)``; null if it doesn't fit."""
    return try_cast_decimal(as_column(quantity) * as_column(unit_price), 18, 2)


def percentage(
    part: ColumnOrName, total: ColumnOrName, precision: int, scale: int
) -> Column:
    """Return ``100 * part / total`` as a decimal, or null if ``total`` is 0 or the result overflows."""
    return try_cast_decimal(safe_divide(as_column(part) * 100, total), precision, scale)


def money_total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_quantity(quantity: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of quantities, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(quantity)).cast(QUANTITY_TOTAL_TYPE)


def _nulls_to_zero(columns: Sequence[ColumnOrName]) -> list[Column]:
    if isinstance(columns, (str, Column)) or not columns:
        raise ValueError("expected a list of at least one column")
    return [null_to_zero(column) for column in columns]
