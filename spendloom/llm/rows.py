"""Helpers for passing input columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from spendloom.functions.common import ColumnOrName, as_column


def wrap_rows(df: DataFrame, /, **working_cols: ColumnOrName) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the operator's working columns alongside it."""
    aliased_cols = (
        as_column(value).alias(name) for name, value in working_cols.items()
    )
    return df.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(
    wrapped: DataFrame, /, *copied_cols: str, **computed_cols: ColumnOrName
) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows` and append the result columns, replacing any of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in wrapped.schema["row"].dataType.names
    }
    result_cols = {name: name for name in copied_cols} | computed_cols
    columns |= {
        name.lower(): as_column(value).alias(name)
        for name, value in result_cols.items()
    }
    return wrapped.select(*columns.values())


def null_safe_key(value: ColumnOrName) -> Column:
    """Return a null-safe join key: a struct whose ``value`` field holds the original value."""
    return struct(as_column(value).alias("value"))
