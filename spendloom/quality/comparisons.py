"""Cross-table data quality checks.

The comparisons union both tables and aggregate once instead of running EXCEPT in both directions. This
takes one scan per side and one shuffle, and partial aggregation handles skewed values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from spendloom.operators.columns import (
    ColumnMismatchError,
    filter_column_names,
    quoted,
    require_columns,
)
from spendloom.operators.joins import lookup
from spendloom.operators.reshape import unpivot
from spendloom.operators.union import union_with_source_label


def relationships(
    df: DataFrame,
    parents: DataFrame,
    column: str,
    parent_column: str | None = None,
    where: Column | str | None = None,
    parent_where: Column | str | None = None,
) -> DataFrame:
    """Return rows matching ``where`` whose non-null foreign key has no parent matching ``parent_where``."""
    parent_column = parent_column or column
    child_df = df if where is None else df.filter(where)
    parent_df = parents if parent_where is None else parents.filter(parent_where)
    parent_keys = parent_df.select(parent_column).distinct()
    return lookup(
        child_df.filter(isnotnull(column)), parent_keys, {column: parent_column}, "anti"
    )


def find_orphan_keys(df: DataFrame, parent_keys: Mapping[str, DataFrame]) -> DataFrame:
    """Check multiple foreign keys in one scan. ``parent_keys`` maps each column to its valid values.

    Returns one row per ``column_name`` and unmatched non-null ``key``, with its ``row_count``. Keys are cast to
    string unless all are integral. Strings are compared exactly and never coerced to numbers.
    """
    types = {
        column: _common_type(df.select(column), keys)
        for column, keys in parent_keys.items()
    }
    key_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in types.values())
        else "string"
    )
    child_df = df.select(*(col(column).cast(types[column]) for column in parent_keys))
    child_keys = unpivot(
        child_df, field_name="column_name", value_name="key", value_type=key_type
    )
    counts = (
        child_keys.filter("key IS NOT NULL")
        .groupBy("column_name", "key")
        .agg(count("*").alias("row_count"))
    )
    parents = {
        name: keys.select(keys[0].cast(types[name]).cast(key_type))
        for name, keys in parent_keys.items()
    }
    valid_keys = union_with_source_label(
        {column: keys.toDF("key") for column, keys in parents.items()}, "column_name"
    )
    return counts.join(valid_keys, ["column_name", "key"], "anti")


def cardinality_equality(
    a: DataFrame, b: DataFrame, column: str, column_b: str | None = None
) -> DataFrame:
    """Return the (value, ``row_count``) pairs found on only one ``side``. Null counts as a value."""
    counts = _counts_by_side(
        a.select(column), b.select(col(column_b or column).alias(column))
    )
    mismatches = counts.filter("NOT count_a <=> count_b")
    unpivoted_df = mismatches.selectExpr(
        quoted(column), "stack(2, 'a', count_a, 'b', count_b) AS (side, row_count)"
    )
    return unpivoted_df.filter("row_count IS NOT NULL").select(
        "side", column, "row_count"
    )


def equal_rowcount(
    a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``count_a``, ``count_b``, ``diff_count`` and a ``failed`` flag for every group.

    A group missing from one side has a null count there and passes. The failure value, computed by
    :func:`spendloom.quality.suite.compute_failure_value`, is the sum of ``diff_count``.
    """
    counts = _counts_by_side(a.select(*group_by), b.select(*group_by))
    return counts.selectExpr(
        "*",
        "abs(count_a - count_b) AS diff_count",
        "coalesce(count_a <> count_b, false) AS failed",
    )


def fewer_rows_than(
    a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``count_a``, ``count_b`` and ``row_count_delta`` (0 if it passes) for every group.

    The delta is the number of extra rows in ``a``, or 1 if the counts are equal. A group missing from one
    side passes. The failure value is the sum of the deltas.
    """
    counts = _counts_by_side(a.select(*group_by), b.select(*group_by))
    return counts.selectExpr(
        "*",
        "if(count_a >= count_b, greatest(count_a - count_b, 1), 0) AS row_count_delta",
    )


def equality(
    a: DataFrame,
    b: DataFrame,
    compare: Sequence[str] = (),
    exclude: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Return distinct rows found in only one table, with ``which_diff`` set to ``'a_minus_b'`` or ``'b_minus_a'``.

    Use either ``compare`` or ``exclude`` to select the columns, which must then match on both sides. If
    ``precision`` is set, fractional columns are rounded to that many decimal places before comparing.
    """
    column_names = list(compare) or filter_column_names(a.columns, exclude=exclude)
    if not column_names:
        raise ColumnMismatchError("no columns are left to compare")

    def normalize(df: DataFrame, label: str) -> DataFrame:
        selected_df = df.select(
            *map(quoted, filter_column_names(df.columns, compare, exclude))
        )
        require_columns(selected_df, column_names, label)
        if precision is None:
            return selected_df
        fractional_columns = [
            field.name
            for field in selected_df.schema
            if isinstance(field.dataType, FractionalType)
        ]
        return selected_df.withColumns(
            {name: F.round(quoted(name), precision) for name in fractional_columns}
        )

    counts = _counts_by_side(normalize(a, "table a"), normalize(b, "table b"))
    return counts.filter("count_a IS NULL OR count_b IS NULL").selectExpr(
        "if(count_b IS NULL, 'a_minus_b', 'b_minus_a') AS which_diff",
        *map(quoted, column_names)
    )


def _counts_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per table as ``count_a`` and ``count_b``, using null instead of 0."""
    union_df = a.withColumn("_in_a", lit(True)).unionByName(
        b.withColumn("_in_a", lit(False))
    )
    return union_df.groupBy(*map(quoted, a.columns)).agg(
        expr("sum(if(_in_a, 1, NULL)) AS count_a"),
        expr("sum(if(_in_a, NULL, 1)) AS count_b"),
    )


def _common_type(a: DataFrame, b: DataFrame) -> DataType:
    """Return the data type to use when comparing two single-column DataFrames."""
    types = {a.schema[0].dataType, b.schema[0].dataType}
    if len(types) == 1:
        return types.pop()
    return StringType() if StringType() in types else a.union(b).schema[0].dataType
