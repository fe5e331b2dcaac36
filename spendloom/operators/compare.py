"""Row-level comparison of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from spendloom.operators.columns import (
    filter_column_names,
    quoted,
    require_columns,
    select_except,
)


def diff_by_key(
    actual_df: DataFrame,
    expected_df: DataFrame,
    key: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key on which the DataFrames differ, with each side's values as a struct.

    ``difference`` is ``'missing'`` for keys only in ``expected_df``, ``'extra'`` for keys only in ``actual_df``,
    and otherwise ``'changed'``, with the sorted column names in ``changed_columns``. Comparison is null-safe.
    The key must be unique and non-null on both sides. Raises ``ColumnMismatchError`` if the column sets differ
    after dropping ``ignore``.
    """
    actual_df = select_except(actual_df, ignore)
    expected_df = select_except(expected_df, ignore)
    require_columns(actual_df, expected_df.columns, "the compared table")
    value_cols = sorted(filter_column_names(expected_df.columns, exclude=key))
    values = struct(*(col(quoted(name)).alias(name) for name in value_cols))
    joined_df = actual_df.select(*key, values.alias("actual")).join(
        expected_df.select(*key, values.alias("expected")), list(key), "full"
    )
    left, right = col("actual"), col("expected")
    diff_type = (
        when(left.isNull(), "missing")
        .when(right.isNull(), "extra")
        .otherwise("changed")
    )
    changed_cols = concat_ws(
        ",", *(when(~left[name].eqNullSafe(right[name]), name) for name in value_cols)
    )
    return joined_df.filter(~left.eqNullSafe(right)).select(
        *key,
        diff_type.alias("difference"),
        when(diff_type == "changed", changed_cols).alias("changed_columns"),
        left,
        right,
    )
