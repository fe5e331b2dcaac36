"""Single-table data quality checks. Each returns its failures, so an empty result means the check passed.

Checks that accept ``group_by`` run per group, or on the whole table if it is omitted.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from spendloom.functions import dates
from spendloom.functions.arithmetic import safe_divide
from spendloom.functions.common import ColumnOrName, as_column
from spendloom.operators.columns import diff_column_names
from spendloom.quality import rules
from spendloom.sources.files import create_literal_df


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null."""
    return df.filter(isnull(column))


def accepted_range(
    df: DataFrame,
    column: str,
    minimum: Any = None,
    maximum: Any = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows whose value is outside the bounds."""
    return df.filter(~rules.in_range(column, minimum, maximum, inclusive))


def expression_is_true(
    df: DataFrame, condition: Column | str, where: Column | str | None = None
) -> DataFrame:
    """Return rows matching ``where`` for which the condition is false."""
    return df.filter(~rules.satisfies(condition, where))


def not_empty_string(df: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Return rows where the column is an empty string, after trimming spaces if ``trim`` is set."""
    return df.filter(~rules.is_not_empty(column, trim))


def equal_values(
    df: DataFrame, actual: ColumnOrName, expected: ColumnOrName
) -> DataFrame:
    """Return rows where ``actual`` differs from ``expected``. A null on either side passes."""
    return df.filter(as_column(actual) != as_column(expected))


def accepted_values(df: DataFrame, column: str, values: Iterable[Any]) -> DataFrame:
    """Return each non-null value that isn't in ``values``, with its ``row_count``."""
    return _count_rows_by_group(
        df.filter(isnotnull(column) & ~col(column).isin(list(values))), [column]
    )


def not_accepted_values(df: DataFrame, column: str, values: Iterable[Any]) -> DataFrame:
    """Return each of the disallowed ``values`` found in the column, with its ``row_count``."""
    return _count_rows_by_group(df.filter(col(column).isin(list(values))), [column])


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value, with its ``row_count``."""
    return unique_combination(df.filter(isnotnull(column)), [column])


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicated combination of ``columns``, with its ``row_count``. Nulls compare as equal."""
    return _count_rows_by_group(df, columns).filter("row_count > 1")


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return groups where the column is entirely null, with their ``row_count``. An empty table fails."""
    if not group_by and not df.filter(isnotnull(column)).isEmpty():
        # Short-circuit on the first non-null value, which usually requires scanning only one file.
        return _count_rows_by_group(df, []).limit(0)
    counts = _count_rows_by_group(df, group_by, count(column).alias("_filled"))
    return counts.filter("_filled = 0").drop("_filled")


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return groups with exactly one distinct non-null value (``only_value``), with their ``row_count``."""
    min_max_df = _count_rows_by_group(
        df,
        group_by,
        F.min(column).alias("only_value"),
        F.max(column).alias("_greatest"),
    )
    return min_max_df.filter("only_value = _greatest").select(
        *group_by, "only_value", "row_count"
    )


def not_null_proportion(
    df: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose proportion of non-null values is outside the bounds. An empty table passes."""
    counts = _count_rows_by_group(df, group_by, count(column).alias("filled_count"))
    proportions = counts.withColumn(
        "not_null_proportion", safe_divide("filled_count", "row_count")
    )
    return accepted_range(proportions, "not_null_proportion", at_least, at_most)


def recency(
    df: DataFrame,
    column: str,
    now: datetime,
    age: int,
    unit: str = "day",
    ignore_time: bool = False,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose ``most_recent`` value is older than ``threshold`` (``now`` minus ``age`` units).

    ``ignore_time`` truncates both to midnight before comparing. A table or group with no values passes.
    """
    latest = F.max(column).cast("timestamp_ntz")
    threshold = dates.add_periods(dates.timestamp_literal(now), -age, unit)
    if ignore_time:
        latest = dates.start_of_day(latest)
        threshold = dates.start_of_day(threshold)
    recency_df = df.groupBy(*group_by).agg(
        latest.alias("most_recent"), threshold.alias("threshold")
    )
    return recency_df.filter("most_recent < threshold")


def columns_match(df: DataFrame, expected: Iterable[str]) -> DataFrame:
    """Return each mismatched ``column_name`` and its ``problem`` (``'missing'`` or ``'extra'``), ignoring case."""
    missing, extra = diff_column_names(df.columns, expected)
    records = [
        {"column_name": name, "problem": problem}
        for problem, names in (("missing", missing), ("extra", extra))
        for name in names
    ]
    return create_literal_df(
        df.sparkSession, records, "column_name string, problem string"
    )


def _count_rows_by_group(
    df: DataFrame, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*group_by).agg(count("*").alias("row_count"), *extra_aggs)
