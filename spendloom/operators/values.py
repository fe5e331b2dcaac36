"""Column summaries: value counts, histograms and scalar subqueries."""

from collections.abc import Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    first,
    lit,
    when,
    width_bucket,
)
from pyspark.sql.types import DecimalType

from spendloom.functions.common import ColumnOrName
from spendloom.operators.columns import quoted
from spendloom.operators.ordered import number_rows
from spendloom.sources.store import MissingTableError, TableStore


def group_by_first_columns(df: DataFrame, count: int) -> GroupedData:
    """Group by the first ``count`` columns."""
    if not 1 <= count <= len(df.columns):
        raise ValueError(
            f"can't group by the first {count} of {len(df.columns)} columns"
        )
    return df.groupBy(*map(quoted, df.columns[:count]))


def get_value_counts(
    df: DataFrame,
    column: str,
    where: Column | str | None = None,
    order: Sequence[ColumnOrName] = (),
    limit: int | None = None,
) -> DataFrame:
    """Return the column's distinct values, including null, with their ``value_rank`` and ``row_count``.

    ``order`` may reference the column and ``row_count``, and defaults to descending count. Ties are broken
    by ascending value, with nulls first.
    """
    filtered_df = df if where is None else df.filter(where)
    counts_df = filtered_df.groupBy(column).agg(F.count("*").alias("row_count"))
    ordering = [*(order or [desc("row_count")]), asc_nulls_first(column)]
    top_df = counts_df if limit is None else counts_df.orderBy(*ordering).limit(limit)
    return number_rows(top_df, ordering, "value_rank").select(
        "value_rank", column, "row_count"
    )


def list_column_values(
    store: TableStore,
    table: str,
    column: str,
    limit: int,
    default: list[Any] | None = None,
    **options: Any,
) -> list[Any]:
    """Collect a stored table's top ``limit`` values from :func:`get_value_counts`, e.g. to name pivot columns.

    If the table is missing, return ``default``, or raise ``MissingTableError`` if no default is given.
    """
    try:
        df = store.read(table)
    except MissingTableError:
        if default is None:
            raise
        return default
    rows = (
        get_value_counts(df, column, limit=limit, **options)
        .orderBy("value_rank")
        .collect()
    )
    return [row[column] for row in rows] or default or []


def scalar_subquery(df: DataFrame, default: Any = None) -> Column:
    """Return the first column of the first row as a scalar subquery, or ``default`` if ``df`` is empty.

    A null in the first row is returned as null, not replaced by ``default``.
    """
    first_row_df = df.select(quoted(df.columns[0])).limit(1).toDF("value")
    return first_row_df.agg(
        when(F.count("*") > 0, first("value")).otherwise(default)
    ).scalar()


def histogram(
    df: DataFrame,
    column: str,
    low: Decimal | float,
    high: Decimal | float,
    buckets: int,
) -> DataFrame:
    """Compute the ``row_count``, ``least`` and ``greatest`` value per equal-width ``bucket``, numbered from 1.

    A bucket includes its lower edge. Values below ``low`` are in bucket 0, and values at or above ``high``
    are in bucket ``buckets + 1``. Empty buckets are omitted.
    """
    if buckets < 1 or high <= low:
        raise ValueError(
            "a histogram needs at least one bucket and a range that isn't empty"
        )
    # width_bucket works on doubles. Decimals are scaled to whole numbers, which compare exactly.
    data_type = df.schema[column].dataType
    scale = 10 ** data_type.scale if isinstance(data_type, DecimalType) else 1
    edges = (lit(float(Decimal(str(edge)) * scale)) for edge in (low, high))
    bucket = width_bucket(col(column) * scale, *edges, buckets).cast("int")
    return df.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("row_count"),
        F.min(column).alias("least"),
        F.max(column).alias("greatest"),
    )
