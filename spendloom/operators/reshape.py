"""Pivot, unpivot and row replication operators."""

import operator
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when

from spendloom.functions.common import ColumnOrName, as_column
from spendloom.functions.text import slugify_name
from spendloom.operators.columns import filter_column_names, quoted
from spendloom.session import get_shuffle_partitions
from spendloom.sources.scratch import stage

COPIES_PER_BLOCK = 100_000


def pivot_columns(
    column: ColumnOrName,
    values: Iterable[Any],
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Any], Column] = operator.eq,
    then: Any = 1,
    otherwise: Any = 0,
    prefix: str = "",
    suffix: str = "",
    slug_names: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value for ``groupBy(...).agg(...)``, counting matching rows by default.

    A row contributes ``then`` if ``compare(column, value)`` is true and ``otherwise`` if not; both may be
    columns. For distinct counts, pass ``F.count_distinct`` with ``otherwise=None``. Unlike with ``pivot()``,
    several such lists can share one aggregation, and cells without matching rows aren't null.
    """
    agg_exprs = []
    for value in values:
        name = f"{prefix}{value}{suffix}"
        case_expr = when(compare(as_column(column), value), then).otherwise(otherwise)
        agg_exprs.append(
            aggregate(case_expr).alias(slugify_name(name) if slug_names else name)
        )
    return agg_exprs


def pivot_counts(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    column_name_fn: Callable[[Column], Column],
) -> DataFrame:
    """Pivot to one row per key, with a row count column for each distinct value of ``column``.

    ``column_name_fn`` maps a value to its column name; values with the same name share a column. Spark raises
    an error if the number of names exceeds the session's ``spark.sql.pivotMaxValues``.
    """
    counts_df = df.groupBy(*key, column).agg(count("*").alias("_rows"))
    staged_df = stage(
        counts_df.select(*key, column_name_fn(col(column)).alias("_name"), "_rows")
    ).rows
    pivoted_df = staged_df.groupBy(*key).pivot("_name").sum("_rows")
    names = pivoted_df.columns[len(key) :]
    return pivoted_df.selectExpr(
        *key, *(f"coalesce({quoted(name)}, 0) AS {quoted(name)}" for name in names)
    )


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
    value_type: str = "string",
) -> DataFrame:
    """Unpivot every column not listed in ``keep`` or ``remove``, preserving null values."""
    id_cols = (
        [quoted(name) for name in filter_column_names(df.columns, include=keep)]
        if keep
        else []
    )
    if len(id_cols) < len(keep):
        raise ValueError(f"not all of {list(keep)} are among the columns {df.columns}")
    value_cols = [
        quoted(name)
        for name in filter_column_names(df.columns, exclude=[*keep, *remove])
    ]
    if not value_cols:
        null_value = lit(None).cast(value_type)
        return df.limit(0).select(
            *id_cols, lit("").alias(field_name), null_value.alias(value_name)
        )
    cast_df = df.selectExpr(
        *id_cols, *(f"CAST({name} AS {value_type}) AS {name}" for name in value_cols)
    )
    return cast_df.unpivot(id_cols, value_cols, field_name, value_name)


def repeat_rows(
    df: DataFrame, count_col: str, numbered_as: str | None = None
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into blocks and repartitioned, so no single task has to produce all copies of a row.
    ``numbered_as`` names an optional column holding each copy's 1-based index.
    """
    block_starts = expr(f"sequence(0, {count_col} - 1, {COPIES_PER_BLOCK})")
    blocks_df = df.filter(f"{count_col} > 0").withColumn(
        "_start", explode(block_starts)
    )
    max_count, total = df.agg(F.max(count_col), F.sum(count_col)).first()
    if max_count and max_count > COPIES_PER_BLOCK:
        blocks_df = blocks_df.repartition(
            min(total // COPIES_PER_BLOCK + 1, get_shuffle_partitions(df.sparkSession))
        )
    copy_numbers = expr(
        f"sequence(_start + 1, _start + least({count_col} - _start, {COPIES_PER_BLOCK}))"
    )
    return blocks_df.withColumn(numbered_as or "_copy", explode(copy_numbers)).drop(
        count_col, "_start", "_copy"
    )
