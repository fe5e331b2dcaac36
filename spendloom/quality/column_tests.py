"""The four standard column tests, declared per table and column and batched to minimize scans.

A table's ``not_null`` tests share one aggregation and its ``relationships`` tests share another, so the
cost scales with the number of tables rather than the number of tests.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from spendloom.operators.union import union_all, union_with_source_label
from spendloom.quality import checks, comparisons
from spendloom.session import map_concurrently
from spendloom.sources.files import create_literal_df

RESULT_SCHEMA = "table_name string, test_name string, column_name string, failures bigint, status string"


@dataclass(frozen=True)
class Relationship:
    """The parent table and column that a foreign key references. Values in ``ignored`` are not checked.

    The key may be of any type. ``where`` filters the child rows to test, and ``parent_where`` filters the
    parent rows.
    """

    table: str
    column: str
    ignored: Sequence[Any] = ()
    where: str = "true"
    parent_where: str = "true"


@dataclass(frozen=True)
class TableTests:
    """Column tests for one table. ``not_null_where`` holds optional row filters for the ``not_null`` tests."""

    not_null: Sequence[str] = ()
    not_null_where: Mapping[str, str] = field(default_factory=dict)
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    relationships: Mapping[str, Relationship] = field(default_factory=dict)


def run_column_tests(
    table_tests: Mapping[str, TableTests], read: Callable[[str], DataFrame]
) -> DataFrame:
    """Run the tests and return one row each, with ``failures`` and ``status`` (``'pass'`` or ``'fail'``).

    ``not_null`` and ``relationships`` count rows; ``unique`` and ``accepted_values`` count distinct values.
    """
    tables = {name: read(name) for name in table_tests}
    spark = next(iter(tables.values())).sparkSession

    def run_table_tests(name: str) -> list[dict[str, Any]]:
        failure_counts = union_all(
            _count_failures(tables[name], table_tests[name], read)
        ).collect()
        return [
            {
                "table_name": name,
                **row.asDict(),
                "status": "fail" if row.failures else "pass",
            }
            for row in failure_counts
        ]

    results = [
        result
        for table_results in map_concurrently(spark, run_table_tests, table_tests)
        for result in table_results
    ]
    return create_literal_df(spark, results, RESULT_SCHEMA)


def find_relationship_violations(
    table_tests: Mapping[str, TableTests], read: Callable[[str], DataFrame]
) -> DataFrame:
    """Return each orphan foreign key (``missing_value``) by table and column, with its ``row_count``."""
    fks_by_table = {
        name: tests.relationships
        for name, tests in table_tests.items()
        if tests.relationships
    }
    orphans = union_with_source_label(
        {
            name: _find_orphans(read(name), fks, read)
            for name, fks in fks_by_table.items()
        },
        "table_name",
    )
    return orphans.selectExpr(
        "table_name", "column_name", "string(key) AS missing_value", "row_count"
    )


def _count_failures(
    df: DataFrame, tests: TableTests, read: Callable[[str], DataFrame]
) -> Iterator[DataFrame]:
    if tests.not_null:
        null_counts = {
            column: f"count_if({column} IS NULL AND ({tests.not_null_where.get(column, 'true')}))"
            for column in tests.not_null
        }
        yield _aggregate_and_unpivot(df, "not_null", null_counts)
    for column in tests.unique:
        yield _aggregate_and_unpivot(
            checks.unique(df, column), "unique", {column: "count(1)"}
        )
    for column, values in tests.accepted_values.items():
        invalid_df = checks.accepted_values(df, column, values)
        yield _aggregate_and_unpivot(
            invalid_df, "accepted_values", {column: "count(1)"}
        )
    if tests.relationships:
        totals = {
            name: f"coalesce(sum(if(column_name = '{name}', row_count, 0)), 0)"
            for name in tests.relationships
        }
        yield _aggregate_and_unpivot(
            _find_orphans(df, tests.relationships, read), "relationships", totals
        )


def _find_orphans(
    df: DataFrame, fks: Mapping[str, Relationship], read: Callable[[str], DataFrame]
) -> DataFrame:
    child_keys = (
        when(expr(fk.where) & ~col(name).isin(list(fk.ignored)), col(name)).alias(name)
        for name, fk in fks.items()
    )
    parent_keys = {
        name: read(fk.table).filter(fk.parent_where).select(fk.column)
        for name, fk in fks.items()
    }
    return comparisons.find_orphan_keys(df.select(*child_keys), parent_keys)


def _aggregate_and_unpivot(
    df: DataFrame, test_name: str, aggregates: Mapping[str, str]
) -> DataFrame:
    map_entries = ", ".join(
        f"'{column}', {aggregate}" for column, aggregate in aggregates.items()
    )
    counts = df.selectExpr(f"map({map_entries}) AS counts")
    return counts.selectExpr(
        f"'{test_name}' AS test_name", "explode(counts) AS (column_name, failures)"
    )
