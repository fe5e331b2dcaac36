"""Find tables by name in a table store or the session catalog.

Patterns match the full name, ignoring case; ``%`` matches any string and ``_`` any single character.
Results map names to DataFrames and can be passed to :func:`spendloom.operators.union.union_tables`.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators.columns import quoted
from spendloom.sources.store import TableStore

_WILDCARDS = {"%": ".*", "_": "."}


def tables_by_pattern(
    store: TableStore, pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return stored tables whose names match ``pattern`` but not ``exclude``."""
    return {
        name: store.read(name)
        for name in store.names()
        if _is_included(name, pattern, exclude)
    }


def tables_by_prefix(
    store: TableStore, prefix: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return stored tables whose names start with ``prefix`` and don't match ``exclude``."""
    return tables_by_pattern(store, f"{prefix}%", exclude)


def catalog_tables_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return tables and views in the current catalog that match the patterns, keyed by ``schema.table``."""
    return {
        f"{schema.name}.{table.name}": spark.table(
            f"{quoted(schema.name)}.{quoted(table.name)}"
        )
        for schema in spark.catalog.listDatabases()
        if _matches(schema.name, schema_pattern)
        for table in spark.catalog.listTables(schema.name)
        if not table.isTemporary and _is_included(table.name, table_pattern, exclude)
    }


def _is_included(name: str, pattern: str, exclude: str) -> bool:
    return _matches(name, pattern) and not _matches(name, exclude)


def _matches(name: str, pattern: str) -> bool:
    regex = "".join(_WILDCARDS.get(char, re.escape(char)) for char in pattern)
    return re.fullmatch(regex, name, re.IGNORECASE) is not None
