"""Unions of tables with matching or differing schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from spendloom.operators.columns import filter_column_names, quoted


def union_all(
    tables: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union the tables by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union tables with matching schemas, prepending ``source_column`` with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    )


def union_tables(
    tables: Mapping[str, DataFrame],
    include: Iterable[str] = (),
    exclude: Iterable[str] = (),
    types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union tables with different schemas, filling missing columns with nulls.

    Each column takes its position and type from its first occurrence; ``types`` overrides types by name.
    Use either ``include`` or ``exclude`` to select columns. ``source_column`` holds each row's source
    table name and is omitted if ``None``. ``where`` filters every input before columns are selected.
    """
    fields: dict[str, StructField] = {}
    for df in tables.values():
        for field in df.schema:
            fields.setdefault(field.name.lower(), field)
    names = filter_column_names(
        [field.name for field in fields.values()], include, exclude
    )
    if not names:
        raise ValueError(f"no columns are left to stack from {list(tables)}")
    target_types = {
        name: field.dataType.simpleString() for name, field in fields.items()
    }
    target_types.update(
        {name.lower(): data_type for name, data_type in (types or {}).items()}
    )

    def align_schema(df: DataFrame) -> DataFrame:
        input_cols = {name.lower(): quoted(name) for name in df.columns}
        casts = (
            f"CAST({input_cols.get(name.lower(), 'NULL')} AS {target_types[name.lower()]}) AS {quoted(name)}"
            for name in names
        )
        return (df if where is None else df.filter(where)).selectExpr(*casts)

    aligned_dfs = {name: align_schema(df) for name, df in tables.items()}
    return (
        union_with_source_label(aligned_dfs, source_column)
        if source_column
        else union_all(aligned_dfs.values())
    )
