"""Read source tables raw, deduplicated by ID, or as of a point in time."""

import operator
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spendloom.functions.dates import timestamp_literal
from spendloom.operators.columns import require_columns
from spendloom.operators.dedup import deduplicate, latest_rows
from spendloom.session import map_concurrently
from spendloom.sources.schemas import SOURCES


def source_path(folder: str, table: str) -> str:
    """Return the path to a source table's Parquet file or directory."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def verify_sources(spark: SparkSession, folder: str, tables: Iterable[str]) -> None:
    """Raise if source columns differ from the declared schema, since a missing column would be read as null."""
    sources = Sources.from_folder(spark, folder)

    def validate_columns(table: str) -> None:
        actual_df = spark.read.parquet(source_path(folder, table), mergeSchema=True)
        require_columns(actual_df, sources.raw(table).columns, table)

    map_concurrently(spark, validate_columns, tables)


class Sources:
    """Provides the source tables through a function that maps a table name to a DataFrame.

    ``reduced`` lists the tables that are already deduplicated by ID.
    """

    def __init__(self, read: Callable[[str], DataFrame], reduced: Iterable[str] = ()):
        self._reduced = frozenset(reduced)
        # Memoize the reader so that all steps of a job see the same files for each table.
        self._read, self._opening = cache(read), Lock()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Create sources that read Parquet from ``folder`` using the declared schemas."""
        return cls(
            lambda table: spark.read.schema(SOURCES[table].schema).parquet(
                source_path(folder, table)
            )
        )

    def raw(self, table: str) -> DataFrame:
        """Return all rows, including duplicates and older versions."""
        with self._opening:
            return self._read(table)

    def latest(self, table: str) -> DataFrame:
        """Return the latest record for each ID."""
        source, df = SOURCES[table], self.raw(table)
        if table in self._reduced or not source.resent:
            return df
        if source.version:
            return latest_rows(df, [source.id_column], source.version)
        return df.dropDuplicates([source.id_column])

    def earliest(self, table: str) -> DataFrame:
        """Return the earliest record for each ID in a versioned table."""
        source = SOURCES[table]
        return deduplicate(self.raw(table), [source.id_column], [source.version])

    def newest_arrival(self, table: str) -> str | None:
        """Return the latest arrival time as a string, or ``None`` if the table is empty."""
        return (
            self.raw(table).agg(F.max(SOURCES[table].arrival).cast("string")).first()[0]
        )

    def arrived_after(self, table: str, watermark: str | None) -> DataFrame:
        """Return rows that arrived after ``watermark``, or all rows if it is ``None``."""
        return (
            self.raw(table)
            if watermark is None
            else self._arrived(table, operator.gt, watermark)
        )

    def arrived_at(self, table: str, watermark: str | None) -> DataFrame:
        """Return rows that arrived exactly at ``watermark``, or no rows if it is ``None``."""
        return self._arrived(table, operator.eq, watermark)

    def as_of(self, cutoff: date | None) -> "Sources":
        """Return sources limited to rows that arrived by ``cutoff``, a date or datetime. ``None`` keeps all rows."""
        if cutoff is None:
            return self

        def read_as_of(table: str) -> DataFrame:
            df = self.raw(table)
            arrival_column = SOURCES[table].arrival
            if arrival_column is None:
                return df
            return df.filter(
                col(arrival_column)
                <= timestamp_literal(cutoff).cast(df.schema[arrival_column].dataType)
            )

        return Sources(read_as_of, self._reduced)

    def with_table(self, table: str, df: DataFrame, reduced: bool = False) -> "Sources":
        """Return a copy of these sources with ``table`` replaced by ``df``."""
        deduplicated_tables = (
            self._reduced | {table} if reduced else self._reduced - {table}
        )
        return Sources(
            lambda name: df if name == table else self.raw(name), deduplicated_tables
        )

    def _arrived(
        self,
        table: str,
        compare: Callable[[Column, Column], Column],
        watermark: str | None,
    ) -> DataFrame:
        df = self.raw(table)
        arrival_column = SOURCES[table].arrival
        return df.filter(
            compare(
                col(arrival_column),
                lit(watermark).cast(df.schema[arrival_column].dataType),
            )
        )
