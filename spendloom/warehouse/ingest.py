"""Stage the extracts: deduplicate by id and quarantine the rows that a fact load would drop."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit, size, when

from spendloom.operators.joins import lookup
from spendloom.session import map_concurrently
from spendloom.sources.extracts import Sources, verify_sources
from spendloom.sources.files import create_literal_df
from spendloom.sources.schemas import EXTRACTS
from spendloom.sources.store import TableStore

SUMMARY_SCHEMA = """table_name string, rows_read bigint, repeated_rows bigint, superseded_rows bigint,
    quarantined_rows bigint, staged_rows bigint"""


def ingest(store: TableStore, source_folder: str) -> DataFrame:
    """Overwrite ``staged_<table>`` and ``quarantined_<table>`` for every extract, and return row counts.

    Nothing is written if any extract's columns differ from its declared schema. Each input row is counted
    as duplicate, superseded, quarantined or staged.
    """
    spark = store.spark
    verify_sources(spark, source_folder, EXTRACTS)
    sources = Sources.from_folder(spark, source_folder)
    return create_literal_df(
        spark,
        map_concurrently(spark, partial(_ingest_table, store, sources), EXTRACTS),
        SUMMARY_SCHEMA,
    )


def with_failed_references(sources: Sources, table: str) -> DataFrame:
    """Return the latest row per id, with its unmatched required foreign keys listed in ``failed_references``.

    References are checked against the raw tables, so quarantining a header doesn't cascade to its lines.
    """
    df = sources.latest(table)
    columns = df.columns
    foreign_keys = EXTRACTS[table].requires
    for column, parent in foreign_keys.items():
        parent_ids = sources.raw(parent).select(EXTRACTS[parent].id_column).toDF("_id")
        parent_ids = parent_ids.distinct() if EXTRACTS[parent].resent else parent_ids
        df = lookup(
            df, parent_ids.withColumn(f"_has_{column}", lit(True)), {column: "_id"}
        )
    failures_sql = ", ".join(
        f"if(_has_{column}, array(), array('{column}'))" for column in foreign_keys
    )
    return df.selectExpr(
        *columns,
        f"CAST(concat({failures_sql or 'array()'}) AS array<string>) AS failed_references",
    )


def _ingest_table(store: TableStore, sources: Sources, table: str) -> dict:
    source = EXTRACTS[table]
    raw_df = sources.raw(table)
    staging_table = f"staged_{table}"
    quarantine_table = f"quarantined_{table}"
    checked_df = with_failed_references(sources, table)
    route = when(size("failed_references") > 0, quarantine_table).otherwise(
        staging_table
    )
    versions = store.replace_routed(
        checked_df,
        route,
        {staging_table: raw_df.columns, quarantine_table: checked_df.columns},
    )

    id_count = versions[staging_table].row_count + versions[quarantine_table].row_count
    if source.version:
        rows_read, distinct_count = raw_df.agg(
            count("*"), count_distinct(source.id_column, source.version)
        ).first()
    else:
        rows_read = raw_df.count() if source.resent else id_count
        distinct_count = id_count
    return {
        "table_name": table,
        "rows_read": rows_read,
        "repeated_rows": rows_read - distinct_count,
        "superseded_rows": distinct_count - id_count,
        "quarantined_rows": versions[quarantine_table].row_count,
        "staged_rows": versions[staging_table].row_count,
    }
