"""Orchestration of full and incremental loads, and the load control table.

Each table is published atomically with its watermark and the id of the run that wrote it,
so an interrupted run is safe to restart.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit

from spendloom.functions.arithmetic import QUANTITY_TOTAL_TYPE, sum_quantity
from spendloom.operators.union import union_with_source_label
from spendloom.quality.comparisons import equality
from spendloom.session import run_concurrently, start
from spendloom.sources.extracts import Sources, verify_sources
from spendloom.sources.files import create_literal_df
from spendloom.sources.schemas import EXTRACTS
from spendloom.sources.scratch import temporary_stages
from spendloom.warehouse.calendar import UNKNOWN_DATE, Calendar
from spendloom.warehouse.data_tests import run_data_tests
from spendloom.warehouse.dimensions import DIMENSIONS, load_dimension
from spendloom.warehouse.facts import FACTS, Fact
from spendloom.warehouse.keys import UNKNOWN_MEMBER, KeyResolver
from spendloom.warehouse.loads import merge_fact, reload_fact
from spendloom.warehouse.reports import register_views
from spendloom.warehouse.tables import SCHEMAS, LoadReport, Run, Warehouse, report_load

Loaded = TypeVar("Loaded")

CONTROL_TABLE = "load_control"
CONTROL_SCHEMA = "run_id string, table_name string, inserted bigint, updated bigint, row_count bigint, watermark string"
WAREHOUSE_SOURCES = (*EXTRACTS, "dim_location")
DIMENSION_TABLES = tuple(name for name in SCHEMAS if name.startswith("dim_"))


@temporary_stages()
def full_load(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    run_time: datetime,
    run_id: str,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Update the dimensions, reload the facts, register the report views and run the data tests.

    Returns :func:`describe_tables`. Rerunning over the same sources produces the same rows and keys.
    """
    verify_sources(spark, source_folder, WAREHOUSE_SOURCES)
    sources = Sources.from_folder(spark, source_folder)
    run = Run(run_id, run_time)
    warehouse = Warehouse(spark, warehouse_folder, calendar)

    reports = load_star(warehouse, sources, run, FACTS, DIMENSION_TABLES)
    run_concurrently(
        spark,
        lambda: _append_to_control_table(warehouse, reports.values()),
        lambda: register_views(warehouse),
        lambda: run_data_tests(warehouse),
    )
    return describe_tables(warehouse)


@temporary_stages()
def incremental_run(
    warehouse: Warehouse,
    sources: Sources,
    run: Run,
    cutoff: datetime | None = None,
    facts: Sequence[Fact] = FACTS,
    full_refresh: bool = False,
) -> dict[str, LoadReport]:
    """Merge source data that arrived by ``cutoff`` into the dimensions and then into ``facts``.

    Tables already published under this run id are skipped, so an interrupted run can resume.
    ``full_refresh`` rebuilds the facts regardless of their watermarks. Counts and watermarks are appended to the
    control table.
    """
    latest_versions = {table: warehouse.head(table) for table in SCHEMAS}
    completed = {
        table: report_load(table, version)
        for table, version in latest_versions.items()
        if version and version.notes.get("run_id") == run.run_id
    }
    pending_dimensions = [table for table in DIMENSION_TABLES if table not in completed]
    pending_facts = [
        fact for fact in facts if full_refresh or fact.name not in completed
    ]
    merge = partial(merge_fact, full_refresh=full_refresh)
    reports = completed | load_star(
        warehouse, sources.as_of(cutoff), run, pending_facts, pending_dimensions, merge
    )
    _append_to_control_table(warehouse, reports.values())
    return reports


def load_star(
    warehouse: Warehouse,
    sources: Sources,
    run: Run,
    facts: Sequence[Fact] = (),
    dimensions: Iterable[str] | None = None,
    load_fact: Callable[
        [Warehouse, Fact, Sources, Run, KeyResolver], Loaded
    ] = reload_fact,
) -> dict[str, LoadReport | Loaded]:
    """Load ``facts`` and ``dimensions`` (by default, those the facts require) and return the results by table.

    All loads run concurrently. On its first key lookup in a dimension, a fact load waits for it to be published.
    """
    spark = warehouse.spark
    required_dimensions = lookup_tables(facts)
    dimension_futures = {
        table: start(
            spark, partial(_load_dimension_table, warehouse, table, sources, run)
        )
        for table in sorted(
            required_dimensions if dimensions is None else set(dimensions)
        )
    }
    key_resolver = KeyResolver(
        warehouse, sources, required_dimensions, dimension_futures
    )
    jobs = {table: future.result for table, future in dimension_futures.items()}
    jobs |= {
        fact.name: partial(load_fact, warehouse, fact, sources, run, key_resolver)
        for fact in facts
    }
    *results, _ = run_concurrently(spark, *jobs.values(), key_resolver.wait)
    return dict(zip(jobs, results))


def lookup_tables(facts: Iterable[Fact]) -> set[str]:
    """Return the dimension tables that ``facts`` use for key lookups."""
    return {table for fact in facts for table in fact.lookup_tables}


def read_control_table(warehouse: Warehouse) -> DataFrame:
    """Read the control table: one row per run and table, with row counts and the watermark reached."""
    return warehouse.read(CONTROL_TABLE, CONTROL_SCHEMA)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one summary row per warehouse table, for reconciling a load.

    SCD Type 2 dimensions have ``current_rows``. Facts have ``unresolved_rows``, the number of rows with an
    unknown date or member key, and ``control_total``, the sum of their control measure.
    """
    facts = {fact.name: fact for fact in FACTS}
    null_bigint = lit(None).cast("bigint")

    def describe_table(table: str) -> DataFrame:
        df = warehouse.table(table)
        fact = facts.get(table)
        current_count = (
            count_if("is_current") if "is_current" in df.columns else null_bigint
        )
        unresolved_count = (
            count_if(expr(_has_unknown_key(fact))) if fact else null_bigint
        )
        control_total = (
            sum_quantity(fact.control_measure)
            if fact
            else lit(None).cast(QUANTITY_TOTAL_TYPE)
        )
        summary_df = df.agg(count("*"), current_count, unresolved_count, control_total)
        return summary_df.toDF(
            "row_count", "current_rows", "unresolved_rows", "control_total"
        )

    return union_with_source_label(
        {table: describe_table(table) for table in SCHEMAS}, "table_name"
    )


def _load_dimension_table(
    warehouse: Warehouse, table: str, sources: Sources, run: Run
) -> LoadReport:
    """Update an SCD Type 2 dimension, or overwrite the generated dates or manually maintained locations if changed."""
    for dimension in DIMENSIONS:
        if dimension.name == table:
            return load_dimension(warehouse, dimension, sources, run)
    metadata = {"run_id": run.run_id, "watermark": None}
    if table == "dim_date":
        df = warehouse.calendar.days(warehouse.spark).hint("rebalance")
        metadata["calendar"] = warehouse.calendar.to_notes()
    else:
        df = sources.raw(table)
    if warehouse.head(table) and equality(df, warehouse.table(table)).isEmpty():
        return report_load(table, warehouse.annotate(table, metadata))
    return report_load(table, warehouse.replace(table, df, metadata))


def _append_to_control_table(
    warehouse: Warehouse, reports: Iterable[LoadReport]
) -> None:
    """Append load reports to the control table, skipping run and table pairs that are already recorded."""
    existing_df = read_control_table(warehouse)
    reports_df = create_literal_df(
        warehouse.spark, map(asdict, reports), CONTROL_SCHEMA
    )
    new_df = reports_df.join(existing_df, ["run_id", "table_name"], "anti")
    warehouse.replace(CONTROL_TABLE, existing_df.unionByName(new_df).hint("rebalance"))


def _has_unknown_key(fact: Fact) -> str:
    return " OR ".join(
        f"{column} = {UNKNOWN_DATE if dimension == 'dim_date' else UNKNOWN_MEMBER}"
        for column, dimension in fact.foreign_keys.items()
    )
