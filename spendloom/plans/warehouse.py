"""Queries that load, test and audit the warehouse end to end."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans.workspace import (
    HALF_YEAR_CLOSE,
    iter_replay_runs,
    create_scratch_warehouse,
    stored_star,
)
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import scratch_folder
from spendloom.warehouse.audit import audit_keys
from spendloom.warehouse.data_tests import find_orphan_business_keys, run_data_tests
from spendloom.warehouse.facts import FACTS
from spendloom.warehouse.ingest import ingest
from spendloom.warehouse.reconciliation import reconcile
from spendloom.warehouse.runs import read_control_table, full_load, incremental_run
from spendloom.warehouse.tables import Run, Warehouse


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load of all nine tables, including reports and tests, and return a load summary."""
    run = Run()
    return full_load(
        spark, source_dir, scratch_folder(spark, "warehouse"), run.time, run.run_id
    )


def warehouse_incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the control table after three incremental runs. The second stops after loading dimensions and resumes."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    sources = Sources.from_folder(spark, source_dir)
    for run, cutoff in iter_replay_runs():
        if cutoff == HALF_YEAR_CLOSE:
            incremental_run(
                Warehouse(spark, warehouse_dir), sources, run, cutoff, facts=()
            )
        incremental_run(Warehouse(spark, warehouse_dir), sources, run, cutoff)
    control_df = read_control_table(Warehouse(spark, warehouse_dir)).filter(
        "table_name NOT IN ('dim_date', 'dim_location')"
    )
    return control_df.selectExpr(
        "int(run_id) AS load_run", "table_name", "inserted", "updated", "row_count"
    )


def source_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the eleven extracts, quarantine rows with invalid foreign keys, and return row counts by outcome."""
    return ingest(create_scratch_warehouse(spark), source_dir)


def warehouse_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse and count the failures of each of its declared data tests."""
    return run_data_tests(stored_star(spark, source_dir, FACTS, ["dim_date"]))


def warehouse_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse and audit its natural keys, foreign keys and effective date ranges."""
    return audit_keys(stored_star(spark, source_dir, FACTS, ["dim_date"]))


def check_business_key_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse and list orphaned business keys and vendors missing from the latest master extract."""
    return find_orphan_business_keys(
        stored_star(spark, source_dir, FACTS), Sources.from_folder(spark, source_dir)
    )


def source_to_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse and reconcile source lines to facts, counting loaded lines and exclusions by reason."""
    return reconcile(
        stored_star(spark, source_dir, FACTS), Sources.from_folder(spark, source_dir)
    ).summary
