"""Queries that reload, merge and repair fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spendloom.plans.workspace import (
    YEAR_CLOSE,
    iter_replay_runs,
    create_scratch_warehouse,
    stored_star,
)
from spendloom.sources.extracts import Sources
from spendloom.warehouse import parity
from spendloom.warehouse.facts import (
    INVOICE,
    PURCHASE_ORDER,
    RECEIPT,
    REQUISITION,
    Fact,
)
from spendloom.warehouse.loads import merge_fact, reload_fact, repair_unknown_keys
from spendloom.warehouse.runs import load_star
from spendloom.warehouse.tables import AUDIT_COLUMNS, Run


def fact_requisition_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the requisition fact: one row per requisition line, with status flags, estimate and approval duration."""
    return _run_full_load(spark, source_dir, REQUISITION)


def fact_purchase_order_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the purchase order fact: one row per order line, with committed amount and savings."""
    return _run_full_load(spark, source_dir, PURCHASE_ORDER)


def fact_receipt_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the receipt fact: one row per posted line, with cumulative quantity, lead time and location."""
    return _run_full_load(spark, source_dir, RECEIPT)


def fact_invoice_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the invoice fact: one row per invoice line, with match flags and price variance."""
    return _run_full_load(spark, source_dir, INVOICE)


def fact_requisition_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the requisition fact after three incremental loads that upsert new and changed requisitions."""
    return _run_incremental_loads(spark, source_dir, REQUISITION)


def fact_purchase_order_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the purchase order fact after three incremental loads that upsert new, changed and backdated orders."""
    return _run_incremental_loads(spark, source_dir, PURCHASE_ORDER)


def fact_receipt_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the receipt fact after three incremental loads, each recomputing the affected running totals."""
    return _run_incremental_loads(spark, source_dir, RECEIPT)


def fact_invoice_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the invoice fact after three incremental loads, with disputes and payments overwriting earlier states."""
    return _run_incremental_loads(spark, source_dir, INVOICE)


def migration_parity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare three loads using an order-date watermark with a full reload and return missing or stale order lines."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.from_folder(spark, source_dir)
    for run, cutoff in iter_replay_runs():
        load_star(
            warehouse,
            sources.as_of(cutoff),
            run,
            [PURCHASE_ORDER],
            load_fact=parity.merge_by_order_date,
        )
    differences = parity.compare_with_reload(
        warehouse, parity.ORDER_DATE_FACT_TABLE, PURCHASE_ORDER, sources
    )
    return differences.select("po_line_id", "difference", "changed_columns")


def late_dimension_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order line's surrogate keys before and after resolving late-arriving dimensions."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.from_folder(spark, source_dir)
    fact = PURCHASE_ORDER
    surrogate_keys = ("vendor_sk", "product_sk", "buyer_employee_sk")

    initial_run = Run()
    load_star(
        warehouse, sources.as_of(YEAR_CLOSE), initial_run, dimensions=fact.lookup_tables
    )
    reload_fact(warehouse, fact, sources, initial_run)
    before = warehouse.table(fact.name).selectExpr(
        "po_line_id", *(f"{key} AS {key}_before" for key in surrogate_keys)
    )

    load_star(warehouse, sources, Run(), [fact], load_fact=repair_unknown_keys)
    after = warehouse.table(fact.name).select("po_line_id", *surrogate_keys)

    any_key_changed = " OR ".join(f"{key} <> {key}_before" for key in surrogate_keys)
    return before.join(after, "po_line_id").withColumn(
        "repaired", expr(any_key_changed)
    )


def _run_full_load(spark: SparkSession, source_dir: str, fact: Fact) -> DataFrame:
    return stored_star(spark, source_dir, [fact]).table(fact.name).drop(*AUDIT_COLUMNS)


def _run_incremental_loads(
    spark: SparkSession, source_dir: str, fact: Fact
) -> DataFrame:
    """Replay the incremental loads and return the fact table; ``load_run`` is the run that last wrote each row."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.from_folder(spark, source_dir)
    for run, cutoff in iter_replay_runs():
        load_star(warehouse, sources.as_of(cutoff), run, [fact], load_fact=merge_fact)
    return (
        warehouse.table(fact.name)
        .withColumn("load_run", col("run_id").cast("int"))
        .drop(*AUDIT_COLUMNS)
    )
