"""Measure the data loss caused by using the order date as the purchase order fact's watermark.

Such a load selects only the orders dated after its previous run, so it misses backdated orders and updates
to older ones. Comparing it with a full reload identifies the affected rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendloom.operators.compare import diff_by_key
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import stage, temporary_stages
from spendloom.sources.store import Version
from spendloom.warehouse.facts import Fact
from spendloom.warehouse.keys import KeyResolver
from spendloom.warehouse.loads import build_fact_view, with_audit_columns
from spendloom.warehouse.tables import AUDIT_COLUMNS, Run, Warehouse

ORDER_DATE_FACT_TABLE = "fact_purchase_order_by_order_date"


@temporary_stages()
def merge_by_order_date(
    warehouse: Warehouse,
    fact: Fact,
    sources: Sources,
    run: Run,
    resolver: KeyResolver | None = None,
) -> Version:
    """Upsert orders dated after the previous run date into ``ORDER_DATE_FACT_TABLE``, or all on the first run."""
    previous_run_day = warehouse.notes(ORDER_DATE_FACT_TABLE).get("run_day")
    if previous_run_day:
        orders = sources.latest("purchase_orders").filter(
            col("po_date") > date.fromisoformat(previous_run_day)
        )
        sources = fact.affected_by(sources, stage(orders.drop("notes")).rows)
    df = with_audit_columns(build_fact_view(warehouse, fact, sources, resolver), run)
    return warehouse.merge(
        ORDER_DATE_FACT_TABLE,
        df,
        [fact.line_id],
        {"run_day": run.time.date().isoformat()},
    )


@temporary_stages()
def compare_with_reload(
    warehouse: Warehouse, table: str, fact: Fact, sources: Sources
) -> DataFrame:
    """Return the rows that differ between ``table`` and a full rebuild of ``fact``, ignoring audit columns.

    The differences are also written to ``<table>_differences``, with the values from both sides.
    """
    reloaded = build_fact_view(warehouse, fact, sources)
    differences = diff_by_key(
        warehouse.read(table), reloaded, [fact.line_id], ignore=AUDIT_COLUMNS
    )
    warehouse.replace(f"{table}_differences", differences)
    return warehouse.read(f"{table}_differences")
