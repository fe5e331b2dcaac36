"""Internal audit controls for purchasing: master data changes and segregation-of-duties conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from spendloom.functions.arithmetic import money_total
from spendloom.functions.hashing import redact
from spendloom.operators import scd2
from spendloom.operators.union import union_with_source_label
from spendloom.sources.extracts import Sources
from spendloom.warehouse.dimensions import Dimension
from spendloom.warehouse.facts import APPROVED_STATUSES, POSTED


def get_attribute_change_log(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the attribute changes between consecutive SCD2 versions, with PII values masked."""
    is_pii = col("attribute").isin(*dimension.personal)
    return scd2.find_attribute_changes(history, dimension).withColumns(
        {
            name: when(is_pii, redact(name)).otherwise(col(name))
            for name in ("old_value", "new_value")
        }
    )


def find_segregation_of_duties_conflicts(sources: Sources) -> DataFrame:
    """Count and total the documents on which one employee held incompatible roles, by ``conflict`` and employee."""
    # Filter by status because approved_by_id is also set on rejected requisitions.
    approved = sources.latest("requisitions").filter(
        col("requisition_status").isin(*APPROVED_STATUSES)
    )
    requisitions = approved.withColumnRenamed("requested_by_id", "employee_id")
    orders = sources.latest("purchase_orders").withColumnRenamed(
        "ordered_by_id", "employee_id"
    )
    posted_receipts = sources.latest("goods_receipts").filter(
        col("gr_status") == POSTED
    )
    receivers = posted_receipts.selectExpr(
        "po_id", "received_by_id AS employee_id"
    ).distinct()
    conflicts = {
        "approved_own_requisition": requisitions.filter("approved_by_id = employee_id"),
        "approved_own_order": orders.filter("approved_by_id = employee_id"),
        "received_own_order": orders.join(receivers, ["po_id", "employee_id"], "semi"),
    }
    documents_by_conflict = {
        name: df.select("employee_id", "total_amount") for name, df in conflicts.items()
    }
    return (
        union_with_source_label(documents_by_conflict, "conflict")
        .groupBy("conflict", "employee_id")
        .agg(
            count("*").alias("document_count"),
            money_total("total_amount").alias("total_amount"),
        )
    )
