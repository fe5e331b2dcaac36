"""Streaming aggregations: quantity received per order line, and daily data quality failure counts."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from spendloom.functions.arithmetic import QUANTITY_TOTAL_TYPE, sum_quantity
from spendloom.functions.common import any_of
from spendloom.operators.joins import lookup
from spendloom.sources.extracts import Sources
from spendloom.sources.store import TableStore
from spendloom.streaming.arrivals import (
    AVAILABLE_NOW_TRIGGER,
    accumulate_idempotently,
    follow,
)
from spendloom.warehouse.facts import POSTED

RECEIPT_PROGRESS = "receipt_progress"
DAILY_ORDER_CHECKS = "daily_order_checks"

ORDER_STATUSES = (
    "Open",
    "Cancelled",
    "PartiallyReceived",
    "FullyReceived",
    "Invoiced",
    "Closed",
)


def follow_receipt_progress(
    store: TableStore,
    receipt_lines: DataFrame,
    sources: Sources,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``RECEIPT_PROGRESS`` from a stream of receipt lines; receipts and order lines are static."""
    posted_df = (
        sources.latest("goods_receipts")
        .filter(col("gr_status") == POSTED)
        .select("gr_id", "receipt_date")
    )
    order_lines_df = sources.latest("purchase_order_lines").select(
        "po_line_id", "quantity"
    )

    def update_totals(new_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        increments_df = lookup(new_df, posted_df, "gr_id", "inner").selectExpr(
            "po_line_id",
            "1L AS line_count",
            "quantity_received AS total_received",
            "receipt_date AS first_receipt_date",
            "receipt_date AS last_receipt_date",
        )
        totals_df = (
            _union_with_stored(increments_df, stored_df)
            .groupBy("po_line_id")
            .agg(
                F.sum("line_count").alias("line_count"),
                sum_quantity("total_received").alias("total_received"),
                F.min("first_receipt_date").alias("first_receipt_date"),
                F.max("last_receipt_date").alias("last_receipt_date"),
            )
        )
        return totals_df.join(order_lines_df, "po_line_id").selectExpr(
            "po_line_id",
            "line_count",
            "total_received",
            f"CAST(quantity - total_received AS {QUANTITY_TOTAL_TYPE}) AS quantity_outstanding",
            "total_received >= quantity AS is_complete",
            "first_receipt_date",
            "last_receipt_date",
        )

    def process_batch(batch_df: DataFrame) -> None:
        accumulate_idempotently(
            store,
            RECEIPT_PROGRESS,
            batch_df,
            ["gr_line_id"],
            "po_line_id",
            update_totals,
        )

    return follow(
        receipt_lines.drop("notes"), store, RECEIPT_PROGRESS, process_batch, trigger
    )


def follow_daily_order_checks(
    store: TableStore,
    orders: DataFrame,
    sources: Sources,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``DAILY_ORDER_CHECKS`` from a stream of order states; the vendor master is static."""
    vendors_df = (
        sources.raw("vendor_master")
        .select("vendor_id")
        .distinct()
        .withColumn("is_known", lit(True))
    )
    failure_conditions = {
        "missing_approver": isnull("approved_by_id"),
        "unknown_vendor": isnull("is_known"),
        "bad_status": ~col("po_status").isin(*ORDER_STATUSES),
    }
    counters = {
        "states": lit(True),
        **failure_conditions,
        "failing_states": any_of(failure_conditions.values()),
    }

    def update_totals(new_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        flags = (
            condition.cast("bigint").alias(name) for name, condition in counters.items()
        )
        increments_df = lookup(new_df, vendors_df, "vendor_id").select(
            "event_date", *flags
        )
        return (
            _union_with_stored(increments_df, stored_df)
            .groupBy("event_date")
            .agg(*(F.sum(name).alias(name) for name in counters))
        )

    def process_batch(batch_df: DataFrame) -> None:
        accumulate_idempotently(
            store,
            DAILY_ORDER_CHECKS,
            batch_df,
            ["po_id", "updated_at"],
            "event_date",
            update_totals,
        )

    states_df = orders.selectExpr(
        "po_id",
        "updated_at",
        "date(updated_at) AS event_date",
        "vendor_id",
        "approved_by_id",
        "po_status",
    )
    return follow(states_df, store, DAILY_ORDER_CHECKS, process_batch, trigger)


def _union_with_stored(
    increments_df: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    return (
        increments_df
        if stored_df is None
        else increments_df.unionByName(stored_df.select(*increments_df.columns))
    )
