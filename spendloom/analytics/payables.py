"""Accounts payable pre-payment checks and period-close reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    min_by,
    struct,
    trunc,
    when,
)

from spendloom.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    QUANTITY_TOTAL_TYPE,
    money_total,
    sum_quantity,
    safe_subtract,
)
from spendloom.functions.dates import timestamp_literal
from spendloom.functions.text import alphanumeric_key
from spendloom.operators.joins import lookup, with_group_totals
from spendloom.operators.union import union_all
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import stage
from spendloom.warehouse.facts import get_posted_receipt_lines

OPEN_STATUSES = ("Pending", "Approved", "Disputed")

# Aging buckets keyed by maximum days past due (inclusive). Older invoices fall into 'over_90'.
AGING_BUCKETS = {0: "not_due", 30: "1_30", 60: "31_60", 90: "61_90"}


def find_duplicate_invoices(sources: Sources) -> DataFrame:
    """Return invoices that have the same vendor, amount and normalized invoice number as another invoice."""
    match_keys = ["vendor_id", "number_key", "total_amount_claimed"]
    invoices = _get_non_cancelled_invoices(sources).withColumn(
        "number_key", alphanumeric_key("invoice_number")
    )
    duplicates = with_group_totals(
        stage(
            invoices.select("invoice_id", *match_keys, "invoice_status", "created_at")
        ).rows,
        match_keys,
        min_by("invoice_id", struct("created_at", "invoice_id")).alias(
            "first_invoice_id"
        ),
        count("*").alias("group_size"),
        count_if(col("invoice_status") == "Paid").alias("paid_in_group"),
        having="group_size > 1 AND number_key <> ''",
    )
    return duplicates.select(
        "invoice_id", *match_keys, "first_invoice_id", "group_size", "paid_in_group"
    )


def three_way_match(sources: Sources) -> DataFrame:
    """Match each order line against its receipts and invoices, and report the first failed check, if any."""
    order_lines = sources.latest("purchase_order_lines").select(
        "po_line_id", "quantity"
    )
    receipt_lines = get_posted_receipt_lines(sources).select(
        "po_line_id", "quantity_received"
    )
    invoice_lines = lookup(
        _get_billed_lines(sources), _get_agreed_prices(sources), "po_line_id", "inner"
    ).selectExpr(
        "po_line_id",
        "quantity_billed",
        "invoiced_unit_price <> agreed_unit_price AS price_differs",
    )
    totals = (
        union_all(
            [order_lines, receipt_lines, invoice_lines], allow_missing_columns=True
        )
        .groupBy("po_line_id")
        .agg(
            F.max("quantity").alias("quantity_ordered"),
            sum_quantity("quantity_received").alias("total_received"),
            sum_quantity("quantity_billed").alias("total_billed"),
            count_if("price_differs").alias("price_mismatches"),
            count("quantity_billed").alias("billed_lines"),
        )
    )
    match_result = (
        when(col("billed_lines") == 0, "not_invoiced")
        .when(col("total_billed") > col("total_received"), "billed_over_received")
        .when(col("total_billed") > col("quantity_ordered"), "billed_over_ordered")
        .when(col("price_mismatches") > 0, "price_differs")
        .otherwise("matched")
    )
    return (
        totals.filter("quantity_ordered IS NOT NULL")
        .withColumn("match_result", match_result)
        .drop("billed_lines")
    )


def compute_received_not_invoiced(sources: Sources) -> DataFrame:
    """Compute the running goods received not invoiced (GRNI) balance per order line and month with activity.

    Lines are pre-aggregated by month, so the window runs over monthly totals rather than individual receipt scans.
    """
    receipt_lines = get_posted_receipt_lines(sources).selectExpr(
        "po_line_id", "receipt_date AS day", "quantity_received"
    )
    invoice_lines = _get_billed_lines(sources).selectExpr(
        "po_line_id", "invoice_date AS day", "quantity_billed"
    )
    monthly_totals = (
        union_all([receipt_lines, invoice_lines], allow_missing_columns=True)
        .groupBy("po_line_id", trunc("day", "month").alias("month_start"))
        .agg(
            sum_quantity("quantity_received").alias("received"),
            sum_quantity("quantity_billed").alias("billed"),
            safe_subtract([F.sum("quantity_received"), F.sum("quantity_billed")]).alias(
                "change"
            ),
        )
    )
    running_balance = F.sum("change").over(
        Window.partitionBy("po_line_id").orderBy("month_start")
    )
    balances = monthly_totals.join(
        _get_agreed_prices(sources), "po_line_id"
    ).withColumn("balance", running_balance)
    return balances.select(
        "po_line_id",
        "month_start",
        "received",
        "billed",
        col("balance").cast(QUANTITY_TOTAL_TYPE).alias("open_quantity"),
        _amount_at_agreed_price(col("balance")).alias("open_amount"),
    )


def find_overdue_order_lines(sources: Sources, cutoff: datetime) -> DataFrame:
    """Return open order lines that were past their delivery date and not fully received as of ``cutoff``."""
    snapshot = sources.as_of(cutoff)
    days_overdue = datediff(timestamp_literal(cutoff).cast("date"), "expected_delivery")
    open_orders = snapshot.latest("purchase_orders").filter(
        "po_status NOT IN ('Cancelled', 'Closed')"
    )
    overdue_orders = open_orders.select(
        "po_id", "vendor_id", days_overdue.alias("days_overdue")
    ).filter("days_overdue > 0")
    receipt_totals = (
        get_posted_receipt_lines(snapshot)
        .groupBy("po_line_id")
        .agg(F.sum("quantity_received").alias("received"))
    )
    lines = lookup(
        snapshot.latest("purchase_order_lines"), overdue_orders, "po_id", "inner"
    ).join(receipt_totals, "po_line_id", "left")
    open_quantity = safe_subtract(["quantity", "received"])
    return lines.filter(open_quantity > 0).select(
        "po_line_id",
        "po_id",
        "vendor_id",
        "days_overdue",
        open_quantity.cast(QUANTITY_TOTAL_TYPE).alias("open_quantity"),
        _amount_at_agreed_price(open_quantity).alias("open_amount"),
    )


def compute_payables_aging(sources: Sources, cutoff: datetime) -> DataFrame:
    """Aggregate unpaid invoices by vendor and aging bucket, using their state as of ``cutoff``."""
    status = col("invoice_status")
    unpaid_invoices = (
        sources.as_of(cutoff).latest("invoices").filter(status.isin(*OPEN_STATUSES))
    )
    days_past_due = datediff(timestamp_literal(cutoff).cast("date"), "due_date")
    bucket = when(days_past_due.isNull(), "no_due_date")
    for max_days, name in AGING_BUCKETS.items():
        bucket = bucket.when(days_past_due <= max_days, name)
    disputed_amount = when(status == "Disputed", col("total_amount_claimed")).otherwise(
        0
    )
    return unpaid_invoices.groupBy(
        "vendor_id", bucket.otherwise("over_90").alias("age_band")
    ).agg(
        count("*").alias("invoice_count"),
        money_total("total_amount_claimed").alias("open_amount"),
        money_total(disputed_amount).alias("disputed_amount"),
    )


def _get_non_cancelled_invoices(sources: Sources) -> DataFrame:
    return sources.latest("invoices").filter("invoice_status <> 'Cancelled'")


def _get_billed_lines(sources: Sources) -> DataFrame:
    invoices = _get_non_cancelled_invoices(sources).select("invoice_id", "invoice_date")
    return lookup(sources.latest("invoice_lines"), invoices, "invoice_id", "inner")


def _amount_at_agreed_price(quantity: Column) -> Column:
    # Multiplying by a price is exact up to precision 19; a wider type would make Spark reduce the result's scale.
    return (quantity.cast("decimal(19,3)") * col("agreed_unit_price")).cast(
        MONEY_TOTAL_TYPE
    )


def _get_agreed_prices(sources: Sources) -> DataFrame:
    return sources.latest("purchase_order_lines").select(
        "po_line_id", "agreed_unit_price"
    )
