"""Queries that run data quality checks on the sources and return the failures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from spendloom.functions.arithmetic import MONEY_TOTAL_TYPE, money_total
from spendloom.operators.union import union_with_source_label
from spendloom.plans.workspace import create_scratch_warehouse
from spendloom.quality import checks, comparisons, rules, sequences
from spendloom.quality.sequences import RangeRule
from spendloom.session import run_concurrently
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import stage
from spendloom.warehouse.source_checks import (
    check_sources,
    get_ordered_and_billed_lines,
)

PLACEHOLDERS = ("Unknown", "N/A", "TBD", "None")


def check_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines whose invoiced quantity violates the 0 to 100 range (inclusive, exclusive or one-sided)."""
    column = "quantity_invoiced"
    range_rules = {
        "inclusive": rules.in_range(column, 0, 100),
        "exclusive": rules.in_range(column, 0, 100, inclusive=False),
        "min_only": rules.in_range(column, minimum=0),
        "max_only": rules.in_range(column, maximum=100),
    }
    lines = Sources.from_folder(spark, source_dir).raw("purchase_order_lines")
    return rules.find_rule_violations(lines.select("po_line_id", column), range_rules)


def check_expression_is_true(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoice rows with out-of-order dates, a negative claimed amount, or a paid/claimed amount mismatch."""
    conditions = {
        "date_order": rules.satisfies(
            "received_date >= invoice_date AND due_date >= invoice_date"
        ),
        "claim_not_negative": rules.satisfies("total_amount_claimed >= 0"),
        "paid_in_full": rules.satisfies(
            "total_approved_amount = total_amount_claimed",
            where="invoice_status = 'Paid'",
        ),
    }
    invoices = Sources.from_folder(spark, source_dir).raw("invoices")
    return rules.find_rule_violations(invoices, conditions).select(
        "rule_name", "invoice_id", "updated_at"
    )


def check_not_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return placeholder values found in the vendor city, country and contact name columns."""
    vendors = Sources.from_folder(spark, source_dir).raw("vendor_master")
    violations = {
        column: checks.not_accepted_values(vendors, column, PLACEHOLDERS).selectExpr(
            f"{column} AS forbidden_value"
        )
        for column in ("city", "country", "contact_name")
    }
    return union_with_source_label(violations, "column_name")


def check_not_empty_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return requisition lines whose notes are empty, with and without trimming."""
    conditions = {
        "untrimmed": rules.is_not_empty("notes", trim=False),
        "trimmed": rules.is_not_empty("notes"),
    }
    violations = rules.find_rule_violations(
        Sources.from_folder(spark, source_dir).raw("requisition_lines"), conditions
    )
    return violations.select(
        "rule_name", "requisition_line_id", length("notes").alias("text_length")
    )


def check_relationships_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return open orders that don't reference an active vendor."""
    sources = Sources.from_folder(spark, source_dir)
    return comparisons.relationships(
        sources.latest("purchase_orders"),
        sources.latest("vendor_master"),
        "vendor_id",
        where="po_status = 'Open'",
        parent_where="vendor_status = 'Active'",
    ).select("po_id", "vendor_id")


def check_header_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose header total differs from the sum of their line amounts."""
    sources = Sources.from_folder(spark, source_dir)
    amount = F.round(col("quantity") * col("agreed_unit_price"), 2)
    line_totals = (
        sources.latest("purchase_order_lines")
        .groupBy("po_id")
        .agg(money_total(amount).alias("expected"))
    )
    header_totals = sources.latest("purchase_orders").selectExpr(
        "po_id", "total_amount AS actual"
    )
    mismatches = checks.equal_values(
        header_totals.join(line_totals, "po_id"), "actual", "expected"
    )
    return mismatches.withColumn(
        "difference", (col("actual") - col("expected")).cast(MONEY_TOTAL_TYPE)
    )


def check_at_least_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return vendors whose orders all have a null expected delivery date."""
    orders = Sources.from_folder(spark, source_dir).raw("purchase_orders")
    return checks.at_least_one(orders, "expected_delivery", group_by=["vendor_id"])


def check_not_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return requesters with exactly one distinct approver."""
    requisitions = Sources.from_folder(spark, source_dir).raw("requisitions")
    violations = checks.not_constant(
        requisitions, "approved_by_id", group_by=["requested_by_id"]
    )
    return violations.withColumnRenamed("only_value", "approved_by_id")


def check_not_null_proportion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return items where fewer than 75% or more than 95% of order lines reference a requisition line."""
    lines = Sources.from_folder(spark, source_dir).raw("purchase_order_lines")
    return checks.not_null_proportion(
        lines, "requisition_line_id", at_least=0.75, at_most=0.95, group_by=["item_id"]
    )


def check_recency(
    spark: SparkSession, source_dir: str, now: datetime = datetime(2026, 1, 1, 12)
) -> DataFrame:
    """Return vendors with no invoice activity in the 14 days before ``now``, compared by timestamp and by date."""
    invoices = Sources.from_folder(spark, source_dir).raw("invoices")
    latest_updates = stage(
        invoices.groupBy("vendor_id").agg(F.max("updated_at").alias("updated_at"))
    ).rows
    violations = {
        name: checks.recency(
            latest_updates,
            "updated_at",
            now,
            14,
            "day",
            ignore_time,
            group_by=["vendor_id"],
        )
        for name, ignore_time in (("with_time", False), ("date_only", True))
    }
    return union_with_source_label(violations, "rule_name")


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate combinations of requisition, item and suggested vendor."""
    lines = Sources.from_folder(spark, source_dir).raw("requisition_lines")
    return checks.unique_combination(
        lines, ["requisition_id", "item_id", "suggested_vendor_id"]
    )


def check_sequential_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-sequential line numbers within each invoice and non-sequential ids across all receipts."""
    sources = Sources.from_folder(spark, source_dir)
    lines = sources.raw("invoice_lines").selectExpr(
        "invoice_id AS group_id", "line_number"
    )
    line_violations, receipt_violations = run_concurrently(
        spark,
        lambda: sequences.sequential_values(
            lines, "line_number", group_by=["group_id"]
        ),
        lambda: sequences.sequential_values(sources.raw("goods_receipts"), "gr_id"),
    )
    violations = {
        "line_number": line_violations,
        "gr_id": receipt_violations.withColumn("group_id", lit(None)),
    }
    return union_with_source_label(violations, "rule_name")


def check_sequential_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return item rows whose extract date isn't six months after the item's previous extract."""
    items = Sources.from_folder(spark, source_dir).raw("item_master")
    violations = sequences.sequential_values(
        items, "extract_date", step=6, unit="month", group_by=["item_id"]
    )
    return violations.toDF("item_id", "extract_date", "previous_date")


def check_exclusive_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order-to-delivery periods that are invalid, overlap or leave gaps, per vendor and cost centre."""
    orders = Sources.from_folder(spark, source_dir).latest("purchase_orders")
    group_by = ["vendor_id", "cost_center_id"]
    periods = orders.selectExpr(
        "po_id", *group_by, "po_date AS lower_bound", "expected_delivery AS upper_bound"
    )
    gap_rules = {
        "gaps_allowed": RangeRule("allowed"),
        "gaps_not_allowed": RangeRule("not_allowed"),
        "gaps_required": RangeRule("required", zero_length_allowed=True),
    }
    return sequences.find_range_violations(
        periods, "lower_bound", "upper_bound", gap_rules, group_by, ["po_id"]
    )


def check_cardinality_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return requisition line ids whose row counts differ between order lines and requisition lines."""
    sources = Sources.from_folder(spark, source_dir)
    order_lines = sources.raw("purchase_order_lines")
    requisition_lines = sources.raw("requisition_lines")
    return comparisons.cardinality_equality(
        order_lines, requisition_lines, "requisition_line_id"
    )


def check_equal_rowcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare receipt and invoice line counts per order line and flag mismatches."""
    sources = Sources.from_folder(spark, source_dir)
    receipt_lines = sources.raw("goods_receipt_lines")
    invoice_lines = sources.raw("invoice_lines")
    return comparisons.equal_rowcount(
        receipt_lines, invoice_lines, group_by=["po_line_id"]
    )


def check_fewer_rows_than(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order and invoice line counts per item, with a positive delta where the order count isn't lower."""
    sources = Sources.from_folder(spark, source_dir)
    order_lines = sources.raw("purchase_order_lines")
    invoice_lines = sources.raw("invoice_lines")
    return comparisons.fewer_rows_than(order_lines, invoice_lines, group_by=["item_id"])


def check_table_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the symmetric difference of order and invoice lines, rounding quantity and price to two decimals."""
    order_lines, invoice_lines = get_ordered_and_billed_lines(
        Sources.from_folder(spark, source_dir)
    )
    mismatches = comparisons.equality(order_lines, invoice_lines, precision=2)
    return mismatches.withColumns(
        {name: col(name).cast("decimal(18,2)") for name in ("quantity", "unit_price")}
    )


def check_suite_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the source check suite, store the failing rows, and return each check's status: pass, warn or error."""
    return check_sources(
        Sources.from_folder(spark, source_dir), create_scratch_warehouse(spark)
    ).summary
