"""Queries for payables, spend analysis, dashboards and forecasts."""

from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendloom.analytics import controls, estimates, organisations, payables, spend
from spendloom.forecast import disputes, lead_time
from spendloom.functions.dates import timestamp_literal
from spendloom.operators.union import union_with_source_label
from spendloom.plans.workspace import (
    HALF_YEAR_CLOSE,
    create_scratch_warehouse,
    build_star_views,
)
from spendloom.quality.profile import profile_columns
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import stage
from spendloom.warehouse.dimensions import DIMENSIONS, VENDOR, build_history_view
from spendloom.warehouse.facts import (
    FACTS,
    INVOICE,
    PURCHASE_ORDER,
    RECEIPT,
    REQUISITION,
)


def duplicate_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate invoices that risk being paid twice."""
    return payables.find_duplicate_invoices(Sources.from_folder(spark, source_dir))


def three_way_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match ordered, received and billed quantities and prices for each order line."""
    return payables.three_way_match(Sources.from_folder(spark, source_dir))


def received_not_invoiced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly balance of goods received not invoiced (GRNI), for accruals."""
    return payables.compute_received_not_invoiced(
        Sources.from_folder(spark, source_dir)
    )


def payables_aging(
    spark: SparkSession, source_dir: str, as_of: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Group each vendor's unpaid invoices into aging buckets as of a past period close."""
    return payables.compute_payables_aging(
        Sources.from_folder(spark, source_dir), as_of
    )


def overdue_order_lines(
    spark: SparkSession, source_dir: str, as_of: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Find order lines that were overdue as of a past period close, with their open quantity and amount."""
    return payables.find_overdue_order_lines(
        Sources.from_folder(spark, source_dir), as_of
    )


def dimension_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """List vendor, product and employee attribute changes, with the change date and old and new values."""
    sources = Sources.from_folder(spark, source_dir)
    logs = {
        dim.name: controls.get_attribute_change_log(
            build_history_view(sources, dim), dim
        )
        for dim in DIMENSIONS
    }
    return union_with_source_label(logs, "dimension")


def duty_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find employees who approved their own requisitions or orders, or received goods they ordered."""
    return controls.find_segregation_of_duties_conflicts(
        Sources.from_folder(spark, source_dir)
    )


def vendor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize spend, savings, delivery performance and billing per vendor."""
    return spend.build_vendor_scorecard(
        build_star_views(spark, source_dir, [PURCHASE_ORDER, RECEIPT, INVOICE])
    )


def spend_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up committed spend and savings by fiscal year, quarter and category, with subtotals."""
    return spend.spend_rollup(
        build_star_views(spark, source_dir, [PURCHASE_ORDER], ["dim_date"])
    )


def spend_by_vendor_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate orders by the vendor's name, terms and status as of the order date."""
    sources = Sources.from_folder(spark, source_dir)
    return spend.aggregate_spend_by_vendor_version(
        sources, build_history_view(sources, VENDOR)
    )


def vendor_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign vendors to ABC classes by their share of each year's order value."""
    return spend.compute_vendor_concentration(Sources.from_folder(spark, source_dir))


def requisition_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count submitted, approved, rejected and converted requisitions per department and month."""
    return spend.build_requisition_funnel(
        build_star_views(spark, source_dir, [REQUISITION])
    )


def cycle_time_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the cycle time of each stage from requisition to invoice, per product category."""
    return spend.cycle_time_summary(
        build_star_views(spark, source_dir, FACTS, ["dim_date"])
    )


def manager_spend_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up requested spend through a reporting hierarchy of any depth."""
    return organisations.manager_spend_rollup(Sources.from_folder(spark, source_dir))


def duplicate_vendor_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group duplicate vendor records by shared tax id, email or phone, and total each group's orders."""
    return organisations.duplicate_vendor_groups(Sources.from_folder(spark, source_dir))


def approx_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct counts of vendors, items and order lines billed per month, per year and overall."""
    return estimates.estimate_monthly_activity(Sources.from_folder(spark, source_dir))


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate lead time quantiles per vendor."""
    return estimates.estimate_lead_time_quantiles(
        build_star_views(spark, source_dir, [RECEIPT])
    )


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute null, empty and approximate distinct counts for every column of the three largest sources."""
    sources = Sources.from_folder(spark, source_dir)
    tables = ("goods_receipt_lines", "invoices", "purchase_orders")
    return union_with_source_label(
        {table: profile_columns(sources.raw(table)) for table in tables}, "table_name"
    )


def predict_lead_time(
    spark: SparkSession, source_dir: str, cutoff: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Train a lead time model on orders created before ``cutoff`` and predict lead times for later orders."""
    return _backtest(
        lead_time,
        lead_time.order_examples(Sources.from_folder(spark, source_dir)),
        cutoff,
    )


def predict_invoice_dispute(
    spark: SparkSession, source_dir: str, cutoff: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Train a dispute model on invoices created before ``cutoff`` and score later invoices."""
    return _backtest(
        disputes,
        disputes.invoice_examples(Sources.from_folder(spark, source_dir)),
        cutoff,
    )


def _backtest(
    model_module: ModuleType, examples_df: DataFrame, cutoff: datetime
) -> DataFrame:
    store = create_scratch_warehouse(examples_df.sparkSession)
    staged_df = stage(examples_df).rows
    is_train = col("created_at") < timestamp_literal(cutoff)
    model_module.train(store, staged_df.filter(is_train))
    return model_module.predict(store, staged_df.filter(~is_train))
