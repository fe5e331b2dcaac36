"""Streaming queries that process all available source data and return the target table."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans.workspace import create_scratch_warehouse, stored_star
from spendloom.sources.extracts import Sources
from spendloom.streaming import counters, star
from spendloom.streaming.arrivals import read_source_stream
from spendloom.warehouse.dimensions import VENDOR
from spendloom.warehouse.facts import INVOICE
from spendloom.warehouse.tables import AUDIT_COLUMNS


def stream_invoice_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the invoice fact table from a stream of invoice updates."""
    warehouse = stored_star(spark, source_dir, dimensions=INVOICE.lookup_tables)
    sources = Sources.from_folder(spark, source_dir)
    invoices = read_source_stream(spark, source_dir, "invoices")
    star.follow_invoices(warehouse, invoices, sources).awaitTermination()
    return warehouse.table(INVOICE.name).drop(*AUDIT_COLUMNS)


def stream_vendor_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendor history, kept from a stream of master rows."""
    warehouse = create_scratch_warehouse(spark)
    vendors = read_source_stream(spark, source_dir, VENDOR.master)
    star.start_history_stream(
        warehouse, "vendor_history", vendors, VENDOR
    ).awaitTermination()
    return warehouse.read("vendor_history")


def stream_receipt_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the quantity received per order line from a stream of goods receipt lines."""
    warehouse = create_scratch_warehouse(spark)
    receipt_lines = read_source_stream(spark, source_dir, "goods_receipt_lines")
    counters.follow_receipt_progress(
        warehouse, receipt_lines, Sources.from_folder(spark, source_dir)
    ).awaitTermination()
    return warehouse.read(counters.RECEIPT_PROGRESS)


def stream_daily_order_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily counts of streamed purchase order updates that fail a data quality check."""
    warehouse = create_scratch_warehouse(spark)
    orders = read_source_stream(spark, source_dir, "purchase_orders")
    counters.follow_daily_order_checks(
        warehouse, orders, Sources.from_folder(spark, source_dir)
    ).awaitTermination()
    return warehouse.read(counters.DAILY_ORDER_CHECKS)
