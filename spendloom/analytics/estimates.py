"""Approximate dashboard metrics computed from sketches, which stay small regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from spendloom.functions.dates import month_key
from spendloom.functions.sketches import distinct_sketch, merged_distinct_estimate
from spendloom.operators.joins import lookup
from spendloom.sources.extracts import Sources
from spendloom.warehouse.reports import with_attributes
from spendloom.warehouse.tables import TableReader

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The rank error of a quantile is at most the number of values divided by QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_DISTINCT_COUNT_COLUMNS = {
    "approx_vendors": "vendor_id",
    "approx_items": "item_id",
    "approx_order_lines": "po_line_id",
}


def estimate_monthly_activity(sources: Sources) -> DataFrame:
    """Count invoice lines and estimate their distinct vendors, items and order lines at each ``grain``.

    Sketches are built once per month, then merged for the yearly and overall totals.
    """
    invoices = sources.latest("invoices").select(
        "invoice_id", "vendor_id", month_key("invoice_date").alias("month")
    )
    lines = lookup(sources.latest("invoice_lines"), invoices, "invoice_id", "inner")
    monthly_sketches = lines.groupBy("month").agg(
        count("*").alias("line_count"),
        *(
            distinct_sketch(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    periods_expr = "stack(3, 'month', month, 'year', int(month div 100), 'all', 0) AS (grain, period_key)"
    return (
        monthly_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_key")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                merged_distinct_estimate(name).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def estimate_lead_time_quantiles(read_table: TableReader) -> DataFrame:
    """Return the exact min and max and the approximate ``QUANTILES`` of receipt line lead times per vendor."""
    lines = with_attributes(
        read_table("fact_receipt"),
        "vendor_sk",
        read_table("dim_vendor"),
        "vendor_bk",
        how="inner",
    )
    approx_quantiles = percentile_approx(
        "lead_time_days", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lines.groupBy("vendor_bk").agg(
        count("*").alias("line_count"),
        F.min("lead_time_days").alias("min_days"),
        F.max("lead_time_days").alias("max_days"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
