"""Spend and purchasing process summaries over the star schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
    year,
)

from spendloom.functions.arithmetic import MONEY_TOTAL_TYPE, money_total, null_to_zero
from spendloom.functions.dates import date_from_key
from spendloom.operators.joins import lookup
from spendloom.operators.ordered import OrderedGroups
from spendloom.operators.union import union_with_source_label
from spendloom.session import map_concurrently
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import stage
from spendloom.warehouse.reports import (
    CYCLE_STAGES,
    ORDERED_PRODUCT,
    REQUESTED_PRODUCT,
    with_attributes,
)
from spendloom.warehouse.tables import TableReader

ABC_THRESHOLD_PERCENTS = {"A": 80, "B": 95}


def build_vendor_scorecard(read_table: TableReader) -> DataFrame:
    """Compute spend, savings, delivery and invoice metrics per current vendor, counting each fact row once."""
    order_metrics = (
        read_table("fact_purchase_order")
        .groupBy("vendor_sk")
        .agg(
            count("*").alias("order_lines"),
            money_total("po_line_total").alias("committed"),
            money_total("price_savings_vs_estimate").alias("savings"),
        )
    )
    receipt_metrics = (
        read_table("fact_receipt")
        .groupBy("vendor_sk")
        .agg(
            count("*").alias("receipt_lines"),
            avg("lead_time_days").alias("avg_lead_time_days"),
            avg((col("delivery_variance_days") > 0).cast("int")).alias("late_share"),
        )
    )
    invoices = (
        read_table("fact_invoice")
        .groupBy("vendor_sk", "invoice_bk")
        .agg(
            bool_or("is_disputed").alias("is_disputed"),
            F.sum("invoice_line_total").alias("invoiced"),
            F.sum("price_variance").alias("price_variance"),
        )
    )
    invoice_metrics = invoices.groupBy("vendor_sk").agg(
        count("invoice_bk").alias("invoice_count"),
        count_if("is_disputed").alias("disputed_invoices"),
        money_total("invoiced").alias("invoiced"),
        money_total("price_variance").alias("price_variance"),
    )
    vendors = read_table("dim_vendor").filter("is_current")
    for metrics in (order_metrics, receipt_metrics, invoice_metrics):
        vendors = vendors.join(metrics, "vendor_sk", "left")
    return vendors.select(
        "vendor_bk",
        "vendor_name",
        *(
            null_to_zero(name).alias(name)
            for name in ("order_lines", "committed", "savings", "receipt_lines")
        ),
        "avg_lead_time_days",
        "late_share",
        *(
            null_to_zero(name).alias(name)
            for name in (
                "invoice_count",
                "disputed_invoices",
                "invoiced",
                "price_variance",
            )
        ),
    )


def spend_rollup(read_table: TableReader) -> DataFrame:
    """Aggregate committed spend and savings by fiscal year, quarter and category, with ``rollup_level`` subtotals."""
    levels = ["fiscal_year", "fiscal_quarter", "category"]
    lines = with_attributes(
        read_table("fact_purchase_order"),
        "product_sk",
        read_table("dim_product"),
        "category",
    )
    lines = with_attributes(
        lines, "po_date_sk", read_table("dim_date"), "fiscal_year", "fiscal_quarter"
    )

    # Pre-aggregate by vendor because rollup replicates its input once per level.
    vendor_totals = lines.groupBy(*levels, "vendor_sk").agg(
        count("*").alias("line_count"),
        F.sum("po_line_total").alias("committed"),
        F.sum("price_savings_vs_estimate").alias("savings"),
    )
    totals = vendor_totals.rollup(*levels).agg(
        get(
            lit(["category", "quarter", "year", "total"]), bit_count(grouping_id())
        ).alias("rollup_level"),
        F.sum("line_count").alias("line_count"),
        count_distinct("vendor_sk").alias("vendor_count"),
        money_total("committed").alias("committed"),
        money_total("savings").alias("savings"),
    )
    return totals.select(
        "rollup_level", *levels, "line_count", "vendor_count", "committed", "savings"
    )


def compute_vendor_concentration(sources: Sources) -> DataFrame:
    """Rank each year's vendors by descending order value, adding ``cumulative_amount`` and an ABC class.

    Ties are broken by ascending vendor ID. A vendor gets the first class whose threshold exceeds the
    higher-ranked vendors' cumulative share of the yearly total.
    """
    orders = sources.latest("purchase_orders").filter("po_status <> 'Cancelled'")
    grouped_orders = orders.groupBy(year("po_date").alias("order_year"), "vendor_id")
    vendor_totals = grouped_orders.agg(
        F.sum("total_amount").alias("amount")
    ).withColumn("falling", -col("amount"))
    ranked = OrderedGroups(vendor_totals, ["order_year"], ["falling", "vendor_id"])
    yearly_totals = ranked.rows.groupBy("order_year").agg(
        F.sum("amount").alias("total")
    )
    abc_class_exprs = (
        when(expr(f"(so_far - amount) * 100 < total * {percent}"), name)
        for name, percent in ABC_THRESHOLD_PERCENTS.items()
    )
    return ranked.running_totals(
        yearly_totals, {"so_far": "amount", "vendor_rank": lit(1)}
    ).select(
        "order_year",
        "vendor_id",
        col("amount").cast(MONEY_TOTAL_TYPE),
        "vendor_rank",
        col("so_far").cast(MONEY_TOTAL_TYPE).alias("cumulative_amount"),
        coalesce(*abc_class_exprs, lit("C")).alias("abc_class"),
    )


def build_requisition_funnel(read_table: TableReader) -> DataFrame:
    """Count approved, rejected and converted requisitions per department and month, with average approval time."""
    lines = with_attributes(
        read_table("fact_requisition"),
        "requestor_employee_sk",
        read_table("dim_employee"),
        "department",
    )
    year_month = expr("int(requisition_date_sk div 100) AS year_month")
    requisitions = lines.groupBy("department", year_month, "requisition_bk").agg(
        bool_or("is_approved").alias("approved"),
        bool_or("is_rejected").alias("rejected"),
        bool_or("is_converted_to_po").alias("converted"),
        F.sum("estimated_line_total").alias("estimated_total"),
        F.sum("approval_duration_days").alias("days"),
        count("approval_duration_days").alias("decided_lines"),
    )
    return requisitions.groupBy("department", "year_month").agg(
        count("requisition_bk").alias("submitted"),
        *(
            count_if(outcome).alias(outcome)
            for outcome in ("approved", "rejected", "converted")
        ),
        money_total("estimated_total").alias("estimated_total"),
        try_divide(F.sum("days"), F.sum("decided_lines")).alias("avg_approval_days"),
    )


def cycle_time_summary(read_table: TableReader) -> DataFrame:
    """Compute the mean, exact median, 90th percentile and maximum cycle time in days per category and stage.

    Percentiles are computed from a histogram whose size is bounded by the calendar's date range.
    """
    durations_by_stage = {
        name: df.select(
            "category",
            datediff(CYCLE_STAGES[name][1], CYCLE_STAGES[name][0]).alias("days"),
            "weight",
        )
        for name, df in _build_weighted_date_pairs(read_table).items()
    }
    durations = union_with_source_label(durations_by_stage, "stage").filter(
        "days IS NOT NULL"
    )
    histogram = durations.groupBy("category", "stage", "days").agg(
        F.sum("weight").alias("weight")
    )
    stage_window = Window.partitionBy("category", "stage")
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum("weight").over(stage_window.orderBy("days")),
            "total": F.sum("weight").over(stage_window),
        }
    )
    return cumulative_histogram.groupBy("category", "stage").agg(
        F.sum("weight").alias("value_count"),
        expr("sum(double(days) * weight) / sum(weight) AS mean_days"),
        expr("min(days) FILTER (WHERE so_far * 2 >= total) AS median_days"),
        expr("min(days) FILTER (WHERE so_far * 10 >= total * 9) AS p90_days"),
        F.max("days").alias("max_days"),
    )


def aggregate_spend_by_vendor_version(
    sources: Sources, vendor_history: DataFrame
) -> DataFrame:
    """Aggregate orders by the vendor version effective on the order date, with null attributes if none matches.

    Orders are pre-aggregated by vendor code and date, so even a high-volume vendor contributes only one row
    per day to the point-in-time join.
    """
    vendor_codes = sources.latest("vendor_master").select("vendor_id", "vendor_code")
    daily_totals = (
        lookup(sources.latest("purchase_orders"), vendor_codes, "vendor_id", "inner")
        .groupBy("vendor_code", "po_date")
        .agg(
            count("*").alias("order_count"), F.sum("total_amount").alias("total_amount")
        )
    )
    join_condition = expr(
        "vendor_code = vendor_bk AND po_date BETWEEN effective_start AND effective_end"
    )
    versioned_totals = daily_totals.join(vendor_history, join_condition, "left")
    version_columns = [
        "effective_start",
        "vendor_name",
        "payment_terms",
        "vendor_status",
    ]
    return versioned_totals.groupBy(
        col("vendor_code").alias("vendor_bk"), *version_columns
    ).agg(
        F.sum("order_count").alias("order_count"),
        money_total("total_amount").alias("total_amount"),
    )


def _build_weighted_date_pairs(read_table: TableReader) -> dict[str, DataFrame]:
    """Return each stage's start and end dates by category, with ``weight`` as the lifecycle row count per pair.

    The lifecycle rows are never materialized. Facts are counted per date, and a fact whose date a stage doesn't
    use contributes only its count. All fan-out joins are inner joins, so Spark can split skewed keys on either side.
    """

    def count_by_date(
        fact_table: str, keys: list[str], date_column: str, count_column: str
    ) -> DataFrame:
        return (
            read_table(fact_table)
            .groupBy(*keys, date_from_key(f"{date_column}_sk").alias(date_column))
            .agg(count("*").alias(count_column))
        )

    def with_weight(df: DataFrame, *count_columns: str) -> DataFrame:
        return df.withColumn(
            "weight",
            expr(" * ".join(f"coalesce({column}, 1)" for column in count_columns)),
        )

    orders = count_by_date(
        "fact_purchase_order",
        ["po_bk", *REQUESTED_PRODUCT, "vendor_sk"],
        "po_date",
        "ordered",
    )
    orders = with_attributes(orders, "vendor_sk", read_table("dim_vendor"), how="semi")
    orders = with_attributes(
        orders, "product_sk", read_table("dim_product"), "category", how="inner"
    )
    first_receipt_date = date_from_key(F.min("receipt_date_sk")).alias(
        "first_receipt_date"
    )
    daily_counts = (
        lookup(
            orders,
            read_table("fact_receipt")
            .groupBy(*ORDERED_PRODUCT)
            .agg(first_receipt_date),
            ORDERED_PRODUCT,
        ),
        count_by_date(
            "fact_requisition", REQUESTED_PRODUCT, "requisition_date", "requested"
        ),
        count_by_date("fact_invoice", ORDERED_PRODUCT, "invoice_date", "billed"),
    )
    orders, requisitions, invoices = (
        staged.rows
        for staged in map_concurrently(orders.sparkSession, stage, daily_counts)
    )
    requisition_counts = requisitions.groupBy(*REQUESTED_PRODUCT).agg(
        F.sum("requested").alias("all_requested")
    )
    invoice_counts = invoices.groupBy(*ORDERED_PRODUCT).agg(
        F.sum("billed").alias("all_billed")
    )
    orders = stage(
        lookup(
            lookup(orders, requisition_counts, REQUESTED_PRODUCT),
            invoice_counts,
            ORDERED_PRODUCT,
        )
    ).rows

    orders_with_requisitions = lookup(orders, requisitions, REQUESTED_PRODUCT, "inner")
    orders_with_invoices = lookup(orders, invoices, ORDERED_PRODUCT, "inner")
    by_requisition_date = orders_with_requisitions.groupBy(
        "category", *ORDERED_PRODUCT, "requisition_date"
    )
    requisition_invoice_pairs = lookup(
        by_requisition_date.agg(expr("sum(ordered * requested) AS pairs")),
        invoices,
        ORDERED_PRODUCT,
        "inner",
    )
    return {
        "cycle_requisition_to_po": with_weight(
            orders_with_requisitions, "ordered", "requested", "all_billed"
        ),
        "cycle_po_to_receipt": with_weight(
            orders, "ordered", "all_requested", "all_billed"
        ),
        "cycle_receipt_to_invoice": with_weight(
            orders_with_invoices, "ordered", "all_requested", "billed"
        ),
        "cycle_requisition_to_invoice": with_weight(
            requisition_invoice_pairs, "pairs", "billed"
        ),
    }
