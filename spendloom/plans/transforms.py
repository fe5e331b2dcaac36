"""Queries that clean, reshape and aggregate individual source tables with the general-purpose operators."""

import operator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from spendloom.functions import urls
from spendloom.functions.arithmetic import (
    money_total,
    safe_add,
    safe_divide,
    safe_subtract,
)
from spendloom.functions.dates import timestamp_literal
from spendloom.functions.geo import from_miles
from spendloom.functions.hashing import surrogate_key
from spendloom.functions.text import slugify
from spendloom.operators import series, values
from spendloom.operators.columns import empty_to_null, select_except
from spendloom.operators.dedup import deduplicate
from spendloom.operators.joins import with_group_totals
from spendloom.operators.nearest import find_nearest_site
from spendloom.operators.reshape import pivot_counts, pivot_columns, unpivot
from spendloom.operators.union import union_with_source_label, union_tables
from spendloom.plans.workspace import create_scratch_warehouse
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import stage


def union_unlike_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the four line tables, dropping notes and casting line numbers to strings."""
    sources = Sources.from_folder(spark, source_dir)
    table_names = (
        "requisition_lines",
        "purchase_order_lines",
        "goods_receipt_lines",
        "invoice_lines",
    )
    tables = {name: sources.raw(name) for name in table_names}
    return union_tables(tables, exclude=["NOTES"], types={"line_number": "string"})


def select_all_except(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop PII columns from the vendor master and rename the rest to ``src_<name>_raw``."""
    pii_columns = ["CONTACT_NAME", "Email", "phone", "address", "Tax_Id", "fax"]
    return select_except(
        _raw(spark, source_dir, "vendor_master"),
        pii_columns,
        prefix="src_",
        suffix="_raw",
    )


def empty_text_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace empty strings in the item master with null."""
    return empty_to_null(_raw(spark, source_dir, "item_master"))


def deduplicate_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record for each purchase order."""
    return deduplicate(
        _raw(spark, source_dir, "purchase_orders"), ["po_id"], [desc("updated_at")]
    )


def hashed_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash each requisition line into a surrogate key and a legacy key that treats nulls as empty strings."""
    key_columns = ["requisition_id", "line_number", "suggested_vendor_id", "notes"]
    return _raw(spark, source_dir, "requisition_lines").select(
        "requisition_line_id",
        surrogate_key(key_columns).alias("row_key"),
        surrogate_key(key_columns, null_marker="").alias("legacy_key"),
    )


def group_by_leading_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order counts and amounts by cost centre, status and payment terms."""
    orders = Sources.from_folder(spark, source_dir).latest("purchase_orders")
    selected_df = orders.select(
        "cost_center_id", "po_status", "payment_terms", "total_amount"
    )
    return values.group_by_first_columns(selected_df, 3).agg(
        count("*").alias("order_count"),
        money_total("total_amount").alias("total_amount"),
    )


def top_column_values(
    spark: SparkSession, source_dir: str, limit: int = 50
) -> DataFrame:
    """Return the most frequently suggested vendors on requisition lines."""
    top_vendors = values.get_value_counts(
        _raw(spark, source_dir, "requisition_lines"), "suggested_vendor_id", limit=limit
    )
    return top_vendors.withColumn("value_rank", col("value_rank").cast("int"))


def single_value_with_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up three invoice timestamps with scalar subqueries and count the rows updated after each."""
    invoices = _raw(spark, source_dir, "invoices")
    paid_df, void_df = (
        invoices.filter(col("invoice_status") == status).select("updated_at")
        for status in ("Paid", "Void")
    )
    subqueries = {
        "last_paid": paid_df.orderBy(desc("updated_at")),
        "last_void": void_df.orderBy(desc("updated_at")),
        "max_void": void_df.agg(F.max("updated_at")),
    }
    epoch = timestamp_literal(datetime(1970, 1, 1))
    timestamps = (
        spark.range(1)
        .select(
            *(
                values.scalar_subquery(query, default=epoch)
                for query in subqueries.values()
            )
        )
        .first()
    )

    def build_result_struct(name: str, timestamp: datetime | None) -> Column:
        value = (
            timestamp_literal(timestamp)
            if timestamp
            else lit(None).cast("timestamp_ntz")
        )
        newer_count = count_if(col("updated_at") > value)
        return struct(
            lit(name).alias("probe"),
            value.alias("probe_value"),
            newer_count.alias("newer_rows"),
        )

    return invoices.agg(
        array(*map(build_result_struct, subqueries, timestamps)).alias("results")
    ).select(inline("results"))


def pivot_invoice_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot each vendor's invoice counts and amounts by status."""
    statuses = ["Pending", "Approved", "Disputed", "Paid"]

    def pivot_by_status(pivot_values: list[str], **options):
        return pivot_columns("invoice_status", pivot_values, slug_names=True, **options)

    return (
        Sources.from_folder(spark, source_dir)
        .latest("invoices")
        .groupBy("vendor_id")
        .agg(
            *pivot_by_status(statuses, prefix="n_"),
            *pivot_by_status(
                statuses,
                aggregate=money_total,
                then=col("total_amount_claimed"),
                suffix="_amount",
            ),
            *pivot_by_status(
                ["Disputed"],
                aggregate=count_distinct,
                then=col("po_id"),
                otherwise=None,
                suffix="_orders",
            ),
            *pivot_by_status(["Paid"], compare=operator.ne, prefix="n_not_"),
        )
    )


def pivot_discovered_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dynamically pivot each buyer's order counts by status, write the table and return it unpivoted."""
    orders = Sources.from_folder(spark, source_dir).latest("purchase_orders")
    pivoted_df = pivot_counts(
        orders,
        ["ordered_by_id"],
        "po_status",
        lambda status: slugify(concat(lit("status "), status)),
    )
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace("orders_by_status", pivoted_df)
    return unpivot(
        warehouse.read("orders_by_status"),
        keep=["ordered_by_id"],
        field_name="column_name",
        value_name="order_count",
        value_type="bigint",
    )


def unpivot_item_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot the item master to one attribute-value pair per row."""
    items = _raw(spark, source_dir, "item_master")
    return unpivot(
        items,
        keep=["item_id", "extract_date"],
        remove=["created_at"],
        value_name="field_value",
    )


def date_spine_receipts(
    spark: SparkSession,
    source_dir: str,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Count receipts created per hour and roll them up to days and months, filling empty periods with 0."""
    receipts = _raw(spark, source_dir, "goods_receipts").withColumn("receipts", lit(1))
    hourly_counts = stage(
        series.sum_by_period(receipts, "created_at", "receipts", "hour", start, end)
    ).rows
    rollups = {
        grain: series.sum_by_period(
            hourly_counts, "period_start", "receipts", grain, start, end
        )
        for grain in ("day", "month")
    }
    return union_with_source_label({"hour": hourly_counts, **rollups}, "grain")


def number_series_missing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the missing line numbers in each purchase order."""
    gaps = series.find_sequence_gaps(
        _raw(spark, source_dir, "purchase_order_lines"), "po_id", "line_number"
    )
    return gaps.selectExpr(
        "po_id",
        "int(missing) AS missing_line_number",
        "int(highest) AS highest_line_number",
    )


def safe_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute open and unbilled quantities and received and billed ratios from nullable order line counters."""
    ordered = col("quantity")
    received = col("quantity_received")
    invoiced = col("quantity_invoiced")
    return _raw(spark, source_dir, "purchase_order_lines").select(
        "po_line_id",
        safe_add([received, invoiced]).alias("counter_sum"),
        safe_subtract([ordered, received]).alias("open_quantity"),
        safe_subtract([received, invoiced]).alias("unbilled_quantity"),
        safe_divide(received.cast("double"), ordered).alias("received_share"),
        safe_divide(invoiced.cast("double"), received).alias("billed_share"),
    )


def price_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bin invoiced unit prices into 40 buckets from 10 to 1,010, plus underflow and overflow buckets."""
    invoice_lines = Sources.from_folder(spark, source_dir).latest("invoice_lines")
    buckets = values.histogram(
        invoice_lines, "invoiced_unit_price", low=10, high=1010, buckets=40
    )
    return buckets.toDF("bucket", "line_count", "min_price", "max_price")


def vendor_nearest_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each vendor's nearest current site, with the distance in miles and kilometres."""
    sources = Sources.from_folder(spark, source_dir)
    current_locations = sources.raw("dim_location").filter("is_current")
    sites = current_locations.select(
        "location_sk", "location_bk", "latitude", "longitude"
    )
    nearest_sites = find_nearest_site(
        sources.latest("vendor_master"), "vendor_id", sites
    )
    return nearest_sites.withColumn("distance_km", from_miles("distance_mi", "km"))


def url_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the host, path, UTM source and page parameter from each page's URL."""
    return _raw(spark, source_dir, "pages").select(
        "page_id",
        urls.url_host("url").alias("host"),
        urls.url_path("url").alias("path"),
        urls.url_parameter("url", "utm_source").alias("utm_source"),
        urls.url_parameter("url", "page").alias("page_parameter"),
    )


def url_traffic_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count pages and distinct paths by host and UTM source."""
    grouped_pages = url_parts(spark, source_dir).groupBy("host", "utm_source")
    return grouped_pages.agg(
        count("*").alias("page_count"), count_distinct("path").alias("path_count")
    )


def slugify_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slugify each distinct vendor name and count the names that share each slug."""
    vendor_names = (
        _raw(spark, source_dir, "vendor_master").select("vendor_name").distinct()
    )
    slugs = vendor_names.withColumn("slug", slugify("vendor_name"))
    return with_group_totals(slugs, ["slug"], count("*").alias("names_with_slug"))


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return Sources.from_folder(spark, source_dir).raw(table)
