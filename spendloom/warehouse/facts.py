"""Build the four fact tables as lazy DataFrames, at a grain of one row per source line.

A line is dropped if a required record is missing from the sources. A record that exists but isn't in its
dimension yet resolves to the unknown member key. Header-level keys are resolved on the headers, which have
fewer rows than the lines. Line-level keys are resolved while the rows are still narrow, and the header join
comes last, so full-width fact rows are never shuffled and a document's lines are co-located in storage.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, when

from spendloom.functions.arithmetic import try_cast_decimal, line_amount, percentage
from spendloom.functions.common import any_of
from spendloom.operators.joins import KeySet, lookup, semi_join
from spendloom.operators.ordered import OrderedGroups
from spendloom.sources.extracts import Sources
from spendloom.sources.schemas import SOURCES
from spendloom.sources.scratch import stage
from spendloom.warehouse.dimensions import EMPLOYEE, PRODUCT, VENDOR
from spendloom.warehouse.keys import KeyResolver

POSTED = "Posted"
APPROVED_STATUSES = ("Approved", "Converted")

# Source columns that no fact reads, in addition to ``notes``.
_UNUSED_COLUMNS = {
    "requisitions": (
        "cost_center_id",
        "rejection_reason",
        "total_amount",
        "created_at",
    ),
    "purchase_orders": (
        "cost_center_id",
        "payment_terms",
        "shipping_address",
        "total_amount",
        "created_at",
    ),
    "purchase_order_lines": ("quantity_received", "quantity_invoiced", "line_status"),
    "goods_receipts": ("po_id", "delivery_note"),
    "invoices": (
        "po_id",
        "total_amount_claimed",
        "total_approved_amount",
        "created_at",
    ),
}


def drop_unused_columns(table: str, df: DataFrame) -> DataFrame:
    """Drop the columns of source ``table`` that don't need to be staged for the facts."""
    return df.drop("notes", *_UNUSED_COLUMNS.get(table, ()))


def requisition_rows(sources: Sources, resolver: KeyResolver) -> DataFrame:
    """Build requisition lines with status flags, estimated total and days to approval or rejection."""
    headers = resolver.required(
        sources.latest("requisitions"),
        EMPLOYEE,
        "requested_by_id",
        "requestor_employee_sk",
    )
    headers = resolver.optional(
        headers, EMPLOYEE, "approved_by_id", "approver_employee_sk"
    )
    lines = resolver.required(
        sources.latest("requisition_lines"), PRODUCT, "item_id", "product_sk"
    )
    lines = resolver.optional(
        lines, VENDOR, "suggested_vendor_id", "suggested_vendor_sk"
    )
    lines = lookup(lines, headers.drop("notes"), "requisition_id", "inner")

    status = col("requisition_status")
    is_converted = status.eqNullSafe("Converted")
    is_rejected = status.eqNullSafe("Rejected")
    is_approved = any_of(map(status.eqNullSafe, APPROVED_STATUSES))
    days_open = datediff(col("updated_at").cast("date"), "requisition_date")
    return lines.select(
        "requisition_line_id",
        col("requisition_number").alias("requisition_bk"),
        resolver.date("requisition_date", "requisition_date_sk"),
        resolver.date("required_by_date", "required_by_date_sk"),
        "requestor_employee_sk",
        "approver_employee_sk",
        "product_sk",
        "suggested_vendor_sk",
        status,
        is_approved.alias("is_approved"),
        is_rejected.alias("is_rejected"),
        is_converted.alias("is_converted_to_po"),
        col("quantity").alias("quantity_requested"),
        "estimated_unit_price",
        line_amount("quantity", "estimated_unit_price").alias("estimated_line_total"),
        when(is_approved | is_rejected, days_open).alias("approval_duration_days"),
    )


def purchase_order_rows(sources: Sources, resolver: KeyResolver) -> DataFrame:
    """Build purchase order lines with the committed amount and savings against the requisition estimate."""
    requisitions = sources.latest("requisitions").select(
        "requisition_id", "requisition_number", "requisition_date"
    )
    estimates = sources.latest("requisition_lines").select(
        "requisition_line_id", "estimated_unit_price"
    )

    headers = lookup(sources.latest("purchase_orders"), requisitions, "requisition_id")
    headers = resolver.required(headers, VENDOR, "vendor_id", "vendor_sk")
    headers = resolver.required(headers, EMPLOYEE, "ordered_by_id", "buyer_employee_sk")
    headers = resolver.optional(
        headers, EMPLOYEE, "approved_by_id", "approver_employee_sk"
    )
    lines = lookup(
        sources.latest("purchase_order_lines"), estimates, "requisition_line_id"
    )
    lines = resolver.required(lines, PRODUCT, "item_id", "product_sk")
    lines = lookup(lines, headers.drop("notes"), "po_id", "inner")

    unit_saving = col("estimated_unit_price") - col("agreed_unit_price")
    return lines.select(
        "po_line_id",
        col("po_number").alias("po_bk"),
        col("line_number").alias("po_line_number"),
        col("requisition_number").alias("requisition_bk"),
        resolver.date("po_date", "po_date_sk"),
        resolver.date("expected_delivery", "expected_delivery_sk"),
        "vendor_sk",
        "product_sk",
        "buyer_employee_sk",
        "approver_employee_sk",
        "po_status",
        col("quantity").alias("quantity_ordered"),
        "agreed_unit_price",
        line_amount("quantity", "agreed_unit_price").alias("po_line_total"),
        "estimated_unit_price",
        line_amount("quantity", unit_saving).alias("price_savings_vs_estimate"),
        datediff("po_date", "requisition_date").alias("approval_duration_days"),
    )


def get_posted_receipt_lines(
    sources: Sources, resolver: KeyResolver | None = None
) -> DataFrame:
    """Return the deduplicated lines of posted receipts, with the receipt number, date and receiver.

    If ``resolver`` is given, the receiver id is replaced by its surrogate key, or null if it isn't in the master.
    """
    posted = sources.latest("goods_receipts").filter(col("gr_status") == POSTED)
    receipts = posted.select("gr_id", "gr_number", "receipt_date", "received_by_id")
    if resolver:
        receipts = resolver.nullable(
            receipts, EMPLOYEE, "received_by_id", "received_by_employee_sk"
        ).drop("received_by_id")
    return lookup(
        sources.latest("goods_receipt_lines").drop("notes"), receipts, "gr_id", "inner"
    )


def receipt_rows(sources: Sources, resolver: KeyResolver) -> DataFrame:
    """Build posted receipt lines with cumulative quantity, completeness, lead time and delivery variance.

    The running total is computed before lines with missing references are dropped, so it includes them.
    """
    groups = OrderedGroups(
        get_posted_receipt_lines(sources, resolver),
        ["po_line_id"],
        ["receipt_date", "gr_id", "gr_line_id"],
    )
    orders = resolver.required(
        sources.latest("purchase_orders"), VENDOR, "vendor_id", "vendor_sk"
    )
    orders = orders.select(
        "po_id", "po_number", "po_date", "expected_delivery", "vendor_sk"
    )
    po_lines = sources.latest("purchase_order_lines").select(
        "po_line_id", "po_id", "item_id", "quantity"
    )
    po_lines = lookup(
        lookup(po_lines, resolver.received_items(), "item_id", "inner"),
        orders,
        "po_id",
        "inner",
    )
    lines = groups.running_total(po_lines, "quantity_received", "so_far").filter(
        "received_by_employee_sk IS NOT NULL"
    )

    cumulative_quantity = col("so_far")
    quantity = col("quantity")
    return lines.select(
        "gr_line_id",
        col("gr_number").alias("gr_bk"),
        col("po_number").alias("po_bk"),
        resolver.date("receipt_date", "receipt_date_sk"),
        resolver.date("expected_delivery", "expected_delivery_sk"),
        "vendor_sk",
        "product_sk",
        "location_sk",
        "received_by_employee_sk",
        lit(POSTED).alias("gr_status"),
        quantity.alias("quantity_ordered"),
        col("quantity_received").alias("quantity_this_receipt"),
        try_cast_decimal(cumulative_quantity, 10, 3).alias("cumulative_qty_received"),
        try_cast_decimal(quantity - cumulative_quantity, 10, 3).alias(
            "quantity_outstanding"
        ),
        percentage(cumulative_quantity, quantity, 5, 2).alias(
            "receipt_completeness_pct"
        ),
        datediff("receipt_date", "po_date").alias("lead_time_days"),
        datediff("receipt_date", "expected_delivery").alias("delivery_variance_days"),
    )


def invoice_rows(sources: Sources, resolver: KeyResolver) -> DataFrame:
    """Build invoice lines with match flags and the variance between invoiced and agreed prices."""
    orders = sources.latest("purchase_orders").select("po_id", "po_number")
    po_lines = lookup(sources.latest("purchase_order_lines"), orders, "po_id", "inner")

    headers = resolver.required(
        sources.latest("invoices"), VENDOR, "vendor_id", "vendor_sk"
    )
    lines = resolver.required(
        sources.latest("invoice_lines"), PRODUCT, "item_id", "product_sk"
    )
    lines = lookup(
        lines,
        po_lines.select("po_line_id", "po_number", "agreed_unit_price"),
        "po_line_id",
        "inner",
    )
    lines = lookup(lines, headers, "invoice_id", "inner")

    status = col("invoice_status")
    agreed_price = col("agreed_unit_price")
    unit_price_variance = col("invoiced_unit_price") - agreed_price
    return lines.select(
        "invoice_line_id",
        col("internal_invoice_ref").alias("invoice_bk"),
        col("invoice_number").alias("vendor_invoice_number"),
        col("line_number").alias("invoice_line_number"),
        col("po_number").alias("po_bk"),
        resolver.date("invoice_date", "invoice_date_sk"),
        resolver.date("received_date", "received_date_sk"),
        resolver.date("due_date", "due_date_sk"),
        "vendor_sk",
        "product_sk",
        status,
        "match_status",
        col("match_status").eqNullSafe("Matched").alias("is_match_passed"),
        status.eqNullSafe("Disputed").alias("is_disputed"),
        status.eqNullSafe("Paid").alias("is_paid"),
        "quantity_billed",
        "invoiced_unit_price",
        agreed_price.alias("po_unit_price"),
        line_amount("quantity_billed", "invoiced_unit_price").alias(
            "invoice_line_total"
        ),
        line_amount("quantity_billed", agreed_price).alias("po_line_amount"),
        line_amount("quantity_billed", unit_price_variance).alias("price_variance"),
        percentage(unit_price_variance, agreed_price, 8, 4).alias("price_variance_pct"),
        datediff("due_date", "invoice_date").alias("days_until_due"),
        datediff("received_date", "invoice_date").alias("days_invoice_to_receive"),
    )


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table definition: its build function, source tables and keys.

    ``documents`` is the header table whose new rows trigger a rebuild of their lines. ``related`` lists the
    other large sources as (table, join key, upstream table) tuples, in dependency order. ``foreign_keys``
    maps key columns to their dimension.
    """

    name: str
    build: Callable[[Sources, KeyResolver], DataFrame]
    documents: str
    lines: str
    related: Sequence[tuple[str, str, str]]
    natural_key: Sequence[str]
    foreign_keys: Mapping[str, str]
    control_measure: str

    @property
    def line_id(self) -> str:
        """The unique key column. The natural key isn't unique, because document numbers can repeat."""
        return SOURCES[self.lines].id_column

    @property
    def lookup_tables(self) -> list[str]:
        """The dimensions that must be loaded first. Excludes ``dim_date``, because date keys are computed."""
        return sorted(set(self.foreign_keys.values()) - {"dim_date"})

    def affected_by(self, sources: Sources, changed_headers: DataFrame) -> Sources:
        """Return the sources needed to rebuild the lines affected by ``changed_headers`` (one row per document).

        Related tables are filtered too, so the work scales with the size of the change. A table that is used
        to filter another is staged, so each source is scanned once.
        """
        sources = self._due(sources, changed_headers)
        upstream_tables = {upstream for _, _, upstream in self.related}
        for table, join_key, upstream in self.related:
            df = semi_join(sources.raw(table), sources.raw(upstream), join_key)
            if table in upstream_tables:
                df = stage(drop_unused_columns(table, df)).rows
            sources = sources.with_table(table, df)
        return sources

    def without_early_lines(self, sources: Sources) -> Sources:
        """Filter out lines whose header hasn't arrived, if the header ids can be broadcast to the scan.

        These lines produce no fact rows, but would be shuffled through every join before the header join.
        """
        header_ids = KeySet.distinct(
            sources.raw(self.documents), [SOURCES[self.documents].id_column]
        )
        if not header_ids.is_broadcast:
            return sources
        return sources.with_table(
            self.lines, header_ids.filter(sources.raw(self.lines))
        )

    def _due(self, sources: Sources, changed_headers: DataFrame) -> Sources:
        return sources.with_table(self.documents, changed_headers, reduced=True)


class _RunningTotalFact(Fact):
    """Rebuilds all receipts of an affected order line, since a backdated receipt changes later running totals."""

    def _due(self, sources: Sources, changed_headers: DataFrame) -> Sources:
        lines = sources.raw(self.lines)
        posted_lines = semi_join(
            lines, changed_headers.filter(col("gr_status") == POSTED), "gr_id"
        )
        return sources.with_table(
            self.lines,
            stage(semi_join(lines, posted_lines, "po_line_id").drop("notes")).rows,
        )


REQUISITION = Fact(
    name="fact_requisition",
    build=requisition_rows,
    documents="requisitions",
    lines="requisition_lines",
    related=[("requisition_lines", "requisition_id", "requisitions")],
    natural_key=("requisition_bk", "requisition_line_id"),
    foreign_keys={
        "requisition_date_sk": "dim_date",
        "required_by_date_sk": "dim_date",
        "requestor_employee_sk": "dim_employee",
        "approver_employee_sk": "dim_employee",
        "product_sk": "dim_product",
        "suggested_vendor_sk": "dim_vendor",
    },
    control_measure="estimated_line_total",
)

PURCHASE_ORDER = Fact(
    name="fact_purchase_order",
    build=purchase_order_rows,
    documents="purchase_orders",
    lines="purchase_order_lines",
    related=[
        ("purchase_order_lines", "po_id", "purchase_orders"),
        ("requisitions", "requisition_id", "purchase_orders"),
        ("requisition_lines", "requisition_line_id", "purchase_order_lines"),
    ],
    natural_key=("po_bk", "po_line_number"),
    foreign_keys={
        "po_date_sk": "dim_date",
        "expected_delivery_sk": "dim_date",
        "vendor_sk": "dim_vendor",
        "product_sk": "dim_product",
        "buyer_employee_sk": "dim_employee",
        "approver_employee_sk": "dim_employee",
    },
    control_measure="po_line_total",
)

RECEIPT = _RunningTotalFact(
    name="fact_receipt",
    build=receipt_rows,
    documents="goods_receipts",
    lines="goods_receipt_lines",
    related=[
        ("goods_receipts", "gr_id", "goods_receipt_lines"),
        ("purchase_order_lines", "po_line_id", "goods_receipt_lines"),
        ("purchase_orders", "po_id", "purchase_order_lines"),
    ],
    natural_key=("gr_bk", "product_sk"),
    foreign_keys={
        "receipt_date_sk": "dim_date",
        "expected_delivery_sk": "dim_date",
        "vendor_sk": "dim_vendor",
        "product_sk": "dim_product",
        "location_sk": "dim_location",
        "received_by_employee_sk": "dim_employee",
    },
    control_measure="quantity_this_receipt",
)

INVOICE = Fact(
    name="fact_invoice",
    build=invoice_rows,
    documents="invoices",
    lines="invoice_lines",
    related=[
        ("invoice_lines", "invoice_id", "invoices"),
        ("purchase_order_lines", "po_line_id", "invoice_lines"),
        ("purchase_orders", "po_id", "purchase_order_lines"),
    ],
    natural_key=("invoice_bk", "invoice_line_number"),
    foreign_keys={
        "invoice_date_sk": "dim_date",
        "received_date_sk": "dim_date",
        "due_date_sk": "dim_date",
        "vendor_sk": "dim_vendor",
        "product_sk": "dim_product",
    },
    control_measure="invoice_line_total",
)

FACTS = (REQUISITION, PURCHASE_ORDER, RECEIPT, INVOICE)
