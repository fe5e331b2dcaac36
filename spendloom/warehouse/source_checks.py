"""Data quality checks that run on the sources before they are loaded."""

from functools import partial

from pyspark.sql import DataFrame

from spendloom.quality import checks, comparisons
from spendloom.quality.suite import Check, SuiteResult, above, run_suite
from spendloom.sources.extracts import Sources
from spendloom.sources.store import TableStore

RECEIPT_STATUSES = ("Posted", "Pending", "Reversed", "Cancelled")

# Source data always has some bad records, so up to 100 failures only trigger a warning.
_check_with_tolerance = partial(Check, warn_if=above(0), error_if=above(100))

SOURCE_SUITE = (
    _check_with_tolerance(
        "not_null",
        "invoices",
        checks.not_null,
        {"column": "due_date"},
        where="invoice_status = 'Paid'",
    ),
    _check_with_tolerance(
        "unique_id", "goods_receipts", checks.unique, {"column": "gr_id"}
    ),
    _check_with_tolerance(
        "unique_number", "goods_receipts", checks.unique, {"column": "gr_number"}
    ),
    _check_with_tolerance(
        "accepted_values",
        "goods_receipts",
        checks.accepted_values,
        {"column": "gr_status", "values": RECEIPT_STATUSES},
    ),
    _check_with_tolerance(
        "relationships",
        "invoice_lines",
        comparisons.relationships,
        {"column": "po_line_id"},
        against="purchase_order_lines",
    ),
    _check_with_tolerance(
        "equal_rowcount",
        "goods_receipt_lines",
        comparisons.equal_rowcount,
        {"group_by": ["po_line_id"]},
        against="invoice_lines",
    ),
    _check_with_tolerance(
        "equality",
        "ordered_terms",
        comparisons.equality,
        {"precision": 2},
        against="billed_terms",
    ),
)


def get_ordered_and_billed_lines(sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Return purchase order lines and invoice lines projected to the same columns."""
    ordered_df = sources.raw("purchase_order_lines")
    billed_df = sources.raw("invoice_lines")
    return (
        ordered_df.selectExpr(
            "po_line_id", "item_id", "quantity", "agreed_unit_price AS unit_price"
        ),
        billed_df.selectExpr(
            "po_line_id",
            "item_id",
            "quantity_billed AS quantity",
            "invoiced_unit_price AS unit_price",
        ),
    )


def check_sources(sources: Sources, store: TableStore) -> SuiteResult:
    """Run ``SOURCE_SUITE`` and write each check's failing rows to ``store``."""
    ordered_df, billed_df = get_ordered_and_billed_lines(sources)
    tables = sources.with_table("ordered_terms", ordered_df).with_table(
        "billed_terms", billed_df
    )
    return run_suite(SOURCE_SUITE, tables.raw, store)
