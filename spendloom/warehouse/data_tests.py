"""Data test definitions for the dimension and fact tables."""

from pyspark.sql import DataFrame

from spendloom.quality.column_tests import (
    Relationship,
    TableTests,
    find_relationship_violations,
    run_column_tests,
)
from spendloom.sources.extracts import Sources
from spendloom.warehouse.facts import POSTED, PURCHASE_ORDER, RECEIPT, REQUISITION, Fact
from spendloom.warehouse.keys import UNKNOWN_MEMBER
from spendloom.warehouse.tables import Warehouse, get_surrogate_key_column

RESULTS_TABLE = "data_test_results"


def _build_relationships(
    fact: Fact, *columns: str, ignored: tuple[int, ...] = ()
) -> dict[str, Relationship]:
    dimensions = {column: fact.foreign_keys[column] for column in columns}
    return {
        column: Relationship(table, get_surrogate_key_column(table), ignored)
        for column, table in dimensions.items()
    }


DATA_TESTS = {
    "dim_employee": TableTests(
        not_null=("employee_sk", "employee_bk"), unique=("employee_sk",)
    ),
    "dim_product": TableTests(not_null=("product_bk",)),
    "dim_vendor": TableTests(
        not_null=("vendor_sk", "vendor_bk"), not_null_where={"vendor_sk": "is_current"}
    ),
    "fact_requisition": TableTests(
        not_null=(
            "requisition_bk",
            "requisition_line_id",
            "requisition_status",
            "dw_load_datetime",
        ),
        relationships=_build_relationships(
            REQUISITION,
            "requestor_employee_sk",
            "approver_employee_sk",
            "product_sk",
            "suggested_vendor_sk",
            ignored=(UNKNOWN_MEMBER,),
        ),
    ),
    "fact_purchase_order": TableTests(
        not_null=(
            "po_bk",
            "po_line_number",
            *PURCHASE_ORDER.foreign_keys,
            "po_status",
            "quantity_ordered",
            "agreed_unit_price",
            "po_line_total",
            "dw_load_datetime",
            "run_id",
        ),
        relationships=_build_relationships(
            PURCHASE_ORDER, *PURCHASE_ORDER.foreign_keys
        ),
    ),
    "fact_receipt": TableTests(
        not_null=(
            "gr_bk",
            "po_bk",
            *RECEIPT.foreign_keys,
            "gr_status",
            "quantity_ordered",
            "quantity_this_receipt",
            "cumulative_qty_received",
            "quantity_outstanding",
            "receipt_completeness_pct",
            "lead_time_days",
            "dw_load_datetime",
        ),
        accepted_values={"gr_status": (POSTED,)},
        relationships=_build_relationships(
            RECEIPT, "vendor_sk", "product_sk", ignored=(UNKNOWN_MEMBER,)
        ),
    ),
    "fact_invoice": TableTests(
        not_null=(
            "invoice_bk",
            "invoice_line_number",
            "invoice_date_sk",
            "vendor_sk",
            "product_sk",
            "price_variance",
            "dw_load_datetime",
        )
    ),
}

LATEST_VENDOR_EXTRACT = "newest_vendor_extract"

# Relationships that join on business keys (document numbers and codes) rather than surrogate keys.
BUSINESS_KEY_LINKS = {
    "fact_receipt": TableTests(
        relationships={"po_bk": Relationship("fact_purchase_order", "po_bk")}
    ),
    "fact_invoice": TableTests(
        relationships={"po_bk": Relationship("fact_purchase_order", "po_bk")}
    ),
    "fact_purchase_order": TableTests(
        relationships={
            "requisition_bk": Relationship("fact_requisition", "requisition_bk")
        }
    ),
    "dim_vendor": TableTests(
        relationships={
            "vendor_bk": Relationship(
                LATEST_VENDOR_EXTRACT, "vendor_code", where="is_current"
            )
        }
    ),
}


def run_data_tests(warehouse: Warehouse) -> DataFrame:
    """Run all data tests against the warehouse tables, then write and return the results."""
    warehouse.replace(RESULTS_TABLE, run_column_tests(DATA_TESTS, warehouse.table))
    return warehouse.read(RESULTS_TABLE)


def find_orphan_business_keys(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Return orphaned document numbers in the facts and current vendors missing from the latest master extract."""
    latest_vendors = sources.arrived_at(
        "vendor_master", sources.newest_arrival("vendor_master")
    )

    def read_table(name: str) -> DataFrame:
        return (
            latest_vendors if name == LATEST_VENDOR_EXTRACT else warehouse.table(name)
        )

    return find_relationship_violations(BUSINESS_KEY_LINKS, read_table)
