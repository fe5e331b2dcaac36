"""Test fact table rules and reports on sample purchases against hand-calculated results."""

from decimal import Decimal

import pytest
from spendloom.warehouse.facts import FACTS
from spendloom.warehouse.loads import build_fact_view
from spendloom.warehouse.runs import DIMENSION_TABLES, load_star
from spendloom.warehouse.tables import SCHEMAS, Run, Warehouse
from tests.builders import make_sources
from tests.comparing import collect_rows

PURCHASES = {
    "vendor_master": [
        {},
        {"extract_date": "2024-07-01", "vendor_name": "Oakline Group"},
    ],
    "item_master": [
        {},
        {"item_id": 2, "item_code": "NET-SWITCH-2", "item_category": "Hardware"},
        {"item_id": 3, "item_code": "PC-switch-3", "item_category": "Hardware"},
        {"item_id": 4, "item_code": "SWITCH-4", "item_category": "Facilities"},
    ],
    "dim_location": [
        {},
        {"location_sk": 2, "location_bk": "WH-NET-04"},
        {"location_sk": 3, "location_bk": "WH-IT-02"},
        {"location_sk": 4, "location_bk": "WH-IT-02"},
        {"location_sk": 5, "location_bk": "WH-CORP-01", "is_current": False},
    ],
    "requisitions": [
        {"updated_at": "2024-03-01 00:10:00"},
        {
            "requisition_id": 2,
            "requisition_number": "RQ-2",
            "requisition_status": "Pending",
            "approved_by_id": None,
        },
        {
            "requisition_id": 3,
            "requisition_number": "RQ-3",
            "requisition_status": "Rejected",
            "approved_by_id": 9,
        },
        {"requisition_id": 4, "requisition_number": "RQ-4", "requested_by_id": 9},
    ],
    "requisition_lines": [
        {"suggested_vendor_id": 1},
        *(
            {"requisition_line_id": line_id, "requisition_id": line_id}
            for line_id in (2, 3, 4)
        ),
    ],
    "purchase_orders": [
        {},
        {
            "po_id": 2,
            "po_number": "PO-2",
            "requisition_id": None,
            "expected_delivery": None,
            "po_date": "2000-01-01",
        },
        {"po_id": 3, "po_number": "PO-3", "vendor_id": 9},
    ],
    "purchase_order_lines": [
        {},
        {"po_line_id": 2, "po_id": 2, "item_id": 2, "agreed_unit_price": 499},
        {
            "po_line_id": 3,
            "po_id": 2,
            "item_id": 3,
            "requisition_line_id": None,
            "agreed_unit_price": 0,
        },
        {
            "po_line_id": 4,
            "po_id": 2,
            "item_id": 4,
            "requisition_line_id": 9,
            "quantity": 0,
        },
        {"po_line_id": 5, "po_id": 3},
    ],
    "goods_receipts": [
        {},
        {"gr_id": 2, "gr_number": "GR-2", "receipt_date": "2024-03-25"},
        {
            "gr_id": 3,
            "gr_number": "GR-3",
            "receipt_date": "2024-03-02",
            "gr_status": "Reversed",
        },
        {
            "gr_id": 4,
            "gr_number": "GR-4",
            "receipt_date": "2024-03-20",
            "received_by_id": 9,
        },
    ],
    "goods_receipt_lines": [
        {"gr_line_id": 9, "quantity_received": 4},
        {"gr_line_id": 9, "quantity_received": 4},
        {"gr_line_id": 1, "gr_id": 2, "quantity_received": 5},
        {"gr_line_id": 7, "gr_id": 3, "quantity_received": 100},
        {"gr_line_id": 8, "gr_id": 4, "quantity_received": 1},
        *(
            {"gr_line_id": line_id, "po_line_id": line_id, "quantity_received": 100}
            for line_id in (2, 3, 4)
        ),
    ],
    "invoices": [
        {"invoice_status": "Paid", "match_status": "Matched"},
        {
            "invoice_id": 2,
            "internal_invoice_ref": "AP-2",
            "invoice_status": "Disputed",
            "due_date": None,
        },
    ],
    "invoice_lines": [
        {},
        {
            "invoice_line_id": 2,
            "invoice_id": 2,
            "po_line_id": 2,
            "item_id": 2,
            "invoiced_unit_price": 575,
        },
        {"invoice_line_id": 3, "invoice_id": 2, "po_line_id": 3, "item_id": 3},
    ],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    load_star(
        warehouse, make_sources(spark, **PURCHASES), Run(), FACTS, DIMENSION_TABLES
    )
    return warehouse


def test_written_tables_match_declared_schemas(loaded):
    for table_name in SCHEMAS:
        assert loaded.read(table_name).dtypes == loaded.table(table_name).dtypes


def test_requisition_flags_and_optional_dimension_keys(loaded):
    flags = ("is_approved", "is_rejected", "is_converted_to_po")
    columns = (
        "requisition_bk",
        *flags,
        "approval_duration_days",
        "approver_employee_sk",
        "suggested_vendor_sk",
    )
    assert collect_rows(loaded.table("fact_requisition"), *columns) == [
        ("RQ-1", True, False, True, 4, 1, 2),
        ("RQ-2", False, False, False, None, -1, -1),
        ("RQ-3", False, True, False, 4, -1, -1),
    ]


def test_order_savings_require_estimate_and_surrogate_keys_are_current(loaded):
    columns = (
        "requisition_bk",
        "po_date_sk",
        "vendor_sk",
        "price_savings_vs_estimate",
        "approval_duration_days",
    )
    assert collect_rows(
        loaded.table("fact_purchase_order"), "po_line_id", *columns
    ) == [
        (1, "RQ-1", 20240301, 2, 50, 4),
        (2, None, 0, 2, -4440, None),
        (3, None, 0, 2, None, None),
        (4, None, 0, 2, None, None),
    ]


def test_cumulative_quantity_includes_posted_lines_excluded_from_fact(loaded):
    columns = (
        "cumulative_qty_received",
        "quantity_outstanding",
        "receipt_completeness_pct",
        "lead_time_days",
    )
    receipts_df = loaded.table("fact_receipt").filter("po_bk = 'PO-1'")
    assert collect_rows(receipts_df, "gr_bk", *columns) == [
        ("GR-1", 4, 6, 40, 12),
        ("GR-2", 10, 0, 100, 24),
    ]


def test_receipt_locations_are_resolved_and_invalid_percentages_are_null(loaded):
    receipts_df = loaded.table("fact_receipt").filter("po_bk = 'PO-2'")
    columns = (
        "gr_line_id",
        "location_sk",
        "receipt_completeness_pct",
        "delivery_variance_days",
    )
    assert collect_rows(receipts_df, *columns) == [
        (2, 2, None, None),
        (3, 4, None, None),
        (4, -1, None, None),
    ]


def test_invoice_variances(loaded):
    columns = (
        "is_match_passed",
        "is_disputed",
        "is_paid",
        "price_variance",
        "price_variance_pct",
        "days_until_due",
    )
    assert collect_rows(loaded.table("fact_invoice"), "invoice_line_id", *columns) == [
        (1, True, False, True, 20, 4, 30),
        (2, False, True, False, 760, Decimal("15.2305"), None),
        (3, False, True, False, 520, None, None),
    ]


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.name)
def test_missing_dimension_members_get_unknown_key(spark, warehouse, fact):
    (row,) = build_fact_view(warehouse, fact, make_sources(spark)).collect()
    assert {
        row[key]
        for key, dimension in fact.foreign_keys.items()
        if dimension != "dim_date"
    } == {-1}
