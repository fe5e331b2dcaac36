"""Test analytics edge cases on small datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from spendloom.analytics import controls, payables, spend
from spendloom.plans.facts import migration_parity_check
from spendloom.quality.column_tests import (
    Relationship,
    TableTests,
    find_relationship_violations,
    run_column_tests,
)
from spendloom.warehouse.dimensions import (
    VENDOR,
    count_changes_by_extract,
    build_history_view,
)
from spendloom.warehouse.facts import FACTS, INVOICE, RECEIPT
from spendloom.warehouse.reconciliation import reconcile
from spendloom.warehouse.runs import DIMENSION_TABLES, load_star
from spendloom.warehouse.tables import Run, Warehouse
from tests.builders import make_df, make_sources, write_sources
from tests.comparing import assert_same_rows, collect_rows

LATER_DATE = "2024-06-01"
CLOSE_TIMESTAMP = datetime(2024, 7, 1)


def assign_sequential_ids(id_column: str, *rows: dict) -> list[dict]:
    """Assign sequential IDs starting at 1, preserving any ID a row already has."""
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, start=1)]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Load a star schema where PO-1 has two lines for one requested product, two receipts and three lines on two invoices.

    PO-2 is a direct order in Q3, and PO-3 is dated outside the date dimension. V2 has no transactions.
    """
    direct_line = {"requisition_line_id": None, "quantity": 1}
    sources = make_sources(
        spark,
        vendor_master=assign_sequential_ids(
            "vendor_id", {}, {"vendor_code": "V2", "vendor_name": "Idle"}
        ),
        requisitions=assign_sequential_ids(
            "requisition_id",
            {},
            {
                "requisition_number": "RQ-2",
                "requisition_status": "Rejected",
                "requisition_date": "2024-02-20",
            },
            {
                "requisition_number": "RQ-3",
                "requisition_status": "approved",
                "requisition_date": "2000-01-01",
            },
        ),
        requisition_lines=assign_sequential_ids(
            "requisition_line_id", {}, {}, {"requisition_id": 2}, {"requisition_id": 3}
        ),
        purchase_orders=assign_sequential_ids(
            "po_id",
            {},
            {
                "po_number": "PO-2",
                "requisition_id": None,
                "po_date": "2024-07-01",
                "expected_delivery": None,
            },
            {"po_number": "PO-3", "requisition_id": None, "po_date": "2099-12-31"},
        ),
        purchase_order_lines=assign_sequential_ids(
            "po_line_id",
            {},
            {"quantity": 2},
            direct_line | {"po_id": 2},
            direct_line | {"po_id": 3},
        ),
        goods_receipts=assign_sequential_ids(
            "gr_id", {}, {"receipt_date": "2024-03-17"}, {"receipt_date": "2024-06-30"}
        ),
        goods_receipt_lines=assign_sequential_ids(
            "gr_line_id", {}, {"gr_id": 2}, {"gr_id": 3, "po_line_id": 3}
        ),
        invoices=assign_sequential_ids(
            "invoice_id",
            {},
            {
                "internal_invoice_ref": "AP-2",
                "invoice_status": "Disputed",
                "invoice_date": "2024-03-30",
            },
        ),
        invoice_lines=assign_sequential_ids(
            "invoice_line_id", {}, {}, {"invoice_id": 2, "quantity_billed": -1}
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    load_star(warehouse, sources, Run(), FACTS, DIMENSION_TABLES)
    return warehouse.table


def test_scorecard_counts_each_row_once_and_includes_vendors_without_activity(star):
    assert collect_rows(spend.build_vendor_scorecard(star)) == [
        (
            "V1",
            "Oakline Supply",
            4,
            700,
            60,
            3,
            (12 + 16 - 1) / 3,
            1 / 2,
            2,
            1,
            988,
            38,
        ),
        ("V2", "Idle", 0, 0, 0, 0, None, None, 0, 0, 0, 0),
    ]


def test_rollup_distinguishes_unknown_periods_from_subtotals(star):
    assert collect_rows(spend.spend_rollup(star)) == [
        ("category", None, None, "Office", 1, 1, 50, None),
        ("category", 2024, 1, "Office", 2, 1, 600, 60),
        ("category", 2024, 3, "Office", 1, 1, 50, None),
        ("quarter", None, None, None, 1, 1, 50, None),
        ("quarter", 2024, 1, None, 2, 1, 600, 60),
        ("quarter", 2024, 3, None, 1, 1, 50, None),
        ("total", None, None, None, 4, 1, 700, 60),
        ("year", None, None, None, 1, 1, 50, None),
        ("year", 2024, None, None, 3, 1, 650, 60),
    ]


def test_funnel_counts_requisitions_but_averages_over_lines(star):
    assert collect_rows(spend.build_requisition_funnel(star)) == [
        ("Finance", 0, 1, 0, 0, 0, 550, None),
        ("Finance", 202402, 2, 1, 1, 1, 1650, (4 + 4 + 10) / 3),
    ]


def test_cycle_times_are_weighted_by_line_combinations(star):
    # PO-1 has 2 ordered x 2 requested x 3 billed combinations. PO-2 has one, received a day before it was placed.
    expected = [
        ("Office", "cycle_requisition_to_po", 12, 4.0, 4, 4, 4),
        ("Office", "cycle_po_to_receipt", 13, (12 * 12 - 1) / 13, 12, 12, 12),
        ("Office", "cycle_receipt_to_invoice", 12, (8 * 7 + 4 * 17) / 12, 7, 17, 17),
        (
            "Office",
            "cycle_requisition_to_invoice",
            12,
            (8 * 23 + 4 * 33) / 12,
            23,
            33,
            33,
        ),
    ]
    assert_same_rows(spend.cycle_time_summary(star).collect(), expected)


def test_three_way_match_reports_first_failed_check(spark):
    received_by_line = {1: 10, 3: 5, 4: 12, 5: 10}
    billed_lines = [
        {},
        {"invoice_id": 2},
        {"quantity_billed": 11},
        {"quantity_billed": 11},
        {"invoiced_unit_price": 50},
    ]
    sources = make_sources(
        spark,
        purchase_order_lines=assign_sequential_ids("po_line_id", *[{}] * 5),
        goods_receipts=assign_sequential_ids("gr_id", {}, {"gr_status": "Posted "}),
        goods_receipt_lines=assign_sequential_ids(
            "gr_line_id",
            *(
                {"po_line_id": line_id, "quantity_received": quantity}
                for line_id, quantity in received_by_line.items()
            ),
            {"po_line_id": 3, "gr_id": 2},
        ),
        invoices=assign_sequential_ids(
            "invoice_id",
            {},
            {},
            {"invoice_id": 2, "invoice_status": "Cancelled", "updated_at": LATER_DATE},
        ),
        invoice_lines=assign_sequential_ids(
            "invoice_line_id", *assign_sequential_ids("po_line_id", *billed_lines)
        )
        * 2,
    )
    assert collect_rows(payables.three_way_match(sources)) == [
        (1, 10, 10, 10, 1, "price_differs"),
        (2, 10, 0, 0, 0, "not_invoiced"),
        (3, 10, 5, 11, 1, "billed_over_received"),
        (4, 10, 12, 11, 1, "billed_over_ordered"),
        (5, 10, 10, 10, 0, "matched"),
    ]


def test_accruals_skip_months_without_activity_and_round_away_from_zero(spark):
    sources = make_sources(
        spark,
        purchase_order_lines=[{"agreed_unit_price": "0.0025"}],
        invoices=[{}, {"invoice_date": "2024-05-31", "updated_at": LATER_DATE}],
        invoice_lines=[{"quantity_billed": 12}],
    )
    assert collect_rows(payables.compute_received_not_invoiced(sources)) == [
        (1, date(2024, 3, 1), 10, 0, 10, Decimal("0.03")),
        (1, date(2024, 5, 1), 0, 12, -2, Decimal("-0.01")),
    ]


def test_duplicate_invoices_match_on_normalized_number_vendor_and_amount_and_exclude_cancelled(
    spark,
):
    duplicates = [
        {"invoice_status": "Paid"},
        *({"invoice_number": n, "created_at": "2024-01-01"} for n in (" b/1", "B1é")),
    ]
    non_duplicates = [
        {"vendor_id": 2},
        {"total_amount_claimed": 521},
        {"invoice_status": "Cancelled"},
    ]
    invoices = assign_sequential_ids(
        "invoice_id",
        *duplicates,
        *non_duplicates,
        {"invoice_number": "-"},
        {"invoice_number": "-"},
    )
    result_df = payables.find_duplicate_invoices(
        make_sources(spark, invoices=invoices * 2)
    )
    assert collect_rows(result_df) == [
        (invoice_id, 1, "B1", 520, 2, 3, 1) for invoice_id in (1, 2, 3)
    ]


def test_aging_buckets_have_inclusive_bounds_and_ignore_updates_after_close(spark):
    aged_invoices = (
        {"due_date": CLOSE_TIMESTAMP.date() - timedelta(days)}
        for days in (0, 1, 30, 31, 60, 61, 90, 91)
    )
    invoices = assign_sequential_ids(
        "invoice_id",
        *aged_invoices,
        {"due_date": None, "invoice_status": "Disputed"},
        {},
    )
    invoices.append(
        {
            "invoice_id": 1,
            "invoice_status": "Paid",
            "updated_at": "2024-07-01 00:00:00.000001",
        }
    )
    invoices.append(
        {"invoice_id": 10, "invoice_status": "Paid", "updated_at": CLOSE_TIMESTAMP}
    )
    assert collect_rows(
        payables.compute_payables_aging(
            make_sources(spark, invoices=invoices), CLOSE_TIMESTAMP
        ).drop("vendor_id")
    ) == [
        *((bucket, 2, 1040, 0) for bucket in ("1_30", "31_60", "61_90")),
        ("no_due_date", 1, 520, 520),
        ("not_due", 1, 520, 0),
        ("over_90", 1, 520, 0),
    ]


def test_overdue_lines_use_data_as_of_close(spark):
    orders = (
        {"expected_delivery": "2024-06-30"},
        {"expected_delivery": "2024-07-01"},
        {"po_status": "Closed"},
        {},
    )
    sources = make_sources(
        spark,
        purchase_orders=assign_sequential_ids("po_id", *orders),
        purchase_order_lines=assign_sequential_ids(
            "po_line_id", *assign_sequential_ids("po_id", *[{}] * 4)
        ),
        goods_receipts=assign_sequential_ids("gr_id", {}, {"created_at": "2024-07-02"}),
        goods_receipt_lines=assign_sequential_ids(
            "gr_line_id", {"quantity_received": 4}, {"gr_id": 2}, {"po_line_id": 4}
        ),
    )
    assert collect_rows(
        payables.find_overdue_order_lines(sources, CLOSE_TIMESTAMP)
    ) == [(1, 1, 1, 1, 6, 300)]


def test_orders_join_to_vendor_version_effective_on_order_date(spark):
    order_dates = "2023-12-31", "2024-01-01", "2024-05-31", LATER_DATE
    sources = make_sources(
        spark,
        vendor_master=[{}, {"extract_date": LATER_DATE, "payment_terms": "NET60"}],
        purchase_orders=assign_sequential_ids(
            "po_id",
            *({"po_date": order_date} for order_date in order_dates),
            {"vendor_id": 9},
        ),
    )
    totals_df = spend.aggregate_spend_by_vendor_version(
        sources, build_history_view(sources, VENDOR)
    )
    assert collect_rows(
        totals_df,
        "vendor_bk",
        "effective_start",
        "payment_terms",
        "order_count",
        "total_amount",
    ) == [
        ("V1", None, None, 1, 500),
        ("V1", date(2024, 1, 1), "NET30", 2, 1000),
        ("V1", date(2024, 6, 1), "NET60", 1, 500),
    ]


def test_load_counts_and_change_log_across_three_extracts(spark):
    second_vendor = {"vendor_id": 2, "vendor_code": "V2"}
    tracked_change = {
        "extract_date": LATER_DATE,
        "city": None,
        "contact_name": "Lee Ash",
    }
    untracked_change = second_vendor | {
        "extract_date": "2024-09-01",
        "country": "Eastland",
    }
    sources = make_sources(
        spark, vendor_master=[{}, {}, second_vendor, tracked_change, untracked_change]
    )
    assert collect_rows(
        count_changes_by_extract(sources, [VENDOR]).drop("dimension")
    ) == [
        (date(2024, 1, 1), 2, 2, 0, 0, 0, 2),
        (date(2024, 6, 1), 1, 1, 1, 0, 1, 2),
        (date(2024, 9, 1), 1, 0, 0, 1, 1, 2),
    ]
    city_change, contact_change = collect_rows(
        controls.get_attribute_change_log(build_history_view(sources, VENDOR), VENDOR)
    )
    assert city_change == ("V1", date(2024, 6, 1), "city", "Northby", "Unknown")
    assert (
        contact_change[2] == "contact_name"
        and "Reed" not in contact_change[3]
        and "Ash" not in contact_change[4]
    )


def test_rejecting_own_requisition_is_not_a_segregation_of_duties_conflict(spark):
    status_overrides = (
        {"requisition_status": status}
        for status in ("Approved", "Converted", "Rejected", "Pending")
    )
    sources = make_sources(
        spark,
        requisitions=assign_sequential_ids(
            "requisition_id", *status_overrides, {"approved_by_id": 2}
        ),
        purchase_orders=assign_sequential_ids(
            "po_id", {}, {"approved_by_id": None, "total_amount": 7}
        ),
        goods_receipts=assign_sequential_ids(
            "gr_id", {"gr_status": "Reversed"}, {"po_id": 2}, {"po_id": 2}
        ),
    )
    assert collect_rows(controls.find_segregation_of_duties_conflicts(sources)) == [
        ("approved_own_order", 1, 1, 500),
        ("approved_own_requisition", 1, 2, 1100),
        ("received_own_order", 1, 1, 7),
    ]


def test_vendor_ranking_handles_ties_and_bucket_boundaries_in_large_year(spark):
    small_year_orders = (
        {"vendor_id": vendor_id, "total_amount": amount}
        for vendor_id, amount in ((7, 40), (3, 40), (5, 15), (1, 5))
    )
    large_year_orders = (
        {"vendor_id": vendor_id, "total_amount": 1, "po_date": "2025-01-01"}
        for vendor_id in range(1, 1_001)
    )
    orders = assign_sequential_ids(
        "po_id", *small_year_orders, *large_year_orders, {"po_status": "Cancelled"}
    )
    ranked_rows = collect_rows(
        spend.compute_vendor_concentration(make_sources(spark, purchase_orders=orders))
    )
    assert [row[1:] for row in ranked_rows[:4]] == [
        (1, 5, 4, 100, "C"),
        (3, 40, 1, 40, "A"),
        (5, 15, 3, 95, "B"),
        (7, 40, 2, 80, "A"),
    ]
    assert ranked_rows[4:] == [
        (2025, n, 1, n, n, "A" if n <= 800 else "B" if n <= 950 else "C")
        for n in range(1, 1_001)
    ]


def test_order_date_watermark_misses_backdated_orders_and_late_updates(spark, tmp_path):
    late_update = {"updated_at": "2025-03-01"}
    orders = [
        *assign_sequential_ids(
            "po_id", {}, late_update, late_update | {"po_date": "2025-01-02"}
        ),
        late_update | {"po_status": "Closed"},
    ]
    lines = assign_sequential_ids(
        "po_line_id", *assign_sequential_ids("po_id", {}, {}, {})
    )
    source_dir = write_sources(
        tmp_path, purchase_orders=orders, purchase_order_lines=lines
    )
    assert collect_rows(migration_parity_check(spark, source_dir)) == [
        (1, "changed", "po_status"),
        (2, "missing", None),
    ]


def test_string_foreign_keys_match_exactly_and_respect_filters(spark):
    codes = ["A", "a", "A ", "", "007", "007", "old", "n/a", None]
    tables = {
        "child": make_df(
            spark,
            "code string, size decimal(3,1)",
            *((code, 7) for code in codes),
            ("untested", "0.5"),
        ),
        "parent": make_df(
            spark,
            "code string, size int",
            ("A", 7),
            ("A", 7),
            ("7", 7),
            ("old", 0),
            (None, 1),
        ),
    }
    code_relationship = Relationship(
        "parent", "code", ignored=["n/a"], where="size > 1", parent_where="size > 0"
    )
    table_tests = {
        "child": TableTests(
            relationships={
                "code": code_relationship,
                "size": Relationship("parent", "size"),
            }
        )
    }
    assert collect_rows(
        find_relationship_violations(table_tests, tables.get).drop("table_name")
    ) == [
        *(
            ("code", value, count)
            for value, count in [("", 1), ("007", 2), ("A ", 1), ("a", 1), ("old", 1)]
        ),
        ("size", "0.5", 1),
    ]
    assert collect_rows(
        run_column_tests(table_tests, tables.get), "column_name", "failures"
    ) == [("code", 6), ("size", 1)]


def test_reconciliation_reports_first_exclusion_reason_and_flags_unexplained_rows(
    spark, warehouse
):
    sources = make_sources(
        spark,
        goods_receipts=assign_sequential_ids(
            "gr_id", {}, {"gr_status": "posted"}, {"received_by_id": 9}
        ),
        goods_receipt_lines=assign_sequential_ids(
            "gr_line_id", {}, {"gr_id": 2, "po_line_id": 9}, {"gr_id": 3}, {"gr_id": 9}
        )
        * 2,
    )
    load_star(warehouse, sources, Run(), [RECEIPT, INVOICE])
    # Intentionally corrupt the invoice fact table by changing the ID of its only line.
    warehouse.replace(
        INVOICE.name, warehouse.table(INVOICE.name).replace(1, 2, ["invoice_line_id"])
    )
    summary_df, discrepancies = reconcile(warehouse, sources, [RECEIPT, INVOICE])
    outcomes = ("loaded", "no_receipt", "no_receiver", "not_posted")
    assert collect_rows(summary_df) == [
        (INVOICE.name, "unexplained", 1, 520),
        *((RECEIPT.name, o, 1, 10) for o in outcomes),
    ]
    excluded_rows = collect_rows(
        warehouse.read("fact_receipt_left_out"), "gr_line_id", "outcome"
    )
    assert excluded_rows == [(2, "not_posted"), (3, "no_receiver"), (4, "no_receipt")]
    assert len(discrepancies) == 2 and all(
        discrepancy.startswith(INVOICE.name) for discrepancy in discrepancies
    )
