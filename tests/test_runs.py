"""Test consecutive loads: incremental merges, idempotent reruns, failure recovery and key repair."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from spendloom.warehouse.audit import audit_keys
from spendloom.warehouse.calendar import Calendar
from spendloom.warehouse.data_tests import RESULTS_TABLE
from spendloom.warehouse.dimensions import VENDOR, load_dimension
from spendloom.warehouse.facts import INVOICE, PURCHASE_ORDER, RECEIPT
from spendloom.warehouse.loads import (
    build_fact_view,
    merge_fact,
    reload_fact,
    repair_unknown_keys,
)
from spendloom.warehouse.runs import (
    read_control_table,
    full_load,
    incremental_run,
    load_star,
)
from spendloom.warehouse.tables import AUDIT_COLUMNS, SCHEMAS, Run, Warehouse
from tests.builders import make_sources, write_sources
from tests.comparing import collect_rows

APRIL, JUNE = datetime(2024, 4, 1), "2024-06-01"

# Changes arriving in June: a renamed vendor, a paid invoice, and a receipt backdated to before the existing one.
UPDATED_SOURCES = {
    "vendor_master": [{}, {"extract_date": JUNE, "vendor_name": "Oakline Group"}],
    "invoices": [{}, {"updated_at": JUNE, "invoice_status": "Paid"}],
    "goods_receipts": [
        {},
        {"gr_id": 2, "receipt_date": "2024-03-05", "created_at": JUNE},
    ],
    "goods_receipt_lines": [{}, {"gr_line_id": 2, "gr_id": 2, "quantity_received": 3}],
}


def collect_warehouse_tables(warehouse, without=()):
    return {
        name: collect_rows(warehouse.table(name).drop(*without))
        for name in SCHEMAS
        if name != "dim_date"
    }


def merge(warehouse, fact, sources, run_id):
    report = load_star(warehouse, sources, Run(run_id), [fact], load_fact=merge_fact)[
        fact.name
    ]
    return report.inserted, report.updated


def test_merge_inserts_backdated_order_and_preserves_keys_of_unchanged_lines(
    spark, warehouse
):
    backdated_po = {"po_id": 2, "po_date": "2023-01-01", "updated_at": JUNE}
    sources = make_sources(
        spark,
        **UPDATED_SOURCES,
        purchase_orders=[{}, backdated_po],
        purchase_order_lines=[{}, {"po_line_id": 2, "po_id": 2}],
    )
    assert merge(
        warehouse,
        PURCHASE_ORDER,
        sources.as_of(datetime(2000, 1, 1)),
        "before anything",
    ) == (0, 0)
    assert merge(warehouse, PURCHASE_ORDER, sources.as_of(APRIL), "april") == (1, 0)
    assert merge(warehouse, PURCHASE_ORDER, sources, "june") == (1, 0)
    stored_rows = collect_rows(
        warehouse.table(PURCHASE_ORDER.name), "po_line_id", "vendor_sk", "run_id"
    )
    assert stored_rows == [(1, 1, "april"), (2, 2, "june")]


def test_backdated_receipt_updates_later_running_totals(spark, warehouse):
    sources = make_sources(spark, **UPDATED_SOURCES)
    merge(warehouse, RECEIPT, sources.as_of(APRIL), "april")
    assert merge(warehouse, RECEIPT, sources, "june") == (1, 1)
    assert collect_rows(
        warehouse.table(RECEIPT.name), "gr_line_id", "cumulative_qty_received"
    ) == [(1, 13), (2, 3)]


def test_truncated_fact_table_is_fully_reloaded(spark, warehouse):
    sources = make_sources(spark)
    merge(warehouse, INVOICE, sources, "first")
    warehouse.replace(INVOICE.name, warehouse.table(INVOICE.name).limit(0))
    assert merge(warehouse, INVOICE, sources, "second") == (1, 0)


def test_merge_ignores_watermark_when_fact_table_is_still_empty(spark, warehouse):
    sources = make_sources(spark, vendor_master=[{"extract_date": JUNE}])
    assert merge(warehouse, INVOICE, sources.as_of(APRIL), "before its vendor") == (
        0,
        0,
    )
    assert warehouse.notes(INVOICE.name)["watermark"]
    assert merge(warehouse, INVOICE, sources, "june") == (1, 0)


def test_late_arriving_rows_at_watermark_are_loaded_exactly_once(spark, warehouse):
    def make_batch(*ids):
        lines = [{"invoice_line_id": i, "invoice_id": i} for i in (1, 2, 3)]
        return make_sources(
            spark, invoices=[{"invoice_id": i} for i in ids], invoice_lines=lines
        )

    invoice_ids_by_run = {"a": (1,), "b": (2,), "c": (1, 2, 3), "d": (1, 2, 3)}
    counts = [
        merge(warehouse, INVOICE, make_batch(*ids), run_id)
        for run_id, ids in invoice_ids_by_run.items()
    ]
    assert counts == [(1, 0), (1, 0), (1, 0), (0, 0)]
    assert collect_rows(warehouse.table(INVOICE.name), "invoice_line_id", "run_id") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert (
        f"{warehouse.root}/{warehouse.notes(INVOICE.name)['seen_at_watermark']}"
        not in warehouse.unused_folders()
    )


def test_remainder_of_partial_extract_is_loaded_exactly_once(spark, warehouse):
    full_extract = [{}, {"vendor_id": 2, "vendor_code": "V2"}]
    batches = (
        make_sources(spark, vendor_master=rows)
        for rows in (full_extract[:1], full_extract, full_extract)
    )
    reports = [load_dimension(warehouse, VENDOR, sources, Run()) for sources in batches]
    assert [(report.inserted, report.updated) for report in reports] == [
        (1, 0),
        (1, 0),
        (0, 0),
    ]
    stored_rows = collect_rows(
        warehouse.table(VENDOR.name),
        "vendor_sk",
        "vendor_bk",
        "effective_start",
        "is_current",
    )
    assert stored_rows == [
        (1, "V1", date(2024, 1, 1), True),
        (2, "V2", date(2024, 1, 1), True),
    ]


def test_dimension_member_without_current_version_resolves_to_unknown_key(
    spark, warehouse
):
    sources = make_sources(spark)
    load_star(warehouse, sources, Run(), dimensions=RECEIPT.lookup_tables)
    for table in RECEIPT.lookup_tables:
        warehouse.replace(
            table, warehouse.table(table).withColumn("is_current", lit(False))
        )
    key_columns = ("vendor_sk", "product_sk", "location_sk", "received_by_employee_sk")
    assert collect_rows(build_fact_view(warehouse, RECEIPT, sources), *key_columns) == [
        (-1, -1, -1, -1)
    ]
    assert collect_rows(
        build_fact_view(warehouse, INVOICE, sources), *key_columns[:2]
    ) == [(-1, -1)]


def test_views_reflect_later_loads_and_exclude_uncommitted_writes(
    spark, warehouse, tmp_path, stop_before_publishing
):
    def query_view():
        return collect_rows(
            spark.sql(
                "SELECT vendor_name, total_qty_received, invoice_status FROM report_lifecycle"
            )
        )

    full_load(
        spark, write_sources(tmp_path / "sources"), warehouse.root, APRIL, "april"
    )
    assert query_view() == [("Oakline Supply", 10, "Pending")]
    uri_warehouse = Warehouse(spark, f"file://{warehouse.root}/")
    june_sources = make_sources(spark, **UPDATED_SOURCES)
    stop_before_publishing(INVOICE.name)
    with pytest.raises(InterruptedError):
        incremental_run(uri_warehouse, june_sources, Run("june"))
    assert query_view() == [("Oakline Supply", 13, "Pending")]
    incremental_run(uri_warehouse, june_sources, Run("refresh"), full_refresh=True)
    assert query_view() == [("Oakline Group", 13, "Paid")]


def test_incremental_run_interruption_resume_noop_and_full_refresh(
    spark, warehouse, stop_before_publishing
):
    sources = make_sources(spark, **UPDATED_SOURCES)
    incremental_run(warehouse, sources, Run("april"), APRIL)
    april_watermark = warehouse.notes(INVOICE.name)["watermark"]

    stop_before_publishing(INVOICE.name)
    with pytest.raises(InterruptedError):
        incremental_run(warehouse, sources, Run("june"))
    assert warehouse.notes(INVOICE.name)["watermark"] == april_watermark
    assert collect_rows(warehouse.table(INVOICE.name), "invoice_status") == [
        ("Pending",)
    ]

    incremental_run(Warehouse(spark, warehouse.root), sources, Run("june"))
    assert collect_rows(
        warehouse.table(INVOICE.name), "invoice_status", "vendor_sk"
    ) == [("Paid", 2)]
    changes_df = read_control_table(warehouse).filter(
        "run_id = 'june' AND inserted + updated > 0"
    )
    assert collect_rows(
        changes_df, "table_name", "inserted", "updated", "row_count", "watermark"
    ) == [
        ("dim_vendor", 1, 1, 2, JUNE),
        ("fact_invoice", 0, 1, 1, f"{JUNE} 00:00:00"),
        ("fact_receipt", 1, 1, 2, f"{JUNE} 00:00:00"),
    ]

    june_snapshot = collect_warehouse_tables(warehouse)
    incremental_run(warehouse, sources, Run("idle"))
    assert collect_warehouse_tables(warehouse) == june_snapshot

    incremental_run(
        warehouse, sources, Run("refresh"), facts=[PURCHASE_ORDER], full_refresh=True
    )
    assert collect_rows(
        warehouse.table(PURCHASE_ORDER.name), "vendor_sk", "run_id"
    ) == [(2, "refresh")]


def test_calendar_persists_across_runs(spark, warehouse):
    calendar = Calendar(
        date(2024, 1, 1), date(2024, 12, 31), 4, {date(2024, 5, 1): "May Day"}
    )
    load_star(
        Warehouse(spark, warehouse.root, calendar),
        make_sources(spark),
        Run(),
        dimensions=["dim_date"],
    )
    assert Warehouse(spark, warehouse.root).calendar == calendar


def test_facts_are_not_written_if_dimension_load_fails(
    spark, warehouse, stop_before_publishing
):
    stop_before_publishing("dim_vendor")
    with pytest.raises(InterruptedError):
        load_star(warehouse, make_sources(spark), Run(), [INVOICE])
    assert warehouse.names() == ["dim_product"]


def test_repair_updates_only_unknown_keys(spark, warehouse):
    late_item = [{"extract_date": JUNE}]
    sources = make_sources(spark, **UPDATED_SOURCES, item_master=late_item)
    load_star(warehouse, sources.as_of(APRIL), Run(), dimensions=INVOICE.lookup_tables)
    reload_fact(warehouse, INVOICE, sources, Run())
    original_row = warehouse.table(INVOICE.name).first().asDict()
    assert (original_row["vendor_sk"], original_row["product_sk"]) == (1, -1)

    edited_sources = make_sources(
        spark,
        **UPDATED_SOURCES,
        item_master=late_item,
        invoice_lines=[{"quantity_billed": 1}],
    )
    load_star(
        warehouse, edited_sources, Run(), [INVOICE], load_fact=repair_unknown_keys
    )
    assert [row.asDict() for row in warehouse.table(INVOICE.name).collect()] == [
        original_row | {"product_sk": 1}
    ]


def test_interrupted_full_load_can_be_rerun_and_audited(
    spark, warehouse, tmp_path, stop_before_publishing
):
    locations = [{}, {"location_sk": 2, "effective_start": "2024-01-01"}]
    source_dir = write_sources(
        tmp_path / "sources", **UPDATED_SOURCES, dim_location=locations
    )
    stop_before_publishing(RESULTS_TABLE)
    with pytest.raises(InterruptedError):
        full_load(spark, source_dir, warehouse.root, APRIL, "first")
    first_snapshot = collect_warehouse_tables(warehouse, without=AUDIT_COLUMNS)

    summary_df = full_load(spark, source_dir, warehouse.root, APRIL, "second")
    assert collect_warehouse_tables(warehouse, without=AUDIT_COLUMNS) == first_snapshot
    assert ("fact_receipt", 2, None, 0, 13) in collect_rows(summary_df)
    assert warehouse.read(RESULTS_TABLE).count() == 60

    assert audit_keys(warehouse).count() == 35
    assert collect_rows(warehouse.read("audit_fact_receipt")) == [
        ("natural_key", '{"gr_bk":"GR-1","product_sk":1}', 1)
    ]
    assert collect_rows(warehouse.read("audit_fact_requisition"), "offending_key") == [
        ("-1",),
        ("0",),
    ]
    assert collect_rows(warehouse.read("audit_dim_location"), "check_name") == [
        ("one_current",),
        ("version_ranges",),
    ]
