"""Warehouse tables, their declared schemas, and load audit records."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cache
from threading import RLock
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.files import get_fs_and_path, unique_name
from spendloom.sources.schemas import SOURCES
from spendloom.sources.slices import ROWS_PER_SLICE
from spendloom.sources.store import TableStore, Version
from spendloom.warehouse.calendar import Calendar

log = logging.getLogger(__name__)

AUDIT_COLUMNS = ("dw_insert_date", "dw_update_date", "dw_load_datetime", "run_id")

_VERSION_COLUMNS = """effective_start date, effective_end date, is_current boolean, source_row_hash string,
    dw_insert_date timestamp_ntz, dw_update_date timestamp_ntz, run_id string"""
_FACT_AUDIT_COLUMNS = "dw_load_datetime timestamp_ntz, run_id string"

SCHEMAS = {
    "dim_date": """date_sk int, full_date date, day_name string, day_of_week smallint, day_of_month smallint,
        day_of_year smallint, week_of_year smallint, month_number smallint, month_name string,
        month_short string, calendar_quarter smallint, calendar_quarter_name string, calendar_year smallint,
        calendar_year_month int, fiscal_year smallint, fiscal_quarter smallint, fiscal_month smallint,
        is_weekend boolean, is_holiday boolean, holiday_name string""",
    "dim_location": SOURCES["dim_location"].schema,
    "dim_vendor": f"""vendor_sk bigint, vendor_bk string, vendor_name string, contact_name string,
        city string, country string, tax_id string, payment_terms string, vendor_status string,
        {_VERSION_COLUMNS}""",
    "dim_product": f"""product_sk bigint, product_bk string, product_name string, description string,
        unit_of_measure string, category string, accounting_type string, gl_account string,
        {_VERSION_COLUMNS}""",
    "dim_employee": f"""employee_sk bigint, employee_bk string, full_name string, email string,
        department string, job_title string, is_active boolean, {_VERSION_COLUMNS}""",
    "fact_requisition": f"""requisition_line_id bigint, requisition_bk string, requisition_date_sk int,
        required_by_date_sk int, requestor_employee_sk bigint, approver_employee_sk bigint,
        product_sk bigint, suggested_vendor_sk bigint, requisition_status string, is_approved boolean,
        is_rejected boolean, is_converted_to_po boolean, quantity_requested decimal(10,3),
        estimated_unit_price decimal(18,4), estimated_line_total decimal(18,2), approval_duration_days int,
        {_FACT_AUDIT_COLUMNS}""",
    "fact_purchase_order": f"""po_line_id bigint, po_bk string, po_line_number smallint,
        requisition_bk string, po_date_sk int, expected_delivery_sk int, vendor_sk bigint, product_sk bigint,
        buyer_employee_sk bigint, approver_employee_sk bigint, po_status string,
        quantity_ordered decimal(10,3), agreed_unit_price decimal(18,4), po_line_total decimal(18,2),
        estimated_unit_price decimal(18,4), price_savings_vs_estimate decimal(18,2),
        approval_duration_days int, {_FACT_AUDIT_COLUMNS}""",
    "fact_receipt": f"""gr_line_id bigint, gr_bk string, po_bk string, receipt_date_sk int,
        expected_delivery_sk int, vendor_sk bigint, product_sk bigint, location_sk bigint,
        received_by_employee_sk bigint, gr_status string, quantity_ordered decimal(10,3),
        quantity_this_receipt decimal(10,3), cumulative_qty_received decimal(10,3),
        quantity_outstanding decimal(10,3), receipt_completeness_pct decimal(5,2), lead_time_days int,
        delivery_variance_days int, {_FACT_AUDIT_COLUMNS}""",
    "fact_invoice": f"""invoice_line_id bigint, invoice_bk string, vendor_invoice_number string,
        invoice_line_number smallint, po_bk string, invoice_date_sk int, received_date_sk int,
        due_date_sk int, vendor_sk bigint, product_sk bigint, invoice_status string, match_status string,
        is_match_passed boolean, is_disputed boolean, is_paid boolean, quantity_billed decimal(10,3),
        invoiced_unit_price decimal(18,4), po_unit_price decimal(18,4), invoice_line_total decimal(18,2),
        po_line_amount decimal(18,2), price_variance decimal(18,2), price_variance_pct decimal(8,4),
        days_until_due int, days_invoice_to_receive int, {_FACT_AUDIT_COLUMNS}""",
}

# Reads a dimension or fact table by name, e.g. Warehouse.table.
TableReader = Callable[[str], DataFrame]


class _View(NamedTuple):
    define: Callable[[TableReader], DataFrame]
    table_folders: set[str]


# Views by session and name. Module-level because any Warehouse instance on the same folder may publish their tables.
_views: WeakKeyDictionary[SparkSession, dict[str, _View]] = WeakKeyDictionary()
_views_lock = RLock()


def get_surrogate_key_column(dimension: str) -> str:
    """Return a dimension's surrogate key column, which is the first in its schema."""
    return SCHEMAS[dimension].split()[0]


class Warehouse(TableStore):
    """A table store for the star schema, with the calendar used for its date keys.

    If ``calendar`` is omitted, the stored date dimension's calendar is used, falling back to the default.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar: Calendar | None = None,
        rows_per_slice: int = ROWS_PER_SLICE,
    ):
        super().__init__(spark, root, rows_per_slice)
        calendar_metadata = self.notes("dim_date").get("calendar")
        self.calendar = calendar or (
            Calendar.from_notes(calendar_metadata) if calendar_metadata else Calendar()
        )

    def table(self, name: str) -> DataFrame:
        """Read a dimension or fact with its declared schema. The result is empty if it hasn't been loaded yet."""
        return self.read(name, SCHEMAS[name])

    def offer_views(
        self, definitions: Mapping[str, Callable[[TableReader], DataFrame]]
    ) -> None:
        """Register temporary views, each refreshed whenever this session publishes a table it depends on."""
        read_cached = cache(self.table)

        def register_view(name: str, view: _View) -> None:
            def read_and_track(table: str) -> DataFrame:
                view.table_folders.add(self._folder_of(table))
                return read_cached(table)

            view.define(read_and_track).createOrReplaceTempView(name)
            _views.setdefault(self.spark, {})[name] = view

        with _views_lock:
            for name, definition in definitions.items():
                register_view(name, _View(definition, set()))

    def _after_publishing(self, table: str) -> None:
        if table in SCHEMAS:
            with _views_lock:
                folder = self._folder_of(table)
                views = _views.get(self.spark, {}).items()
                self.offer_views(
                    {
                        name: view.define
                        for name, view in views
                        if folder in view.table_folders
                    }
                )

    def _folder_of(self, table: str) -> str:
        """Return the table's fully qualified path, so equivalent warehouse paths compare equal."""
        file_system, path = get_fs_and_path(self.spark, f"{self.root}/{table}")
        return file_system.makeQualified(path).toString()


@dataclass(frozen=True)
class Run:
    """The run id and timestamp recorded in the audit columns of the rows a run writes."""

    run_id: str = field(default_factory=unique_name)
    time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for one table in one run.

    ``inserted`` is the net increase in row count. ``updated`` counts expired versions for SCD Type 2
    dimensions, and rewritten rows for other tables.
    """

    run_id: str
    table_name: str
    inserted: int
    updated: int
    row_count: int
    watermark: str | None


def report_load(table: str, version: Version) -> LoadReport:
    """Log and return the row counts of the load that published ``version``."""
    metadata = version.notes
    inserted_count = max(version.written - version.replaced, 0)
    report = LoadReport(
        run_id=metadata["run_id"],
        table_name=table,
        inserted=inserted_count,
        updated=metadata.get("expired", version.written - inserted_count),
        row_count=version.row_count,
        watermark=metadata["watermark"],
    )
    log.info(
        "%s: %d inserted, %d updated, %d rows",
        table,
        report.inserted,
        report.updated,
        report.row_count,
    )
    return report
