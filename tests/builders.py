"""Builders for small test source tables. All names, addresses and numbers are synthetic.

Tests override only the values they care about. The defaults describe one typical purchase: ten chairs
requested at 55, ordered at 50, received in full and billed at 52.
"""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.extracts import Sources
from spendloom.sources.schemas import SOURCES

DEFAULT_TIMESTAMP = "2024-03-01 09:00:00"

DEFAULT_ROWS = {
    "vendor_master": dict(
        vendor_id=1,
        vendor_code="V1",
        vendor_name="Oakline Supply",
        contact_name="Sam Reed",
        city="Northby",
        country="Westland",
        tax_id="TX-00001",
        payment_terms="NET30",
        vendor_status="Active",
        created_at=DEFAULT_TIMESTAMP,
        extract_date="2024-01-01",
    ),
    "item_master": dict(
        item_id=1,
        item_code="CHAIR-1",
        item_name="Chair",
        unit_of_measure="EA",
        item_category="Office",
        accounting_type="Expense",
        is_active=True,
        created_at=DEFAULT_TIMESTAMP,
        extract_date="2024-01-01",
    ),
    "employee_master": dict(
        employee_id=1,
        employee_code="E1",
        full_name="Kim Vale",
        email="kim@staff.example",
        department="Finance",
        job_title="Buyer",
        is_active=True,
        created_at=DEFAULT_TIMESTAMP,
        extract_date="2024-01-01",
    ),
    "requisitions": dict(
        requisition_id=1,
        requisition_number="RQ-1",
        requested_by_id=1,
        approved_by_id=1,
        cost_center_id=1,
        requisition_date="2024-02-26",
        requisition_status="Converted",
        total_amount=550,
        created_at=DEFAULT_TIMESTAMP,
        updated_at=DEFAULT_TIMESTAMP,
    ),
    "requisition_lines": dict(
        requisition_line_id=1,
        requisition_id=1,
        line_number=1,
        item_id=1,
        quantity=10,
        estimated_unit_price=55,
    ),
    "purchase_orders": dict(
        po_id=1,
        po_number="PO-1",
        requisition_id=1,
        vendor_id=1,
        ordered_by_id=1,
        approved_by_id=1,
        cost_center_id=1,
        po_date="2024-03-01",
        expected_delivery="2024-03-15",
        po_status="Open",
        total_amount=500,
        created_at=DEFAULT_TIMESTAMP,
        updated_at=DEFAULT_TIMESTAMP,
    ),
    "purchase_order_lines": dict(
        po_line_id=1,
        po_id=1,
        line_number=1,
        requisition_line_id=1,
        item_id=1,
        quantity=10,
        agreed_unit_price=50,
        line_status="Open",
    ),
    "goods_receipts": dict(
        gr_id=1,
        gr_number="GR-1",
        po_id=1,
        received_by_id=1,
        receipt_date="2024-03-13",
        gr_status="Posted",
        created_at=DEFAULT_TIMESTAMP,
    ),
    "goods_receipt_lines": dict(
        gr_line_id=1, gr_id=1, po_line_id=1, quantity_received=10
    ),
    "invoices": dict(
        invoice_id=1,
        invoice_number="B-1",
        internal_invoice_ref="AP-1",
        vendor_id=1,
        po_id=1,
        invoice_date="2024-03-20",
        received_date="2024-03-22",
        due_date="2024-04-19",
        invoice_status="Pending",
        match_status="Pending",
        total_amount_claimed=520,
        created_at=DEFAULT_TIMESTAMP,
        updated_at=DEFAULT_TIMESTAMP,
    ),
    "invoice_lines": dict(
        invoice_line_id=1,
        invoice_id=1,
        line_number=1,
        po_line_id=1,
        item_id=1,
        quantity_billed=10,
        invoiced_unit_price=52,
    ),
    "dim_location": dict(
        location_sk=1,
        location_bk="WH-SUPP-03",
        location_name="Supply room",
        location_type="Warehouse",
        city="Northby",
        country="Westland",
        effective_start="2020-01-01",
        effective_end="9999-12-31",
        is_current=True,
        dw_insert_date=DEFAULT_TIMESTAMP,
    ),
    "pages": dict(page_id=1, url="https://shop.example/chairs"),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema such as ``'id bigint, price decimal(18,4)'`` to an Arrow schema."""
    fields = re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", schema)
    return pa.schema(
        (
            name,
            (
                pa.decimal128(int(precision), int(scale))
                if precision
                else _ARROW_TYPES[type_name]
            ),
        )
        for name, type_name, precision, scale in fields
    )


def arrow_table(schema: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from records. Dates and timestamps may be strings; decimals may be numbers or strings."""
    fields = arrow_schema(schema)
    columns = [
        [_coerce_value(record.get(field.name), field.type) for record in records]
        for field in fields
    ]
    return pa.table(columns, schema=fields)


def make_df(spark: SparkSession, schema: str, *rows) -> DataFrame:
    """Build a DataFrame from tuples, or from scalars for a single-column schema."""
    column_names = arrow_schema(schema).names
    records = [
        dict(zip(column_names, row if isinstance(row, tuple) else (row,), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(arrow_table(schema, records), schema)


def make_source_table(table: str, overrides: list[dict]) -> pa.Table:
    """Build a source table with one row per entry in ``overrides``, each applied to the default row."""
    return arrow_table(
        SOURCES[table].schema,
        [DEFAULT_ROWS[table] | override for override in overrides],
    )


def make_sources(spark: SparkSession, **overrides: list[dict]) -> Sources:
    """Build sources with the given row overrides in the named tables and the default row in all others."""

    def read_table(table: str) -> DataFrame:
        return spark.createDataFrame(
            make_source_table(table, overrides.get(table, [{}])), SOURCES[table].schema
        )

    return Sources(read_table)


def write_sources(folder: Path, **overrides: list[dict]) -> str:
    """Like :func:`make_sources`, but write the tables as Parquet files in ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SOURCES:
        pq.write_table(
            make_source_table(table, overrides.get(table, [{}])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value
