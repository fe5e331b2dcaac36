"""Randomized edge-case data that conforms to the source definitions. All text is synthetic.

A third of all foreign keys reference one record, ids span the full 64-bit range, codes and document
numbers collide, amounts overflow or fall on rounding ties, and timestamps fall on run cutoffs.
"""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa

from spendloom.sources.schemas import SOURCES
from tests.builders import arrow_schema, write_sources

RECORD_COUNTS = {
    "vendor_master": 25,
    "item_master": 12,
    "employee_master": 30,
    "requisitions": 25,
    "requisition_lines": 70,
    "purchase_orders": 40,
    "purchase_order_lines": 90,
    "goods_receipts": 60,
    "goods_receipt_lines": 900,
    "invoices": 60,
    "invoice_lines": 200,
    "dim_location": 14,
    "pages": 60,
}

REFERENCING_COLUMNS = {
    "vendor_master": ("vendor_id", "suggested_vendor_id"),
    "item_master": ("item_id",),
    "employee_master": (
        "manager_id",
        "requested_by_id",
        "approved_by_id",
        "ordered_by_id",
        "received_by_id",
    ),
    "requisitions": ("requisition_id",),
    "requisition_lines": ("requisition_line_id",),
    "purchase_orders": ("po_id",),
    "purchase_order_lines": ("po_line_id",),
    "goods_receipts": ("gr_id",),
    "invoices": ("invoice_id",),
}

NULLABLE_COLUMNS = {
    "vendor_master": "contact_name email phone address city country tax_id payment_terms latitude longitude",
    "item_master": "description gl_account",
    "employee_master": "manager_id",
    "requisitions": "approved_by_id required_by_date rejection_reason notes",
    "requisition_lines": "suggested_vendor_id notes",
    "purchase_orders": "requisition_id approved_by_id expected_delivery payment_terms shipping_address notes",
    "purchase_order_lines": "requisition_line_id quantity_received quantity_invoiced notes",
    "invoices": "received_date due_date total_approved_amount notes",
    "dim_location": "address_line1 state_province latitude longitude",
    "pages": "url html",
}

TEXTS = [
    *(
        "",
        " ",
        "  ",
        "\t",
        "NULL",
        "Unknown",
        "N/A",
        "TBD ",
        "a|b",
        "a",
        "b",
        "A",
        " a ",
        "#1",
        "24-7 A & B",
    ),
    *(
        '"',
        '""',
        'say "hi", then \\',
        '\\"',
        "x\ny",
        "x\r\ny\r",
        "\ufeffİK ß",
        "\uffee",
        "\U0001f600",
        "жук",
    ),
]
DAYS = [
    *(
        "2000-01-01",
        "2019-12-31",
        "2020-01-01",
        "2024-02-29",
        "2024-03-01",
        "2024-08-31",
        "2025-01-01",
    ),
    *(
        "2025-01-02",
        "2025-04-02",
        "2025-06-01",
        "2025-07-01",
        "2025-07-02",
        "2030-12-31",
        "2099-12-31",
    ),
]
EXTRACT_DAYS = [
    "2024-02-29",
    "2024-08-29",
    "2024-08-31",
    "2025-01-01",
    "2025-02-28",
    "2025-07-01",
    "2026-01-01",
]
TIMES = [
    *(
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2025-01-01",
    ),
    *(
        "2025-01-01 00:00:00.000001",
        "2025-07-01",
        "2025-07-01 00:00:00.000001",
        "2025-12-18 11:00:00",
    ),
    *("2025-12-18 12:00:00", "2026-01-01"),
]
URL_PIECES = [
    "http://",
    "https://",
    "android-app://",
    "a.example",
    "/",
    "?",
    "&",
    "#",
    "utm_source=",
    "page=",
    "x",
]

VALUES_BY_COLUMN = {
    "cost_center_id": [1, 1, 2],
    "line_number": [-3, 0, 1, 1, 2, 2, 3, 4, 9],
    "latitude": [-90.0, -33.5, 0.0, 33.5, 51.25, 90.5, float("nan")],
    "longitude": [-179.9, -10.0, 0.25, 170.0, 179.8, float("inf")],
    "item_code": [
        "SWITCH-1",
        "A-SWITCH",
        "switch-2",
        "a",
        "A",
        "",
        "\uffee",
        "\U0001f600",
    ],
    "item_category": ["Office", "Office ", "Hardware", "Hardware", "hardware", ""],
    "location_bk": ["WH-SUPP-03", "WH-NET-04", "WH-IT-02", "WH-CORP-01", "DEPOT"],
    "invoice_number": ["b-1", "B 1", "B1", "--", "ß2", "2"],
    "total_amount_claimed": ["-5", "0", "100", "9999999999999999.99"],
    "vendor_status": ["Active", "Active", "active", "On Hold"],
    "requisition_status": ["Approved", "Rejected", "Converted", "Pending", "approved"],
    "po_status": ["Open", "OPEN", "Closed", "Cancelled", "", "on-hold", "`a.b`"],
    "gr_status": ["Posted", "Posted", "Posted", "Posted", "Posted ", "Reversed"],
    "invoice_status": [
        "Pending",
        "Approved",
        "Disputed",
        "Disputed",
        "Paid",
        "PAID",
        "Cancelled",
        "Void",
    ],
    "match_status": ["Matched", "Failed", "matched"],
}


def write_edge_case_sources(folder: Path, seed: int) -> str:
    """Write all source tables to ``folder``."""
    rng = random.Random(seed)
    ids = {
        table: [*range(1, count - 3), 0, 2**40, 2**63 - 1, -(2**63)]
        for table, count in RECORD_COUNTS.items()
    }
    foreign_key_values = {
        column: ids[table]
        for table, columns in REFERENCING_COLUMNS.items()
        for column in columns
    }

    def generate_value(table: str, field: pa.Field):
        if (
            field.name in NULLABLE_COLUMNS.get(table, "").split()
            and rng.random() < 0.25
        ):
            return None
        if field.name in foreign_key_values:
            return (
                1
                if rng.random() < 1 / 3
                else rng.choice([*foreign_key_values[field.name], 999])
            )
        if field.name == "url":
            return "".join(rng.choices(URL_PIECES, k=rng.randrange(9)))
        return rng.choice(
            VALUES_BY_COLUMN.get(field.name) or _values_of_type(field.type)
        )

    def generate_rows(table: str) -> list[dict]:
        source, rows = SOURCES[table], []
        fields = list(arrow_schema(source.schema))[1:]
        versions = {"extract_date": EXTRACT_DAYS, "updated_at": TIMES, None: [None]}[
            source.version
        ]
        for record_id in ids[table]:
            base_row = {field.name: generate_value(table, field) for field in fields}
            for version in rng.sample(versions, rng.randint(1, min(5, len(versions)))):
                overrides = {
                    field.name: generate_value(table, field)
                    for field in rng.sample(fields, 2)
                }
                row = (
                    base_row
                    | overrides
                    | {source.id_column: record_id, source.version: version}
                )
                rows += [row] * (rng.choice([1, 1, 1, 2, 3]) if source.resent else 1)
        rng.shuffle(rows)
        return rows

    return write_sources(
        folder, **{table: generate_rows(table) for table in RECORD_COUNTS}
    )


def _values_of_type(data_type: pa.DataType) -> list:
    if pa.types.is_decimal(data_type):
        step = Decimal(1).scaleb(-data_type.scale)
        max_value = Decimal(10) ** (data_type.precision - data_type.scale) - step
        common_values = [
            0,
            1,
            1,
            2,
            3,
            8,
            10,
            35,
            100,
            800,
            801,
            1010,
            -1,
            "0.5",
            "2.25",
            35 - step,
            5 * step,
            -50 * step,
        ]
        return common_values * 3 + [step, max_value, -max_value]
    return {
        pa.string(): TEXTS,
        pa.date32(): DAYS,
        pa.timestamp("us"): TIMES,
        pa.bool_(): [True, False],
    }[data_type]
