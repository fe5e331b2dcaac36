"""Source table definitions: schemas, deduplication settings and arrival-time columns."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Source:
    """An extract from the purchasing system. The first column is the record ID.

    ``version`` is the column that distinguishes versions of a record, if any. ``arrival`` is the arrival-time
    column; without one, rows are always visible. ``resent`` marks tables that can contain exact duplicate
    rows. ``requires`` maps each required foreign key column to its parent table.
    """

    schema: str
    version: str | None = None
    arrival: str | None = None
    resent: bool = False
    requires: dict[str, str] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        return self.schema.split()[0]


def _master(schema: str) -> Source:
    return Source(schema, version="extract_date", arrival="extract_date", resent=True)


def _header(schema: str, requires: dict[str, str]) -> Source:
    return Source(
        schema,
        version="updated_at",
        arrival="updated_at",
        resent=True,
        requires=requires,
    )


EXTRACTS = {
    "vendor_master": _master(
        """vendor_id bigint, vendor_code string, vendor_name string, contact_name string, email string,
        phone string, address string, city string, country string, tax_id string, payment_terms string,
        vendor_status string, latitude double, longitude double, created_at timestamp_ntz,
        extract_date date"""
    ),
    "item_master": _master(
        """item_id bigint, item_code string, item_name string, description string, unit_of_measure string,
        item_category string, accounting_type string, gl_account string, is_active boolean,
        created_at timestamp_ntz, extract_date date"""
    ),
    "employee_master": _master(
        """employee_id bigint, employee_code string, full_name string, email string, department string,
        job_title string, manager_id bigint, is_active boolean, created_at timestamp_ntz,
        extract_date date"""
    ),
    "requisitions": _header(
        """requisition_id bigint, requisition_number string, requested_by_id bigint, approved_by_id bigint,
        cost_center_id bigint, requisition_date date, required_by_date date, requisition_status string,
        rejection_reason string, total_amount decimal(18,2), notes string, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
        requires={"requested_by_id": "employee_master"},
    ),
    "requisition_lines": Source(
        """requisition_line_id bigint, requisition_id bigint, line_number smallint, item_id bigint,
        quantity decimal(10,3), estimated_unit_price decimal(18,4), suggested_vendor_id bigint,
        notes string""",
        requires={"requisition_id": "requisitions", "item_id": "item_master"},
    ),
    "purchase_orders": _header(
        """po_id bigint, po_number string, requisition_id bigint, vendor_id bigint, ordered_by_id bigint,
        approved_by_id bigint, cost_center_id bigint, po_date date, expected_delivery date,
        po_status string, payment_terms string, shipping_address string, total_amount decimal(18,2),
        notes string, created_at timestamp_ntz, updated_at timestamp_ntz""",
        requires={"vendor_id": "vendor_master", "ordered_by_id": "employee_master"},
    ),
    "purchase_order_lines": Source(
        """po_line_id bigint, po_id bigint, line_number smallint, requisition_line_id bigint,
        item_id bigint, quantity decimal(10,3), agreed_unit_price decimal(18,4),
        quantity_received decimal(10,3), quantity_invoiced decimal(10,3), line_status string,
        notes string""",
        requires={"po_id": "purchase_orders", "item_id": "item_master"},
    ),
    "goods_receipts": Source(
        """gr_id bigint, gr_number string, po_id bigint, received_by_id bigint, receipt_date date,
        gr_status string, delivery_note string, notes string, created_at timestamp_ntz""",
        arrival="created_at",
        requires={"received_by_id": "employee_master"},
    ),
    "goods_receipt_lines": Source(
        "gr_line_id bigint, gr_id bigint, po_line_id bigint, quantity_received decimal(10,3), notes string",
        resent=True,
        requires={"gr_id": "goods_receipts", "po_line_id": "purchase_order_lines"},
    ),
    "invoices": _header(
        """invoice_id bigint, invoice_number string, internal_invoice_ref string, vendor_id bigint,
        po_id bigint, invoice_date date, received_date date, due_date date, invoice_status string,
        match_status string, total_amount_claimed decimal(18,2), total_approved_amount decimal(18,2),
        notes string, created_at timestamp_ntz, updated_at timestamp_ntz""",
        requires={"vendor_id": "vendor_master"},
    ),
    "invoice_lines": Source(
        """invoice_line_id bigint, invoice_id bigint, line_number smallint, po_line_id bigint,
        item_id bigint, quantity_billed decimal(10,3), invoiced_unit_price decimal(18,4)""",
        resent=True,
        requires={
            "invoice_id": "invoices",
            "po_line_id": "purchase_order_lines",
            "item_id": "item_master",
        },
    ),
}

# All extracts, plus the manually maintained location list and the web pages used by the URL reports.
SOURCES = {
    **EXTRACTS,
    "dim_location": Source(
        """location_sk bigint, location_bk string, location_name string, location_type string,
        address_line1 string, city string, state_province string, country string, latitude double,
        longitude double, effective_start date, effective_end date, is_current boolean,
        dw_insert_date timestamp_ntz"""
    ),
    "pages": Source("page_id bigint, url string, html string"),
}
