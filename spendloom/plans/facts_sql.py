"""DuckDB SQL equivalents of the fact queries."""

from spendloom.plans.dimensions_sql import history_ctes, source_ctes, with_ctes

# Replay run number -> (cutoff, previous run's cutoff).
RUNS = {
    1: ("2025-01-01", "-infinity"),
    2: ("2025-07-01", "2025-01-01"),
    3: (None, "2025-07-01"),
}

LINE_IDS = {
    "fact_requisition": "requisition_line_id",
    "fact_purchase_order": "po_line_id",
    "fact_receipt": "gr_line_id",
    "fact_invoice": "invoice_line_id",
}


def _date_key_sql(column: str) -> str:
    return f"CASE WHEN year({column}) BETWEEN 2020 AND 2030 THEN strftime({column}, '%Y%m%d')::INT ELSE 0 END"


def _amount(quantity: str, price: str) -> str:
    return f"try_cast(round({quantity}::DECIMAL(19,3) * ({price}), 2) AS DECIMAL(18,2))"


def _percentage_sql(part: str, total: str, precision: int, scale: int) -> str:
    """Build a percentage expression, rounded with integer arithmetic because DuckDB divides decimals as doubles."""
    numerator, denominator = (
        f"(({value})::DECIMAL(28,4) * 10000)::HUGEINT" for value in (part, total)
    )
    magnitude = f"(abs({numerator}) * {2 * 10 ** (scale + 2)} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    unscaled_value = f"try_cast(sign({numerator}) * sign({denominator}) * ({magnitude}) AS DECIMAL({precision},0))"
    return f"({unscaled_value} * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


_KEY_LOOKUP_CTES = [
    """vendors AS (SELECT vendor_id, vendor_code, vendor_sk FROM latest_vendor_master
        JOIN dim_vendor ON vendor_bk = vendor_code AND is_current)""",
    """items AS (SELECT item_id, item_code, item_category, product_sk FROM latest_item_master
        JOIN dim_product ON product_bk = item_code AND is_current)""",
    """staff AS (SELECT employee_id, employee_code, employee_sk FROM latest_employee_master
        JOIN dim_employee ON employee_bk = employee_code AND is_current)""",
]

_FACT_CTES = [
    f"""fact_requisition AS (
        SELECT requisition_line_id, requisition_number AS requisition_bk,
            {_date_key_sql("requisition_date")} AS requisition_date_sk,
            {_date_key_sql("required_by_date")} AS required_by_date_sk,
            staff.employee_sk AS requestor_employee_sk,
            coalesce((SELECT employee_sk FROM staff WHERE employee_id = approved_by_id), -1) AS approver_employee_sk,
            product_sk,
            coalesce((SELECT vendor_sk FROM vendors WHERE vendor_id = suggested_vendor_id), -1) AS suggested_vendor_sk,
            requisition_status, requisition_status IN ('Approved', 'Converted') AS is_approved,
            requisition_status = 'Rejected' AS is_rejected, requisition_status = 'Converted' AS is_converted_to_po,
            quantity AS quantity_requested, estimated_unit_price,
            {_amount("quantity", "estimated_unit_price")} AS estimated_line_total,
            if(is_approved OR is_rejected, updated_at::DATE - requisition_date, NULL)::INT AS approval_duration_days
        FROM requisition_lines JOIN latest_requisitions USING (requisition_id) JOIN items USING (item_id)
        JOIN staff ON employee_id = requested_by_id)""",
    f"""fact_purchase_order AS (
        SELECT po_line_id, po_number AS po_bk, line.line_number AS po_line_number,
            requisition_number AS requisition_bk, {_date_key_sql("po_date")} AS po_date_sk,
            {_date_key_sql("expected_delivery")} AS expected_delivery_sk, vendor_sk, product_sk,
            staff.employee_sk AS buyer_employee_sk,
            coalesce((SELECT employee_sk FROM staff WHERE employee_id = head.approved_by_id), -1)
                AS approver_employee_sk,
            po_status, line.quantity AS quantity_ordered, agreed_unit_price,
            {_amount("line.quantity", "agreed_unit_price")} AS po_line_total, estimated_unit_price,
            {_amount("line.quantity", "estimated_unit_price::DECIMAL(19,4) - agreed_unit_price")}
                AS price_savings_vs_estimate,
            (po_date - requisition_date)::INT AS approval_duration_days
        FROM purchase_order_lines line JOIN latest_purchase_orders head USING (po_id)
        JOIN vendors USING (vendor_id) JOIN items USING (item_id) JOIN staff ON employee_id = ordered_by_id
        LEFT JOIN latest_requisitions USING (requisition_id)
        LEFT JOIN requisition_lines USING (requisition_line_id))""",
    """posted AS (
        SELECT gr_line_id, po_line_id, quantity_received AS scanned, gr_number, gr_status, receipt_date,
            received_by_id, created_at AS entered_at,
            sum(quantity_received) OVER (PARTITION BY po_line_id ORDER BY receipt_date, gr_id, gr_line_id) AS so_far
        FROM latest_goods_receipt_lines JOIN seen_goods_receipts USING (gr_id) WHERE gr_status = 'Posted')""",
    f"""fact_receipt AS (
        SELECT gr_line_id, gr_number AS gr_bk, po_number AS po_bk, {_date_key_sql("receipt_date")} AS receipt_date_sk,
            {_date_key_sql("expected_delivery")} AS expected_delivery_sk, vendor_sk, product_sk,
            coalesce((SELECT max(location_sk) FROM dim_location WHERE is_current AND location_bk =
                CASE item_category WHEN 'Office' THEN 'WH-SUPP-03'
                    WHEN 'Hardware' THEN if(contains(item_code, 'SWITCH'), 'WH-NET-04', 'WH-IT-02')
                    ELSE 'WH-CORP-01' END), -1) AS location_sk,
            employee_sk AS received_by_employee_sk, gr_status, quantity AS quantity_ordered,
            scanned AS quantity_this_receipt, try_cast(so_far AS DECIMAL(10,3)) AS cumulative_qty_received,
            try_cast(quantity - so_far AS DECIMAL(10,3)) AS quantity_outstanding,
            {_percentage_sql("so_far", "quantity", 5, 2)} AS receipt_completeness_pct,
            (receipt_date - po_date)::INT AS lead_time_days,
            (receipt_date - expected_delivery)::INT AS delivery_variance_days
        FROM posted JOIN purchase_order_lines USING (po_line_id) JOIN latest_purchase_orders USING (po_id)
        JOIN vendors USING (vendor_id) JOIN items USING (item_id) JOIN staff ON employee_id = received_by_id)""",
    f"""fact_invoice AS (
        SELECT invoice_line_id, internal_invoice_ref AS invoice_bk, invoice_number AS vendor_invoice_number,
            line_number AS invoice_line_number, po_number AS po_bk, {_date_key_sql("invoice_date")} AS invoice_date_sk,
            {_date_key_sql("received_date")} AS received_date_sk, {_date_key_sql("due_date")} AS due_date_sk,
            vendor_sk, product_sk, invoice_status, match_status, match_status = 'Matched' AS is_match_passed,
            invoice_status = 'Disputed' AS is_disputed, invoice_status = 'Paid' AS is_paid,
            quantity_billed, invoiced_unit_price, agreed_unit_price AS po_unit_price,
            {_amount("quantity_billed", "invoiced_unit_price")} AS invoice_line_total,
            {_amount("quantity_billed", "agreed_unit_price")} AS po_line_amount,
            {_amount("quantity_billed", "overcharge")} AS price_variance,
            {_percentage_sql("overcharge", "agreed_unit_price", 8, 4)} AS price_variance_pct,
            (due_date - invoice_date)::INT AS days_until_due,
            (received_date - invoice_date)::INT AS days_invoice_to_receive
        FROM (SELECT billed.*, po_number, agreed_unit_price,
                  invoiced_unit_price::DECIMAL(19,4) - agreed_unit_price AS overcharge
              FROM latest_invoice_lines billed JOIN purchase_order_lines USING (po_line_id)
              JOIN latest_purchase_orders USING (po_id))
        JOIN latest_invoices USING (invoice_id) JOIN vendors USING (vendor_id) JOIN items USING (item_id))""",
]

# Per fact, the query for the line ids in an incremental load, using the previous run's cutoff as the watermark.
_INCREMENTAL_LINES_SQL = {
    "fact_requisition": """SELECT requisition_line_id FROM requisition_lines
        JOIN seen_requisitions USING (requisition_id) WHERE updated_at > TIMESTAMP '{before}'""",
    "fact_purchase_order": """SELECT po_line_id FROM purchase_order_lines
        JOIN seen_purchase_orders USING (po_id) WHERE updated_at > TIMESTAMP '{before}'""",
    "fact_receipt": """SELECT gr_line_id FROM posted
        QUALIFY max(entered_at) OVER (PARTITION BY po_line_id) > TIMESTAMP '{before}'""",
    "fact_invoice": """SELECT invoice_line_id FROM invoice_lines
        JOIN seen_invoices USING (invoice_id) WHERE updated_at > TIMESTAMP '{before}'""",
}
_ORDER_DATE_LINES_SQL = """SELECT po_line_id FROM purchase_order_lines
    JOIN latest_purchase_orders USING (po_id) WHERE po_date > DATE '{before}'"""


def star_ctes(cutoff: str | None = None) -> list[str]:
    """Build CTEs for the sources, the date dimension, the three SCD2 dimensions and the four facts as of ``cutoff``."""
    header_tables = ("requisitions", "purchase_orders", "goods_receipts", "invoices")
    dim_date_cte = """dim_date AS (SELECT strftime(day, '%Y%m%d')::INT AS date_sk, day::DATE AS full_date
        FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day))"""
    return [
        *source_ctes(
            *header_tables, "goods_receipt_lines", "invoice_lines", cutoff=cutoff
        ),
        *history_ctes("vendor", "product", "employee", cutoff=cutoff),
        dim_date_cte,
        *_KEY_LOOKUP_CTES,
        *_FACT_CTES,
    ]


def written_rows_sql(fact: str, line_ids_sql: str | None = None) -> str:
    """Build a query for all fact rows written by the replayed runs, each tagged with its ``load_run``."""
    selects = (
        with_ctes(
            star_ctes(cutoff),
            f"""SELECT *, {run} AS load_run FROM {fact}
            WHERE {LINE_IDS[fact]} IN ({(line_ids_sql or _INCREMENTAL_LINES_SQL[fact]).format(before=watermark)})""",
        )
        for run, (cutoff, watermark) in RUNS.items()
    )
    return " UNION ALL ".join(f"SELECT * FROM ({select})" for select in selects)


def _merged_fact_sql(fact: str, line_ids_sql: str | None = None) -> str:
    return f"""SELECT * FROM ({written_rows_sql(fact, line_ids_sql)})
        QUALIFY load_run = max(load_run) OVER (PARTITION BY {LINE_IDS[fact]})"""


FACT_REQUISITION_LOAD = with_ctes(star_ctes(), "SELECT * FROM fact_requisition")
FACT_PURCHASE_ORDER_LOAD = with_ctes(star_ctes(), "SELECT * FROM fact_purchase_order")
FACT_RECEIPT_LOAD = with_ctes(star_ctes(), "SELECT * FROM fact_receipt")
FACT_INVOICE_LOAD = with_ctes(star_ctes(), "SELECT * FROM fact_invoice")

FACT_REQUISITION_MERGE = _merged_fact_sql("fact_requisition")
FACT_PURCHASE_ORDER_MERGE = _merged_fact_sql("fact_purchase_order")
FACT_RECEIPT_MERGE = _merged_fact_sql("fact_receipt")
FACT_INVOICE_MERGE = _merged_fact_sql("fact_invoice")

_ORDER_FACT_COLUMNS = """po_bk po_line_number requisition_bk po_date_sk expected_delivery_sk vendor_sk product_sk
    buyer_employee_sk approver_employee_sk po_status quantity_ordered agreed_unit_price po_line_total
    estimated_unit_price price_savings_vs_estimate approval_duration_days""".split()
_COLUMN_DIFFS_SQL = ", ".join(
    f"if(kept.{name} IS DISTINCT FROM reloaded.{name}, '{name}', NULL)"
    for name in sorted(_ORDER_FACT_COLUMNS)
)

MIGRATION_PARITY_CHECK = f"""
    SELECT po_line_id,
        CASE WHEN kept.po_line_id IS NULL THEN 'missing' WHEN reloaded.po_line_id IS NULL THEN 'extra'
            ELSE 'changed' END AS difference,
        if(difference = 'changed', concat_ws(',', {_COLUMN_DIFFS_SQL}), NULL) AS changed_columns
    FROM ({_merged_fact_sql("fact_purchase_order", _ORDER_DATE_LINES_SQL)}) kept
    FULL JOIN ({FACT_PURCHASE_ORDER_LOAD}) reloaded USING (po_line_id)
    WHERE changed_columns IS DISTINCT FROM ''"""


def _key_at_year_close_sql(kind: str, column: str) -> str:
    return f"""coalesce((SELECT old.{kind}_sk FROM dim_{kind} new JOIN dim_{kind} old USING ({kind}_bk)
        WHERE new.{kind}_sk = fact.{column} AND DATE '2025-01-01' BETWEEN old.effective_start AND old.effective_end
        ), -1) AS {column}_before"""


LATE_DIMENSION_REPAIR = with_ctes(
    star_ctes(),
    f"""SELECT po_line_id, vendor_sk_before, product_sk_before, buyer_employee_sk_before,
        coalesce(nullif(vendor_sk_before, -1), vendor_sk) AS vendor_sk,
        coalesce(nullif(product_sk_before, -1), product_sk) AS product_sk,
        coalesce(nullif(buyer_employee_sk_before, -1), buyer_employee_sk) AS buyer_employee_sk,
        -1 IN (vendor_sk_before, product_sk_before, buyer_employee_sk_before) AS repaired
    FROM (SELECT *, {_key_at_year_close_sql("vendor", "vendor_sk")}, {_key_at_year_close_sql("product", "product_sk")},
            {_key_at_year_close_sql("employee", "buyer_employee_sk")}
          FROM fact_purchase_order fact)""",
)
