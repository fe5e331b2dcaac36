"""DuckDB SQL for the expected output of the streaming queries once all input has been processed."""

from spendloom.plans.dimensions_sql import DIM_VENDOR_LOAD
from spendloom.plans.facts_sql import FACT_INVOICE_LOAD

STREAM_INVOICE_FACT = FACT_INVOICE_LOAD

STREAM_VENDOR_HISTORY = f"SELECT * EXCLUDE (vendor_sk) FROM ({DIM_VENDOR_LOAD})"

STREAM_RECEIPT_PROGRESS = """
    SELECT po_line_id, count(*) AS line_count, sum(scan.quantity_received) AS total_received,
        quantity - total_received AS quantity_outstanding, quantity_outstanding <= 0 AS is_complete,
        min(receipt_date) AS first_receipt_date, max(receipt_date) AS last_receipt_date
    FROM (SELECT DISTINCT * FROM goods_receipt_lines) scan
    JOIN goods_receipts USING (gr_id) JOIN purchase_order_lines USING (po_line_id)
    WHERE gr_status = 'Posted' GROUP BY po_line_id, quantity"""

STREAM_DAILY_ORDER_CHECKS = """
    SELECT updated_at::DATE AS event_date, count(*) AS states, count(*) FILTER (no_approver) AS missing_approver,
        count(*) FILTER (no_vendor) AS unknown_vendor, count(*) FILTER (stray) AS bad_status,
        count(*) FILTER (no_approver OR no_vendor OR stray) AS failing_states
    FROM (SELECT DISTINCT po_id, updated_at, approved_by_id IS NULL AS no_approver,
            vendor_id NOT IN (SELECT vendor_id FROM vendor_master) AS no_vendor,
            po_status NOT IN ('Open', 'Cancelled', 'PartiallyReceived', 'FullyReceived', 'Invoiced', 'Closed') AS stray
          FROM purchase_orders)
    GROUP BY ALL"""
