"""DuckDB SQL for the standard reports, with join fan-out between facts fully expanded."""

from spendloom.plans.dimensions_sql import history_ctes, with_ctes
from spendloom.plans.facts_sql import LINE_IDS, RUNS, written_rows_sql, star_ctes

_VARIANCE_TEXT = """if(round(price_variance_pct, 2) < 0, '-', '')
    || format('{:,.2f}%', abs(round(price_variance_pct, 2))::DOUBLE) AS variance_text"""


def _date_from_key_sql(date_key: str) -> str:
    return f"try_strptime(nullif({date_key}, 0)::VARCHAR, '%Y%m%d')::DATE"


REPORT_DELIVERY_VARIANCE = with_ctes(
    star_ctes(),
    f"""SELECT gr_line_id, po_bk, gr_bk, {_date_from_key_sql("receipt_date_sk")} AS receipt_date,
        {_date_from_key_sql("expected_delivery_sk")} AS expected_delivery, quantity_ordered, quantity_this_receipt,
        cumulative_qty_received, quantity_outstanding, receipt_completeness_pct, lead_time_days,
        delivery_variance_days,
        CASE sign(delivery_variance_days) WHEN 1 THEN printf('+%d days LATE', delivery_variance_days)
            WHEN -1 THEN printf('%d days EARLY', -delivery_variance_days) ELSE 'On Time' END AS delivery_status,
        location_name AS receiving_location
    FROM fact_receipt LEFT JOIN dim_location USING (location_sk) WHERE receipt_date_sk <> 0""",
)

REPORT_REQUISITION_TO_ORDERS = with_ctes(
    star_ctes(),
    """SELECT requisition_line_id, po_line_id, requisition_bk, quantity_requested, estimated_line_total, po_bk,
        vendor_name, product_name, quantity_ordered, po_line_total, price_savings_vs_estimate,
        fact_purchase_order.approval_duration_days AS days_req_to_po
    FROM fact_requisition JOIN fact_purchase_order USING (requisition_bk, product_sk)
    JOIN dim_vendor USING (vendor_sk) JOIN dim_product USING (product_sk)""",
)

REPORT_PRICE_VARIANCE = with_ctes(
    star_ctes(),
    f"""SELECT invoice_line_id, invoice_bk, vendor_invoice_number, vendor_name, product_name, po_bk,
        quantity_billed, po_unit_price, invoiced_unit_price,
        (invoiced_unit_price::DECIMAL(19,4) - po_unit_price)::DECIMAL(19,4) AS unit_overcharge, po_line_amount,
        invoice_line_total, price_variance, {_VARIANCE_TEXT}, invoice_status, match_status, is_disputed, is_paid
    FROM fact_invoice JOIN dim_vendor USING (vendor_sk) JOIN dim_product USING (product_sk) WHERE is_disputed""",
)

REPORT_VENDOR_PERFORMANCE = with_ctes(
    star_ctes(),
    """SELECT vendor_name, count(DISTINCT po_bk) AS total_pos, count(*) AS total_po_lines,
        sum(po_line_total) AS total_committed, sum(price_savings_vs_estimate) AS total_savings,
        count(DISTINCT gr_bk) AS total_gr_events, avg(lead_time_days) AS avg_lead_time_days,
        avg(delivery_variance_days) AS avg_delivery_variance_days,
        count(*) FILTER (delivery_variance_days > 0) AS late_deliveries,
        count(DISTINCT invoice_bk) AS total_invoices, sum(price_variance) AS total_price_variance,
        count(*) FILTER (is_disputed) AS disputed_invoices, count(*) FILTER (is_paid) AS paid_invoices
    FROM fact_purchase_order JOIN dim_vendor USING (vendor_sk)
    LEFT JOIN fact_receipt USING (po_bk, product_sk) LEFT JOIN fact_invoice USING (po_bk, product_sk)
    GROUP BY vendor_name""",
)

REPORT_LIFECYCLE = with_ctes(
    [
        *star_ctes(),
        f"""deliveries AS (
            SELECT po_bk, product_sk, {_date_from_key_sql("min(receipt_date_sk)")} AS first_receipt_date,
                {_date_from_key_sql("max(receipt_date_sk)")} AS last_receipt_date, count(DISTINCT gr_bk) AS shipment_count,
                sum(quantity_this_receipt)::DECIMAL(20,3) AS total_qty_received,
                max(receipt_completeness_pct) AS receipt_completeness_pct,
                try_cast(round(avg(lead_time_days)::DECIMAL(28,12), 1) AS DECIMAL(5,1)) AS avg_lead_time_days,
                max(delivery_variance_days) AS worst_delivery_variance_days,
                min(delivery_variance_days) AS best_delivery_variance_days, max(location_sk) AS location_sk
            FROM fact_receipt GROUP BY po_bk, product_sk)""",
    ],
    f"""SELECT po_line_id, requisition_line_id, invoice_line_id, vendor_name, vendor_status, payment_terms,
        product_name, category, accounting_type, gl_account, requested.requisition_bk,
        {_date_from_key_sql("requisition_date_sk")} AS requisition_date,
        year(requisition_date)::SMALLINT AS requisition_fiscal_year,
        'Q' || quarter(requisition_date) AS requisition_quarter,
        (SELECT full_name FROM dim_employee WHERE employee_sk = requestor_employee_sk) AS requested_by,
        quantity_requested, requested.estimated_unit_price AS requested_unit_price, estimated_line_total,
        requisition_status, is_approved, is_rejected, requested.approval_duration_days AS requisition_approval_days,
        po_bk, po_line_number, {_date_from_key_sql("po_date_sk")} AS po_date, year(po_date)::SMALLINT AS po_fiscal_year,
        {_date_from_key_sql("expected_delivery_sk")} AS expected_delivery,
        (SELECT full_name FROM dim_employee WHERE employee_sk = buyer_employee_sk) AS buyer,
        po_status, quantity_ordered, agreed_unit_price, po_line_total, ordered.estimated_unit_price,
        price_savings_vs_estimate, ordered.approval_duration_days AS days_req_to_po,
        deliveries.* EXCLUDE (po_bk, product_sk, location_sk),
        coalesce(['Early', 'On Time', 'Late'][sign(worst_delivery_variance_days) + 2], 'No Data')
            AS delivery_performance,
        location_name AS receiving_location, invoice_bk, vendor_invoice_number,
        {_date_from_key_sql("invoice_date_sk")} AS invoice_date, {_date_from_key_sql("due_date_sk")} AS due_date, invoice_status, match_status,
        if(is_match_passed, 'PASS', 'FAIL') AS three_way_match, is_disputed, is_paid, quantity_billed,
        invoiced_unit_price, po_unit_price, invoice_line_total, po_line_amount, price_variance, {_VARIANCE_TEXT},
        days_until_due, days_invoice_to_receive,
        (po_date - requisition_date)::INT AS cycle_requisition_to_po,
        (first_receipt_date - po_date)::INT AS cycle_po_to_receipt,
        (invoice_date - first_receipt_date)::INT AS cycle_receipt_to_invoice,
        (invoice_date - requisition_date)::INT AS cycle_requisition_to_invoice
    FROM fact_purchase_order ordered JOIN dim_vendor USING (vendor_sk) JOIN dim_product USING (product_sk)
    LEFT JOIN fact_requisition requested USING (requisition_bk, product_sk)
    LEFT JOIN deliveries USING (po_bk, product_sk) LEFT JOIN dim_location USING (location_sk)
    LEFT JOIN fact_invoice USING (po_bk, product_sk)""",
)


def _run_snapshots_cte(fact: str) -> str:
    return f"""stored_{fact} AS MATERIALIZED (
        SELECT * FROM ({written_rows_sql(fact)}) JOIN runs ON load_run <= run
        QUALIFY load_run = max(load_run) OVER (PARTITION BY run, {LINE_IDS[fact]}))"""


# Surrogate keys are stable, so facts from every run can be joined to the final dimensions.
LIVE_REPORT_VIEWS = with_ctes(
    [
        f"runs AS (SELECT unnest({list(RUNS)}) AS run)",
        *map(_run_snapshots_cte, LINE_IDS),
    ],
    f"""SELECT run AS load_run, report_name, count(shown.run) AS row_count,
        coalesce(sum(amount), 0)::DECIMAL(38,3) AS control_total
    FROM runs CROSS JOIN (SELECT unnest(['report_delivery_variance', 'report_requisition_to_orders',
        'report_price_variance', 'report_vendor_performance', 'report_lifecycle']) AS report_name)
    LEFT JOIN (WITH {", ".join(history_ctes("vendor"))}
        SELECT run, 'report_delivery_variance' AS report_name, quantity_this_receipt::DECIMAL(38,3) AS amount
        FROM stored_fact_receipt WHERE receipt_date_sk <> 0
        UNION ALL SELECT run, 'report_requisition_to_orders', po_line_total
        FROM stored_fact_requisition JOIN stored_fact_purchase_order USING (run, requisition_bk, product_sk)
        UNION ALL SELECT run, 'report_price_variance', price_variance FROM stored_fact_invoice WHERE is_disputed
        UNION ALL SELECT run, 'report_vendor_performance', sum(po_line_total)::DECIMAL(38,3)
        FROM stored_fact_purchase_order JOIN dim_vendor USING (vendor_sk)
        LEFT JOIN stored_fact_receipt USING (run, po_bk, product_sk)
        LEFT JOIN stored_fact_invoice USING (run, po_bk, product_sk) GROUP BY run, vendor_name
        UNION ALL SELECT run, 'report_lifecycle', po_line_total
        FROM stored_fact_purchase_order LEFT JOIN stored_fact_requisition USING (run, requisition_bk, product_sk)
        LEFT JOIN stored_fact_invoice USING (run, po_bk, product_sk)) shown USING (run, report_name)
    GROUP BY ALL""",
)
