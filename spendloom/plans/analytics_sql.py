"""Straightforward DuckDB reference SQL for the analytics queries that have exact results."""

from spendloom.plans.dimensions_sql import history_ctes, source_ctes, with_ctes
from spendloom.plans.facts_sql import star_ctes
from spendloom.plans.reports_sql import REPORT_LIFECYCLE

_MOVEMENT_CTES = [
    *source_ctes("invoices", "invoice_lines", "goods_receipt_lines"),
    """received_lines AS (SELECT po_line_id, receipt_date, quantity_received
        FROM latest_goods_receipt_lines JOIN goods_receipts USING (gr_id) WHERE gr_status = 'Posted')""",
    """billed_lines AS (SELECT po_line_id, invoice_date, quantity_billed, invoiced_unit_price
        FROM latest_invoice_lines JOIN latest_invoices USING (invoice_id) WHERE invoice_status <> 'Cancelled')""",
]

DUPLICATE_INVOICES = with_ctes(
    source_ctes("invoices"),
    """SELECT invoice_id, vendor_id, number_key, total_amount_claimed,
        first_value(invoice_id) OVER (alike ORDER BY created_at, invoice_id) AS first_invoice_id,
        count(*) OVER alike AS group_size, count(*) FILTER (invoice_status = 'Paid') OVER alike AS paid_in_group
    FROM (SELECT *, upper(regexp_replace(invoice_number, '[^A-Za-z0-9]', '', 'g')) AS number_key FROM latest_invoices)
    WHERE invoice_status <> 'Cancelled' AND number_key <> ''
    WINDOW alike AS (PARTITION BY vendor_id, number_key, total_amount_claimed) QUALIFY group_size > 1""",
)

THREE_WAY_MATCH = with_ctes(
    _MOVEMENT_CTES,
    """SELECT po_line_id, quantity AS quantity_ordered, total_received, total_billed, price_mismatches,
        CASE WHEN billed_count = 0 THEN 'not_invoiced'
            WHEN total_billed > total_received THEN 'billed_over_received'
            WHEN total_billed > quantity THEN 'billed_over_ordered'
            WHEN price_mismatches > 0 THEN 'price_differs' ELSE 'matched' END AS match_result
    FROM purchase_order_lines line,
    LATERAL (SELECT coalesce(sum(received.quantity_received), 0) AS total_received
             FROM received_lines received WHERE received.po_line_id = line.po_line_id),
    LATERAL (SELECT coalesce(sum(quantity_billed), 0) AS total_billed, count(*) AS billed_count,
                 count(*) FILTER (invoiced_unit_price <> agreed_unit_price) AS price_mismatches
             FROM billed_lines billed WHERE billed.po_line_id = line.po_line_id)""",
)

RECEIVED_NOT_INVOICED = with_ctes(
    _MOVEMENT_CTES,
    """SELECT po_line_id, month_start, received, billed,
        sum(received - billed) OVER (PARTITION BY po_line_id ORDER BY month_start) AS open_quantity,
        round(open_quantity * agreed_unit_price, 2)::DECIMAL(38,2) AS open_amount
    FROM (SELECT po_line_id, date_trunc('month', coalesce(receipt_date, invoice_date))::DATE AS month_start,
            coalesce(sum(quantity_received), 0) AS received, coalesce(sum(quantity_billed), 0) AS billed
          FROM (SELECT * FROM received_lines UNION ALL BY NAME SELECT * FROM billed_lines) GROUP BY ALL)
    JOIN purchase_order_lines USING (po_line_id)""",
)

PAYABLES_AGING = with_ctes(
    source_ctes("invoices", cutoff="2025-07-01"),
    """SELECT vendor_id,
        CASE WHEN age > 90 THEN 'over_90' WHEN age > 60 THEN '61_90' WHEN age > 30 THEN '31_60'
            WHEN age > 0 THEN '1_30' WHEN age <= 0 THEN 'not_due' ELSE 'no_due_date' END AS age_band,
        count(*) AS invoice_count, sum(total_amount_claimed) AS open_amount,
        coalesce(sum(total_amount_claimed) FILTER (invoice_status = 'Disputed'), 0) AS disputed_amount
    FROM (SELECT *, DATE '2025-07-01' - due_date AS age FROM latest_invoices)
    WHERE invoice_status IN ('Pending', 'Approved', 'Disputed') GROUP BY ALL""",
)

OVERDUE_ORDER_LINES = with_ctes(
    source_ctes(
        "purchase_orders", "goods_receipts", "goods_receipt_lines", cutoff="2025-07-01"
    ),
    """SELECT po_line_id, po_id, vendor_id, (DATE '2025-07-01' - expected_delivery)::INT AS days_overdue,
        quantity - arrived AS open_quantity, round(open_quantity * agreed_unit_price, 2)::DECIMAL(38,2) AS open_amount
    FROM purchase_order_lines line JOIN latest_purchase_orders USING (po_id),
    LATERAL (SELECT coalesce(sum(scan.quantity_received), 0) AS arrived
             FROM latest_goods_receipt_lines scan JOIN seen_goods_receipts USING (gr_id)
             WHERE gr_status = 'Posted' AND scan.po_line_id = line.po_line_id)
    WHERE po_status NOT IN ('Cancelled', 'Closed') AND days_overdue > 0 AND quantity > arrived""",
)

DIMENSION_CHANGE_LOG = with_ctes(
    history_ctes("vendor", "product", "employee"),
    " UNION ALL ".join(
        f"""SELECT 'dim_{kind}' AS dimension, business_key, changed_on::DATE AS changed_on, attribute,
            if(is_personal, regexp_replace(was, '[^ @.-]', '*', 'g'), was) AS old_value,
            if(is_personal, regexp_replace(now, '[^ @.-]', '*', 'g'), now) AS new_value
        FROM (SELECT {kind}_bk AS business_key, effective_start AS changed_on, attribute, now,
                  lag(now) OVER versions AS was,
                  attribute IN ('contact_name', 'tax_id', 'full_name', 'email') AS is_personal
              FROM (SELECT COLUMNS(* EXCLUDE ({kind}_sk, effective_end, is_current, source_row_hash))::VARCHAR
                    FROM dim_{kind})
              UNPIVOT INCLUDE NULLS (now FOR attribute IN (COLUMNS(* EXCLUDE ({kind}_bk, effective_start))))
              WINDOW versions AS (PARTITION BY {kind}_bk, attribute ORDER BY effective_start)
              QUALIFY row_number() OVER versions > 1 AND now IS DISTINCT FROM was)"""
        for kind in ("vendor", "product", "employee")
    ),
)

DUTY_CONFLICTS = with_ctes(
    source_ctes("requisitions", "purchase_orders"),
    """SELECT 'approved_own_requisition' AS conflict, requested_by_id AS employee_id, count(*) AS document_count,
        sum(total_amount) AS total_amount
    FROM latest_requisitions WHERE requested_by_id = approved_by_id AND requisition_status IN ('Approved', 'Converted')
    GROUP BY ALL
    UNION ALL SELECT 'approved_own_order', ordered_by_id, count(*), sum(total_amount)
    FROM latest_purchase_orders WHERE ordered_by_id = approved_by_id GROUP BY ALL
    UNION ALL SELECT 'received_own_order', ordered_by_id, count(*), sum(total_amount) FROM latest_purchase_orders
    WHERE (po_id, ordered_by_id) IN (SELECT (po_id, received_by_id) FROM goods_receipts WHERE gr_status = 'Posted')
    GROUP BY ALL""",
)

VENDOR_CONCENTRATION = with_ctes(
    source_ctes("purchase_orders"),
    """SELECT * EXCLUDE (total), CASE WHEN 5 * (cumulative_amount - amount) < 4 * total THEN 'A'
        WHEN 20 * (cumulative_amount - amount) < 19 * total THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY amount DESC, vendor_id) AS vendor_rank,
              sum(amount) OVER (PARTITION BY order_year ORDER BY amount DESC, vendor_id) AS cumulative_amount,
              sum(amount) OVER (PARTITION BY order_year) AS total
          FROM (SELECT year(po_date)::INT AS order_year, vendor_id, sum(total_amount) AS amount
                FROM latest_purchase_orders WHERE po_status <> 'Cancelled' GROUP BY ALL))""",
)

VENDOR_SCORECARD = with_ctes(
    star_ctes(),
    """SELECT vendor_bk, vendor_name, count(po_line_id) AS order_lines,
        coalesce(sum(po_line_total), 0) AS committed, coalesce(sum(price_savings_vs_estimate), 0) AS savings,
        count(gr_line_id) AS receipt_lines, avg(lead_time_days) AS avg_lead_time_days,
        count(*) FILTER (delivery_variance_days > 0) / nullif(count(delivery_variance_days), 0) AS late_share,
        count(DISTINCT invoice_bk) AS invoice_count,
        count(DISTINCT invoice_bk) FILTER (is_disputed) AS disputed_invoices,
        coalesce(sum(invoice_line_total), 0) AS invoiced, coalesce(sum(price_variance), 0) AS price_variance
    FROM dim_vendor
    LEFT JOIN (SELECT * FROM fact_purchase_order UNION ALL BY NAME SELECT * FROM fact_receipt
               UNION ALL BY NAME SELECT * FROM fact_invoice) USING (vendor_sk)
    WHERE is_current GROUP BY vendor_bk, vendor_name""",
)

SPEND_ROLLUP = with_ctes(
    star_ctes(),
    """SELECT CASE grouping(fiscal_year, fiscal_quarter, category) WHEN 0 THEN 'category' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS rollup_level,
        fiscal_year, fiscal_quarter, category, count(*) AS line_count, count(DISTINCT vendor_sk) AS vendor_count,
        sum(po_line_total) AS committed, sum(price_savings_vs_estimate) AS savings
    FROM fact_purchase_order JOIN dim_product USING (product_sk)
    LEFT JOIN (SELECT date_sk, year(full_date)::SMALLINT AS fiscal_year, quarter(full_date)::SMALLINT AS fiscal_quarter
               FROM dim_date) ON date_sk = po_date_sk
    GROUP BY ROLLUP (fiscal_year, fiscal_quarter, category) HAVING count(*) > 0""",
)

SPEND_BY_VENDOR_VERSION = with_ctes(
    [*history_ctes("vendor"), *source_ctes("purchase_orders")],
    """SELECT vendor_code AS vendor_bk, effective_start, version.vendor_name, version.payment_terms,
        version.vendor_status, count(*) AS order_count, sum(total_amount) AS total_amount
    FROM latest_purchase_orders JOIN latest_vendor_master USING (vendor_id)
    LEFT JOIN dim_vendor version ON vendor_code = version.vendor_bk
        AND po_date >= effective_start AND po_date <= effective_end
    GROUP BY ALL""",
)

REQUISITION_FUNNEL = with_ctes(
    star_ctes(),
    """SELECT department, requisition_date_sk // 100 AS year_month, count(DISTINCT requisition_bk) AS submitted,
        count(DISTINCT requisition_bk) FILTER (is_approved) AS approved,
        count(DISTINCT requisition_bk) FILTER (is_rejected) AS rejected,
        count(DISTINCT requisition_bk) FILTER (is_converted_to_po) AS converted,
        sum(estimated_line_total) AS estimated_total, avg(approval_duration_days) AS avg_approval_days
    FROM fact_requisition JOIN dim_employee ON employee_sk = requestor_employee_sk GROUP BY ALL""",
)

CYCLE_TIME_SUMMARY = f"""
    SELECT category, stage, count(*) AS value_count, avg(days) AS mean_days,
        list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
        list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days, max(days) AS max_days
    FROM (UNPIVOT (SELECT category, COLUMNS('^cycle_') FROM ({REPORT_LIFECYCLE}))
          ON COLUMNS('^cycle_') INTO NAME stage VALUE days)
    GROUP BY category, stage"""

MANAGER_SPEND_ROLLUP = with_ctes(
    [
        *source_ctes("employee_master", "requisitions"),
        """people AS (SELECT employee_id, manager_id, coalesce(sum(total_amount), 0) AS own_amount,
                coalesce(manager_id NOT IN (SELECT employee_id FROM employee_master), true) AS is_top
            FROM latest_employee_master LEFT JOIN latest_requisitions ON requested_by_id = employee_id
            GROUP BY employee_id, manager_id)""",
        """chains AS (
            WITH RECURSIVE walk(member, boss) AS (
                SELECT employee_id, employee_id FROM people
                UNION SELECT member, manager_id FROM walk JOIN people ON employee_id = boss WHERE NOT is_top)
            SELECT * FROM walk)""",
    ],
    """SELECT employee_id, superior_count, top_employee_id, own_amount, team_size, team_amount
    FROM people
    JOIN (SELECT member, count(*) - 1 AS superior_count, max(boss) FILTER (is_top) AS top_employee_id
          FROM chains JOIN people ON employee_id = boss GROUP BY member) ON member = employee_id
    JOIN (SELECT boss, count(*) AS team_size, sum(own_amount) AS team_amount
          FROM chains JOIN people ON employee_id = member GROUP BY boss) ON boss = employee_id""",
)

DUPLICATE_VENDOR_GROUPS = with_ctes(
    [
        *source_ctes("vendor_master", "purchase_orders"),
        """identifiers AS (
            SELECT vendor_id, kind,
                translate(trim(given, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
            FROM (UNPIVOT latest_vendor_master ON tax_id, email, phone INTO NAME kind VALUE given))""",
        """links AS (SELECT a.vendor_id AS one, b.vendor_id AS other
            FROM identifiers a JOIN identifiers b USING (kind, value) WHERE value <> '')""",
        """firms AS (
            WITH RECURSIVE walk(vendor_id, member) AS (
                SELECT vendor_id, vendor_id FROM latest_vendor_master
                UNION SELECT vendor_id, other FROM walk JOIN links ON one = member)
            SELECT * FROM walk)""",
    ],
    """SELECT firms.vendor_id, min(member) AS group_id, count(DISTINCT member) AS group_size,
        coalesce(sum(total_amount), 0) AS group_amount
    FROM firms LEFT JOIN latest_purchase_orders placed ON placed.vendor_id = member GROUP BY firms.vendor_id""",
)
