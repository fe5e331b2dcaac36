"""DuckDB SQL equivalents of the data quality check queries."""

from spendloom.plans.dimensions_sql import source_ctes, with_ctes


def _failing_rows_sql(columns: str, table: str, **predicates: str) -> str:
    selects = (
        f"SELECT '{name}' AS rule_name, {columns} FROM {table} WHERE {sql}"
        for name, sql in predicates.items()
    )
    return " UNION ALL ".join(selects)


def _joined_counts_sql(table_a: str, table_b: str, join_key: str) -> str:
    return f"""(SELECT {join_key}, count(*) AS count_a FROM {table_a} GROUP BY ALL)
        FULL JOIN (SELECT {join_key}, count(*) AS count_b FROM {table_b} GROUP BY ALL) USING ({join_key})"""


def _symmetric_difference_sql(
    query_a: str, query_b: str, label_column: str, label_a: str, label_b: str
) -> str:
    return f"""SELECT '{label_a}' AS {label_column}, * FROM ({query_a} EXCEPT {query_b})
        UNION ALL SELECT '{label_b}', * FROM ({query_b} EXCEPT {query_a})"""


CHECK_ACCEPTED_RANGE = _failing_rows_sql(
    "po_line_id, quantity_invoiced",
    "purchase_order_lines",
    inclusive="quantity_invoiced < 0 OR quantity_invoiced > 100",
    exclusive="quantity_invoiced <= 0 OR quantity_invoiced >= 100",
    min_only="quantity_invoiced < 0",
    max_only="quantity_invoiced > 100",
)

CHECK_EXPRESSION_IS_TRUE = _failing_rows_sql(
    "invoice_id, updated_at",
    "invoices",
    date_order="received_date < invoice_date OR due_date < invoice_date",
    claim_not_negative="total_amount_claimed < 0",
    paid_in_full="invoice_status = 'Paid' AND total_approved_amount <> total_amount_claimed",
)

CHECK_NOT_ACCEPTED_VALUES = """
    SELECT DISTINCT column_name, forbidden_value
    FROM (UNPIVOT vendor_master ON city, country, contact_name INTO NAME column_name VALUE forbidden_value)
    WHERE forbidden_value IN ('Unknown', 'N/A', 'TBD', 'None')"""

CHECK_NOT_EMPTY_STRING = _failing_rows_sql(
    "requisition_line_id, length(notes)::INT AS text_length",
    "requisition_lines",
    untrimmed="notes = ''",
    trimmed="regexp_full_match(notes, ' *')",
)

CHECK_RELATIONSHIPS_WHERE = with_ctes(
    source_ctes("purchase_orders", "vendor_master"),
    """SELECT po_id, vendor_id FROM latest_purchase_orders WHERE po_status = 'Open'
    AND vendor_id NOT IN (SELECT vendor_id FROM latest_vendor_master WHERE vendor_status = 'Active')""",
)

CHECK_HEADER_TOTALS = with_ctes(
    source_ctes("purchase_orders"),
    """SELECT po_id, total_amount AS actual,
        sum(round(quantity::DECIMAL(19,3) * agreed_unit_price, 2))::DECIMAL(38,2) AS expected,
        actual - expected AS difference
    FROM latest_purchase_orders JOIN purchase_order_lines USING (po_id)
    GROUP BY po_id, total_amount HAVING difference <> 0""",
)

CHECK_AT_LEAST_ONE = """
    SELECT vendor_id, count(*) AS row_count FROM purchase_orders
    GROUP BY vendor_id HAVING bool_and(expected_delivery IS NULL)"""

CHECK_NOT_CONSTANT = """
    SELECT requested_by_id, any_value(approved_by_id) AS approved_by_id, count(*) AS row_count
    FROM requisitions GROUP BY requested_by_id HAVING count(DISTINCT requisitions.approved_by_id) = 1"""

CHECK_NOT_NULL_PROPORTION = """
    SELECT item_id, count(*) AS row_count, count(requisition_line_id) AS filled_count,
        filled_count / row_count AS not_null_proportion
    FROM purchase_order_lines GROUP BY item_id
    HAVING 100 * filled_count NOT BETWEEN 75 * row_count AND 95 * row_count"""

CHECK_RECENCY = """
    SELECT * FROM (
        SELECT 'with_time' AS rule_name, vendor_id, max(updated_at) AS most_recent,
            TIMESTAMP '2025-12-18 12:00:00' AS threshold
        FROM invoices GROUP BY vendor_id
        UNION ALL
        SELECT 'date_only', vendor_id, max(updated_at::DATE)::TIMESTAMP, TIMESTAMP '2025-12-18 00:00:00'
        FROM invoices GROUP BY vendor_id)
    WHERE most_recent < threshold"""

CHECK_UNIQUE_COMBINATION = """
    SELECT requisition_id, item_id, suggested_vendor_id, count(*) AS row_count
    FROM requisition_lines GROUP BY ALL HAVING row_count > 1"""

CHECK_SEQUENTIAL_VALUES = """
    SELECT * FROM (
        SELECT 'line_number' AS rule_name, invoice_id AS group_id, line_number AS current_value,
            lag(line_number) OVER (PARTITION BY invoice_id ORDER BY line_number) AS previous_value
        FROM invoice_lines
        UNION ALL SELECT 'gr_id', NULL, gr_id, lag(gr_id) OVER (ORDER BY gr_id) FROM goods_receipts)
    WHERE current_value::HUGEINT - previous_value <> 1"""

CHECK_SEQUENTIAL_DATES = """
    SELECT item_id, extract_date, lag(extract_date) OVER (PARTITION BY item_id ORDER BY extract_date) AS previous_date
    FROM item_master QUALIFY extract_date <> previous_date + INTERVAL 6 MONTH"""

CHECK_EXCLUSIVE_RANGES = with_ctes(
    [
        *source_ctes("purchase_orders"),
        """periods AS (
            SELECT po_id, vendor_id, cost_center_id, po_date AS lower_bound, expected_delivery AS upper_bound,
                lead(po_date) OVER (PARTITION BY vendor_id, cost_center_id
                                    ORDER BY po_date, expected_delivery NULLS LAST, po_id) AS next_lower_bound
            FROM latest_purchase_orders)""",
    ],
    " UNION ALL ".join(
        f"""SELECT '{name}' AS rule_name, *, (lower_bound {bounds_op} upper_bound) IS TRUE AS range_ok,
            next_lower_bound IS NULL OR (upper_bound {gap_op} next_lower_bound) IS TRUE AS next_ok
        FROM periods WHERE NOT range_ok OR NOT next_ok"""
        for name, bounds_op, gap_op in (
            ("gaps_allowed", "<", "<="),
            ("gaps_not_allowed", "<", "="),
            ("gaps_required", "<=", "<"),
        )
    ),
)

CHECK_CARDINALITY_EQUALITY = _symmetric_difference_sql(
    "SELECT requisition_line_id, count(*) AS row_count FROM purchase_order_lines GROUP BY ALL",
    "SELECT requisition_line_id, count(*) AS row_count FROM requisition_lines GROUP BY ALL",
    "side",
    "a",
    "b",
)

CHECK_EQUAL_ROWCOUNT = f"""
    SELECT *, abs(count_a - count_b) AS diff_count, (diff_count > 0) IS TRUE AS failed
    FROM {_joined_counts_sql("goods_receipt_lines", "invoice_lines", "po_line_id")}"""

CHECK_FEWER_ROWS_THAN = f"""
    SELECT *, CASE sign(count_a - count_b) WHEN 1 THEN count_a - count_b WHEN 0 THEN 1 ELSE 0 END AS row_count_delta
    FROM {_joined_counts_sql("purchase_order_lines", "invoice_lines", "item_id")}"""

CHECK_TABLE_EQUALITY = _symmetric_difference_sql(
    """SELECT po_line_id, item_id, round(quantity::DECIMAL(19,3), 2)::DECIMAL(18,2) AS quantity,
        round(agreed_unit_price::DECIMAL(19,4), 2)::DECIMAL(18,2) AS unit_price FROM purchase_order_lines""",
    """SELECT po_line_id, item_id, round(quantity_billed::DECIMAL(19,3), 2)::DECIMAL(18,2),
        round(invoiced_unit_price::DECIMAL(19,4), 2)::DECIMAL(18,2) FROM invoice_lines""",
    "which_diff",
    "a_minus_b",
    "b_minus_a",
)

CHECK_SUITE_SEVERITY = f"""
    SELECT check_name, fail_value::BIGINT AS fail_value,
        CASE WHEN fail_value > 100 THEN 'error' WHEN fail_value > 0 THEN 'warn' ELSE 'pass' END AS status
    FROM (
        SELECT 'not_null' AS check_name, count(*) AS fail_value FROM invoices
        WHERE invoice_status = 'Paid' AND due_date IS NULL
        UNION ALL SELECT 'unique_id', count(*) FROM (SELECT 1 FROM goods_receipts GROUP BY gr_id HAVING count(*) > 1)
        UNION ALL SELECT 'unique_number', count(*)
        FROM (SELECT 1 FROM goods_receipts GROUP BY gr_number HAVING count(*) > 1)
        UNION ALL SELECT 'accepted_values', count(DISTINCT gr_status) FROM goods_receipts
        WHERE gr_status NOT IN ('Posted', 'Pending', 'Reversed', 'Cancelled')
        UNION ALL SELECT 'relationships', count(*) FROM invoice_lines ANTI JOIN purchase_order_lines USING (po_line_id)
        UNION ALL SELECT 'equal_rowcount', coalesce(sum(diff_count), 0) FROM ({CHECK_EQUAL_ROWCOUNT})
        UNION ALL SELECT 'equality', 2 * coalesce(max(side_rows), 0)
        FROM (SELECT count(*) AS side_rows FROM ({CHECK_TABLE_EQUALITY}) GROUP BY which_diff))"""
