"""DuckDB SQL for the end-to-end warehouse queries, with one SELECT per table, test or check."""

from collections.abc import Iterable

from spendloom.plans.dimensions_sql import history_ctes, source_ctes, with_ctes
from spendloom.plans.facts_sql import LINE_IDS, RUNS, written_rows_sql, star_ctes
from spendloom.sources.schemas import EXTRACTS
from spendloom.warehouse.audit import BUSINESS_KEYS
from spendloom.warehouse.data_tests import DATA_TESTS
from spendloom.warehouse.facts import FACTS
from spendloom.warehouse.tables import AUDIT_COLUMNS, get_surrogate_key_column


def _union_all_sql(queries: Iterable[str], columns: str) -> str:
    return f"SELECT * FROM ({' UNION ALL '.join(queries)}) results({columns})"


def _table_summary_queries() -> Iterable[str]:
    yield "SELECT 'dim_date', count(*), NULL, NULL, NULL FROM dim_date"
    for table in BUSINESS_KEYS:
        yield f"SELECT '{table}', count(*), count(*) FILTER (is_current), NULL, NULL FROM {table}"
    for fact in FACTS:
        date_keys = ", ".join(
            key
            for key, dimension in fact.foreign_keys.items()
            if dimension == "dim_date"
        )
        non_date_keys = ", ".join(
            key
            for key, dimension in fact.foreign_keys.items()
            if dimension != "dim_date"
        )
        yield f"""SELECT '{fact.name}', count(*), NULL, count(*) FILTER (0 IN ({date_keys}) OR -1 IN ({non_date_keys})),
            coalesce(sum({fact.control_measure}), 0)::DECIMAL(38,3) FROM {fact.name}"""


def _run_count_queries() -> Iterable[str]:
    for run, (cutoff, previous_cutoff) in RUNS.items():
        until = f"DATE '{cutoff or 'infinity'}'"
        since = f"DATE '{previous_cutoff}'"
        for table in ("dim_vendor", "dim_product", "dim_employee"):
            yield f"""SELECT {run}, '{table}', count(*) FILTER (effective_start > {since}),
                count(*) FILTER (NOT is_current AND effective_end >= {since} AND effective_end < {until}), count(*)
                FROM {table} WHERE effective_start <= {until}"""
        for fact in LINE_IDS:
            yield f"""SELECT {run}, '{fact}', count(*) FILTER (load_run = {run} AND is_first),
                count(*) FILTER (load_run = {run} AND NOT is_first), count(*) FILTER (load_run <= {run} AND is_first)
                FROM writes_to_{fact}"""


def _fact_write_ctes() -> Iterable[str]:
    for fact, line_id in LINE_IDS.items():
        yield f"""writes_to_{fact} AS MATERIALIZED (
            SELECT load_run, load_run = min(load_run) OVER (PARTITION BY {line_id}) AS is_first
            FROM ({written_rows_sql(fact)}))"""


def _ingest_count_queries() -> Iterable[str]:
    for table, source in EXTRACTS.items():
        foreign_keys = source.requires.items()
        fk_checks = (
            f"{column} IN (SELECT {EXTRACTS[parent].id_column} FROM {parent})"
            for column, parent in foreign_keys
        )
        is_valid = " AND ".join(fk_checks) or "true"
        total_count = f"(SELECT count(*) FROM {table})"
        distinct_count = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
        yield f"""SELECT '{table}', {total_count}, {total_count} - {distinct_count}, {distinct_count} - count(*),
            count(*) FILTER (NOT intact), count(*) FILTER (intact)
            FROM (SELECT {is_valid} AS intact FROM latest_{table})"""


def _data_test_queries() -> Iterable[str]:
    def build_test_query(
        table: str, test_name: str, column: str, failing_rows: str
    ) -> str:
        return f"SELECT '{table}', '{test_name}', '{column}', count(*), if(count(*) = 0, 'pass', 'fail') FROM {failing_rows}"

    for table, tests in DATA_TESTS.items():
        for column in tests.not_null:
            row_filter = tests.not_null_where.get(column, "true")
            is_null = "false" if column in AUDIT_COLUMNS else f"{column} IS NULL"
            yield build_test_query(
                table, "not_null", column, f"{table} WHERE {is_null} AND {row_filter}"
            )
        for column in tests.unique:
            yield build_test_query(
                table,
                "unique",
                column,
                f"(SELECT 1 FROM {table} GROUP BY {column} HAVING count(*) > 1)",
            )
        for column, values in tests.accepted_values.items():
            invalid_values = f"(SELECT DISTINCT {column} FROM {table} WHERE {column} NOT IN {list(values)})"
            yield build_test_query(table, "accepted_values", column, invalid_values)
        for column, parent in tests.relationships.items():
            parent_keys = f"SELECT {parent.column} FROM {parent.table}"
            valid_keys = " UNION ALL SELECT ".join(
                [parent_keys, *map(str, parent.ignored)]
            )
            yield build_test_query(
                table,
                "relationships",
                column,
                f"{table} WHERE {column} NOT IN ({valid_keys})",
            )


def _key_audit_queries() -> Iterable[str]:
    for fact in FACTS:
        for column, dimension in fact.foreign_keys.items():
            yield f"""SELECT '{fact.name}', '{column}', count(*) FROM {fact.name}
                WHERE {column} NOT IN (SELECT {get_surrogate_key_column(dimension)} FROM {dimension})"""
        yield f"""SELECT '{fact.name}', 'natural_key', count(*)
            FROM (SELECT 1 FROM {fact.name} GROUP BY {", ".join(fact.natural_key)} HAVING count(*) > 1)"""
    for table, bk_column in BUSINESS_KEYS.items():
        sk_column = get_surrogate_key_column(table)
        yield f"""SELECT '{table}', 'one_current', count(*)
            FROM (SELECT 1 FROM {table} GROUP BY {bk_column} HAVING count(*) FILTER (is_current) <> 1)"""
        yield f"""SELECT '{table}', 'version_ranges', count(DISTINCT {bk_column}) FROM {table} a JOIN {table} b USING ({bk_column})
            WHERE a.effective_end < a.effective_start
                OR (a.{sk_column} <> b.{sk_column} AND b.effective_start BETWEEN a.effective_start AND a.effective_end)"""


WAREHOUSE_FULL_LOAD = with_ctes(
    star_ctes(),
    _union_all_sql(
        _table_summary_queries(),
        "table_name, row_count, current_rows, unresolved_rows, control_total",
    ),
)

WAREHOUSE_INCREMENTAL_RUN = with_ctes(
    [*_fact_write_ctes(), *history_ctes("vendor", "product", "employee")],
    _union_all_sql(
        _run_count_queries(), "load_run, table_name, inserted, updated, row_count"
    ),
)

SOURCE_INGEST = with_ctes(
    source_ctes(*EXTRACTS),
    _union_all_sql(
        _ingest_count_queries(),
        "table_name, rows_read, repeated_rows, superseded_rows, quarantined_rows, staged_rows",
    ),
)

WAREHOUSE_DATA_TESTS = with_ctes(
    star_ctes(),
    _union_all_sql(
        _data_test_queries(), "table_name, test_name, column_name, failures, status"
    ),
)

WAREHOUSE_KEY_AUDIT = with_ctes(
    star_ctes(),
    _union_all_sql(_key_audit_queries(), "table_name, check_name, failures"),
)

CHECK_BUSINESS_KEY_LINKS = with_ctes(
    star_ctes(),
    _union_all_sql(
        (
            f"""SELECT '{table}', '{column}', {column}, count(*) FROM {table} ANTI JOIN {parent_table} USING ({column})
            WHERE {column} IS NOT NULL AND {row_filter} GROUP BY ALL"""
            for table, column, row_filter, parent_table in [
                ("fact_receipt", "po_bk", "true", "fact_purchase_order"),
                ("fact_invoice", "po_bk", "true", "fact_purchase_order"),
                ("fact_purchase_order", "requisition_bk", "true", "fact_requisition"),
                (
                    "dim_vendor",
                    "vendor_bk",
                    "is_current",
                    """(SELECT vendor_code AS vendor_bk FROM vendor_master
                    QUALIFY extract_date = max(extract_date) OVER ())""",
                ),
            ]
        ),
        "table_name, column_name, missing_value, row_count",
    ),
)

SOURCE_TO_FACT_RECONCILIATION = with_ctes(
    [
        *star_ctes(),
        """traced(table_name, outcome, quantity, price) AS (
            SELECT 'fact_requisition', CASE WHEN requested_by_id IS NULL THEN 'no_requisition'
                WHEN employee_id IS NULL THEN 'no_requester' WHEN product_sk IS NULL THEN 'no_item' END,
                quantity, estimated_unit_price
            FROM requisition_lines LEFT JOIN latest_requisitions USING (requisition_id)
            LEFT JOIN staff ON employee_id = requested_by_id LEFT JOIN items USING (item_id)
            UNION ALL SELECT 'fact_purchase_order', CASE WHEN po_number IS NULL THEN 'no_order'
                WHEN vendor_sk IS NULL THEN 'no_vendor' WHEN product_sk IS NULL THEN 'no_item'
                WHEN employee_id IS NULL THEN 'no_buyer' END, quantity, agreed_unit_price
            FROM purchase_order_lines LEFT JOIN latest_purchase_orders USING (po_id) LEFT JOIN items USING (item_id)
            LEFT JOIN vendors USING (vendor_id) LEFT JOIN staff ON employee_id = ordered_by_id
            UNION ALL SELECT 'fact_receipt', CASE WHEN gr_status IS NULL THEN 'no_receipt'
                WHEN gr_status <> 'Posted' THEN 'not_posted' WHEN line.po_id IS NULL THEN 'no_order_line'
                WHEN po_number IS NULL THEN 'no_order' WHEN vendor_sk IS NULL THEN 'no_vendor'
                WHEN product_sk IS NULL THEN 'no_item' WHEN employee_id IS NULL THEN 'no_receiver' END,
                scan.quantity_received, NULL
            FROM latest_goods_receipt_lines scan LEFT JOIN goods_receipts USING (gr_id)
            LEFT JOIN purchase_order_lines line USING (po_line_id) LEFT JOIN items USING (item_id)
            LEFT JOIN latest_purchase_orders head ON head.po_id = line.po_id LEFT JOIN vendors USING (vendor_id)
            LEFT JOIN staff ON employee_id = received_by_id
            UNION ALL SELECT 'fact_invoice', CASE WHEN invoice_number IS NULL THEN 'no_invoice'
                WHEN line.po_id IS NULL THEN 'no_order_line'
                WHEN line.po_id NOT IN (SELECT po_id FROM purchase_orders) THEN 'no_order'
                WHEN vendor_sk IS NULL THEN 'no_vendor' WHEN product_sk IS NULL THEN 'no_item' END,
                quantity_billed, invoiced_unit_price
            FROM latest_invoice_lines LEFT JOIN latest_invoices USING (invoice_id) LEFT JOIN items USING (item_id)
            LEFT JOIN vendors USING (vendor_id) LEFT JOIN purchase_order_lines line USING (po_line_id))""",
    ],
    """SELECT table_name, coalesce(outcome, 'loaded') AS outcome, count(*) AS line_count,
        coalesce(sum(if(price IS NULL, quantity, try_cast(round(quantity::DECIMAL(19,3) * price, 2) AS DECIMAL(18,2)))),
            0)::DECIMAL(38,3) AS control_total
    FROM traced GROUP BY ALL""",
)
