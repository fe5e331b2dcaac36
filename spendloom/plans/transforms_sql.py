"""DuckDB SQL for the transform queries."""

from spendloom.plans.dimensions_sql import source_ctes, with_ctes


def _slugify_sql(expr: str) -> str:
    # Unicode lowercases the dotted capital I to an i plus a combining dot, and slugifying removes the dot.
    normalised = f"regexp_replace(lower(replace({expr}, 'İ', 'i')), '[ -]+', '_', 'g')"
    return f"regexp_replace(regexp_replace({normalised}, '[^a-z0-9_]', '', 'g'), '^([0-9])', '_\\1')"


def _url_parameter_sql(name: str) -> str:
    return f"nullif(string_split(string_split(url, '{name}=')[2], '&')[1], '')"


def _surrogate_key_sql(null_marker: str) -> str:
    key_columns = ("requisition_id", "line_number", "suggested_vendor_id", "notes")
    return (
        "md5("
        + " || '-' || ".join(
            f"coalesce({column}::VARCHAR, '{null_marker}')" for column in key_columns
        )
        + ")"
    )


UNION_UNLIKE_TABLES = """
    SELECT * EXCLUDE (notes) REPLACE (line_number::VARCHAR AS line_number) FROM (
        SELECT 'requisition_lines' AS source_relation, * FROM requisition_lines
        UNION ALL BY NAME SELECT 'purchase_order_lines' AS source_relation, * FROM purchase_order_lines
        UNION ALL BY NAME SELECT 'goods_receipt_lines' AS source_relation, * FROM goods_receipt_lines
        UNION ALL BY NAME SELECT 'invoice_lines' AS source_relation, * FROM invoice_lines)"""

SELECT_ALL_EXCEPT = r"""
    SELECT COLUMNS('.+') AS "src_\0_raw"
    FROM (SELECT * EXCLUDE (contact_name, email, phone, address, tax_id) FROM vendor_master)"""

EMPTY_TEXT_TO_NULL = r"""
    SELECT item_id, nullif(COLUMNS(* EXCLUDE (item_id, is_active, created_at, extract_date)), '') AS "\0",
        is_active, created_at, extract_date
    FROM item_master"""

DEDUPLICATE_LATEST = """
    SELECT DISTINCT * FROM purchase_orders QUALIFY updated_at = max(updated_at) OVER (PARTITION BY po_id)"""

HASHED_SURROGATE_KEY = f"""
    SELECT requisition_line_id, {_surrogate_key_sql("_surrogate_key_null_")} AS row_key, {_surrogate_key_sql("")} AS legacy_key
    FROM requisition_lines"""

GROUP_BY_LEADING_COLUMNS = f"""
    SELECT cost_center_id, po_status, payment_terms, count(*) AS order_count, sum(total_amount) AS total_amount
    FROM ({DEDUPLICATE_LATEST}) GROUP BY 1, 2, 3"""

TOP_COLUMN_VALUES = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, suggested_vendor_id NULLS FIRST))::INT AS value_rank,
        suggested_vendor_id, count(*) AS row_count
    FROM requisition_lines GROUP BY suggested_vendor_id QUALIFY value_rank <= 50"""

SINGLE_VALUE_WITH_DEFAULT = """
    SELECT probe, probe_value, (SELECT count(*) FROM invoices WHERE updated_at > probe_value) AS newer_rows
    FROM (SELECT probe, coalesce((SELECT max(updated_at) FROM invoices WHERE invoice_status = status), fallback)
              AS probe_value
          FROM (VALUES ('last_paid', 'Paid', TIMESTAMP '1970-01-01'), ('last_void', 'Void', TIMESTAMP '1970-01-01'),
                       ('max_void', 'Void', NULL)) probes(probe, status, fallback))"""

_STATUSES = ("Pending", "Approved", "Disputed", "Paid")
_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (invoice_status = '{status}') AS n_{status.lower()}"
    for status in _STATUSES
)
_STATUS_AMOUNTS = ", ".join(
    f"coalesce(sum(total_amount_claimed) FILTER (invoice_status = '{status}'), 0) AS {status.lower()}_amount"
    for status in _STATUSES
)

PIVOT_INVOICE_STATUS = with_ctes(
    source_ctes("invoices"),
    f"""SELECT vendor_id, {_STATUS_COUNTS}, {_STATUS_AMOUNTS},
        count(DISTINCT po_id) FILTER (invoice_status = 'Disputed') AS disputed_orders,
        count(*) FILTER (invoice_status <> 'Paid') AS n_not_paid
    FROM latest_invoices GROUP BY vendor_id""",
)

PIVOT_DISCOVERED_VALUES = f"""
    WITH named AS (SELECT ordered_by_id, {_slugify_sql("'status ' || po_status")} AS own_name FROM ({DEDUPLICATE_LATEST}))
    SELECT ordered_by_id, column_name, count(*) FILTER (own_name = column_name) AS order_count
    FROM (SELECT *, unnest((SELECT list(DISTINCT own_name) FROM named)) AS column_name FROM named) GROUP BY ALL"""

UNPIVOT_ITEM_ATTRIBUTES = """
    SELECT item_id, extract_date, field_name, field_value
    FROM (SELECT * REPLACE (is_active::VARCHAR AS is_active) FROM item_master)
    UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (
        item_code, item_name, description, unit_of_measure, item_category, accounting_type, gl_account, is_active))"""

DATE_SPINE_RECEIPTS = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, period_start, count(gr_id) AS receipts
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 {grain}) periods(period_start)
    LEFT JOIN goods_receipts ON date_trunc('{grain}', created_at) = period_start GROUP BY period_start"""
    for grain in ("hour", "day", "month")
)

NUMBER_SERIES_MISSING_LINES = """
    SELECT po_id, line_number::INT AS missing_line_number, highest::INT AS highest_line_number
    FROM (SELECT po_id, max(line_number) AS highest, unnest(generate_series(1, highest)) AS line_number
          FROM purchase_order_lines GROUP BY po_id)
    ANTI JOIN purchase_order_lines USING (po_id, line_number)"""

SAFE_ARITHMETIC = """
    SELECT po_line_id, (received + invoiced)::DECIMAL(11,3) AS counter_sum,
        (quantity - received)::DECIMAL(11,3) AS open_quantity,
        (received - invoiced)::DECIMAL(11,3) AS unbilled_quantity,
        quantity_received / nullif(quantity, 0) AS received_share,
        quantity_invoiced / nullif(quantity_received, 0) AS billed_share
    FROM (SELECT *, coalesce(quantity_received, 0) AS received, coalesce(quantity_invoiced, 0) AS invoiced
          FROM purchase_order_lines)"""

PRICE_HISTOGRAM = """
    SELECT len([edge FOR edge IN generate_series(10, 1010, 25) IF edge <= invoiced_unit_price])::INT AS bucket,
        count(*) AS line_count, min(invoiced_unit_price) AS min_price, max(invoiced_unit_price) AS max_price
    FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1"""

VENDOR_NEAREST_LOCATION = with_ctes(
    [
        *source_ctes("vendor_master"),
        """distances AS (
            SELECT vendor_id, location_sk, location_bk,
                sin(radians(site.latitude - firm.latitude) / 2) ^ 2 + cos(radians(firm.latitude))
                    * cos(radians(site.latitude)) * sin(radians(site.longitude - firm.longitude) / 2) ^ 2 AS share,
                asin(least(sqrt(share), 1)) * 7922 AS distance_mi
            FROM latest_vendor_master firm JOIN dim_location site ON is_current
            WHERE abs(firm.latitude) <= 90 AND abs(firm.longitude) <= 180
                AND abs(site.latitude) <= 90 AND abs(site.longitude) <= 180)""",
    ],
    """SELECT vendor_id, location_sk, location_bk, distance_mi, distance_mi * 1.60934 AS distance_km
    FROM latest_vendor_master LEFT JOIN distances USING (vendor_id)
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY distance_mi, location_sk) = 1""",
)

URL_PARTS = f"""
    SELECT page_id,
        regexp_extract(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '^[^/?]*')
            AS host,
        if(regexp_matches(address, '[/?]'), regexp_extract(address, '/([^?]*)', 1), address) AS path,
        {_url_parameter_sql("utm_source")} AS utm_source, {_url_parameter_sql("page")} AS page_parameter
    FROM (SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS address FROM pages)"""

URL_TRAFFIC_ROLLUP = f"""
    SELECT host, utm_source, count(*) AS page_count, count(DISTINCT path) AS path_count
    FROM ({URL_PARTS}) GROUP BY ALL"""

SLUGIFY_NAMES = f"""
    SELECT vendor_name, slug, count(*) OVER (PARTITION BY slug) AS names_with_slug
    FROM (SELECT DISTINCT vendor_name, {_slugify_sql("vendor_name")} AS slug FROM vendor_master)"""
