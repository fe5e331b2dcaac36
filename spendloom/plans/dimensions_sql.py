"""DuckDB SQL equivalents of the dimension queries, plus CTEs shared with other queries.

DuckDB can't encode text as UTF-16, so the row hash input is encoded manually from Unicode code points.
"""

from spendloom.sources.schemas import EXTRACTS

# Per dimension: (source table, id column, business key, stored attributes, change-tracking expressions).
_SCD2_SPECS = {
    "vendor": (
        "vendor_master",
        "vendor_id",
        "vendor_code",
        """vendor_name, coalesce(contact_name, 'Unknown') AS contact_name, coalesce(city, 'Unknown') AS city,
        coalesce(country, 'Unknown') AS country, coalesce(tax_id, 'Unknown') AS tax_id, payment_terms,
        vendor_status""",
        "vendor_name, coalesce(contact_name, ''), coalesce(city, ''), payment_terms, vendor_status",
    ),
    "product": (
        "item_master",
        "item_id",
        "item_code",
        """item_name AS product_name, coalesce(description, '') AS description, unit_of_measure,
        item_category AS category, accounting_type, coalesce(gl_account, '00000') AS gl_account""",
        """item_name, coalesce(description, ''), unit_of_measure, item_category, accounting_type,
        coalesce(gl_account, '')""",
    ),
    "employee": (
        "employee_master",
        "employee_id",
        "employee_code",
        "full_name, email, department, job_title, is_active",
        "full_name, email, department, job_title, CASE WHEN is_active THEN '1' ELSE '0' END",
    ),
}

_ROW_HASH_SQL = """sha256(unhex(array_to_string([
    printf('%02x%02x', unit & 255, unit >> 8) FOR unit IN flatten([
        CASE WHEN point < 65536 THEN [point] ELSE [55296 + ((point - 65536) >> 10), 56320 + (point & 1023)] END
        FOR point IN [unicode(letter) FOR letter IN string_split(tracked, '')]])], '')))"""


def with_ctes(ctes: list[str], select: str) -> str:
    """Build a SQL statement from a list of CTEs and a final SELECT."""
    return "WITH " + ",\n".join(ctes) + "\n" + select


def source_ctes(*names: str, cutoff: str | None = None) -> list[str]:
    """Build the ``seen_<source>`` (rows as of ``cutoff``) and ``latest_<source>`` (deduplicated by id) CTEs."""
    ctes = []
    for name in names:
        source = EXTRACTS[name]
        where_clause = (
            f"WHERE {source.arrival} <= TIMESTAMP '{cutoff}'"
            if cutoff and source.arrival
            else ""
        )
        order_by_clause = f"ORDER BY {source.version} DESC" if source.version else ""
        ctes.append(f"seen_{name} AS (SELECT * FROM {name} {where_clause})")
        ctes.append(
            f"""latest_{name} AS (SELECT * FROM seen_{name}
            QUALIFY row_number() OVER (PARTITION BY {source.id_column} {order_by_clause}) = 1)"""
        )
    return ctes


def history_ctes(*kinds: str, cutoff: str | None = None) -> list[str]:
    """Build the source CTEs, ``<kind>_states`` (one row per business key and extract) and SCD2 ``dim_<kind>``."""
    ctes = []
    for kind in kinds:
        source_table, id_column, key_column, attributes, tracked_exprs = _SCD2_SPECS[
            kind
        ]
        ctes += source_ctes(source_table, cutoff=cutoff)
        ctes.append(
            f"""{kind}_states AS (
                SELECT *, lag(tracked) OVER (PARTITION BY {key_column} ORDER BY extract_date) AS tracked_before
                FROM (SELECT *, concat_ws('|', {tracked_exprs}) AS tracked FROM seen_{source_table}
                      QUALIFY row_number() OVER (PARTITION BY {key_column}, extract_date ORDER BY {id_column} DESC) = 1))"""
        )
        ctes.append(f"""dim_{kind} AS (
                SELECT row_number() OVER (ORDER BY extract_date, {key_column}) AS {kind}_sk, {key_column} AS {kind}_bk,
                    {attributes}, extract_date AS effective_start,
                    coalesce(lead(extract_date) OVER later - 1, DATE '9999-12-31') AS effective_end,
                    lead(extract_date) OVER later IS NULL AS is_current, {_ROW_HASH_SQL} AS source_row_hash
                FROM {kind}_states WHERE tracked IS DISTINCT FROM tracked_before
                WINDOW later AS (PARTITION BY {key_column} ORDER BY extract_date))""")
    return ctes


def _extract_counts_sql(kind: str) -> str:
    return f"""
        SELECT 'dim_{kind}' AS dimension, extract_date, source_codes, inserted, expired,
            source_codes - inserted AS unchanged, current_rows - source_codes AS absent, current_rows
        FROM (SELECT extract_date, count(*) AS source_codes FROM {kind}_states GROUP BY ALL),
        LATERAL (SELECT count(*) FILTER (effective_start = extract_date) AS inserted,
                    count(*) FILTER (effective_end = extract_date - 1 AND NOT is_current) AS expired,
                    count(*) FILTER (extract_date BETWEEN effective_start AND effective_end) AS current_rows
                 FROM dim_{kind})"""


DIM_VENDOR_LOAD = with_ctes(history_ctes("vendor"), "SELECT * FROM dim_vendor")
DIM_PRODUCT_LOAD = with_ctes(history_ctes("product"), "SELECT * FROM dim_product")
DIM_EMPLOYEE_LOAD = with_ctes(history_ctes("employee"), "SELECT * FROM dim_employee")
DIM_LOAD_COUNTS = with_ctes(
    history_ctes(*_SCD2_SPECS),
    " UNION ALL ".join(map(_extract_counts_sql, _SCD2_SPECS)),
)
