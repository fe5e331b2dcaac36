from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from spendloom.operators.scd2 import OPEN_END_DATE
from spendloom.plans.dimensions import mask_personal_data
from spendloom.plans.dimensions_sql import DIM_EMPLOYEE_LOAD, DIM_VENDOR_LOAD
from spendloom.sources.extracts import Sources
from spendloom.warehouse.calendar import Calendar
from spendloom.warehouse.dimensions import (
    EMPLOYEE,
    PRODUCT,
    VENDOR,
    import_and_backfill,
    load_dimension,
    publish_masked,
)
from spendloom.warehouse.tables import AUDIT_COLUMNS, Run
from tests.awkward_sources import EXTRACT_DAYS
from tests.builders import make_df, make_sources
from tests.comparing import assert_matches_sql, connect, collect_rows

FIRST = Run("first", datetime(2024, 1, 2, 3))
SECOND = Run("second", datetime(2024, 7, 2, 3))
JANUARY, JULY = date(2024, 1, 1), date(2024, 7, 1)
VALIDITY_COLUMNS = ("effective_start", "effective_end", "is_current")


def load(warehouse, rows, run=FIRST, dimension=VENDOR):
    report = load_dimension(
        warehouse,
        dimension,
        make_sources(warehouse.spark, **{dimension.master: rows}),
        run,
    )
    return report.inserted, report.updated


def test_change_expires_current_version_and_inserts_new_version(warehouse):
    other_vendor = {"vendor_id": 2, "vendor_code": "V2"}
    assert load(warehouse, [{}, other_vendor]) == (2, 0)
    july_rows = [{"city": "Southby"}, {"vendor_id": 3, "vendor_code": "A3"}]
    assert load(
        warehouse, [row | {"extract_date": JULY} for row in july_rows], SECOND
    ) == (2, 1)
    vendor_df = warehouse.table("dim_vendor")
    assert collect_rows(
        vendor_df,
        "vendor_sk",
        "vendor_bk",
        *VALIDITY_COLUMNS,
        "dw_insert_date",
        "dw_update_date",
        "run_id",
    ) == [
        (1, "V1", JANUARY, date(2024, 6, 30), False, FIRST.time, SECOND.time, "first"),
        (2, "V2", JANUARY, OPEN_END_DATE, True, FIRST.time, FIRST.time, "first"),
        (3, "A3", JULY, OPEN_END_DATE, True, SECOND.time, SECOND.time, "second"),
        (4, "V1", JULY, OPEN_END_DATE, True, SECOND.time, SECOND.time, "second"),
    ]


@pytest.mark.parametrize(
    "next_extract",
    [
        [{}],
        [],
        [{"extract_date": JULY}],
        [{"extract_date": JULY, "country": "Eastland", "tax_id": None}],
    ],
    ids=["same extract", "empty extract", "same values", "untracked change"],
)
def test_load_without_tracked_changes_is_noop(warehouse, next_extract):
    load(warehouse, [{}])
    rows_before = collect_rows(warehouse.table("dim_vendor"))
    assert load(warehouse, next_extract, SECOND) == (0, 0)
    assert collect_rows(warehouse.table("dim_vendor")) == rows_before


def test_stored_defaults_differ_from_hash_defaults(warehouse):
    load(
        warehouse,
        [{}, {"extract_date": JULY, "gl_account": "00000"}],
        dimension=PRODUCT,
    )
    assert (
        collect_rows(warehouse.table("dim_product"), "description", "gl_account")
        == [("", "00000")] * 2
    )
    load(warehouse, [dict.fromkeys(["contact_name", "city", "country", "tax_id"])])
    assert collect_rows(
        warehouse.table("dim_vendor"), "contact_name", "city", "country", "tax_id"
    ) == [("Unknown",) * 4]


def test_row_hashes_match_legacy_database_hashes(warehouse):
    # The company and people are fictional.
    load(
        warehouse,
        [
            {
                "vendor_name": "TechEdge Solutions Inc.",
                "contact_name": "Alex Turner",
                "city": "Austin",
            }
        ],
    )
    employee = {
        "full_name": "Sarah Mitchell",
        "email": "sarah.mitchell@corp.com",
        "job_title": "CFO",
    }
    load(warehouse, [employee], dimension=EMPLOYEE)
    assert [
        warehouse.table(name).first().source_row_hash
        for name in ("dim_vendor", "dim_employee")
    ] == [
        "cc68610fc22d93e101a5feac9cfcf47828128b39da8420d5a4ddbe648e20725d",
        "a51672c03697ead85cdc62bb39c4d51651577021610bcdbbcf7dd7d9cec09c4d",
    ]


def test_incremental_loads_match_full_load(spark, warehouse, awkward_dir):
    sources = Sources.from_folder(spark, awkward_dir)
    for extract_date in ["2000-01-01", *EXTRACT_DAYS]:
        load_dimension(
            warehouse, VENDOR, sources.as_of(date.fromisoformat(extract_date)), Run()
        )
    assert_matches_sql(
        warehouse.table("dim_vendor").drop(*AUDIT_COLUMNS), DIM_VENDOR_LOAD, awkward_dir
    )


def test_backfill_matches_row_by_row_scd2(spark, warehouse, awkward_dir):
    sources = Sources.from_folder(spark, awkward_dir)
    tracked_columns = list(EMPLOYEE.attributes)
    rows = sorted(
        sources.raw(EMPLOYEE.master).collect(), key=lambda row: row.employee_id
    )
    snapshots = {
        (row.extract_date, row.employee_code): [row[name] for name in tracked_columns]
        for row in rows
    }
    history, current_versions = [], {}
    for (extract_date, code), values in sorted(snapshots.items()):
        if code in current_versions and current_versions[code][5:] != values:
            current_versions.pop(code)[3:5] = extract_date - timedelta(days=1), False
        if code not in current_versions:
            current_versions[code] = [
                len(history) + 1,
                code,
                extract_date,
                OPEN_END_DATE,
                True,
                *values,
            ]
            history.append(current_versions[code])

    load_dimension(warehouse, EMPLOYEE, sources, Run())
    actual = collect_rows(
        warehouse.table(EMPLOYEE.name),
        "employee_sk",
        "employee_bk",
        *VALIDITY_COLUMNS,
        *tracked_columns,
    )
    assert actual == list(map(tuple, history))


def test_interrupted_load_commits_neither_expiry_nor_insert(
    warehouse, stop_before_publishing
):
    load(warehouse, [{}])
    changed_rows = [{"extract_date": JULY, "city": "Southby"}]
    stop_before_publishing("dim_vendor")
    with pytest.raises(InterruptedError):
        load(warehouse, changed_rows, SECOND)
    assert collect_rows(warehouse.table("dim_vendor"), *VALIDITY_COLUMNS) == [
        (JANUARY, OPEN_END_DATE, True)
    ]
    assert load(warehouse, changed_rows, SECOND) == (1, 1)


def test_imported_history_is_backfilled_with_single_effective_date(spark, warehouse):
    unhashed_vendor = {"vendor_id": 2, "vendor_code": "V2"}
    load(warehouse, [{}, unhashed_vendor])
    legacy_df = (
        warehouse.table("dim_vendor")
        .drop(*AUDIT_COLUMNS)
        .withColumns(
            {
                "vendor_sk": expr("vendor_sk * 10"),
                "source_row_hash": expr("if(vendor_sk = 1, source_row_hash, NULL)"),
            }
        )
    )
    backfill_rows = [
        {"city": "Ignored, since this extract is already loaded"},
        {"extract_date": "2024-03-01", "city": "Southby"},
        {"extract_date": "2024-04-01"},
        unhashed_vendor | {"extract_date": "2024-04-01", "city": "Southby"},
    ]
    history_df = import_and_backfill(
        warehouse,
        VENDOR,
        legacy_df,
        JANUARY,
        make_sources(spark, vendor_master=backfill_rows),
        JULY,
    )
    assert collect_rows(history_df, "vendor_sk", "city", *VALIDITY_COLUMNS) == [
        (10, "Northby", JANUARY, date(2024, 6, 30), False),
        (20, "Northby", JANUARY, OPEN_END_DATE, True),
        (21, "Southby", JULY, date(2024, 6, 30), False),
        (22, "Northby", JULY, OPEN_END_DATE, True),
    ]


def test_import_rejects_history_with_two_current_versions(spark, warehouse):
    load(warehouse, [{}, {"extract_date": JULY, "city": "Southby"}])
    legacy_df = warehouse.table("dim_vendor").withColumn("is_current", lit(True))
    with pytest.raises(ValueError, match="2 current versions of 'V1'"):
        import_and_backfill(
            warehouse, VENDOR, legacy_df, JULY, make_sources(spark), JULY
        )


def test_key_with_only_expired_versions_gets_new_version(spark, warehouse):
    load(warehouse, [{}])
    expiry_columns = {"is_current": lit(False), "effective_end": lit(JANUARY)}
    legacy_df = warehouse.table("dim_vendor").withColumns(expiry_columns)
    unchanged_sources = make_sources(spark, vendor_master=[{"extract_date": JULY}])
    history_df = import_and_backfill(
        warehouse, VENDOR, legacy_df, JANUARY, unchanged_sources, JULY
    )
    assert collect_rows(history_df, *VALIDITY_COLUMNS) == [
        (JANUARY, JANUARY, False),
        (JULY, OPEN_END_DATE, True),
    ]


def test_masking_changes_only_pii_columns(warehouse):
    load(warehouse, [{}])
    masked_df = warehouse.read(publish_masked(warehouse, VENDOR))
    original_df = warehouse.table("dim_vendor")
    assert collect_rows(masked_df, *VENDOR.personal) == [("*** ****", "**-*****")]
    assert collect_rows(masked_df.drop(*VENDOR.personal)) == collect_rows(
        original_df.drop(*VENDOR.personal)
    )


def test_every_version_is_masked_consistently(spark, awkward_dir):
    originals = connect(awkward_dir).sql(
        f"""SELECT 'dim_employee', employee_sk, full_name, email FROM ({DIM_EMPLOYEE_LOAD})
        UNION ALL SELECT 'dim_vendor', vendor_sk, contact_name, tax_id FROM ({DIM_VENDOR_LOAD}) ORDER BY ALL"""
    )
    masked_df = mask_personal_data(spark, awkward_dir)
    masked_rows = collect_rows(
        masked_df, "dimension", "surrogate_key", "masked_name", "masked_identifier"
    )
    masks_by_value = {}
    for original_row, masked_row in zip(originals.fetchall(), masked_rows, strict=True):
        assert original_row[:2] == masked_row[:2]
        for value, mask in zip(original_row[2:], masked_row[2:]):
            assert masks_by_value.setdefault(value, mask) == mask and not any(
                map(str.isalnum, mask)
            )


def test_date_dimension_matches_python_datetime(spark, warehouse):
    dates_df = Calendar(holidays={date(2024, 7, 4): "Founders' Day"}).days(spark)
    assert dates_df.dtypes == warehouse.table("dim_date").dtypes
    rows = collect_rows(dates_df)
    assert len(rows) == 4018
    for row in rows:
        day = row[1]
        quarter = (day.month + 2) // 3
        holiday = "Founders' Day" if day == date(2024, 7, 4) else None
        assert row == (
            *(
                int(f"{day:%Y%m%d}"),
                day,
                f"{day:%A}",
                day.isoweekday() % 7 + 1,
                day.day,
                int(f"{day:%j}"),
            ),
            *(
                day.isocalendar().week,
                day.month,
                f"{day:%B}",
                f"{day:%b}",
                quarter,
                f"Q{quarter}",
                day.year,
            ),
            *(
                int(f"{day:%Y%m}"),
                day.year,
                quarter,
                day.month,
                day.weekday() > 4,
                bool(holiday),
                holiday,
            ),
        )


def test_fiscal_year_start_month_is_configurable(spark):
    calendar = Calendar(date(2024, 6, 30), JULY, fiscal_start_month=7)
    periods = collect_rows(
        calendar.days(spark), "fiscal_year", "fiscal_quarter", "fiscal_month"
    )
    assert periods == [(2024, 4, 12), (2025, 1, 1)]
    date_keys_df = make_df(
        spark, "day date", "2024-06-29", "2024-06-30", "2024-07-02", None
    ).select(calendar.key("day"))
    assert [key for (key,) in date_keys_df.collect()] == [0, 20240630, 0, 0]
