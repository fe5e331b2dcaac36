"""Date arithmetic on timezone-naive values. Results are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    floor,
    lit,
    make_date,
    month,
    nullif,
    timestamp_add,
    year,
)

from spendloom.functions.common import ColumnOrName, as_column

SECONDS_PER_UNIT = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def validate_time_unit(unit: str) -> None:
    """Raise ``ValueError`` if the time unit is unsupported."""
    if unit not in SECONDS_PER_UNIT and unit not in MONTHS_PER_UNIT:
        raise ValueError(
            f"unit must be one of {[*SECONDS_PER_UNIT, *MONTHS_PER_UNIT]}, not {unit!r}"
        )


def to_naive_utc(value: date) -> datetime:
    """Convert to a naive datetime. Dates become midnight and timezone-aware datetimes are converted to UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat()}'")


def add_periods(timestamp: ColumnOrName, count: Column | int, unit: str) -> Column:
    """Add ``count`` units to ``timestamp``, clamping to the last day of the target month if needed."""
    validate_time_unit(unit)
    return timestamp_add(unit, lit(count), as_column(timestamp).cast("timestamp_ntz"))


def periods_since(start: date, timestamp: ColumnOrName, unit: str) -> Column:
    """Return the number of complete units from ``start`` to ``timestamp``, which must not precede ``start``."""
    validate_time_unit(unit)
    origin = timestamp_literal(start)
    timestamp = as_column(timestamp).cast("timestamp_ntz")
    if unit in SECONDS_PER_UNIT:
        return floor((timestamp - origin).cast("bigint") / SECONDS_PER_UNIT[unit])
    months = (year(timestamp) - start.year) * 12 + month(timestamp) - start.month
    partial_month = (add_periods(origin, months, "month") > timestamp).cast("int")
    return floor((months - partial_month) / MONTHS_PER_UNIT[unit])


def start_of_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight."""
    return as_column(timestamp).cast("date").cast("timestamp_ntz")


def month_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyymm integer key."""
    return year(date_col) * 100 + month(date_col)


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return month_key(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a yyyymmdd integer key to a date. Returns null for 0."""
    key = nullif(key, lit(0))
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )
