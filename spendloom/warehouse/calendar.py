"""The date dimension and the date keys that fact tables use to reference it."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, when

from spendloom.functions.common import ColumnOrName, as_column
from spendloom.functions.dates import date_key, month_key
from spendloom.operators.series import date_spine
from spendloom.sources.files import create_literal_df

UNKNOWN_DATE = 0


@dataclass(frozen=True)
class Calendar:
    """A date range from ``first_day`` to ``last_day`` inclusive, with named ``holidays``.

    A fiscal year starts in ``fiscal_start_month`` and is named after the calendar year in which it ends.
    """

    first_day: date = date(2020, 1, 1)
    last_day: date = date(2030, 12, 31)
    fiscal_start_month: int = 1
    holidays: Mapping[date, str] = field(default_factory=dict)

    def __post_init__(self):
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError(f"no month has the number {self.fiscal_start_month}")

    def to_notes(self) -> dict[str, Any]:
        """Serialize the calendar to JSON-compatible metadata to store with the date dimension."""
        holidays = {day.isoformat(): name for day, name in self.holidays.items()}
        date_range = [self.first_day.isoformat(), self.last_day.isoformat()]
        return {
            "span": date_range,
            "fiscal_start_month": self.fiscal_start_month,
            "holidays": holidays,
        }

    @classmethod
    def from_notes(cls, notes: Mapping[str, Any]) -> "Calendar":
        """Deserialize a calendar from the output of :meth:`to_notes`."""
        holidays = {
            date.fromisoformat(day): name for day, name in notes["holidays"].items()
        }
        return cls(
            *map(date.fromisoformat, notes["span"]),
            notes["fiscal_start_month"],
            holidays,
        )

    def key(self, date_col: ColumnOrName) -> Column:
        """Return the yyyymmdd date key, or ``UNKNOWN_DATE`` if the date is null or outside the calendar.

        The calendar has no gaps, so a range check avoids a dimension join for each date column.
        """
        in_range = as_column(date_col).between(self.first_day, self.last_day)
        return when(in_range, date_key(date_col)).otherwise(UNKNOWN_DATE)

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension. Sunday is day 1 of the week; week numbers follow ISO 8601."""
        dates = date_spine(
            spark, "day", self.first_day, self.last_day + timedelta(days=1), "full_date"
        )
        holidays = (
            {"full_date": day, "holiday_name": name}
            for day, name in self.holidays.items()
        )
        dates = dates.join(
            create_literal_df(spark, holidays, "full_date date, holiday_name string"),
            "full_date",
            "left",
        )
        derived_cols = {
            "date_sk": date_key("full_date"),
            "calendar_year_month": month_key("full_date"),
            "fiscal_date": add_months("full_date", (13 - self.fiscal_start_month) % 12),
        }
        return dates.withColumns(derived_cols).selectExpr(
            "date_sk",
            "full_date",
            "date_format(full_date, 'EEEE') AS day_name",
            "smallint(dayofweek(full_date)) AS day_of_week",
            "smallint(dayofmonth(full_date)) AS day_of_month",
            "smallint(dayofyear(full_date)) AS day_of_year",
            "smallint(weekofyear(full_date)) AS week_of_year",
            "smallint(month(full_date)) AS month_number",
            "date_format(full_date, 'MMMM') AS month_name",
            "date_format(full_date, 'MMM') AS month_short",
            "smallint(quarter(full_date)) AS calendar_quarter",
            "concat('Q', quarter(full_date)) AS calendar_quarter_name",
            "smallint(year(full_date)) AS calendar_year",
            "calendar_year_month",
            "smallint(year(fiscal_date)) AS fiscal_year",
            "smallint(quarter(fiscal_date)) AS fiscal_quarter",
            "smallint(month(fiscal_date)) AS fiscal_month",
            "dayofweek(full_date) IN (1, 7) AS is_weekend",
            "holiday_name IS NOT NULL AS is_holiday",
            "holiday_name",
        )
