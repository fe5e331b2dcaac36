"""Schema-driven projections. Column names are matched case-insensitively."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType

from spendloom.functions.hashing import redact


class ColumnMismatchError(ValueError):
    """Raised when a DataFrame's columns don't match the expected columns."""


def quoted(name: str) -> str:
    """Backtick-quote an identifier so it isn't parsed as a nested field or an expression."""
    return "`" + name.replace("`", "``") + "`"


def filter_column_names(
    names: Iterable[str], include: Iterable[str] = (), exclude: Iterable[str] = ()
) -> list[str]:
    """Filter column names by either ``include`` or ``exclude``, preserving the input order."""
    included = _lowercase_names(include)
    excluded = _lowercase_names(exclude)
    if included and excluded:
        raise ValueError("give columns to include or columns to exclude, not both")
    if included:
        return [name for name in names if name.lower() in included]
    return [name for name in names if name.lower() not in excluded]


def diff_column_names(
    actual: Iterable[str], expected: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Compare actual and expected column names and return ``(missing, extra)``."""
    actual, expected = list(actual), list(expected)
    return filter_column_names(expected, exclude=actual), filter_column_names(
        actual, exclude=expected
    )


def require_columns(df: DataFrame, expected: Iterable[str], label: str) -> None:
    """Raise ``ColumnMismatchError`` listing the differences if ``df`` has missing or extra columns."""
    missing, extra = diff_column_names(df.columns, expected)
    if missing or extra:
        raise ColumnMismatchError(
            f"{label}: missing columns {missing}, extra columns {extra}"
        )


def select_except(
    df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude``, adding an optional prefix and suffix. Unknown names are ignored."""
    selected_cols = filter_column_names(df.columns, exclude=exclude)
    if not selected_cols:
        raise ValueError("every column is excluded")
    return df.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(prefix + name + suffix)}"
            for name in selected_cols
        )
    )


def empty_to_null(df: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Replace empty strings with null in the given string columns, or in all string columns by default."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: expr(f"nullif({quoted(name)}, '')")
            for name in filter_column_names(string_cols, include=columns)
        }
    )


def mask_columns(
    df: DataFrame, columns: Iterable[str], mask: Callable[[Column], Column] = redact
) -> DataFrame:
    """Apply ``mask`` to the given columns. Unknown column names raise an error."""
    return df.withColumns({name: mask(col(quoted(name))) for name in columns})


def _lowercase_names(names: Iterable[str]) -> set[str]:
    if isinstance(names, str):
        raise ValueError("expected a list of column names")
    return {name.lower() for name in names}
