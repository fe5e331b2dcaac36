"""Run suites of data quality checks, store their failing rows, and derive each status from its failure value."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendloom.quality import comparisons
from spendloom.session import map_concurrently
from spendloom.sources.files import create_literal_df
from spendloom.sources.store import TableStore

log = logging.getLogger(__name__)


class _Scoring(NamedTuple):
    """SQL expressions that select a check's failing rows and aggregate them into a failure value."""

    failing: str = "true"
    fail_value: str = "count(1)"


_SCORING = {
    comparisons.equal_rowcount: _Scoring("failed", "sum(diff_count)"),
    comparisons.fewer_rows_than: _Scoring(
        "row_count_delta > 0", "sum(row_count_delta)"
    ),
    comparisons.equality: _Scoring(
        fail_value="count(1) + abs(sum(if(which_diff = 'a_minus_b', 1, -1)))"
    ),
}


class DataQualityError(Exception):
    """Raised when at least one check in a suite has status ``'error'``."""


def above(threshold: int) -> Callable[[int], bool]:
    """Return a predicate that is true for failure values greater than ``threshold``."""
    return lambda fail_value: fail_value > threshold


@dataclass(frozen=True)
class Check:
    """A check function applied to the rows of ``table`` that match ``where``.

    ``against`` names the second table in a comparison. ``options`` are passed as keyword arguments.
    """

    name: str
    table: str
    function: Callable[..., DataFrame]
    options: Mapping[str, Any] = field(default_factory=dict)
    against: str | None = None
    where: str | None = None
    warn_if: Callable[[int], bool] = above(0)
    error_if: Callable[[int], bool] = above(0)

    def grade(self, fail_value: int) -> str:
        return (
            "error"
            if self.error_if(fail_value)
            else "warn" if self.warn_if(fail_value) else "pass"
        )


@dataclass(frozen=True)
class SuiteResult:
    """A ``summary`` with one row per check, and the names of checks with status ``'error'``."""

    summary: DataFrame
    errors: list[str]

    def raise_on_error(self) -> None:
        if self.errors:
            raise DataQualityError(f"checks graded as errors: {', '.join(self.errors)}")


def compute_failure_value(
    check_func: Callable[..., DataFrame], result_df: DataFrame
) -> int:
    """Compute the failure value of a check result: the row count, unless the check has a custom metric."""
    scoring = _SCORING.get(check_func, _Scoring())
    return (
        result_df.filter(scoring.failing).selectExpr(scoring.fail_value).first()[0] or 0
    )


def run_suite(
    checks: Sequence[Check], read: Callable[[str], DataFrame], store: TableStore
) -> SuiteResult:
    """Run all checks concurrently on the tables returned by ``read``.

    Each check's failing rows overwrite ``failures_<name>``. The failure value is computed during that write.
    """
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("the checks of a suite need distinct names")

    def run_check(check: Check) -> dict[str, Any]:
        tables = [read(check.table).filter(check.where or "true")]
        if check.against:
            tables.append(read(check.against))
        scoring = _SCORING.get(check.function, _Scoring())
        failures = check.function(*tables, **check.options).filter(scoring.failing)
        write_result = store.replace(
            f"failures_{check.name}",
            failures,
            metrics={"value": expr(scoring.fail_value)},
        )
        fail_value = write_result.notes["value"] or 0
        return {
            "check_name": check.name,
            "fail_value": fail_value,
            "status": check.grade(fail_value),
        }

    results = map_concurrently(store.spark, run_check, checks)
    errors = [result["check_name"] for result in results if result["status"] == "error"]
    if errors:
        log.error("checks graded as errors: %s", ", ".join(errors))
    schema = "check_name string, fail_value bigint, status string"
    return SuiteResult(create_literal_df(store.spark, results, schema), errors)
