"""Checks that compare consecutive rows. They scale even when the whole table is a single sequence."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    try_add,
)
from pyspark.sql.types import IntegralType

from spendloom.functions.dates import add_periods
from spendloom.operators.ordered import OrderedGroups
from spendloom.operators.reshape import repeat_rows

# Maps each gap rule to the required comparison between a range's upper bound and the next range's lower bound.
_GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


@dataclass(frozen=True)
class RangeRule:
    """Specifies whether gaps between ranges are ``'allowed'``, ``'not_allowed'`` or ``'required'``."""

    gaps: str = "allowed"
    zero_length_allowed: bool = False

    def __post_init__(self):
        if self.gaps not in _GAP_RULES:
            raise ValueError(
                f"gaps must be one of {list(_GAP_RULES)}, not {self.gaps!r}"
            )


def sequential_values(
    df: DataFrame,
    column: str,
    step: int = 1,
    unit: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per input row whose ``current_value`` isn't ``previous_value`` plus ``step``.

    If ``unit`` is set, values are dates or timestamps and the step is in that unit. The first row of each
    group passes, every duplicate after a value's first occurrence fails, and nulls are skipped.
    """
    if step <= 0:
        raise ValueError(f"the step must be positive, not {step}")
    value = col("_value")
    next_value = col("_following._value")
    if unit:
        is_sequential = next_value.cast("timestamp_ntz") == add_periods(
            value, step, unit
        )
    else:
        is_integral = isinstance(df.schema[column].dataType, IntegralType)
        is_sequential = next_value.eqNullSafe(
            try_add(value.cast("bigint") if is_integral else value, lit(step))
        )

    value_counts = (
        df.filter(isnotnull(column))
        .groupBy(*group_by, col(column).alias("_value"))
        .count()
    )
    ordered_values = OrderedGroups(value_counts, group_by, ["_value"])
    invalid_steps = ordered_values.with_next("_following").filter(
        next_value.isNotNull() & ~is_sequential
    )
    duplicates = repeat_rows(
        ordered_values.rows.withColumn("count", col("count") - 1), "count"
    )
    failures = invalid_steps.select(*group_by, next_value, value).union(
        duplicates.select(*group_by, value, value)
    )
    return failures.toDF(*group_by, "current_value", "previous_value")


def exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
    group_by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`find_range_violations` with a single rule."""
    rules = {gaps: RangeRule(gaps, zero_length_allowed)}
    return find_range_violations(df, lower, upper, rules, group_by, tie_break).drop(
        "rule_name"
    )


def find_range_violations(
    df: DataFrame,
    lower: str,
    upper: str,
    rules: Mapping[str, RangeRule],
    group_by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose range is invalid or conflicts with the next range, once per violated ``rule_name``.

    Ranges are sorted by their bounds (nulls last), then by ``tie_break``. ``range_ok`` validates the
    range itself and ``next_ok`` validates its upper bound against ``next_lower_bound``. Null bounds fail,
    except that ``next_ok`` is always true for the last range in a group.
    """
    # A unique row ID allows even a run of identical ranges to be split into segments.
    row_id = monotonically_increasing_id()
    sortable_df = df.withColumns(
        {"_no_lower": isnull(lower), "_no_upper": isnull(upper), "_serial": row_id}
    )
    sort_columns = ["_no_lower", lower, "_no_upper", upper, *tie_break, "_serial"]
    with_next_df = OrderedGroups(sortable_df, group_by, sort_columns).with_next(
        "_following"
    )
    start = col(lower)
    end = col(upper)
    next_row = col("_following")

    def evaluate_rule(name: str, rule: RangeRule) -> Column:
        range_ok = start <= end if rule.zero_length_allowed else start < end
        next_ok = _GAP_RULES[rule.gaps](end, next_row[lower])
        return struct(
            lit(name).alias("rule_name"),
            coalesce(range_ok, lit(False)).alias("range_ok"),
            coalesce(next_ok, next_row.isNull()).alias("next_ok"),
        )

    results = with_next_df.select(
        "*", inline(array(*(evaluate_rule(*item) for item in rules.items())))
    )
    return results.filter("NOT (range_ok AND next_ok)").select(
        "rule_name",
        *df.columns,
        next_row[lower].alias("next_lower_bound"),
        "range_ok",
        "next_ok",
    )
