"""Row-level validation rules. A row fails only if the rule evaluates to false; a null result passes."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, when

from spendloom.functions.common import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    as_condition,
)


def in_range(
    column: ColumnOrName,
    minimum: Any = None,
    maximum: Any = None,
    inclusive: bool = True,
) -> Column:
    """Check that the value is within the bounds. Each bound is optional and may be a literal or a column."""
    value, conditions = as_column(column), []
    if minimum is not None:
        conditions.append(value >= minimum if inclusive else value > minimum)
    if maximum is not None:
        conditions.append(value <= maximum if inclusive else value < maximum)
    return all_of(conditions)


def is_not_empty(column: ColumnOrName, trim: bool = True) -> Column:
    """Check that the string is not empty. ``trim`` strips spaces first, but not other whitespace."""
    return (F.trim(column) if trim else as_column(column)) != ""


def satisfies(condition: Column | str, where: Column | str | None = None) -> Column:
    """Check the condition, restricted to rows matching ``where`` if given."""
    return (
        as_condition(condition)
        if where is None
        else when(as_condition(where), as_condition(condition))
    )


def find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate multiple rules in one scan, returning each row once per ``rule_name`` it violates."""
    violated_rules = array(*(when(~rule, name) for name, rule in rules.items()))
    failures = df.filter(any_of(~rule for rule in rules.values()))
    return failures.select(explode(violated_rules).alias("rule_name"), "*").filter(
        "rule_name IS NOT NULL"
    )
