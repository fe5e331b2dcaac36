from datetime import date, datetime

import pytest

from spendloom.operators.columns import ColumnMismatchError
from spendloom.quality import checks, comparisons, sequences
from spendloom.quality.column_tests import Relationship, TableTests, run_column_tests
from spendloom.quality.suite import (
    Check,
    DataQualityError,
    above,
    compute_failure_value,
    run_suite,
)
from tests.builders import make_df
from tests.comparing import collect_rows

READINGS_SCHEMA = "site string, value int"


@pytest.fixture
def readings(spark):
    return make_df(
        spark,
        READINGS_SCHEMA,
        ("a", 1),
        ("a", 1),
        ("a", None),
        ("b", None),
        ("c", 5),
        ("c", 9),
    )


@pytest.fixture
def nothing(spark):
    return make_df(spark, READINGS_SCHEMA)


def test_row_checks_ignore_nulls(spark, readings):
    assert checks.accepted_range(readings, "value", 1, 9).isEmpty()
    assert checks.accepted_range(readings, "value", 1, 9, inclusive=False).count() == 3
    assert checks.accepted_range(readings, "value").isEmpty()
    assert collect_rows(
        checks.expression_is_true(readings, "value > 5", where="site <> 'a'")
    ) == [("c", 5)]
    pairs_df = make_df(spark, "a string, b string", ("x", "x"), (" ", ""), ("\t", None))
    assert collect_rows(checks.equal_values(pairs_df, "a", "b")) == [(" ", "")]
    assert checks.not_empty_string(pairs_df, "a").count() == 1
    assert checks.not_empty_string(pairs_df, "a", trim=False).isEmpty()


def test_value_checks(readings):
    assert checks.not_null(readings, "value").count() == 2
    assert collect_rows(checks.unique(readings, "value")) == [(1, 2)]
    assert collect_rows(checks.unique_combination(readings, ["value"])) == [
        (None, 2),
        (1, 2),
    ]
    assert collect_rows(checks.accepted_values(readings, "value", [5, 9])) == [(1, 2)]
    assert collect_rows(checks.not_accepted_values(readings, "value", [1, 2])) == [
        (1, 2)
    ]


def test_aggregate_checks_without_group_by(readings, nothing):
    assert checks.at_least_one(readings, "value").isEmpty()
    assert collect_rows(
        checks.at_least_one(readings.filter("site = 'b'"), "value")
    ) == [(1,)]
    assert collect_rows(checks.at_least_one(nothing, "value")) == [(0,)]
    assert checks.not_constant(readings, "value").isEmpty()
    assert collect_rows(
        checks.not_constant(readings.filter("site < 'c'"), "value")
    ) == [(1, 4)]
    assert checks.not_null_proportion(nothing, "value", at_least=0.5).isEmpty()
    assert checks.not_null_proportion(readings, "site", at_least=0.5).isEmpty()
    assert checks.not_null_proportion(readings, "value", at_least=0.7).count() == 1


def test_recency_by_unit_and_by_date(spark):
    df = make_df(spark, "at timestamp_ntz", "2024-05-01 08:00:00", None)
    now = datetime(2024, 5, 2, 9)
    assert checks.recency(df, "at", now, 25, "hour").isEmpty()
    assert collect_rows(checks.recency(df, "at", now, 1)) == [
        (datetime(2024, 5, 1, 8), datetime(2024, 5, 1, 9))
    ]
    assert checks.recency(df, "at", now, 1, ignore_time=True).isEmpty()
    assert checks.recency(df.limit(0), "at", now, 1).isEmpty()


def test_columns_match_is_case_insensitive(readings):
    assert checks.columns_match(readings, ["VALUE", "Site"]).isEmpty()
    assert collect_rows(checks.columns_match(readings, ["site", "unit"])) == [
        ("unit", "missing"),
        ("value", "extra"),
    ]


def test_relationships_ignore_nulls_and_apply_filters(spark, readings):
    parents_df = make_df(
        spark, "id int, active boolean", (1, False), (5, True), (5, True), (None, True)
    )
    assert collect_rows(
        comparisons.relationships(readings, parents_df, "value", "id")
    ) == [("c", 9)]
    orphans_df = comparisons.relationships(
        readings, parents_df, "value", "id", "value < 9", "active"
    )
    assert collect_rows(orphans_df) == [("a", 1), ("a", 1)]


def test_row_count_comparison_failure_values(readings):
    non_null_df = readings.filter("value IS NOT NULL")

    def get_failure_value(check_fn, left_df, right_df, *group_by):
        return compute_failure_value(check_fn, check_fn(left_df, right_df, group_by))

    assert get_failure_value(comparisons.equal_rowcount, readings, non_null_df) == 2
    assert (
        get_failure_value(comparisons.equal_rowcount, readings, non_null_df, "site")
        == 1
    )
    assert get_failure_value(comparisons.equal_rowcount, readings, readings) == 0
    assert get_failure_value(comparisons.fewer_rows_than, non_null_df, readings) == 0
    assert get_failure_value(comparisons.fewer_rows_than, readings, readings) == 1
    assert (
        get_failure_value(comparisons.fewer_rows_than, readings, non_null_df, "site")
        == 2
    )


def test_cardinality_between_differently_named_columns(spark, readings):
    other_df = make_df(spark, "number int", 1, None, None, 5, 9)
    assert collect_rows(
        comparisons.cardinality_equality(readings, other_df, "value", "number")
    ) == [("a", 1, 2), ("b", 1, 1)]


def test_equality_compares_distinct_rows_at_given_precision(spark):
    left_df = make_df(
        spark,
        "id int, size double, note string",
        (1, 1.00001, "x"),
        (1, 1.00001, "x"),
        (None, 2.0, "y"),
    )
    right_df = make_df(spark, "size double, ID int", (1.00002, 1), (2.0, None))
    assert comparisons.equality(
        left_df, right_df, exclude=["NOTE"], precision=4
    ).isEmpty()
    assert comparisons.equality(left_df, right_df, compare=["id"]).isEmpty()
    unrounded_diff_df = comparisons.equality(left_df, right_df, exclude=["note"])
    assert collect_rows(unrounded_diff_df) == [
        ("a_minus_b", 1, 1.00001),
        ("b_minus_a", 1, 1.00002),
    ]
    with pytest.raises(ValueError, match="not both"):
        comparisons.equality(left_df, right_df, compare=["id"], exclude=["note"])
    for options in ({}, {"compare": ["id", "note"]}):
        with pytest.raises(ColumnMismatchError, match="note"):
            comparisons.equality(left_df, right_df, **options)


def test_sequential_values_with_custom_step_or_unit(spark):
    numbers_df = make_df(spark, "n bigint", 2, 4, 4, 4, 8, None, 2**63 - 2, 2**63 - 1)
    expected_failures = [(4, 4), (4, 4), (8, 4), (2**63 - 2, 8), (2**63 - 1, 2**63 - 2)]
    assert (
        collect_rows(sequences.sequential_values(numbers_df, "n", step=2))
        == expected_failures
    )
    dates_df = make_df(spark, "day date", "2024-01-31", "2024-02-29", "2024-03-31")
    assert collect_rows(sequences.sequential_values(dates_df, "day", unit="month")) == [
        (date(2024, 3, 31), date(2024, 2, 29))
    ]


@pytest.mark.parametrize(
    ("options", "failing_lower_bounds"),
    [
        ({}, [7, 8]),
        ({"zero_length_allowed": True}, [8]),
        ({"gaps": "not_allowed"}, [2, 7, 8]),
        ({"gaps": "required", "zero_length_allowed": True}, [0, 8]),
    ],
)
def test_exclusive_ranges_without_group_by(spark, options, failing_lower_bounds):
    ranges_df = make_df(
        spark, "low int, high int", (0, 2), (2, 5), (7, 7), (8, 12), (11, 13)
    )
    failures_df = sequences.exclusive_ranges(ranges_df, "low", "high", **options)
    assert [low for (low,) in collect_rows(failures_df, "low")] == failing_lower_bounds


def test_exclusive_ranges_rejects_invalid_gaps_option(readings):
    with pytest.raises(ValueError, match="gaps"):
        sequences.exclusive_ranges(readings, "value", "value", gaps="sometimes")


def test_suite_runs_all_checks_and_stores_failures_before_raising(warehouse, readings):
    suite = [
        Check("filled", "readings", checks.not_null, {"column": "value"}),
        Check(
            "once", "readings", checks.unique, {"column": "value"}, error_if=above(1)
        ),
        Check(
            "filled_at_c",
            "readings",
            checks.not_null,
            {"column": "value"},
            where="site = 'c'",
        ),
        Check(
            "smaller",
            "readings",
            comparisons.fewer_rows_than,
            against="readings",
            error_if=lambda n: n < 1,
        ),
    ]
    result = run_suite(suite, {"readings": readings}.get, warehouse)
    expected_summary = [
        ("filled", 2, "error"),
        ("filled_at_c", 0, "pass"),
        ("once", 1, "warn"),
        ("smaller", 1, "warn"),
    ]
    assert collect_rows(result.summary) == expected_summary
    assert collect_rows(warehouse.read("failures_filled")) == [("a", None), ("b", None)]
    with pytest.raises(DataQualityError, match="filled"):
        result.raise_on_error()


def test_column_tests_count_failing_rows_or_values(spark, readings):
    table_tests = TableTests(
        not_null=["site", "value"],
        not_null_where={"value": "site = 'a'"},
        unique=["site"],
        accepted_values={"site": ["b"]},
        relationships={"value": Relationship("parents", "id", ignored=[9])},
    )
    tables = {"readings": readings, "parents": make_df(spark, "id int", 5)}
    assert collect_rows(
        run_column_tests({"readings": table_tests}, tables.get).drop("table_name")
    ) == [
        ("accepted_values", "site", 2, "fail"),
        ("not_null", "site", 0, "pass"),
        ("not_null", "value", 1, "fail"),
        ("relationships", "value", 2, "fail"),
        ("unique", "site", 2, "fail"),
    ]
