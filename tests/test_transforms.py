import operator
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, spark_partition_id, upper

from spendloom.operators import columns, reshape, series, values
from spendloom.operators.compare import diff_by_key
from spendloom.operators.dedup import deduplicate
from spendloom.operators.union import union_tables
from spendloom.sources.store import MissingTableError
from tests.builders import make_df
from tests.comparing import collect_rows


@pytest.fixture
def unlike(spark):
    return {
        "old": make_df(
            spark, "id int, name string, code string", (1, "bolt", "7"), (2, "nut", "x")
        ),
        "new": make_df(spark, "ID bigint, colour string, code int", (3, "red", 9)),
    }


@pytest.fixture
def orders(spark):
    rows = [
        ("a", "open", 5),
        ("a", "open", 5),
        ("a", "it's late", 7),
        ("b", "open", 1),
        ("b", None, 2),
    ]
    return make_df(spark, "buyer string, status string, amount int", *rows)


def test_union_uses_first_seen_column_names_and_types(unlike):
    union_df = union_tables(unlike)
    assert union_df.columns == ["source_relation", "id", "name", "code", "colour"]
    assert dict(union_df.dtypes)["id"] == "int"
    assert collect_rows(union_df)[0] == ("new", 3, None, "9", "red")


def test_union_options(unlike):
    union_df = union_tables(
        unlike,
        include=["Id"],
        types={"id": "string"},
        source_column=None,
        where="id > 1",
    )
    assert collect_rows(union_df) == [("2",), ("3",)]
    assert union_tables(
        unlike, exclude=["NAME", "code"], source_column="origin"
    ).columns == ["origin", "id", "colour"]


@pytest.mark.parametrize(
    "lists", [{"include": ["id"], "exclude": ["name"]}, {"include": ["absent"]}]
)
def test_union_rejects_include_with_exclude_or_empty_selection(unlike, lists):
    with pytest.raises(ValueError):
        union_tables(unlike, **lists)


def test_select_except_handles_special_characters_in_column_names(orders):
    renamed_df = columns.select_except(
        orders.toDF("a.b", "Status", "c`d"), ["STATUS", "absent"], "x ", "!"
    )
    assert renamed_df.columns == ["x a.b!", "x c`d!"]
    with pytest.raises(ValueError, match="excluded"):
        columns.select_except(orders, orders.columns)


def test_empty_to_null_converts_only_empty_strings(spark):
    df = make_df(spark, "a string, b string, n int", ("", "", 0), (" ", None, 1))
    assert collect_rows(columns.empty_to_null(df)) == [(None, None, 0), (" ", None, 1)]
    assert collect_rows(columns.empty_to_null(df, ["A"]))[0] == (None, "", 0)


def test_deduplicate_keeps_first_row_and_preserves_nulls(spark):
    df = make_df(
        spark,
        "id int, version int, note string",
        (1, 1, "x"),
        (1, 2, None),
        (1, 2, None),
        (None, 1, "y"),
    )
    assert collect_rows(deduplicate(df, ["id"], [desc("version")])) == [
        (None, 1, "y"),
        (1, 2, None),
    ]


def test_pivot_fills_empty_cells_and_supports_options(orders):
    counts_df = orders.groupBy("buyer").agg(
        *reshape.pivot_columns("status", ["open", "it's late"])
    )
    assert counts_df.columns == ["buyer", "open", "it's late"]
    assert collect_rows(counts_df) == [("a", 2, 1), ("b", 1, 0)]

    agg_exprs = reshape.pivot_columns(
        "status",
        ["it's late"],
        count_distinct,
        operator.ne,
        col("amount"),
        None,
        "not ",
        " n",
        slug_names=True,
    )
    assert orders.agg(*agg_exprs).first().asDict() == {"not_its_late_n": 2}


def test_dynamic_pivot_enforces_pivot_max_values(orders, configure):
    configure({"spark.sql.pivotMaxValues": "1"})
    with pytest.raises(Exception, match="pivotMaxValues"):
        reshape.pivot_counts(orders, ["status"], "buyer", upper)


def test_unpivot_preserves_nulls_and_casts_booleans_to_strings(spark):
    df = make_df(
        spark, "id int, skip int, flag boolean, note string", (1, 0, True, None)
    )
    assert collect_rows(reshape.unpivot(df, keep=["ID"], remove=["Skip"])) == [
        (1, "flag", "true"),
        (1, "note", None),
    ]
    with pytest.raises(ValueError, match="absent"):
        reshape.unpivot(df, keep=["absent"])


def test_repeat_rows_distributes_copies_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COPIES_PER_BLOCK", 10)
    repeated_df = reshape.repeat_rows(
        make_df(spark, "id int, times bigint", (1, 995), (2, 0), (3, 10)), "times"
    )
    assert collect_rows(repeated_df.groupBy("id").count()) == [(1, 995), (3, 10)]
    assert (
        max(
            size
            for _, size in repeated_df.groupBy(spark_partition_id()).count().collect()
        )
        < 200
    )


def test_number_series(spark):
    assert collect_rows(series.number_series(spark, 3)) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError, match="at least 1"):
        series.number_series(spark, 0)


@pytest.mark.parametrize(
    ("unit", "start", "end", "periods"),
    [
        (
            "day",
            date(2024, 2, 28),
            date(2024, 3, 1),
            [date(2024, 2, 28), date(2024, 2, 29)],
        ),
        (
            "week",
            date(2024, 1, 1),
            date(2024, 1, 9),
            [date(2024, 1, 1), date(2024, 1, 8)],
        ),
        (
            "month",
            date(2024, 1, 31),
            date(2024, 4, 30),
            [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)],
        ),
        (
            "hour",
            date(2024, 1, 1),
            datetime(2024, 1, 1, 2),
            [datetime(2024, 1, 1), datetime(2024, 1, 1, 1)],
        ),
    ],
)
def test_date_spine_end_is_exclusive(spark, unit, start, end, periods):
    assert [
        period for (period,) in collect_rows(series.date_spine(spark, unit, start, end))
    ] == periods


def test_date_spine_rejects_unknown_units_and_empty_ranges(spark):
    with pytest.raises(ValueError, match="unit"):
        series.date_spine(spark, "fortnight", date(2024, 1, 1), date(2025, 1, 1))
    with pytest.raises(ValueError, match="after"):
        series.date_spine(spark, "day", date(2024, 1, 1), date(2024, 1, 1))


def test_value_counts_with_filter_order_and_limit(orders):
    assert collect_rows(values.get_value_counts(orders, "status")) == [
        (1, "open", 3),
        (2, None, 1),
        (3, "it's late", 1),
    ]
    assert collect_rows(
        values.get_value_counts(orders, "amount", "buyer = 'a'", [desc("amount")], 1)
    ) == [(1, 7, 1)]


def test_list_column_values_requires_default_for_missing_table(warehouse, orders):
    assert values.list_column_values(
        warehouse, "orders", "buyer", 5, default=["z"]
    ) == ["z"]
    with pytest.raises(MissingTableError):
        values.list_column_values(warehouse, "orders", "buyer", 5)
    warehouse.replace("orders", orders)
    assert values.list_column_values(
        warehouse, "orders", "buyer", 5, default=["z"]
    ) == ["a", "b"]
    warehouse.replace("many", warehouse.spark.range(30_000))
    assert values.list_column_values(warehouse, "many", "id", 20_000) == list(
        range(20_000)
    )


def test_find_sequence_gaps_handles_small_and_large_gaps(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COPIES_PER_BLOCK", 1_000)
    small_groups = [
        (1, 5),
        (1, 2),
        (1, 2),
        (1, 0),
        (2, 1),
        (2, 2),
        (3, -4),
        (3, None),
        (None, 2),
    ]
    df = make_df(
        spark,
        "id int, number bigint",
        *small_groups,
        *((4, n) for n in range(2, 4_000, 2)),
        (4, 40_000),
    )
    large_group_gaps = [(4, n, 40_000) for n in range(1, 40_000) if n % 2 or n >= 4_000]
    expected = [(None, 1, 2), (1, 1, 5), (1, 3, 5), (1, 4, 5), *large_group_gaps]
    assert collect_rows(series.find_sequence_gaps(df, "id", "number")) == expected


def test_scalar_subquery_uses_default_only_for_empty_result(spark, orders):
    df = orders.select("amount", "buyer")
    queries = [
        df.orderBy(desc("amount")),
        df.filter("amount > 9"),
        df.limit(0).agg(F.max("amount")),
    ]
    assert spark.range(1).select(
        *(values.scalar_subquery(query, -1) for query in queries)
    ).first() == (7, -1, None)


def test_group_by_leading_columns(orders):
    assert collect_rows(values.group_by_first_columns(orders, 1).sum("amount")) == [
        ("a", 17),
        ("b", 3),
    ]
    with pytest.raises(ValueError, match="first 4"):
        values.group_by_first_columns(orders, 4)


def test_histogram_edges_are_exact(spark):
    prices_df = make_df(
        spark, "price decimal(9,4)", "-5", "0", "0.5699", "0.57", "0.9999", "1", "80"
    )
    buckets_df = values.histogram(prices_df, "price", Decimal(0), Decimal(1), 100)
    assert collect_rows(buckets_df, "bucket", "row_count") == [
        (0, 1),
        (1, 1),
        (57, 1),
        (58, 1),
        (100, 1),
        (101, 2),
    ]


def test_diff_reports_changed_columns_with_actual_and_expected_values(spark):
    actual = make_df(
        spark,
        "id int, b string, a int, stamp int",
        (1, None, 1, 5),
        (2, "x", 1, 5),
        (3, None, None, 5),
    )
    expected = make_df(
        spark, "id int, a int, b string", (1, 1, None), (2, 2, None), (4, None, None)
    )
    assert collect_rows(diff_by_key(actual, expected, ["id"], ignore=["stamp"])) == [
        (2, "changed", "a,b", (1, "x"), (2, None)),
        (3, "extra", None, (None, None), None),
        (4, "missing", None, None, (None, None)),
    ]
    with pytest.raises(columns.ColumnMismatchError, match="stamp"):
        diff_by_key(actual, expected, ["id"])
