import hashlib
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from spendloom.functions import arithmetic, dates, geo, hashing, urls
from tests.builders import make_df


def evaluate(spark, expression, schema, *rows):
    return [
        value for (value,) in make_df(spark, schema, *rows).select(expression).collect()
    ]


def test_safe_add_and_subtract_treat_null_as_zero(spark):
    rows = [(1, 2, 3), (None, 2, None), (None, None, None)]
    assert evaluate(
        spark, arithmetic.safe_add(["a", "b", "c"]), "a int, b int, c int", *rows
    ) == [6, 2, 0]
    assert evaluate(
        spark, arithmetic.safe_subtract(["a", "b", "c"]), "a int, b int, c int", *rows
    ) == [-4, -2, 0]


@pytest.mark.parametrize(
    "function", [arithmetic.safe_add, arithmetic.safe_subtract, hashing.surrogate_key]
)
@pytest.mark.parametrize("argument", ["a", []])
def test_multi_column_functions_require_non_empty_list(function, argument):
    with pytest.raises(ValueError, match="list"):
        function(argument)


def test_division_by_zero_or_null_is_null(spark):
    quotient = arithmetic.safe_divide(col("a") + 1, col("b") * 2)
    assert evaluate(
        spark, quotient, "a int, b int", (5, 2), (5, 0), (5, None), (None, 2)
    ) == [1.5, None, None, None]


def test_try_cast_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow(
    spark,
):
    values = ["0.125", "-0.125", "999.9949", "999.995", "-999.995", None]
    actual = evaluate(
        spark, arithmetic.try_cast_decimal(col("a"), 5, 2), "a decimal(18,4)", *values
    )
    assert actual == [
        Decimal("0.13"),
        Decimal("-0.13"),
        Decimal("999.99"),
        None,
        None,
        None,
    ]


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    rows = [(-1, None), (-1, "")]
    keys = evaluate(spark, hashing.surrogate_key(["a", "b"]), "a int, b string", *rows)
    assert keys == [md5("-1-_surrogate_key_null_"), md5("-1-")]
    assert (
        evaluate(spark, hashing.surrogate_key(["a", "b"], ""), "a int, b string", *rows)
        == [md5("-1-")] * 2
    )


def test_change_hash_uses_utf16_and_skips_nulls(spark):
    hashes = evaluate(
        spark,
        hashing.change_hash(["a", "b", "c"]),
        "a string, b string, c string",
        ("é😀", None, ""),
    )
    assert hashes == [hashlib.sha256("é😀|".encode("utf-16-le")).hexdigest()]


def test_redact_and_pseudonymise(spark):
    # The email address and secrets are dummy test values.
    values = ("kim.v@staff.example", "Жук 12", None)
    assert evaluate(spark, hashing.redact("a"), "a string", *values) == [
        "***.*@*****.*******",
        "*** **",
        "",
    ]
    first, second = (
        evaluate(spark, hashing.pseudonymise("a", secret), "a string", "x", "x", "y")
        for secret in "12"
    )
    assert first[0] == first[1] != first[2] and not set(first) & set(second)
    with pytest.raises(ValueError, match="secret"):
        hashing.pseudonymise("a", "")


@pytest.mark.parametrize(
    ("url", "parts"),
    [
        ("https://shop.example:80/a/b?src=x&y=1#top", ("shop.example:80", "a/b", "x")),
        ("shop.example?othersrc=x#top", ("shop.example", "", "x#top")),
        ("shop.example", ("shop.example", "shop.example", None)),
        ("android-app://m.example/?src=", ("m.example", "/m.example/", None)),
        (None, (None, None, None)),
    ],
)
def test_url_parts(spark, url, parts):
    parsed_url = struct(
        urls.url_host("a"), urls.url_path("a"), urls.url_parameter("a", "src")
    )
    assert evaluate(spark, parsed_url, "a string", url) == [parts]


def test_haversine_distance(spark):
    schema = "a double, b double, c double, d double"
    paris_to_amsterdam = (48.8647, 2.349, 52.3792, 4.8994)
    across_the_date_line = (0.0, 179.5, 0.0, -179.5)
    rows = [
        paris_to_amsterdam,
        across_the_date_line,
        (33.5, 170.0, -33.5, -10.0),
        (None, 0.0, 0.0, 0.0),
    ]
    miles = evaluate(spark, F.round(geo.haversine_distance(*"abcd")), schema, *rows)
    assert miles == [267, 69, 12444, None]
    assert evaluate(
        spark, F.round(geo.haversine_distance(*"abcd", unit="km")), schema, rows[0]
    ) == [430]
    with pytest.raises(ValueError, match="unit"):
        geo.haversine_distance(*"abcd", unit="furlong")


def test_time_arithmetic_ignores_session_time_zone_dst(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = "2024-03-10 02:30:00"
    hours = dates.periods_since(date(2024, 3, 10), "a", "hour")
    assert evaluate(
        spark, hours, "a timestamp_ntz", dst_gap_timestamp, "2024-03-11"
    ) == [2, 24]
    assert evaluate(
        spark, dates.add_periods("a", 2, "hour"), "a date", "2024-03-10"
    ) == [datetime(2024, 3, 10, 2)]


def test_months_are_counted_from_start_date(spark):
    months = dates.periods_since(date(2024, 1, 31), "a", "month")
    assert evaluate(
        spark, months, "a date", "2024-02-28", "2024-02-29", "2024-03-30", "2024-03-31"
    ) == [0, 1, 1, 2]


def test_aware_datetime_is_converted_to_naive_utc():
    assert dates.to_naive_utc(
        datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2024, 1, 1)
