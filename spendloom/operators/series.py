"""Number series, date spines and sequence gap detection."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from spendloom.functions import dates
from spendloom.functions.arithmetic import null_to_zero
from spendloom.operators.joins import fan_out
from spendloom.operators.ordered import OrderedGroups
from spendloom.operators.reshape import repeat_rows
from spendloom.sources.scratch import stage


def number_series(
    spark: SparkSession, upper_bound: int, name: str = "number"
) -> DataFrame:
    """Generate the integers from 1 to ``upper_bound``, inclusive."""
    if upper_bound < 1:
        raise ValueError(f"the upper bound must be at least 1, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF(name)


def date_spine(
    spark: SparkSession, unit: str, start: date, end: date, name: str = "period_start"
) -> DataFrame:
    """Generate the start of every period from ``start`` (inclusive) to ``end`` (exclusive).

    The values are dates if ``start`` is a date and the unit is a day or longer; otherwise they are timestamps.
    """
    dates.validate_time_unit(unit)
    start_utc = dates.to_naive_utc(start)
    end_utc = dates.to_naive_utc(end)
    if end_utc <= start_utc:
        raise ValueError(f"the end {end} must be after the start {start}")
    if unit in dates.SECONDS_PER_UNIT:
        steps = (end_utc - start_utc) // timedelta(seconds=dates.SECONDS_PER_UNIT[unit])
    else:
        steps = (
            (end_utc.year - start_utc.year) * 12 + end_utc.month - start_utc.month
        ) // dates.MONTHS_PER_UNIT[unit]
    period = dates.add_periods(dates.timestamp_literal(start), col("number") - 1, unit)
    is_date_grain = not isinstance(start, datetime) and unit not in (
        "second",
        "minute",
        "hour",
    )
    periods_df = number_series(spark, steps + 1).filter(
        period < dates.timestamp_literal(end)
    )
    return periods_df.select(
        (period.cast("date") if is_date_grain else period).alias(name)
    )


def sum_by_period(
    df: DataFrame, time_col: str, value_col: str, unit: str, start: date, end: date
) -> DataFrame:
    """Sum ``value_col`` for each ``period_start`` of a date spine, filling empty periods with 0."""
    event_time = col(time_col).cast("timestamp_ntz")
    origin = dates.timestamp_literal(start)
    totals_df = (
        df.filter((event_time >= origin) & (event_time < dates.timestamp_literal(end)))
        .groupBy(dates.periods_since(start, event_time, unit).alias("_period"))
        .agg(F.sum(value_col).alias(value_col))
        .withColumn("period_start", dates.add_periods(origin, col("_period"), unit))
    )
    spine_df = date_spine(df.sparkSession, unit, dates.to_naive_utc(start), end)
    return spine_df.join(totals_df, "period_start", "left").select(
        "period_start", null_to_zero(value_col).alias(value_col)
    )


def find_sequence_gaps(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return each ``missing`` sequence number per key, between 1 and the key's ``highest`` number.

    Gaps are detected by comparing adjacent numbers, so there is no limit on rows per key or on gap length.
    """
    positive_df = df.filter(col(sequence_col) >= 1)
    with_zero_df = positive_df.select(
        key, explode(array(lit(0), col(sequence_col).cast("bigint"))).alias("_number")
    )
    ordered_groups = OrderedGroups(with_zero_df.distinct(), [key], ["_number"])
    gaps_df = ordered_groups.with_next("_next").selectExpr(
        key, "_number", "_next._number - _number - 1 AS _gap"
    )
    max_df = ordered_groups.rows.groupBy(key).agg(F.max("_number").alias("highest"))
    missing_df = repeat_rows(
        stage(fan_out(gaps_df.filter("_gap > 0"), max_df, [key])).rows,
        "_gap",
        numbered_as="_step",
    )
    return missing_df.selectExpr(key, "_number + _step AS missing", "highest")
