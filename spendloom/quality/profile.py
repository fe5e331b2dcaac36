"""Column profiling for finding candidate keys and sparse columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, hll_sketch_estimate, inline, lit, struct
from pyspark.sql.types import StringType, StructField

from spendloom.functions.sketches import distinct_sketch
from spendloom.operators.columns import quoted


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, empty-string and approximate distinct counts for each column in a single scan."""
    profiles = df.agg(array(*map(_profile_column, df.schema)).alias("profiles"))
    return profiles.select(inline("profiles"))


def _profile_column(field: StructField) -> Column:
    name = quoted(field.name)
    empty_count_sql = (
        f"count_if({name} = '')"
        if isinstance(field.dataType, StringType)
        else "CAST(NULL AS bigint)"
    )
    return struct(
        lit(field.name).alias("column_name"),
        expr("count(1) AS row_count"),
        expr(f"count(1) - count({name}) AS null_count"),
        expr(f"{empty_count_sql} AS empty_count"),
        hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
    )
