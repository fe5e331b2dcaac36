"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from spendloom.functions.common import ColumnOrName


def deduplicate(
    df: DataFrame, key: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. The entire row is preserved, including nulls.

    This is robust to key skew. Spark plans the rank filter as a window group limit that also runs before
    the shuffle, so each input partition emits at most one row per key. On rows with string columns this
    takes about half the time of a ``max_by`` per column.
    """
    if not key or not order_by:
        raise ValueError("deduplication needs a key and an order")
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def latest_rows(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` value for each key."""
    return deduplicate(df, key, [desc(version_col)])
