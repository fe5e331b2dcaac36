"""Helpers for inspecting the shuffles in a DataFrame's physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle exchange."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [re.findall(r"(\w+)#\d+", columns) for columns in exchange_inputs]


def count_shuffles_with_columns(df: DataFrame, *columns: str) -> int:
    """Count the shuffles whose input includes all of the given columns."""
    return sum(
        set(columns) <= set(shuffle_columns)
        for shuffle_columns in get_shuffle_columns(df)
    )
