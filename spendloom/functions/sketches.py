"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from spendloom.functions.common import ColumnOrName

# 2**14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate function: build an HLL sketch of the non-null values in a column of any type."""
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), HLL_LG_CONFIG_K)


def merged_distinct_estimate(sketch: ColumnOrName) -> Column:
    """Aggregate function: merge HLL sketches and return the estimated distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))
