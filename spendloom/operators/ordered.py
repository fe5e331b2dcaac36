"""Skew-tolerant row numbers, running totals and lead values over ordered groups of any size.

A window function puts each group in one task, which fails when a single group, or an ungrouped table,
holds a large share of the rows. This module splits such groups into consecutive segments at sampled
boundary keys. The window runs per segment, and values that cross a boundary are propagated separately.
The sample only affects load balancing: the results are exact for any choice of boundaries.

Order columns sort ascending with nulls first.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby, islice
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lead,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from spendloom.functions.common import ColumnOrName, all_of
from spendloom.operators.columns import quoted
from spendloom.session import get_shuffle_partitions
from spendloom.sources.scratch import stage

SEGMENTS_PER_SHUFFLE_PARTITION = 8
MAX_SEGMENTS = 16_384
MIN_SEGMENT_ROWS = 1_000
SAMPLES_PER_SEGMENT = 16

_UNCUT = -1

# Boundary keys are serialized as JSON; these options preserve microsecond precision in timestamps.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order``, starting at ``first``.

    Rows are sorted globally and numbered within each partition; only one summary row per partition is
    collected to the driver.
    """
    sorted_df = df.orderBy(*order).selectExpr(
        "*",
        "spark_partition_id() AS _partition",
        "monotonically_increasing_id() AS _position",
    )
    staged = stage(sorted_df, last_partition=F.max("_partition"))
    partitions = range((staged.metrics["last_partition"] or 0) + 1)
    sizes = [0] * len(partitions)
    starts = [0] * len(partitions)
    if len(partitions) > 1:
        partition_stats_df = staged.rows.groupBy("_partition").agg(
            F.count("*"), F.min("_position")
        )
        for partition, size, start in partition_stats_df.take(len(partitions)):
            sizes[partition], starts[partition] = size, start
    offsets = ", ".join(
        f"{number - start}L"
        for number, start in zip(accumulate(sizes, initial=first), starts)
    )
    numbered_df = staged.rows.withColumn(
        name, expr(f"_position + array({offsets})[_partition]")
    )
    return numbered_df.drop("_partition", "_position")


class OrderedGroups:
    """Window operations over ordered groups, materialized once in ``rows``, with large groups split into segments."""

    def __init__(self, df: DataFrame, group: Sequence[str], order: Sequence[str]):
        self._group = list(group)
        self._order = list(order)
        self._window = Window.partitionBy(*group, "_segment").orderBy(*order)

        self.rows, row_count, _ = stage(df)
        key_columns = [*group, *order]
        group_hash = f"xxhash64({', '.join(['0', *map(quoted, group)])})"
        boundaries = _choose_segment_boundaries(
            self.rows, row_count, group_hash, key_columns
        )
        key_type = StructType([df.schema[name] for name in key_columns])
        self._cuts = from_json(
            lit(f"[{','.join(boundaries)}]"), ArrayType(key_type), _JSON_OPTIONS
        )

        # In a split group, a row's segment is the number of boundaries at or before its key.
        hashes = ", ".join(f"{value}L" for value in set(boundaries.values()))
        is_split = expr(f"{group_hash} IN ({hashes})" if boundaries else "false")
        position = search_sorted_right(
            self._cuts, len(boundaries), struct(*key_columns)
        )
        segment = coalesce(when(is_split, position), lit(_UNCUT))
        self._segmented = self.rows.withColumns(
            {"_is_cut": is_split, "_segment": segment}
        )

    def running_total(self, groups_df: DataFrame, value: str, name: str) -> DataFrame:
        """Join each row to its group in ``groups_df`` and add the group's running sum of ``value`` as ``name``."""
        return self.running_totals(groups_df, {name: value})

    def running_totals(
        self, groups_df: DataFrame, values: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        """Compute :meth:`running_total` for several values, keyed by output column name.

        A split group's row in ``groups_df`` is replicated to each segment with the totals of the preceding
        segments. The segment therefore also salts the join, and the join and window share one shuffle.
        """
        salted_key = [*self._group, "_segment"]
        start = Window.unboundedPreceding
        prior_window = (
            Window.partitionBy(*self._group).orderBy("_segment").rowsBetween(start, -1)
        )
        offset_cols = {name: f"_carried_{name}" for name in values}
        sums = (F.sum(value).alias(name) for name, value in values.items())
        subtotals_df = self._segmented.filter("_is_cut").groupBy(*salted_key).agg(*sums)
        offsets_df = subtotals_df.select(
            *salted_key,
            *(
                F.sum(name).over(prior_window).alias(offset_cols[name])
                for name in values
            ),
        )

        # The broadcast holds at most two rows per boundary, and MAX_SEGMENTS caps the number of boundaries.
        segments_df = groups_df.join(broadcast(offsets_df), self._group, "left").fillna(
            {"_segment": _UNCUT}
        )
        running_window = self._window.rowsBetween(start, 0)
        local_df = self._segmented.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        totals = {
            name: coalesce(
                col(name) + col(offset_cols[name]), name, offset_cols[name]
            ).cast(local_df.schema[name].dataType)
            for name in values
        }
        return (
            local_df.join(segments_df, salted_key)
            .withColumns(totals)
            .drop("_is_cut", "_segment", *offset_cols.values())
        )

    def with_next(self, name: str) -> DataFrame:
        """Add ``name``, a struct of the next row's order columns, or null for the last row in a group."""
        # Boundaries are keys of actual rows, so a segment's last row is followed by the next boundary in its group.
        boundary = get(self._cuts, col("_segment"))
        in_group = all_of(
            [
                boundary.isNotNull(),
                *(boundary[column].eqNullSafe(col(column)) for column in self._group),
            ]
        )
        next_segment_start = when(
            in_group,
            struct(*(boundary[column].alias(column) for column in self._order)),
        )
        lead_df = self._segmented.withColumn(
            name, lead(struct(*self._order)).over(self._window)
        )
        return lead_df.select(
            *self.rows.columns, coalesce(name, next_segment_start).alias(name)
        )


def search_sorted_right(sorted_array: Column, length: int, key: Column) -> Column:
    """Count the elements of an ascending array that are less than or equal to ``key``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= key, count + stride
        ).otherwise(count)

    strides = ", ".join(
        str(2**power) for power in reversed(range(max(length, 1).bit_length()))
    )
    return aggregate(expr(f"array({strides})"), lit(0), advance)


def _choose_segment_boundaries(
    df: DataFrame, row_count: int, group_hash: str, columns: Sequence[str]
) -> dict[str, int]:
    """Return the ordered boundary keys of groups larger than a segment, mapping each JSON key to its group hash.

    At most ``2 * SAMPLES_PER_SEGMENT * MAX_SEGMENTS`` keys are collected, regardless of table size.
    """
    target_segments = (
        get_shuffle_partitions(df.sparkSession) * SEGMENTS_PER_SHUFFLE_PARTITION
    )
    segment_count = min(target_segments, MAX_SEGMENTS, row_count // MIN_SEGMENT_ROWS)
    if segment_count < 2:
        return {}
    sample_size = segment_count * SAMPLES_PER_SEGMENT
    sample = (
        df.sample(fraction=sample_size / row_count, seed=0)
        .orderBy(*columns)
        .limit(2 * sample_size)
        .select(
            to_json(struct(*columns), _JSON_OPTIONS).alias("key"),
            expr(group_hash).alias("group"),
        )
        .collect()
    )
    return {
        row.key: row.group
        for _, group_rows in groupby(sample, key=attrgetter("group"))
        for row in islice(group_rows, SAMPLES_PER_SEGMENT, None, SAMPLES_PER_SEGMENT)
    }
