"""Sharding as vector bin packing: balance bytes, tokens and rows together without splitting groups.

Groups are assigned in descending order of weight. Among the shards with enough byte capacity, each group goes to
the one whose remaining capacity has the highest dot product with its load (Panigrahy et al., "Heuristics for
vector bin packing", 2011).

To run in parallel, groups of similar weight form a batch (the ``wave`` column). Each batch is hashed into
fixed-size buckets (the ``lane`` column), and each bucket fills its own share of every shard's remaining capacity.
The next batch starts from the actual loads, so errors don't accumulate. The number of batches is logarithmic in
the row count.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    xxhash64,
)

from spendloom.functions.common import ColumnOrName, as_column
from spendloom.llm.rows import wrap_rows, unwrap_rows
from spendloom.llm.words import null_to_empty, word_count
from spendloom.llm.workers import ship_library
from spendloom.operators.joins import lookup
from spendloom.operators.ordered import number_rows
from spendloom.sources.scratch import Staged, stage

ROW_OVERHEAD_BYTES = 16
WAVE_WEIGHT_RATIO = 16
LANE_GROUPS_PER_SHARD = 256

_LOADS = ("size", "tokens", "n_rows")


def with_sharding_columns(documents: DataFrame) -> DataFrame:
    """Add the columns that :func:`assign_shards` needs to co-locate identical texts.

    ``size`` is the UTF-8 byte length plus ``ROW_OVERHEAD_BYTES``, ``tokens`` is the word count, and ``group`` is a
    hash of the text. Null text is treated as an empty string for both weight and grouping.
    """
    text = null_to_empty("text")
    size = octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    return documents.withColumns(
        {"size": size, "tokens": word_count("text"), "group": xxhash64(text)}
    )


def assign_shards(
    documents: DataFrame,
    shard_count: int,
    size: ColumnOrName = "size",
    tokens: ColumnOrName = "tokens",
    group: ColumnOrName = "group",
) -> DataFrame:
    """Add a 0-based ``shard`` and a ``slot``, the row's 0-based position in that shard in pseudorandom order.

    Rows with the same ``group``, including null, share a shard. A group larger than the mean shard load gets a
    dedicated shard, and the other groups are balanced across the rest. Some shards stay empty if there are too few
    groups. Null and negative weights count as 0, and duplicate rows get adjacent slots. The result doesn't depend
    on how the input is partitioned. Each task holds ``LANE_GROUPS_PER_SHARD`` groups per shard, which scales to a
    few thousand shards.
    """
    if shard_count < 1:
        raise ValueError("there must be at least one shard")
    ship_library(documents.sparkSession)
    size, tokens = (
        greatest(as_column(weight).cast("long"), lit(0)) for weight in (size, tokens)
    )
    wrapped = wrap_rows(
        documents, key=xxhash64(group), size=size, tokens=tokens, n_rows=lit(1)
    )
    staged = stage(wrapped, **{name: F.sum(name) for name in _LOADS})
    assignments, loads = _assign_groups_to_shards(staged, shard_count)

    sort_keys = ["shard", xxhash64("row.doc_id", "key")]
    numbered = number_rows(
        lookup(staged.rows.select("row", "key"), assignments, "key"),
        sort_keys,
        "number",
        first=0,
    )
    row_counts = loads[:, _LOADS.index("n_rows")]
    shard_offsets = ", ".join(
        f"{offset}L" for offset in np.cumsum(row_counts) - row_counts
    )
    return unwrap_rows(
        numbered, "shard", slot=expr(f"number - array({shard_offsets})[shard]")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def assign_bins_by_dot_product(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each row of ``loads`` to a bin, preferring bins with ``capacity`` for its first dimension."""
    capacity = capacity.copy()
    bins = np.empty(len(loads), np.int32)
    for index, load in enumerate(loads):
        scores = np.where(capacity[:, 0] >= load[0], np.maximum(capacity, 0) @ load, -1)
        best = scores.argmax()
        bins[index] = best if scores[best] >= 0 else capacity[:, 0].argmax()
        capacity[bins[index]] -= load
    return bins


def _assign_groups_to_shards(
    staged: Staged, shard_count: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the mapping from group ``key`` to ``shard``, and the final load of each shard."""
    totals = np.array([staged.metrics[name] or 0 for name in _LOADS])
    target_load = np.maximum(totals, 1) / shard_count
    sums = [F.sum(name).alias(name) for name in _LOADS]
    weight = greatest(
        *(col(name) / float(target) for name, target in zip(_LOADS, target_load))
    )
    batch_expr = greatest(ceil(-log(float(WAVE_WEIGHT_RATIO), 2 * weight)), lit(0))
    groups = stage(
        staged.rows.groupBy("key").agg(*sums).withColumn("wave", batch_expr)
    ).rows

    loads = np.zeros((shard_count, len(_LOADS)), np.int64)
    assignments = [groups.select("key", lit(0).alias("shard")).limit(0)]
    for batch_id, group_count, *batch_load in sorted(
        groups.groupBy("wave").agg(count("*"), *sums).collect()
    ):
        batch = groups.filter(col("wave") == batch_id).select("key", *_LOADS)
        num_buckets = math.ceil(group_count / (LANE_GROUPS_PER_SHARD * shard_count))
        assigned = stage(
            _assign_group_batch(
                batch,
                num_buckets,
                np.array(batch_load),
                _compute_remaining_capacity(loads, totals),
                target_load,
            )
        ).rows
        for shard, *added_load in assigned.groupBy("shard").agg(*sums).collect():
            loads[shard] += added_load
        assignments.append(assigned.select("key", "shard"))
    return reduce(DataFrame.union, assignments), loads


def _compute_remaining_capacity(loads: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each shard's remaining capacity, up to the level reached by water-filling with the unassigned load."""
    cumulative_loads = np.cumsum(np.sort(loads, axis=0), axis=0)
    levels = (totals - loads.sum(axis=0) + cumulative_loads) / np.arange(
        1, len(loads) + 1
    )[:, None]
    return levels.min(axis=0) - loads


def _assign_group_batch(
    groups: DataFrame,
    num_buckets: int,
    batch_load: np.ndarray,
    capacity: np.ndarray,
    unit: np.ndarray,
) -> DataFrame:
    def pack_bucket(bucket: pa.Table) -> pa.Table:
        loads = np.column_stack([bucket[name].to_numpy() for name in _LOADS])
        order = np.lexsort((bucket["key"].to_numpy(), -(loads / unit).max(axis=1)))
        bucket_capacity = capacity * (loads.sum(axis=0) / np.maximum(batch_load, 1))
        shards = assign_bins_by_dot_product(loads[order] / unit, bucket_capacity / unit)
        return (
            bucket.drop_columns("lane")
            .take(order)
            .append_column("shard", pa.array(shards))
        )

    bucketed = groups.withColumn("lane", pmod("key", lit(num_buckets)))
    return bucketed.groupBy("lane").applyInArrow(
        pack_bucket, "key long, size long, tokens long, n_rows long, shard int"
    )
