"""Exact Hamming-distance matching of 64-bit values without an all-pairs comparison.

Values within radius r match on at least one of r + 1 bit bands, so candidates are bucketed by band value.
Oversized buckets are recursively split on their remaining bits, with no false negatives.

Comparisons within a bucket are bit-sliced. Each block of 64 values is stored as one machine word per bit position.
Carry-save adders compute the distances to all 64 values in parallel, and a block is pruned as soon as every
distance exceeds the radius.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr

from spendloom.llm.workers import ship_library
from spendloom.operators.joins import with_group_totals
from spendloom.sources.scratch import stage

BITS = LANES = 64
MAX_BUCKET_SIZE = 1_024
BUCKETS_PER_STEP = 256

_ALL_LANES = np.uint64(2**LANES - 1)


def build_hamming_edges(values: DataFrame, radius: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all pairs within ``radius`` bits.

    ``values`` must be a single column of distinct longs. Each bucket emits a spanning forest instead of all
    matching pairs, so there are fewer edges than bucket members.
    """
    if not 0 <= radius < MAX_BUCKET_SIZE.bit_length():
        raise ValueError(
            f"the radius must be from 0 to {MAX_BUCKET_SIZE.bit_length() - 1}"
        )
    ship_library(values.sparkSession)
    return _build_candidate_buckets(values, radius).mapInArrow(
        partial(_find_bucket_edges, radius=radius), "a long, b long"
    )


def find_pairs_within_radius(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays for the pairs i < j < ends[i] whose unsigned values differ in at most ``radius`` bits."""
    planes = _to_bit_planes(values)
    queries = np.arange(len(values))
    blocks = (queries + 1) // LANES
    while (in_range := blocks * LANES < ends[queries]).any():
        queries = queries[in_range]
        blocks = blocks[in_range]
        lanes = _low_lane_mask(ends[queries] - blocks * LANES) & ~_low_lane_mask(
            queries + 1 - blocks * LANES
        )
        matches, lanes = _match_within_radius(
            planes, values[queries], blocks, lanes, radius
        )
        rows, lane = np.nonzero(unpack_bits(lanes))
        yield queries[matches[rows]], blocks[matches[rows]] * LANES + lane
        blocks = blocks + 1


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _build_candidate_buckets(values: DataFrame, radius: int) -> DataFrame:
    """Build buckets of 2 to ``MAX_BUCKET_SIZE`` values such that every pair within the radius shares a bucket."""
    num_bands = radius + 1
    pending_df, masks = values.toDF("value").withColumn("band", expr("0L")), {0: 0}
    bucket_dfs = []
    while masks:
        masks = {
            band * num_bands + i: _extend_mask(mask, i, num_bands)
            for band, mask in masks.items()
            for i in range(num_bands)
        }
        map_entries = ", ".join(
            f"{band}L, {np.uint64(mask).astype(np.int64)}L"
            for band, mask in masks.items()
        )
        banded_df = pending_df.selectExpr(
            "value",
            f"explode(sequence(band * {num_bands}, band * {num_bands} + {radius})) AS band",
        )
        keyed_df = banded_df.selectExpr("*", f"value & map({map_entries})[band] AS key")
        staged = stage(
            with_group_totals(
                keyed_df, ["band", "key"], count("*").alias("size"), having="size > 1"
            ),
            crowded_bands=expr(
                f"collect_set(if(size > {MAX_BUCKET_SIZE}, band, NULL))"
            ),
        )
        within_limit_df = staged.rows.filter(col("size") <= MAX_BUCKET_SIZE)
        bucket_dfs.append(
            within_limit_df.groupBy("band", "key")
            .agg(collect_list("value").alias("members"))
            .select("members")
        )
        pending_df = staged.rows.filter(col("size") > MAX_BUCKET_SIZE)
        masks = {band: masks[band] for band in staged.metrics["crowded_bands"]}
    return reduce(DataFrame.union, bucket_dfs)


def _extend_mask(mask: int, band_index: int, num_bands: int) -> int:
    """Split the mask's unset bits into ``num_bands`` disjoint bands and add the selected band to the mask."""
    unset_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return mask | sum(unset_bits[band_index::num_bands])


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BUCKETS_PER_STEP):
            buckets = batch[0].slice(start, BUCKETS_PER_STEP)
            values = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            roots = np.arange(len(values))
            for left, right in find_pairs_within_radius(
                values.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius
            ):
                _union_components(roots, left, right)
            has_parent = roots != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[roots[has_parent]], "b": values[has_parent]}
            )


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes: ``planes[bit, block]`` holds that bit of the block's values, one per lane."""
    bits = unpack_bits(np.pad(values, (0, -len(values) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _low_lane_mask(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts > 0, _ALL_LANES >> (LANES - counts.clip(1, LANES)).astype(np.uint64), 0
    )


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block. Returns matching query indices and their lane masks."""
    # Initialise the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = np.array(
        [
            np.full(len(queries), _ALL_LANES * (initial_count >> digit & 1))
            for digit in range(counter_bits)
        ]
    )
    candidates = np.arange(len(queries))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[i][blocks] ^ ((queries >> i & 1) * _ALL_LANES)
            for i in (bit, bit + 1)
        )
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if not lanes.all():
            active = np.flatnonzero(lanes)
            candidates, queries, blocks, lanes = (
                candidates[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            counters = counters[:, active]
        if not len(candidates):
            break
    return candidates, lanes


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair in place, using union-find with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
