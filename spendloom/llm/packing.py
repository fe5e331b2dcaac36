"""Pack document pieces into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced by two
unpacked pieces if that leaves less unused capacity.

Pieces are hashed into fixed-size buckets (the ``lane`` column), which are packed independently. Each bucket has
the same length distribution as the full input, and only its last sequence is underfilled because pieces run out.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from spendloom.llm.rows import wrap_rows, unwrap_rows
from spendloom.llm.workers import ship_library
from spendloom.sources.scratch import stage


def pack_pieces(
    pieces: DataFrame, capacity: int, lane_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. A sequence's pieces are contiguous from offset 0.

    ``pieces`` must have a ``length`` column. A length that is negative or above ``capacity`` raises ``ValueError``,
    and null counts as 0. Only lengths are sent to the packing tasks, about ``lane_pieces`` per bucket. Duplicate
    rows are packed separately. Sequence ids are not consecutive and depend on how the input is partitioned.
    """
    ship_library(pieces.sparkSession)
    length = coalesce(col("length").cast("long"), lit(0))
    wrapped = wrap_rows(pieces, length=length, serial=monotonically_increasing_id())
    staged = stage(wrapped, misfits=count_if(~col("length").between(0, capacity)))
    if staged.metrics["misfits"]:
        raise ValueError(
            f"{staged.metrics['misfits']} pieces don't have a length from 0 to {capacity}"
        )
    num_buckets = max(math.ceil(staged.row_count / lane_pieces), 1)

    def pack_bucket(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("serial")
        lengths = bucket["length"].to_pylist()
        sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        for local_id, piece_indices in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for index in piece_indices:
                sequence_ids[index], offsets[index] = local_id, offset
                offset += lengths[index]
        global_ids = sequence_ids * num_buckets + key[0].as_py()
        return pa.table(
            {"serial": bucket["serial"], "sequence_id": global_ids, "offset": offsets}
        )

    bucketed = staged.rows.select(
        "serial", "length", pmod(xxhash64("serial"), lit(num_buckets)).alias("lane")
    )
    assignments = bucketed.groupBy("lane").applyInArrow(
        pack_bucket, "serial long, sequence_id long, offset long"
    )
    return unwrap_rows(staged.rows.join(assignments, "serial"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``length``, and its pieces' ``doc_ids`` and ``offsets``.

    The offsets are the boundaries that attention should not cross. Sequences are not padded.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin as a list of indices into ``lengths``. No length may exceed ``capacity``."""
    unpacked = _UnpackedPieces(lengths)
    while unpacked:
        indices, free_space = [], capacity
        while (length := unpacked.longest_within(free_space)) is not None:
            indices.append(unpacked.take(length))
            free_space -= length
        while free_space and len(indices) > 1:
            shortest = lengths[indices[-1]]
            pair = unpacked.tightest_pair(free_space + shortest, beat=shortest)
            if not pair:
                break
            unpacked.put_back(indices.pop())
            indices = sorted(
                [*indices, *map(unpacked.take, pair)],
                key=lengths.__getitem__,
                reverse=True,
            )
            free_space += shortest - sum(pair)
        yield indices


class _UnpackedPieces:
    """Pieces not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._lengths = lengths
        self._positions: dict[int, list[int]] = defaultdict(list)
        for position in reversed(range(len(lengths))):
            self._positions[lengths[position]].append(position)
        self._available = sorted(self._positions)

    def __bool__(self) -> bool:
        return bool(self._available)

    def longest_within(self, capacity: int) -> int | None:
        num_fitting = bisect_right(self._available, capacity)
        return self._available[num_fitting - 1] if num_fitting else None

    def tightest_pair(self, capacity: int, beat: int) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum above ``beat`` and at most ``capacity``, or ``None``."""
        best_pair = None
        for index in reversed(range(bisect_right(self._available, capacity))):
            longer = self._available[index]
            if beat == capacity or 2 * longer <= beat:
                break
            has_duplicate = len(self._positions[longer]) > 1
            shorter = self.longest_within(
                min(capacity - longer, longer if has_duplicate else longer - 1)
            )
            if shorter is not None and longer + shorter > beat:
                best_pair = (longer, shorter)
                beat = longer + shorter
        return best_pair

    def take(self, length: int) -> int:
        if len(self._positions[length]) == 1:
            del self._available[bisect_left(self._available, length)]
        return self._positions[length].pop()

    def put_back(self, position: int) -> None:
        length = self._lengths[position]
        if not self._positions[length]:
            insort(self._available, length)
        self._positions[length].append(position)
