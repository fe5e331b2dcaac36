"""Range-partition a table by key into slices, so a change rewrites only the affected slices.

An integer key is positioned by its value: updated documents are mostly recent, so their keys are clustered. Other
keys are positioned by their hash. Boundaries are based on row counts rather than fixed-width ranges, so sparse ids
produce no more slices than dense ones.
"""

import json
from bisect import bisect_right
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, get, lit, xxhash64
from pyspark.sql.types import IntegralType

from spendloom.operators.ordered import search_sorted_right

ROWS_PER_SLICE = 4_000_000

# A table that would have more slices than this gets larger ones instead.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16

# Each slice is identified by its lower bound.
FIRST_SLICE = -(2**63)


@dataclass(frozen=True)
class Slicing:
    """A range partitioning spec: the key column and the lower bound of every slice after the first."""

    column: str
    cuts: tuple[int, ...] = ()

    def start_at(self, position: int) -> int:
        """Return the lower bound of the slice containing ``position``."""
        slice_index = bisect_right(self.cuts, position)
        return self.cuts[slice_index - 1] if slice_index else FIRST_SLICE

    def start(self, df: DataFrame) -> Column:
        """Return the lower bound of each row's slice."""
        bounds = from_json(lit(json.dumps(self.cuts)), "array<bigint>")
        return coalesce(
            get(
                bounds,
                search_sorted_right(bounds, len(self.cuts), self._position(df)) - 1,
            ),
            lit(FIRST_SLICE),
        )

    def refined(
        self, keys_df: DataFrame, key_count: int, rows_per_slice: int
    ) -> "Slicing":
        """Return a spec split about every ``rows_per_slice`` keys within slices that have at least twice that many."""
        if key_count < 2 * rows_per_slice:
            return self
        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = keys_df.select(self._position(keys_df)).sample(
            step / rows_per_slice, seed=0
        )
        bounds = set(self.cuts)
        for _, slice_samples in groupby(
            sorted(position for (position,) in sample_df.collect()), self.start_at
        ):
            positions = list(slice_samples)
            bounds.update(positions[step : len(positions) - step + 1 : step])
        return Slicing(self.column, tuple(sorted(bounds)))

    def _position(self, df: DataFrame) -> Column:
        if isinstance(df.schema[self.column].dataType, IntegralType):
            return coalesce(col(self.column).cast("bigint"), lit(0))
        return xxhash64(self.column)
