"""Equi-joins that preserve parallelism when join keys are skewed."""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
)
from pyspark.sql.types import IntegralType

from spendloom.operators.columns import quoted
from spendloom.sources.scratch import stage

# About 25 MB as a hash table of integers. Longer keys count as one extra ID per _BYTES_PER_ID bytes of text.
MAX_BROADCAST_IDS = 500_000
_BYTES_PER_ID = 50

# A 64-word bitmap covers 4,096 consecutive integers and uses about as much memory as this many individual IDs.
_IDS_PER_BITMAP = 12


class KeySet:
    """A DataFrame's keys, staged and sized once, for filtering other DataFrames.

    Up to ``MAX_BROADCAST_IDS`` keys are broadcast to filter a table during the scan; without the hint, Spark
    would shuffle the table before learning how small the key set is. Larger sets of integer keys are broadcast
    as bitmaps if they fit the same memory budget. Other key sets fall back to an equivalent shuffle join.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        key_sql = (
            f"concat_ws('', {', '.join(f'string({quoted(name)})' for name in key)})"
        )
        weight = expr(f"sum(1 + octet_length({key_sql}) div {_BYTES_PER_ID})")
        self.rows, self.count, metrics = stage(df, weight=weight)
        self.keys = self.rows.select(*key)
        self._are_few = (metrics["weight"] or 0) <= MAX_BROADCAST_IDS
        self._bitmaps = (
            _try_build_broadcast_bitmaps(self.keys)
            if not self._are_few and _is_integer_key(df, key)
            else None
        )
        self.is_broadcast = self._are_few or self._bitmaps is not None

    @classmethod
    def distinct(cls, df: DataFrame, key: Sequence[str]) -> "KeySet":
        """Build a key set from only the distinct keys, for when the full rows aren't needed."""
        return cls(df.select(*key).distinct(), key)

    def filter(self, df: DataFrame, keep: bool = True) -> DataFrame:
        """Semi-join ``df`` against the key set, or anti-join if ``keep=False``."""
        key = self.keys.columns
        how = "semi" if keep else "anti"
        if self._bitmaps is None or not _is_integer_key(df, key):
            return lookup(
                df, broadcast(self.keys) if self._are_few else self.keys, key, how
            )
        block, word, bit = _bitmap_position_sql(key[0])
        is_bit_set = expr(f"{block} = _block AND getbit(_words[{word}], {bit}) = 1")
        return df.join(broadcast(self._bitmaps), is_bit_set, how)


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``table``, dropping the right side's join key columns.

    ``on`` names the shared join keys, or maps key columns in ``df`` to those in ``table``.

    No join hint is applied: Spark broadcasts ``table`` if its runtime size allows, and otherwise splits
    skewed partitions. Splitting requires both sides to come directly from a shuffle, which isn't the case
    for a side just grouped by the key, as lookup tables usually are. Joining on copies of the keys forces
    those shuffles, because the planner doesn't match the copies to the existing partitioning.
    Skewed keys in ``table`` are split only in an inner join; see :func:`fan_out`.
    """
    key_map = (
        on
        if isinstance(on, Mapping)
        else {name: name for name in ([on] if isinstance(on, str) else on)}
    )
    return _splittable_join(df, table, key_map, how, operator.eq)


def semi_join(df: DataFrame, other_df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows of ``df`` whose ``id_col`` value appears in ``other_df``."""
    return KeySet.distinct(other_df, [id_col]).filter(df)


def add_missing_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows of ``table`` with a null in the key, then add a null-filled row for each missing key in ``keys_df``."""
    valid_df = table.dropna(subset=keys_df.columns)
    union_df = valid_df.select(*keys_df.columns, lit(True).alias("_found")).union(
        keys_df.select("*", lit(False))
    )
    missing_df = (
        union_df.groupBy(*keys_df.columns)
        .agg(F.max("_found").alias("_found"))
        .filter("NOT _found")
        .drop("_found")
    )
    return valid_df.unionByName(missing_df, allowMissingColumns=True)


def fan_out(df: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner-join ``df`` to ``table`` with null-safe key equality, producing one row per match.

    Spark splits skewed keys on both sides of an inner join, but never on the right side of a left join. If
    ``table`` comes from :func:`add_missing_keys`, this inner join returns the same rows as a left join.
    """
    return _splittable_join(
        df, table, {name: name for name in key}, "inner", lambda a, b: a.eqNullSafe(b)
    )


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    *aggregates: Column,
    having: Column | str | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    A window would process each group in a single task, so this uses partial aggregation and joins the result
    back. Rows with a null in any key column are dropped.
    """
    totals_df = df.groupBy(*key).agg(*aggregates)
    return lookup(
        df, totals_df if having is None else totals_df.filter(having), key, "inner"
    )


def _splittable_join(
    df: DataFrame,
    table: DataFrame,
    key_map: Mapping[str, str],
    how: str,
    equals: Callable[[Column, Column], Column],
) -> DataFrame:
    """Join without sharing partitioning with upstream or downstream operators, so Spark can split skewed keys.

    The keys are replaced with copies before the join and copied back afterwards, so each is shuffled only once.
    """

    def copy_column(name: str) -> Column:
        return expr(f"greatest({quoted(name)}, NULL)")

    left_keys = {name: copy_column(name) for name in key_map}
    right_keys = {
        f"_key_{index}": copy_column(name)
        for index, name in enumerate(key_map.values())
    }
    conditions = [
        equals(col(quoted(name)), col(key)) for name, key in zip(left_keys, right_keys)
    ]
    right_df = table.withColumns(right_keys).drop(*key_map.values())
    return (
        df.withColumns(left_keys)
        .join(right_df, conditions, how)
        .withColumns(left_keys)
        .drop(*right_keys)
    )


def _is_integer_key(df: DataFrame, key: Sequence[str]) -> bool:
    return len(key) == 1 and isinstance(
        df.select(quoted(key[0])).schema[0].dataType, IntegralType
    )


def _bitmap_position_sql(id_col: str) -> tuple[str, str, str]:
    """Return SQL expressions for an integer ID's bitmap block, word index and bit offset."""
    id_sql = f"bigint({quoted(id_col)})"
    return (
        f"shiftright({id_sql}, 12)",
        f"int(shiftright({id_sql}, 6) & 63)",
        f"int({id_sql} & 63)",
    )


def _try_build_broadcast_bitmaps(ids: DataFrame) -> DataFrame | None:
    """Build one bitmap per non-empty ID range, or return ``None`` if the IDs are too sparse to broadcast this way."""
    block, word, bit = _bitmap_position_sql(ids.columns[0])
    bits_df = ids.dropna().selectExpr(
        f"{block} AS _block", f"{word} AS _word", f"shiftleft(1L, {bit}) AS _bits"
    )
    max_bitmaps = MAX_BROADCAST_IDS // _IDS_PER_BITMAP
    if bits_df.agg(approx_count_distinct("_block")).first()[0] > 2 * max_bitmaps:
        return None
    words_df = bits_df.groupBy("_block", "_word").agg(bit_or("_bits").alias("_bits"))
    blocks_df = words_df.groupBy("_block").agg(
        expr("map_from_entries(collect_list(struct(_word, _bits))) AS _set")
    )
    bitmaps = stage(
        blocks_df.selectExpr(
            "_block",
            "transform(sequence(0, 63), at -> coalesce(_set[at], 0L)) AS _words",
        )
    )
    return bitmaps.rows if bitmaps.row_count <= max_bitmaps else None
