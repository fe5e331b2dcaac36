"""Resolve source ids to dimension surrogate keys."""

from collections.abc import Collection, Mapping
from concurrent.futures import Future
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from spendloom.operators.joins import lookup
from spendloom.session import map_concurrently, start
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import stage
from spendloom.warehouse.dimensions import DIMENSIONS, PRODUCT, Dimension
from spendloom.warehouse.tables import Warehouse

UNKNOWN_MEMBER = -1

# Receiving site rules as (item category, item code substring, site). The first matching rule applies.
RECEIVING_RULES = (
    ("Office", None, "WH-SUPP-03"),
    ("Hardware", "SWITCH", "WH-NET-04"),
    ("Hardware", None, "WH-IT-02"),
)
DEFAULT_RECEIVING_SITE = "WH-CORP-01"


def receiving_site() -> Column:
    """Derive an item's receiving site code from its ``item_category`` and ``item_code``."""
    matches = []
    for category, substring, site in RECEIVING_RULES:
        in_category = col("item_category") == category
        matches.append(
            when(
                (
                    in_category & col("item_code").contains(substring)
                    if substring
                    else in_category
                ),
                site,
            )
        )
    return coalesce(*matches, lit(DEFAULT_RECEIVING_SITE))


class KeyResolver:
    """Resolves source ids to current surrogate keys, using each master record's latest business key.

    The master and dimension are first joined into an id-to-key map, which is materialized once and shared by
    all facts and dimension roles. Each role then needs one integer join against the large table rather than
    two joins, and Spark knows the map's actual size when it decides whether to broadcast it.

    The maps for ``tables`` are built in the background. If a dimension is still ``loading``, its map is built
    once the load commits, so a fact can meanwhile do the work that needs no keys.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        tables: Collection[str],
        loading: Mapping[str, Future] | None = None,
    ):
        self._warehouse = warehouse
        self._sources = sources
        self._tables = tables
        self._loading = loading or {}
        self._maps = {
            dimension: start(warehouse.spark, partial(self._stage_map, dimension))
            for dimension in DIMENSIONS
            if dimension.name in tables
        }

    def wait(self) -> None:
        """Block until all key maps are built, including unused ones."""
        map_concurrently(self._warehouse.spark, Future.result, self._maps.values())

    def date(self, date_column: str, key: str) -> Column:
        """Return the date key for ``date_column``, aliased as ``key``."""
        return self._warehouse.calendar.key(date_column).alias(key)

    def required(
        self, df: DataFrame, dimension: Dimension, id_column: str, key: str
    ) -> DataFrame:
        """Add ``key``, and drop the rows whose id isn't in the master."""
        return lookup(df, self._map(dimension, key), {id_column: "_id"}, "inner")

    def optional(
        self, df: DataFrame, dimension: Dimension, id_column: str, key: str
    ) -> DataFrame:
        """Add ``key``, defaulting to ``UNKNOWN_MEMBER`` if the id is null or isn't in the master."""
        return self.nullable(df, dimension, id_column, key).withColumn(
            key, _coalesce_to_unknown(key)
        )

    def nullable(
        self, df: DataFrame, dimension: Dimension, id_column: str, key: str
    ) -> DataFrame:
        """Add ``key``, leaving it null for exactly the rows that :meth:`required` would drop."""
        return lookup(df, self._map(dimension, key), {id_column: "_id"})

    def received_items(self) -> DataFrame:
        """Return every ``item_id`` with its ``product_sk`` and the ``location_sk`` of its receiving site."""
        return (
            self._maps[PRODUCT].result().select("item_id", "product_sk", "location_sk")
        )

    def _map(self, dimension: Dimension, key: str) -> DataFrame:
        key_map = self._maps[dimension].result()
        return key_map.selectExpr(
            f"{dimension.source_id} AS _id", f"{dimension.surrogate_key} AS {key}"
        )

    def _stage_map(self, dimension: Dimension) -> DataFrame:
        key_columns = [dimension.surrogate_key]
        current_versions = self._current(dimension.name).select(
            dimension.business_key, *key_columns
        )
        master = self._sources.latest(dimension.master)
        key_map = lookup(
            master, current_versions, {dimension.source_code: dimension.business_key}
        )
        if dimension is PRODUCT and "dim_location" in self._tables:
            sites = (
                self._current("dim_location")
                .groupBy("location_bk")
                .agg(F.max("location_sk").alias("location_sk"))
            )
            key_map = lookup(
                key_map.withColumn("location_bk", receiving_site()),
                sites,
                "location_bk",
            )
            key_columns.append("location_sk")
        return stage(
            key_map.select(dimension.source_id, *map(_coalesce_to_unknown, key_columns))
        ).rows

    def _current(self, table: str) -> DataFrame:
        if table in self._loading:
            self._loading[table].result()
        return self._warehouse.table(table).filter("is_current")


def _coalesce_to_unknown(key: str) -> Column:
    return expr(f"coalesce({key}, {UNKNOWN_MEMBER}) AS {key}")
