"""Exact geospatial nearest-neighbour search without a cross join."""

import json
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    explode,
    floor,
    from_json,
    lit,
    radians,
    sin,
    struct,
    transform,
    when,
    zip_with,
)

from spendloom.functions.geo import (
    EARTH_RADIUS_MILES,
    haversine_distance,
    is_valid_coordinate,
)
from spendloom.operators.joins import lookup
from spendloom.operators.union import union_all
from spendloom.sources.scratch import stage

# The initial cell width is _MILES_PER_SITE divided by the site count, but at least _MIN_CELL_MILES: with fewer
# sites, the worst-case cost of a dense cell is lower. Each iteration multiplies the width by _CELL_GROWTH_FACTOR.
_MILES_PER_SITE = 4_000
_MIN_CELL_MILES = 0.25
_CELL_GROWTH_FACTOR = 4


def find_nearest_site(
    points_df: DataFrame, id_col: str, sites_df: DataFrame
) -> DataFrame:
    """Return one row per point with its ID, the nearest site's non-coordinate columns, and ``distance_mi``.

    Both inputs require ``latitude`` and ``longitude``. Ties are broken by the sites' other columns in ascending
    order. Sites with invalid coordinates are ignored, and points with invalid coordinates get nulls.
    """
    details = struct(
        *(name for name in sites_df.columns if name not in ("latitude", "longitude"))
    )
    is_valid = is_valid_coordinate("latitude", "longitude")
    sites_df = sites_df.filter(is_valid).select(
        struct("latitude", "longitude", details.alias("details")).alias("site")
    )
    points_df = stage(points_df.select(id_col, "latitude", "longitude")).rows
    matched_df = _search_grid(points_df.filter(is_valid), id_col, sites_df)
    result_df = union_all(
        [matched_df, points_df.filter(~is_valid)], allow_missing_columns=True
    )
    return result_df.select(id_col, "best.details.*", "best.distance_mi")


def _candidate_struct(site: Column) -> Column:
    distance = haversine_distance(
        "latitude", "longitude", site["latitude"], site["longitude"]
    )
    return struct(distance.alias("distance_mi"), site["details"].alias("details"))


def _search_grid(points_df: DataFrame, id_col: str, sites_df: DataFrame) -> DataFrame:
    """Search a progressively coarser 3D Cartesian grid, which avoids edge cases at the antimeridian and poles.

    The 27 cells around a point contain every site within one cell width, so the closest candidate within that
    distance is the true nearest site. Only unmatched points are retried with wider cells.
    """
    unique_df, site_count, _ = stage(
        sites_df.groupBy("site.latitude", "site.longitude").agg(
            F.min("site").alias("site")
        )
    )
    offsets = from_json(
        lit(json.dumps(list(product((-1, 0, 1), repeat=3)))), "array<array<bigint>>"
    )
    matched_dfs = []
    cell_width = max(_MILES_PER_SITE / max(site_count, 1), _MIN_CELL_MILES)
    while True:
        cell = _grid_cell(cell_width)
        neighbour = explode(
            transform(
                offsets, lambda offset: zip_with(cell, offset, lambda a, b: a + b)
            )
        )
        pairs_df = lookup(
            points_df.withColumn("cell", neighbour),
            unique_df.select(cell.alias("cell"), "site"),
            "cell",
        )
        candidate = _candidate_struct(col("site"))
        nearest = F.min(
            when(candidate["distance_mi"] < 0.999 * cell_width, candidate)
        ).alias("best")
        staged = stage(
            pairs_df.groupBy(id_col, "latitude", "longitude").agg(nearest),
            found=count("best"),
        )
        matched_dfs.append(staged.rows.filter("best IS NOT NULL"))
        if staged.metrics["found"] == staged.row_count or not site_count:
            return union_all(matched_dfs)
        points_df = staged.rows.filter("best IS NULL").drop("best")
        cell_width = cell_width * _CELL_GROWTH_FACTOR


def _grid_cell(width_miles: float) -> Column:
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return array(
        *(floor(coord * (EARTH_RADIUS_MILES / width_miles)) for coord in unit_vector)
    )
