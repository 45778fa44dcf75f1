"""Spatial joins on great-circle distance that avoid a cross join.

Points are indexed in a 3D Cartesian grid, which has no discontinuity at the antimeridian or the
poles. A grid cell is twice as wide as the search radius, so a point's search area overlaps at most
eight cells, and the cell is used as the join key. Distances are compared in whole metres.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
)

from caregrid.operators.lineage import materialize_and_measure
from caregrid.operators.rows import union_all

EARTH_RADIUS_KM = 6371.0

_AXES = ["_x", "_y", "_z"]
_RADIUS_GROWTH_FACTOR = 4


def find_pairs_within_radius(
    origins: DataFrame, targets: DataFrame, radius_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by``, ``origin``, ``target`` and ``distance_km`` for pairs within ``radius_km``.

    The radius is inclusive. Both inputs must have a ``point`` ID, ``lat`` and ``lon`` in degrees,
    and the ``by`` columns, which act as additional join keys.
    """
    # The chord is never longer than the arc, so the arc length is a safe search bound.
    radius = (radius_km + 0.001) / EARTH_RADIUS_KM
    lat, lon = radians("lat"), radians("lon")
    coords = dict(zip(_AXES, [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]))

    def cell_index(coordinate: Column) -> Column:
        return floor(coordinate / (2 * radius))

    for axis, coord in coords.items():
        candidate_cells = sequence(
            cell_index(coord - radius), cell_index(coord + radius)
        )
        origins = origins.withColumn(axis, explode(candidate_cells))
    targets = targets.withColumns(
        {axis: cell_index(coord) for axis, coord in coords.items()}
    )
    join_keys = [*by, *_AXES]
    point = struct("point", lat.alias("lat"), lon.alias("lon"))
    candidates = origins.select(*join_keys, point.alias("a")).join(
        targets.select(*join_keys, point.alias("b")), join_keys
    )
    pairs = candidates.select(
        *by,
        col("a.point").alias("origin"),
        col("b.point").alias("target"),
        _haversine_km(col("a"), col("b")).alias("distance_km"),
    )
    return pairs.filter(_distance_metres() <= round(1000 * radius_km))


def find_nearest(
    origins: DataFrame,
    targets: DataFrame,
    by: Sequence[str] = (),
    initial_radius_km: float = 100.0,
) -> DataFrame:
    """Add the nearest ``target`` and its ``distance_km`` to each origin, or null if there is none.

    Ties prefer a target with the same ID as the origin, then the smallest ID. The search radius
    is expanded only for origins that are still unmatched.
    """
    sort_key = struct(
        _distance_metres(), col("target") != col("origin"), "target", "distance_km"
    )
    matched_dfs, radius_km = [], initial_radius_km
    while True:
        pairs = find_pairs_within_radius(origins, targets, radius_km, by)
        nearest = pairs.groupBy(*by, col("origin").alias("point")).agg(
            F.min(sort_key).alias("_best")
        )
        joined = origins.join(nearest, [*by, "point"], "left")
        result = joined.select(*origins.columns, "_best.target", "_best.distance_km")
        result, n_unmatched = materialize_and_measure(
            result, count_if(isnull("target"))
        )
        if not n_unmatched or radius_km > math.pi * EARTH_RADIUS_KM:
            return union_all([*matched_dfs, result])
        matched_dfs.append(result.dropna(subset="target"))
        origins = result.filter(isnull("target")).select(*origins.columns)
        radius_km *= _RADIUS_GROWTH_FACTOR


def _haversine_km(a: Column, b: Column) -> Column:
    """Return the haversine distance in kilometres, which is numerically stable for nearby points."""
    lat_term, lon_term = (
        F.pow(sin((a[field] - b[field]) / 2), 2) for field in ("lat", "lon")
    )
    haversine = lat_term + cos(a["lat"]) * cos(b["lat"]) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def _distance_metres() -> Column:
    return floor(1000 * col("distance_km") + 0.5)
