"""Sensor positions and the great-circle radius join."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.geo import chord_for_km, haversine_km, unit_vector
from odflow.settings import EARTH_RADIUS_KM, EPS_KM


def sensor_catalog(pings: DataFrame) -> DataFrame:
    """One row per sensor over all pings: one position and the ping volume.

    The position comes from one single ping: among the sensor's pings with both coordinates,
    the earliest, then the lowest latitude, then the lowest longitude; mobile sensors thus keep
    their first reported position. ``volume`` counts every ping, repeats and incomplete rows
    included. Pings are first counted per reported position, which hashes on the map side; the
    position is then picked from that small table.
    """
    return catalog_of_places(sensor_places(pings))


def sensor_places(pings: DataFrame) -> DataFrame:
    """Each position that a sensor reported, with its earliest time and its pings."""
    return pings.groupBy("sensor_id", "lat", "lon").agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("n"))


def catalog_of_places(places: DataFrame) -> DataFrame:
    """The sensor catalog from :func:`sensor_places`, also from those of several batches together."""
    has_pos = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return places.groupBy("sensor_id").agg(
        F.min(F.when(has_pos, F.struct("ts", "lat", "lon"))).alias("_p"),
        F.sum("n").cast("long").alias("volume"),
    ).select("sensor_id", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"), "volume")


def located_points(catalog: DataFrame, id_col: str = "sensor_id") -> DataFrame:
    """The catalog's sensors with a position: the point set for zoning."""
    return catalog.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumnRenamed(id_col, "id")


def _cells(points: DataFrame, cell: float) -> DataFrame:
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    return points.select(
        "id",
        "lat",
        "lon",
        F.floor(x / F.lit(cell)).alias("_cx"),
        F.floor(y / F.lit(cell)).alias("_cy"),
        F.floor(z / F.lit(cell)).alias("_cz"),
    )


def radius_neighbors(points: DataFrame, eps_km: float = EPS_KM, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """All ordered pairs ``(id_a, id_b)`` of distinct points within ``eps_km`` of each other.

    ``points`` has columns ``id``, ``lat``, ``lon`` (degrees, non-null). Points become 3-D unit
    vectors on a grid whose cell side is the chord of ``eps_km``; two points within the radius
    are then at most one cell apart on every axis, also across the poles and the antimeridian.
    Each point is sent to its 27 surrounding cells and joined on the cell, an equi-join whose
    cost follows local density, and the exact haversine distance filters the candidates.
    """
    cell = chord_for_km(eps_km, radius_km) * (1.0 + 1e-9)
    gridded = _cells(points, cell)
    shifts = list(itertools.product((-1, 0, 1), repeat=3))
    probe = gridded.select(
        F.col("id").alias("id_a"),
        F.col("lat").alias("lat_a"),
        F.col("lon").alias("lon_a"),
        F.explode(
            F.array(*[F.struct((F.col("_cx") + dx).alias("_cx"), (F.col("_cy") + dy).alias("_cy"), (F.col("_cz") + dz).alias("_cz")) for dx, dy, dz in shifts])
        ).alias("_c"),
    ).select("id_a", "lat_a", "lon_a", "_c._cx", "_c._cy", "_c._cz")
    build = gridded.select(F.col("id").alias("id_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "_cx", "_cy", "_cz")
    pairs = probe.join(build, ["_cx", "_cy", "_cz"]).where(F.col("id_a") != F.col("id_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"), radius_km)
    return pairs.select("id_a", "id_b", dist.alias("distance_km")).where(F.col("distance_km") <= F.lit(eps_km))
