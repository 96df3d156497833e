"""Great-circle geometry as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from odflow.settings import EARTH_RADIUS_KM


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    The longitude term enters through ``sin^2(dlon / 2)``, which is periodic, so points on
    either side of the antimeridian come out close. The arcsine argument is capped at 1 against
    rounding just above it for antipodal points.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point as a 3-D unit vector, for grids that work the same at the poles and antimeridian."""
    phi = F.radians(lat)
    lmb = F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_km(distance_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance through the unit sphere between two points ``distance_km`` apart."""
    return 2.0 * math.sin(min(math.pi, distance_km / radius_km) / 2.0)
