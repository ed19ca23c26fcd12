"""Geometry expressions for the movement gate and the live view."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions.text import _col

EARTH_RADIUS_M = 6371000.0


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Rounding can push a just above 1; clamp without turning null into 1.
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(a))


def reverse_bearing(bearing: Column | str) -> Column:
    """Opposite heading in [0, 360); a missing bearing counts as 0."""
    return F.pmod(F.coalesce(_col(bearing), F.lit(0.0)) + 180.0, F.lit(360.0))
