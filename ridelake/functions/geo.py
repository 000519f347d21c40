"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius used for straight-line ride distances, in metres.
EARTH_RADIUS_M = 6372800.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees; null in, null out.

    Decimal coordinates are cast to double first. The ``asin`` argument is clamped to 1 so that
    rounding on antipodal points cannot produce NaN.
    """
    phi1 = F.radians(lat1.cast("double"))
    phi2 = F.radians(lat2.cast("double"))
    dphi = phi2 - phi1
    dlmb = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    # Not ``least``: it skips nulls, which would turn a missing coordinate into a distance.
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_m) * F.asin(clamped)
