"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Default geofence: the city centre and radius the scope is drawn around.
CENTRE_LAT = 40.41862
CENTRE_LON = -3.70107
SCOPE_RADIUS_M = 600.0


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    lat1, lon1, lat2, lon2 = (F.lit(c) if not isinstance(c, Column) else c for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(a))


def within(distance_m: Column, radius_m: float) -> Column:
    """True when the distance is at most the radius; false for a NULL distance."""
    return F.coalesce(distance_m <= F.lit(radius_m), F.lit(False))
