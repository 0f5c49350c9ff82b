"""Great-circle geometry."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

EARTH_RADIUS_M = 6371000.0


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres (atan2 form).  Null if any input is null,
    NaN if any is NaN."""
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def beyond(distance: Column, metres: float) -> Column:
    """True when the distance is a number strictly greater than ``metres``;
    false for null or NaN (Spark orders NaN above every number)."""
    return F.coalesce(~F.isnan(distance) & (distance > F.lit(metres)), F.lit(False))
