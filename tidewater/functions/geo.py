"""Geographic points and great-circle distances as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), the sphere distances are measured on.
EARTH_RADIUS_M = 6371008.8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def geo_point(lon: str | Column, lat: str | Column) -> Column:
    """A point, longitude first; NULL when either part is NULL or out of range."""
    lon, lat = _col(lon), _col(lat)
    valid = lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    return F.when(valid, F.struct(lon.alias("lon"), lat.alias("lat")))


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """SQL text of the great-circle distance in metres between two named (longitude, latitude) pairs.

    Haversine form on a sphere of radius ``EARTH_RADIUS_M``; the ``asin``
    argument is capped at 1 so rounding never yields NaN for antipodal
    points; the cap keeps NULL (``least`` would turn it into 1), so NULL in
    any coordinate gives NULL.  The text form lets a
    saved model derive the same distance inside a ``SQLTransformer``.
    """
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    root = f"sqrt({a})"
    return f"(2 * {EARTH_RADIUS_M} * asin(CASE WHEN {root} > 1.0 THEN 1.0 ELSE {root} END))"


def haversine_m(lon1: str | Column, lat1: str | Column, lon2: str | Column, lat2: str | Column) -> Column:
    """Great-circle distance in metres between two (longitude, latitude) points.

    The same formula as :func:`haversine_sql`, built from column expressions
    so it stays inside whole-stage code generation with no UDF.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    capped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(capped)


def point_distance_m(p: str | Column, q: str | Column) -> Column:
    """Great-circle distance in metres between two points made by :func:`geo_point`."""
    p, q = _col(p), _col(q)
    return haversine_m(p["lon"], p["lat"], q["lon"], q["lat"])
