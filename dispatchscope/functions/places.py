"""Places on the earth: reading them from text, and distances between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCATION = r"^\(\s*(-?[0-9]+(?:\.[0-9]+)?)\s*,\s*(-?[0-9]+(?:\.[0-9]+)?)\s*\)\z"
EARTH_KM = 6371.0


def parse_location(c: str | Column = "location") -> Column:
    """``(latitude, longitude)`` text as a struct ``lat``, ``lon`` in degrees; other text is null."""
    lat, lon = (F.regexp_extract(c, LOCATION, i).try_cast("double") for i in (1, 2))
    return F.when(lat.between(-90, 90) & lon.between(-180, 180), F.struct(lat.alias("lat"), lon.alias("lon")))


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The square of half the chord between two places, which grows with their distance."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    return half(lat1, lat2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2) ** 2


def kilometres(haversine: Column) -> Column:
    """The great-circle distance that a ``haversine`` stands for."""
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
