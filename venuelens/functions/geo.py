"""Great-circle geometry used by the cell plan and the proximity queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE_LAT = 111_000.0

# Quadrant order of the four fetch cells: NE, NW, SE, SW as (lat sign, lng sign).
QUADRANT_SIGNS = [(1, 1), (1, -1), (-1, 1), (-1, -1)]


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(a))


def degrees_lat(metres: Column) -> Column:
    """Latitude span in degrees of ``metres`` along a meridian."""
    return metres / F.lit(METRES_PER_DEGREE_LAT)


def degrees_lng(metres: Column, at_lat: Column) -> Column:
    """Longitude span in degrees of ``metres`` along the parallel at ``at_lat``."""
    return metres / (F.lit(METRES_PER_DEGREE_LAT) * F.cos(F.radians(at_lat)))
