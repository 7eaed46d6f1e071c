"""Distance and coordinate functions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    from_lat: ColumnOrName,
    from_lng: ColumnOrName,
    to_lat: ColumnOrName,
    to_lng: ColumnOrName,
) -> Column:
    """Return the great-circle distance between points given in degrees; null on any null input."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2.0)

    cos_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    half_chord = F.sqrt(
        haversine(from_lat, to_lat) + cos_product * haversine(from_lng, to_lng)
    )
    return F.asin(half_chord) * (2 * EARTH_RADIUS_KM)


def is_valid_coordinate(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that latitude and longitude are in range. Null input evaluates to false."""
    valid = as_column(lat).between(-90, 90) & as_column(lng).between(-180, 180)
    return F.coalesce(valid, F.lit(False))


def cartesian_km(lat: ColumnOrName, lng: ColumnOrName) -> list[Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates (x, y, z)."""
    lat, lng = F.radians(lat), F.radians(lng)
    xy_radius = F.cos(lat) * EARTH_RADIUS_KM
    return [
        xy_radius * F.cos(lng),
        xy_radius * F.sin(lng),
        F.sin(lat) * EARTH_RADIUS_KM,
    ]
