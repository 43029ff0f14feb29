"""Geospatial functions on a spherical Earth. Coordinates are in degrees, north and east positive."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
KM_PER_S_PER_KNOT = 1.852 / 3600

Degrees = Column | str | float


def _to_column(value: Degrees) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def has_position() -> Column:
    """Check that ``lat`` and ``lng`` are both non-null, without validating their range."""
    return F.isnotnull("lat") & F.isnotnull("lng")


def is_valid_position() -> Column:
    """Check that ``lat`` and ``lng`` are both within range."""
    return F.expr("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")


def is_mappable_position(lat: Degrees = "lat", lng: Degrees = "lng") -> Column:
    """Check that the latitude is in range and the longitude is finite, so it can be wrapped."""
    return _to_column(lat).between(-90, 90) & is_finite(_to_column(lng))


def wrap_degrees(angle: Degrees) -> Column:
    """Wrap a longitude or turn angle to [-180, 180]. Values already in range are unchanged."""
    remainder = _to_column(angle) % 360
    return (
        F.when(remainder > 180, remainder - 360)
        .when(remainder < -180, remainder + 360)
        .otherwise(remainder)
    )


def distance_km(
    lat_a: Degrees, lng_a: Degrees, lat_b: Degrees, lng_b: Degrees
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_a, lng_a, lat_b, lng_b = map(_to_column, (lat_a, lng_a, lat_b, lng_b))
    hav_lat = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    hav_lng = F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    half_chord = F.sqrt(
        hav_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * hav_lng
    )
    # For antipodal points, rounding can push the half chord just above 1, where asin returns NaN.
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def bearing(lat_a: Degrees, lng_a: Degrees, lat_b: Degrees, lng_b: Degrees) -> Column:
    """Compute the initial great-circle bearing from a to b, clockwise from north, in [0, 360)."""
    lat_a_rad = F.radians(_to_column(lat_a))
    lat_b_rad = F.radians(_to_column(lat_b))
    delta_lng = F.radians(_to_column(lng_b) - _to_column(lng_a))
    east = F.sin(delta_lng) * F.cos(lat_b_rad)
    north = F.cos(lat_a_rad) * F.sin(lat_b_rad) - F.sin(lat_a_rad) * F.cos(
        lat_b_rad
    ) * F.cos(delta_lng)
    return (F.degrees(F.atan2(east, north)) + 360) % 360


def unit_vector(
    lat: Degrees = "lat", lng: Degrees = "lng"
) -> tuple[Column, Column, Column]:
    """Convert to an Earth-centred unit vector, avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(_to_column(lat))
    lng_rad = F.radians(_to_column(lng))
    return (
        F.cos(lat_rad) * F.cos(lng_rad),
        F.cos(lat_rad) * F.sin(lng_rad),
        F.sin(lat_rad),
    )


def vector_position(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert an Earth-centred vector of any length to latitude and longitude."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))


def grid_index(degrees: Degrees, cells_per_degree: Column | float) -> Column:
    return F.floor(_to_column(degrees) * cells_per_degree)


def position_to_cell(
    cells_per_degree: Column | float, lat: str = "lat", lng: str = "lng"
) -> Column:
    """Return a position's grid cell as a struct of ``cell_lat`` and ``cell_lng``."""
    return F.struct(
        grid_index(lat, cells_per_degree).alias("cell_lat"),
        grid_index(lng, cells_per_degree).alias("cell_lng"),
    )


@dataclass(frozen=True)
class Circle:
    """A circular geofence or receiver coverage area."""

    lat: float
    lng: float
    radius_km: float

    def distance(self) -> Column:
        """Return the distance in km from the centre to the row's position."""
        return distance_km(self.lat, self.lng, "lat", "lng")
