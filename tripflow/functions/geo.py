"""Coordinate validation, great-circle distances and grid cells. Coordinates are in degrees, longitude first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.common import ColumnOrName, all_of, as_column, is_finite

EARTH_RADIUS_KM = 6371.0
KM_PER_MILE = 1.609344

_CELL_BITS = 32


def has_position(*coordinates: ColumnOrName) -> Column:
    """Return true if every coordinate is finite and nonzero. Meters report 0 when they have no GPS fix."""
    return all_of((as_column(value) != 0) & is_finite(value) for value in coordinates)


def in_range(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Return true if the longitude is in [-180, 180] and the latitude is in [-90, 90]."""
    return as_column(longitude).between(-180, 180) & as_column(latitude).between(
        -90, 90
    )


def is_valid_position(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Return true if both coordinates are nonzero and in range."""
    return (
        (as_column(longitude) != 0)
        & (as_column(latitude) != 0)
        & in_range(longitude, latitude)
    )


def haversine_km(
    lon1: ColumnOrName, lat1: ColumnOrName, lon2: ColumnOrName, lat2: ColumnOrName
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null or non-finite."""
    lon1_rad, lat1_rad, lon2_rad, lat2_rad = (
        F.radians(value) for value in (lon1, lat1, lon2, lat2)
    )
    squared_half_chord = _haversine(lat2_rad - lat1_rad) + (
        F.cos(lat1_rad) * F.cos(lat2_rad) * _haversine(lon2_rad - lon1_rad)
    )
    # Floating-point error can push the value just outside the domain of sqrt and asin.
    half_chord = F.sqrt(F.least(F.greatest(squared_half_chord, F.lit(0.0)), F.lit(1.0)))
    all_finite = all_of(is_finite(value) for value in (lon1, lat1, lon2, lat2))
    return F.when(all_finite, F.asin(half_chord) * (2 * EARTH_RADIUS_KM))


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)


def cartesian_km(longitude: ColumnOrName, latitude: ColumnOrName) -> list[Column]:
    """Convert a point to Earth-centred Cartesian coordinates (x, y, z) in km.

    The distance between two points along any axis never exceeds their great-circle distance, even
    at the poles or across the antimeridian, so these axes are safe to use for spatial grid indexes.
    """
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return [
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        F.sin(lat_rad) * EARTH_RADIUS_KM,
    ]


def grid_index(coordinate: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid cell index of a coordinate along its axis."""
    return F.floor(as_column(coordinate) * float(cells_per_degree))


def cell_id(
    longitude: ColumnOrName, latitude: ColumnOrName, cells_per_degree: int
) -> Column:
    """Pack a valid point's grid indices into one integer ID. IDs sort in (x, y) order."""
    x = grid_index(longitude, cells_per_degree)
    y = grid_index(latitude, cells_per_degree)
    return F.shiftleft(x, _CELL_BITS) + y


def cell_id_offset(dx: int, dy: int) -> int:
    """Return the offset to add to a ``cell_id`` to move ``dx`` cells east and ``dy`` cells north."""
    return (dx << _CELL_BITS) + dy


def unpack_cell_id(cell: ColumnOrName, prefix: str = "cell") -> tuple[Column, Column]:
    """Unpack a ``cell_id`` into the columns ``<prefix>_x`` and ``<prefix>_y``."""
    packed = as_column(cell)
    x = F.shiftright(packed + (1 << (_CELL_BITS - 1)), _CELL_BITS)
    return x.alias(f"{prefix}_x"), (packed - F.shiftleft(x, _CELL_BITS)).alias(
        f"{prefix}_y"
    )
