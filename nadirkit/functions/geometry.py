"""Geospatial functions on a spherical Earth. Angles are in degrees and lengths in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nadirkit.functions.earth import SPHERE_RADIUS_KM

XYZ = ("x_km", "y_km", "z_km")


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are non-null and in range."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def latitude_bin(latitude: Column, n_bins: int = 30) -> Column:
    """Return the equal-width, left-closed bin index, counting from -90; +90 is in the last bin."""
    return F.least(F.floor((latitude + 90) / (180 / n_bins)), F.lit(n_bins - 1)).cast(
        "int"
    )


def wrap_longitude(degrees: Column) -> Column:
    """Wrap an angle to [-180, 180), leaving in-range values unchanged."""
    in_range = (degrees >= -180) & (degrees < 180)
    return F.when(in_range, degrees).otherwise(
        F.pmod(degrees + 180, F.lit(360.0)) - 180
    )


def spherical_to_cartesian() -> dict[str, Column]:
    """Convert spherical ``latitude``, ``longitude`` and ``altitude_km`` to Cartesian columns."""
    radius = f"({SPHERE_RADIUS_KM} + altitude_km)"
    return {
        "x_km": F.expr(f"{radius} * cos(radians(latitude)) * cos(radians(longitude))"),
        "y_km": F.expr(f"{radius} * cos(radians(latitude)) * sin(radians(longitude))"),
        "z_km": F.expr(f"{radius} * sin(radians(latitude))"),
    }


def distance(a: str, b: str, axes: tuple[str, ...] = XYZ) -> Column:
    """Compute the Euclidean distance between points with column prefixes ``a`` and ``b``."""
    squared_diffs = (
        f"({a}{axis} - {b}{axis}) * ({a}{axis} - {b}{axis})" for axis in axes
    )
    return F.expr(f"sqrt({' + '.join(squared_diffs)})")


def great_circle_km(a: str, b: str) -> Column:
    """Compute the haversine distance between points with column prefixes ``a`` and ``b``."""
    haversine = f"""
        pow(sin(radians({b}latitude - {a}latitude) / 2), 2)
        + cos(radians({a}latitude)) * cos(radians({b}latitude))
          * pow(sin(radians({b}longitude - {a}longitude) / 2), 2)"""
    return F.expr(f"2 * {SPHERE_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))")


def cell_area_km2(south_edge: Column, size_deg: int) -> Column:
    """Compute the area of a grid cell that spans ``size_deg`` degrees on each side."""
    sin_lat_diff = F.sin(F.radians(south_edge + size_deg)) - F.sin(
        F.radians(south_edge)
    )
    return SPHERE_RADIUS_KM**2 * F.radians(F.lit(size_deg)) * sin_lat_diff
