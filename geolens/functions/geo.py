"""Great-circle geometry as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6371.0
# Names of the columns that number a grid cell along the three axes.
CELL = ("_cell_x", "_cell_y", "_cell_z")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``2 * R * asin(sqrt(sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)))``.
    The term under the root is clamped to 1 so rounding never yields NaN; the
    clamp uses ``when`` rather than ``least`` because ``least`` skips nulls and
    a missing coordinate must give a null distance.
    """
    p1, l1, p2, l2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def unit_xyz_km(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates (km) of a point in degrees."""
    p, lam = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(lam), r * F.cos(p) * F.sin(lam), r * F.sin(p)


def grid_cell(lat, lon, edge_km: float) -> dict[str, Column]:
    """Columns ``CELL`` of the 3-D grid cell holding a point.

    Used as an equi-join key to find pairs of points within a radius without
    comparing every pair; works unchanged at the poles and across the
    antimeridian because it never looks at longitude wrap-around.
    """
    return {name: F.floor(x / edge_km) for name, x in zip(CELL, unit_xyz_km(lat, lon))}


def reached_cells(lat, lon, radius_km: float, edge_km: float) -> dict[str, Column]:
    """For each axis of ``CELL``, the array of cells within ``radius_km`` of a point.

    Two points at great-circle distance ``d`` are ``2 R sin(d / 2R) <= d`` apart
    in a straight line, so along each axis too. A small margin covers rounding.
    """
    reach = radius_km * (1.0 + 1e-6) + 1e-6
    return {
        name: F.sequence(F.floor((x - reach) / edge_km), F.floor((x + reach) / edge_km))
        for name, x in zip(CELL, unit_xyz_km(lat, lon))
    }
