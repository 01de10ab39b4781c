"""Map projections as Spark column arithmetic (fully code-generated for points).

* Lambert-93 (EPSG:2154): Lambert conformal conic on GRS80, standard parallels
  44° and 49°, origin (3°E, 46.5°N), false origin (700 000, 6 600 000), with
  RGF93 taken equal to WGS84 as usual. Formulas from Snyder, *Map Projections:
  A Working Manual* (1987), §15; the inverse uses the closed-form series for
  latitude from conformal latitude (Snyder eq. 3-5), which is below 1e-11 rad
  in error, so no iteration is needed.
* Web Mercator (EPSG:3857) on the sphere of radius 6 378 137 m.
* Cylindrical equal-area on GRS80 (authalic ``q``), used to measure ground
  areas of longitude/latitude polygons.

Longitude is always x.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid
A_GRS80 = 6378137.0
F_GRS80 = 1 / 298.257222101
E2 = 2 * F_GRS80 - F_GRS80 ** 2
E = math.sqrt(E2)

# Lambert-93 parameters: standard parallels, origin latitude and meridian, false origin
L93_LAT1 = math.radians(49.0)
L93_LAT2 = math.radians(44.0)
L93_LAT0 = math.radians(46.5)
L93_LON0 = math.radians(3.0)
L93_X0 = 700000.0
L93_Y0 = 6600000.0

MERCATOR_R = 6378137.0


def _m(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - E2 * math.sin(phi) ** 2)


def _t(phi: float) -> float:
    s = math.sin(phi)
    return math.tan(math.pi / 4 - phi / 2) / ((1 - E * s) / (1 + E * s)) ** (E / 2)


_N = (math.log(_m(L93_LAT1)) - math.log(_m(L93_LAT2))) / (math.log(_t(L93_LAT1)) - math.log(_t(L93_LAT2)))
_FF = _m(L93_LAT1) / (_N * _t(L93_LAT1) ** _N)
_RHO0 = A_GRS80 * _FF * _t(L93_LAT0) ** _N

# series coefficients of latitude from conformal latitude
_C2 = E2 / 2 + 5 * E2 ** 2 / 24 + E2 ** 3 / 12 + 13 * E2 ** 4 / 360
_C4 = 7 * E2 ** 2 / 48 + 29 * E2 ** 3 / 240 + 811 * E2 ** 4 / 11520
_C6 = 7 * E2 ** 3 / 120 + 81 * E2 ** 4 / 1120
_C8 = 4279 * E2 ** 4 / 161280


def lonlat_to_lambert93(lon: Column, lat: Column) -> tuple[Column, Column]:
    phi = F.radians(lat)
    s = F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - F.lit(E) * s) / (1 + F.lit(E) * s), F.lit(E / 2))
    rho = F.lit(A_GRS80 * _FF) * F.pow(t, F.lit(_N))
    theta = F.lit(_N) * (F.radians(lon) - F.lit(L93_LON0))
    x = F.lit(L93_X0) + rho * F.sin(theta)
    y = F.lit(L93_Y0 + _RHO0) - rho * F.cos(theta)
    return x, y


def lambert93_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    dx = x - F.lit(L93_X0)
    dy = F.lit(_RHO0) - (y - F.lit(L93_Y0))
    rho = F.sqrt(dx * dx + dy * dy)
    t = F.pow(rho / F.lit(A_GRS80 * _FF), F.lit(1 / _N))
    theta = F.atan2(dx, dy)
    lon = theta / F.lit(_N) + F.lit(L93_LON0)
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    phi = (chi + F.lit(_C2) * F.sin(2 * chi) + F.lit(_C4) * F.sin(4 * chi)
           + F.lit(_C6) * F.sin(6 * chi) + F.lit(_C8) * F.sin(8 * chi))
    return F.degrees(lon), F.degrees(phi)


def lonlat_to_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    x = F.lit(MERCATOR_R) * F.radians(lon)
    y = F.lit(MERCATOR_R) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return x, y


def authalic_q(lat: Column) -> Column:
    s = F.sin(F.radians(lat))
    return F.lit(1 - E2) * (s / (1 - F.lit(E2) * s * s)
                            - F.lit(1 / (2 * E)) * F.log((1 - F.lit(E) * s) / (1 + F.lit(E) * s)))


def lonlat_to_equal_area(lon: Column, lat: Column, lon0: float = 0.0) -> tuple[Column, Column]:
    """Cylindrical equal-area on GRS80: planar area equals ground area."""
    x = F.lit(A_GRS80) * (F.radians(lon) - F.lit(math.radians(lon0)))
    y = F.lit(A_GRS80 / 2) * authalic_q(lat)
    return x, y


PROJECTIONS = {
    (2154, 4326): lambert93_to_lonlat,
    (4326, 2154): lonlat_to_lambert93,
    (4326, 3857): lonlat_to_mercator,
}


def point_struct(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def map_points(geom: Column, fn) -> Column:
    """Apply ``fn(x, y) -> (x', y')`` to every vertex, keeping parts and rings."""
    return F.transform(geom, lambda part: F.transform(
        part, lambda ring: F.transform(ring, lambda p: point_struct(*fn(p["x"], p["y"])))))


def map_ring(ring: Column, fn) -> Column:
    return F.transform(ring, lambda p: point_struct(*fn(p["x"], p["y"])))


def reproject(geom: Column, src: int, dst: int) -> Column:
    """Every vertex converted from EPSG ``src`` to EPSG ``dst``."""
    if src == dst:
        return geom
    if (src, dst) == (2154, 3857):
        return map_points(geom, lambda x, y: lonlat_to_mercator(*lambert93_to_lonlat(x, y)))
    return map_points(geom, PROJECTIONS[(src, dst)])
