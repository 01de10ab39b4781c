"""A planar aperture-7 hexagon grid with resolutions 2 to 8 (and beyond).

The grid lives in the Lambert-93 plane around the origin (700 000, 6 600 000).
At resolution r a cell has area ``A = 4πR²/(120·7^r)`` with
R = 6 371 007.181 m (the mean cell area of a global aperture-7 hexagon
hierarchy, after Sahr, White and Kimerling, *Geodesic Discrete Global Grid
Systems*, 2003), centres ``s = sqrt(2A/√3)`` apart, and the lattice turns by
``θ = -atan(√3/5)`` at odd resolutions. Each cell has one parent and seven
children; like every hexagon hierarchy the nesting is not exact.

Cell ids pack the resolution and the axial coordinates (i, j):
``res·2^56 + (i + 2^27)·2^28 + (j + 2^27)``.

Everything here is plain column arithmetic with the resolution as a column, so
indexing every point at every resolution is one code-generated projection.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ORIGIN_X = 700000.0
ORIGIN_Y = 6600000.0
EARTH_R = 6371007.181
ODD_THETA = -math.atan(math.sqrt(3) / 5)
SQRT3 = math.sqrt(3)
_OFF = 1 << 27
_RES_SHIFT = 1 << 56
_I_SHIFT = 1 << 28


def cell_area(res: int) -> float:
    return 4 * math.pi * EARTH_R ** 2 / (120 * 7 ** res)


def spacing(res: int) -> float:
    return math.sqrt(2 * cell_area(res) / SQRT3)


def theta(res: int) -> float:
    return 0.0 if res % 2 == 0 else ODD_THETA


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def area_col(res) -> Column:
    res = _as_col(res)
    return F.lit(4 * math.pi * EARTH_R ** 2 / 120) / F.pow(F.lit(7.0), res.cast("double"))


def spacing_col(res) -> Column:
    return F.sqrt(area_col(res) * F.lit(2 / SQRT3))


def theta_col(res) -> Column:
    res = _as_col(res)
    return F.when(res % 2 == 0, F.lit(0.0)).otherwise(F.lit(ODD_THETA))


def encode_cell(res, i: Column, j: Column) -> Column:
    res = _as_col(res)
    return (res.cast("bigint") * F.lit(_RES_SHIFT) + (i.cast("bigint") + F.lit(_OFF)) * F.lit(_I_SHIFT)
            + (j.cast("bigint") + F.lit(_OFF)))


def cell_res(cell: Column) -> Column:
    return F.shiftright(cell, 56).cast("int")


def cell_i(cell: Column) -> Column:
    return (F.shiftright(cell, 28).bitwiseAND(F.lit((1 << 28) - 1)) - F.lit(_OFF)).cast("bigint")


def cell_j(cell: Column) -> Column:
    return (cell.bitwiseAND(F.lit((1 << 28) - 1)) - F.lit(_OFF)).cast("bigint")


def fractional_ij(x: Column, y: Column, res) -> tuple[Column, Column]:
    """Lattice coordinates (i, j) of a point, before rounding."""
    th = theta_col(res)
    s = spacing_col(res)
    dx = x - F.lit(ORIGIN_X)
    dy = y - F.lit(ORIGIN_Y)
    # rotate by -theta
    u = (dx * F.cos(th) + dy * F.sin(th)) / s
    v = (-dx * F.sin(th) + dy * F.cos(th)) / s
    j = v * F.lit(2 / SQRT3)
    i = u - j / 2
    return i, j


def round_ij(fi: Column, fj: Column) -> tuple[Column, Column]:
    """Nearest hexagon: round the three cube coordinates and fix the worst one."""
    fk = -fi - fj
    ri = F.floor(fi + 0.5)
    rj = F.floor(fj + 0.5)
    rk = F.floor(fk + 0.5)
    di = F.abs(ri - fi)
    dj = F.abs(rj - fj)
    dk = F.abs(rk - fk)
    off = (ri + rj + rk) != 0
    fix_i = off & (di > dj) & (di > dk)
    fix_j = off & ~((di > dj) & (di > dk)) & (dj > dk)
    i = F.when(fix_i, -rj - rk).otherwise(ri)
    j = F.when(fix_j, -ri - rk).otherwise(rj)
    return i.cast("bigint"), j.cast("bigint")


def parent_ij(i: Column, j: Column, res) -> tuple[Column, Column]:
    """(i, j) of the parent one resolution coarser. Divisions by 7 never tie."""
    res = _as_col(res)
    odd = res % 2 == 1
    pi = F.when(odd, (3 * i + j) / 7.0).otherwise((2 * i - j) / 7.0)
    pj = F.when(odd, (2 * j - i) / 7.0).otherwise((i + 3 * j) / 7.0)
    return F.floor(pi + 0.5).cast("bigint"), F.floor(pj + 0.5).cast("bigint")


def cell_centre(res, i: Column, j: Column) -> tuple[Column, Column]:
    th = theta_col(res)
    s = spacing_col(res)
    ux = (i + j / 2) * s
    uy = j * F.lit(SQRT3 / 2) * s
    cx = ux * F.cos(th) - uy * F.sin(th) + F.lit(ORIGIN_X)
    cy = ux * F.sin(th) + uy * F.cos(th) + F.lit(ORIGIN_Y)
    return cx, cy


def hexagon_ring(cx: Column, cy: Column, res) -> Column:
    """Closed counter-clockwise ring of the six vertices, first repeated last."""
    th = theta_col(res)
    rad = spacing_col(res) / F.lit(SQRT3)
    return F.transform(F.sequence(F.lit(0), F.lit(6)), lambda n: F.struct(
        (cx + rad * F.cos(th + F.lit(math.pi / 6) + (n % 6) * F.lit(math.pi / 3))).alias("x"),
        (cy + rad * F.sin(th + F.lit(math.pi / 6) + (n % 6) * F.lit(math.pi / 3))).alias("y")))


def hexagon_halfplanes(res: int) -> list[tuple[float, float, float]]:
    """The hexagon as six half-planes ``nx·dx + ny·dy <= h`` around its centre."""
    th = theta(res)
    h = spacing(res) / 2
    return [(math.cos(th + k * math.pi / 3), math.sin(th + k * math.pi / 3), h) for k in range(6)]
